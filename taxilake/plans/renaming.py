"""Zone names of trips already enriched, brought up to date with a new zone lookup.

Enriched trips hold names, not zone ids, so months with renamed zones are enriched anew from the
cleansed layer; all other months stay as they are. A small table keeps the names that the trips were
given. It is switched last, so a refresh that was cut off is repeated with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.functions.time import year_month
from taxilake.operators.enrich import enrich_trips
from taxilake.plans.layers import CLEANSED, ENRICHED, Pipeline, month_counts, staged
from taxilake.plans.zones import DIMENSION
from taxilake.schemas import ZONE_KEY
from taxilake.sinks import export as exporting
from taxilake.sinks.layers import NULL_FOLDER, is_inside, table_location

NAMES = ("silver", "enriched_zone_names")


class LayersDisagree(ValueError):
    """The enriched layer does not hold the trips of the cleansed layer."""


def has_one_line_per_zone(zones: DataFrame) -> bool:
    """Whether every line has an id and no id is repeated."""
    lines, ids = zones.agg(F.count(F.lit(1)), F.count_distinct(ZONE_KEY)).first()
    return lines == ids


def merged_names(given: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every zone's names after ``lookup``, and whether they changed. Zones that it lacks keep theirs."""
    old = given.select(ZONE_KEY, F.struct("borough", "zone").alias("old"))
    new = lookup.select(ZONE_KEY, F.struct("borough", "zone").alias("new"))
    names = F.coalesce("new", "old")
    # A zone that had no line before gave its trips NULL names.
    same = names["borough"].eqNullSafe(F.col("old.borough")) & names["zone"].eqNullSafe(F.col("old.zone"))
    return old.join(new, ZONE_KEY, "full").select(ZONE_KEY, names["borough"].alias("borough"), names["zone"].alias("zone"), (~same).alias("changed"))


def trips_at(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """The trips that begin or end in one of ``zones``, each once."""
    ends = {"_begins": "pu_location_id", "_ends": "do_location_id"}
    marked = trips
    for mark, end in ends.items():
        marked = marked.join(zones.select(F.col(ZONE_KEY).alias(mark)), F.col(end) == F.col(mark), "left")
    return marked.where(F.coalesce(*ends).isNotNull()).drop(*ends)


def refresh_zone_names(p: Pipeline, lookup: DataFrame) -> DataFrame:
    """Give enriched and exported trips the names of ``lookup`` (location_id, borough, zone); returns the trips that changed.

    If the names given before or the new ones have a NULL or repeated id, nothing is changed. Stops before it
    writes if a month to be renewed has other trips in the cleansed than in the enriched layer.
    """
    given = p.read(NAMES) if p.lake.holds(*NAMES) else p.read(DIMENSION).where("end_date is null")
    unchanged = p.read(ENRICHED).where(F.lit(False))
    if not (has_one_line_per_zone(given) and has_one_line_per_zone(lookup)):
        return unchanged
    names = staged(p, merged_names(given, lookup), "zone-names")
    current = names.drop("changed")
    renamed = staged(p, enrich_trips(trips_at(p.read(CLEANSED), names.where("changed")), current), "renamed-trips")
    months = [r[0] for r in renamed.select(F.coalesce(year_month(), F.lit(NULL_FOLDER))).distinct().collect()]
    if months:
        check_same_trips(p, months)
        p.lake.replace_months(enrich_trips(p.lake.read_months(*CLEANSED, months), current), *ENRICHED, reads_table=False)
        if is_inside(p.spark, table_location(p.spark, p.export_table), p.export_path):
            exporting.replace_export_months(p.spark, p.lake.read_months(*ENRICHED, months), p.export_table, months)
    p.lake.replace_table(current, *NAMES)
    return renamed if months else unchanged


def check_same_trips(p: Pipeline, months: list[str]) -> None:
    """Stop unless both silver layers hold equally many trips in each of ``months``."""
    cleansed, enriched = (
        {r.year_month or NULL_FOLDER: r.total_records for r in month_counts(p, layer).collect()} for layer in (CLEANSED, ENRICHED)
    )
    differing = sorted(m for m in months if cleansed.get(m) != enriched.get(m))
    if differing:
        raise LayersDisagree(f"cleansed and enriched trips differ in {', '.join(differing)}")
