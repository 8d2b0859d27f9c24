"""Monthly runs whose stages can run alone, and the job that catches up with what is due.

A run keeps the rows of its stages in folders of its own and notes each stage once its layer
has them. A later stage reads what the stage before it wrote, never the layer, which may hold
other rows of the same month. A failed run is resumed by running it again: noted stages are
left out. Only a stage that was cut off between writing its layer and the note runs twice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.functions.time import add_months, month_start, pickup_date
from taxilake.operators import cleanse, enrich, summary
from taxilake.plans.layers import BRONZE, CLEANSED, ENRICHED, GOLD, Pipeline, append_export, check_landed_schema, staged, store_batch
from taxilake.schemas import PICKUP, SOURCE_FILE
from taxilake.sinks.files import append_parquet
from taxilake.sinks.layers import has_entries
from taxilake.sources.layouts import read_any_layout

NOTES = "month string, stage string, batch string"
FILE_MONTH = r"(\d{4}-\d{2})/[^/]+$"


def one_row_per_zone(zones: DataFrame) -> DataFrame:
    """The first borough and name, in order, of each zone id, so that a trip stays one row."""
    first = F.min(F.struct("borough", "zone")).alias("first")
    return zones.groupBy("location_id").agg(first).select("location_id", "first.*")


class MonthlyRun:
    """One processing month of a pipeline. ``zones`` has location_id, borough and zone."""

    def __init__(self, p: Pipeline, month: dt.date, zones: DataFrame):
        self.p, self.first, self.zones = p, month_start(month), zones
        self.month = f"{self.first:%Y-%m}"
        self.folder = f"{p.lake.root}/monthly-runs"

    def finished(self) -> dict[str, str]:
        """The finished stages with the folder of their rows, if they keep any."""
        if not has_entries(self.p.spark, f"{self.folder}/notes/*.parquet"):
            return {}
        notes = self.p.spark.read.schema(NOTES).parquet(f"{self.folder}/notes")
        return {r.stage: r.batch for r in notes.where(F.col("month") == self.month).collect()}

    def batch(self, stage: str) -> DataFrame:
        """The rows that this run's ``stage`` added to its layer."""
        return self.p.spark.read.parquet(self.finished()[stage])

    def _note(self, stage: str, batch: str | None = None) -> None:
        append_parquet(self.p.spark.createDataFrame([(self.month, stage, batch)], NOTES).coalesce(1), f"{self.folder}/notes")

    def _keep_and_append(self, stage: str, rows: DataFrame, layer: tuple[str, str]) -> None:
        path = f"{self.folder}/{self.month}/{stage}-{uuid.uuid4().hex[:12]}"
        store_batch(rows, path)
        self.p.lake.append(self.p.spark.read.schema(rows.schema).parquet(path), *layer)
        self._note(stage, path)

    def load(self, landed_rows: DataFrame, load_time: dt.datetime | None) -> None:
        """Append the month's landed rows to bronze."""
        check_landed_schema(landed_rows)
        self.p.lake.append(cleanse.stamp_processed_time(landed_rows, load_time), *BRONZE)
        self._note("bronze")

    def cleanse(self) -> None:
        """Take the month's trips from bronze and decode their codes."""
        self._keep_and_append("cleansed", cleanse.cleanse_month(self.p.read(BRONZE, since=self.first), self.first), CLEANSED)

    def enrich(self) -> None:
        """Add zone names and trip minutes."""
        self._keep_and_append("enriched", enrich.enrich_trips(self.batch("cleansed"), self.zones), ENRICHED)

    def summarise(self) -> None:
        """Append the month's daily summary to gold."""
        self.p.lake.append(summary.daily_summary(self.batch("enriched")), *GOLD, month_of="pickup_date")
        self._note("gold")

    def export(self) -> None:
        """Append the month's trips to the export."""
        append_export(self.p, self.batch("enriched"))
        self._note("export")

    def finish(self) -> None:
        """Run the stages after bronze that are not finished yet, in order."""
        stages = {"cleansed": self.cleanse, "enriched": self.enrich, "gold": self.summarise, "export": self.export}
        for stage, work in stages.items():
            if stage not in self.finished():
                work()


def due_month(run_date: dt.date, months_behind: int = 3) -> dt.date:
    """The last month whose files are due on a date: they are published some months later."""
    return add_months(month_start(run_date), -months_behind)


def landed_months(spark: SparkSession, root: str) -> list[dt.date]:
    """The months with trip files under ``root``, ascending. Files are listed, not read."""
    files = spark.read.format("binaryFile").load(f"{root}/landing/trips/*/*.parquet")
    months = files.select(F.regexp_extract("path", FILE_MONTH, 1).alias("month")).distinct().collect()
    return sorted(dt.date.fromisoformat(f"{r.month}-01") for r in months if r.month)


def catch_up(p: Pipeline, root: str, run_date: dt.date, zones: DataFrame, load_time: dt.datetime | None) -> DataFrame:
    """Bring every layer up to the month due on ``run_date``, month by month.

    Returns one row per month with what it added. A second run finds every stage finished.
    """
    runs = [MonthlyRun(p, month, zones) for month in landed_months(p.spark, root) if month <= due_month(run_date)]
    for run in runs:
        if "bronze" not in run.finished():
            run.load(read_any_layout(p.spark, root, f"landing/trips/{run.month}/*.parquet"), load_time)
        run.finish()
    added = [
        run.batch("enriched").agg(
            F.lit(run.first).alias("month"),
            F.count(F.lit(1)).alias("month_trips"),
            F.count_distinct(pickup_date(PICKUP)).alias("gold_days"),
            F.sum("total_amount").alias("total_revenue"),
        )
        for run in runs
    ]
    if not added:
        kind = "month date, files long, bronze_rows long, month_trips long, gold_days long, total_revenue double"
        return p.spark.createDataFrame([], kind)
    file_month = F.to_date(F.concat(F.regexp_extract(SOURCE_FILE, FILE_MONTH, 1), F.lit("-01")))
    # Stored, so that the months of file names are worked out once per file and not once per trip.
    files = staged(p, p.read(BRONZE).groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("rows")), "loaded-files")
    loaded = files.groupBy(file_month.alias("month")).agg(F.count(SOURCE_FILE).alias("files"), F.sum("rows").alias("bronze_rows"))
    return reduce(DataFrame.unionByName, added).join(loaded, "month").select(
        "month", "files", "bronze_rows", "month_trips", "gold_days", "total_revenue"
    )


def trips_per_layer(p: Pipeline) -> dict[str, int]:
    """How many trips each layer after bronze holds."""
    one = F.count(F.lit(1))
    held = {
        "cleansed": p.read(CLEANSED).agg(one),
        "enriched": p.read(ENRICHED).agg(one),
        "gold": p.read(GOLD).agg(F.coalesce(F.sum("total_trips"), F.lit(0)).cast("long")),
        "export": p.export().agg(one),
    }
    return {layer: count.first()[0] for layer, count in held.items()}
