"""The type-2 zone dimension.

A dimension row is one version of a zone: its attributes and the period
``[effective_date, end_date)``; the open version has a NULL ``end_date``. An update
with a new lookup snapshot closes changed open versions, opens a version per changed
zone and adds zones never seen, all as set operations (joins, semi and anti joins and
unions) whose result is written once. The operators are generic over the key and
the tracked attributes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.operators.cleanse import load_time_literal
from taxilake.schemas import ZONE_ATTRIBUTES, ZONE_KEY

DIMENSION_COLUMNS = [ZONE_KEY, *ZONE_ATTRIBUTES, "effective_date", "end_date"]


class SnapshotRejected(ValueError):
    """The snapshot holds a NULL or repeated key; the dimension must stay as it is."""


def seed_versions(snapshot: DataFrame, effective: dt.datetime | None, key: str = ZONE_KEY,
                  attributes: Sequence[str] = ZONE_ATTRIBUTES) -> DataFrame:
    """One open version per snapshot row, repeats and NULL keys kept."""
    return snapshot.select(
        F.col(key),
        *[F.col(a) for a in attributes],
        load_time_literal(effective).alias("effective_date"),
        F.lit(None).cast("timestamp").alias("end_date"),
    )


def _differs(attributes: Sequence[str], null_safe: bool) -> Column:
    """Whether a dimension row differs from the snapshot row beside it. Under SQL
    ``<>`` a comparison with NULL is no change; ``null_safe`` counts NULL against
    text as a change."""
    cond = None
    for a in attributes:
        c = ~F.col(a).eqNullSafe(F.col(f"_s_{a}")) if null_safe else (F.col(a) != F.col(f"_s_{a}"))
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))


def changed_versions(dimension: DataFrame, snapshot: DataFrame, key: str = ZONE_KEY,
                     attributes: Sequence[str] = ZONE_ATTRIBUTES, null_safe: bool = False) -> DataFrame:
    """Distinct (key, attributes) of open versions that some snapshot row with the
    same key contradicts."""
    open_values = dimension.where(F.col("end_date").isNull()).select(key, *attributes).distinct()
    incoming = snapshot.select(key, *[F.col(a).alias(f"_s_{a}") for a in attributes])
    return (
        open_values.join(incoming, key)
        .where(_differs(attributes, null_safe))
        .select(key, *attributes)
        .distinct()
    )


def changed_keys(dimension: DataFrame, snapshot: DataFrame, key: str = ZONE_KEY,
                 attributes: Sequence[str] = ZONE_ATTRIBUTES, null_safe: bool = False) -> DataFrame:
    """Keys whose open version the snapshot closes."""
    return changed_versions(dimension, snapshot, key, attributes, null_safe).select(key).distinct()


def close_changed(dimension: DataFrame, snapshot: DataFrame, run_time: dt.datetime | None,
                  key: str = ZONE_KEY, attributes: Sequence[str] = ZONE_ATTRIBUTES,
                  null_safe: bool = False) -> DataFrame:
    """Every dimension row, with ``end_date`` set to the run time on open rows the
    snapshot changes. Closed rows stay closed; keys absent from the snapshot stay."""
    changed = changed_versions(dimension, snapshot, key, attributes, null_safe).select(
        F.col(key).alias("_c_key"), *[F.col(a).alias(f"_c_{a}") for a in attributes], F.lit(True).alias("_changed")
    )
    cond = F.col(key) == F.col("_c_key")
    for a in attributes:
        cond = cond & F.col(a).eqNullSafe(F.col(f"_c_{a}"))
    marked = dimension.join(changed, cond, "left")
    closing = F.col("end_date").isNull() & F.coalesce(F.col("_changed"), F.lit(False))
    return marked.select(
        F.col(key),
        *[F.col(a) for a in attributes],
        F.col("effective_date"),
        F.when(closing, load_time_literal(run_time)).otherwise(F.col("end_date")).alias("end_date"),
    )


def new_versions_for_changed(dimension: DataFrame, snapshot: DataFrame, run_time: dt.datetime | None,
                             key: str = ZONE_KEY, attributes: Sequence[str] = ZONE_ATTRIBUTES,
                             null_safe: bool = False) -> DataFrame:
    """An open version per snapshot row of a changed key, repeats kept. Against an
    empty dimension every snapshot row opens a version."""
    if dimension.isEmpty():
        return seed_versions(snapshot, run_time, key, attributes)
    keys = changed_keys(dimension, snapshot, key, attributes, null_safe)
    return seed_versions(snapshot.join(keys, key, "left_semi"), run_time, key, attributes)


def new_keys(dimension: DataFrame, snapshot: DataFrame, run_time: dt.datetime | None,
             key: str = ZONE_KEY, attributes: Sequence[str] = ZONE_ATTRIBUTES) -> DataFrame:
    """An open version per snapshot row whose key the dimension never held, open or
    closed; NULL keys are not versions."""
    known = dimension.select(key).where(F.col(key).isNotNull()).distinct()
    fresh = snapshot.where(F.col(key).isNotNull()).join(known, key, "left_anti")
    return seed_versions(fresh, run_time, key, attributes)


def check_snapshot(snapshot: DataFrame, key: str = ZONE_KEY) -> None:
    """Reject a snapshot with a NULL or repeated key."""
    bad = snapshot.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(
        F.col(key).isNull() | (F.col("_n") > 1)
    )
    if not bad.isEmpty():
        raise SnapshotRejected("zone snapshot has a NULL or repeated id")


def apply_snapshot(dimension: DataFrame, snapshot: DataFrame, run_time: dt.datetime | None,
                   key: str = ZONE_KEY, attributes: Sequence[str] = ZONE_ATTRIBUTES,
                   null_safe: bool = False) -> DataFrame:
    """The whole type-2 update as one plan.

    History and unchanged rows are kept; changed open rows are closed at the run time
    and reopened with the snapshot's values. Zones never held are added: always when
    ``null_safe``, otherwise only when some zone changed in the same run, as the
    pipeline has always done. Raises ``SnapshotRejected`` for a NULL or repeated key.
    """
    check_snapshot(snapshot, key)
    closed = close_changed(dimension, snapshot, run_time, key, attributes, null_safe)
    reopened = new_versions_for_changed(dimension, snapshot, run_time, key, attributes, null_safe)
    result = closed.unionByName(reopened)
    gate_open = null_safe or not changed_keys(dimension, snapshot, key, attributes, null_safe).isEmpty()
    if gate_open and not dimension.isEmpty():
        result = result.unionByName(new_keys(dimension, snapshot, run_time, key, attributes))
    return result


def dimension_as_of(dimension: DataFrame, instant: dt.datetime) -> DataFrame:
    """The versions in force at ``instant``: started at or before it, not yet ended."""
    at = load_time_literal(instant)
    return dimension.where(
        (F.col("effective_date") <= at) & (F.col("end_date").isNull() | (F.col("end_date") > at))
    )


def apply_corrections(spark: SparkSession, snapshot: DataFrame,
                      overrides: dict[int, dict[str, str | None]] | None = None,
                      added_rows: list[tuple] | None = None, key: str = ZONE_KEY) -> DataFrame:
    """Caller-supplied edits before an update: set attributes of chosen keys, then add
    rows, matched to columns by name. Nothing is de-duplicated and added rows are
    edited only if their key is named."""
    columns = snapshot.columns
    edited = snapshot
    for k, changes in (overrides or {}).items():
        for attr, value in changes.items():
            edited = edited.withColumn(
                attr, F.when(F.col(key) == F.lit(k), F.lit(value)).otherwise(F.col(attr))
            )
    if added_rows:
        added = spark.createDataFrame(added_rows, snapshot.select(*columns).schema)
        for k, changes in (overrides or {}).items():
            for attr, value in changes.items():
                added = added.withColumn(
                    attr, F.when(F.col(key) == F.lit(k), F.lit(value)).otherwise(F.col(attr))
                )
        edited = edited.select(*columns).unionByName(added.select(*columns))
    return edited.select(*columns)
