"""Zone lookups: the published snapshots and their CSV form."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.schemas import ZONE_CSV_SCHEMA
from taxilake.sources.tables import read_named_table

SNAPSHOT_TABLE = "zone_snapshots"
HISTORY_TABLE = "zone_history"
CSV_COLUMNS = [f.name for f in ZONE_CSV_SCHEMA.fields]

# CSV options that keep text exact: padding spaces, quotes, commas and embedded line
# breaks survive a write and a read. NULL is written as the conventional \N so it
# stays apart from empty text (a quoted empty field).
NULL_MARKER = "\\N"
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


def texts_of(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]


def mark_texts(df: DataFrame) -> DataFrame:
    """Texts that read like the NULL marker get one more backslash, so that they stay texts in a CSV file."""
    return df.withColumns({c: F.when(F.col(c).rlike(r"^\\+N$"), F.concat(F.lit("\\"), c)).otherwise(F.col(c)) for c in texts_of(df)})


def unmark_texts(df: DataFrame) -> DataFrame:
    """Undo ``mark_texts`` after reading."""
    return df.withColumns({c: F.regexp_replace(c, r"^\\(\\+N)$", "$1") for c in texts_of(df)})


def zone_snapshot(snapshots: DataFrame, snapshot_date: str | dt.date) -> DataFrame:
    """The lookup rows of one download, in CSV column order, every line kept."""
    day = snapshot_date if isinstance(snapshot_date, dt.date) else dt.date.fromisoformat(snapshot_date)
    return snapshots.where(F.col("snapshot_date") == F.lit(day)).select(*CSV_COLUMNS)


def snapshot_as_dimension_input(snapshot: DataFrame) -> DataFrame:
    """Snapshot columns under the dimension's snake-case names; extra columns dropped."""
    return snapshot.select(
        F.col("LocationID").cast("int").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone").alias("service_zone"),
    )


def write_zone_csv(snapshot: DataFrame, path: str, mode: str = "overwrite",
                   null_value: str = NULL_MARKER) -> None:
    """Write a lookup as CSV with a header line."""
    rows = snapshot.select(*CSV_COLUMNS)
    rows = mark_texts(rows) if null_value == NULL_MARKER else rows
    rows.write.mode(mode).options(**CSV_OPTIONS).option("nullValue", null_value).csv(path)


def read_zone_csv(spark: SparkSession, path: str, infer: bool = True,
                  null_value: str = NULL_MARKER) -> DataFrame:
    """Read a lookup CSV with its header. Inference costs an extra pass over the file;
    jobs that know the layout pass ``infer=False`` to use the declared schema. Files
    published with empty fields for missing values are read with ``null_value=""``."""
    reader = spark.read.options(**CSV_OPTIONS).option("nullValue", null_value)
    if infer:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(ZONE_CSV_SCHEMA)
    return unmark_texts(reader.csv(path)) if null_value == NULL_MARKER else reader.csv(path)


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_named_table(spark, folder, SNAPSHOT_TABLE)


def read_zone_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_named_table(spark, folder, HISTORY_TABLE)
