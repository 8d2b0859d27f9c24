"""Plain file folders: parquet and CSV appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from taxilake.sources.zones import CSV_OPTIONS, NULL_MARKER, mark_texts, unmark_texts

# Texts may hold line breaks, so a CSV file is read whole by one task; this keeps each near 200 MB.
ROWS_PER_CSV_FILE = 1_000_000
EXACT_CSV = CSV_OPTIONS | {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def append_parquet(rows: DataFrame, path: str) -> None:
    """Append rows as parquet files; names, types, zone-less timestamps and
    microseconds are kept by the format."""
    rows.write.mode("append").parquet(path)


def append_csv(rows: DataFrame, path: str, header: bool = True, null_value: str = "") -> None:
    """Append rows as CSV files, with a header line by default so the folder reads
    back with its column names. Text and microseconds survive a round trip; NULL stays apart
    from empty text only with a ``null_value`` of its own."""
    rows = mark_texts(rows) if null_value == NULL_MARKER else rows
    writer = rows.write.mode("append").options(**EXACT_CSV, nullValue=null_value, maxRecordsPerFile=ROWS_PER_CSV_FILE)
    writer.option("header", str(header).lower()).csv(path)


def read_csv_folder(spark: SparkSession, path: str, schema: StructType, null_value: str = "") -> DataFrame:
    """All rows that ``append_csv`` has written to a folder, under a declared schema."""
    rows = spark.read.schema(schema).options(**EXACT_CSV, nullValue=null_value).csv(path)
    return unmark_texts(rows) if null_value == NULL_MARKER else rows
