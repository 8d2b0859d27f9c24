"""The JSON export of enriched trips, partitioned by vendor label and pickup month.

The writer keeps microseconds and writes NULLs, and readers use the declared schema instead
of inference, so every value reads back as written. Files are compressed (``.json.gz``).
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilake.schemas import PICKUP
from taxilake.sinks.external import JSON_OPTIONS, ExternalTable, literal
from taxilake.sinks.layers import LAYER_WRITES, NULL_FOLDER, has_entries, session_settings, table_location

EXPORT_PARTITIONS = ("vendor", "year_month")


def export_table(name: str, path: str) -> ExternalTable:
    """The export as an external table. Its trips come from a layer or a run that holds them by month."""
    return ExternalTable(name, path, "json", EXPORT_PARTITIONS, clustered=True)


def with_year_month(df: DataFrame, ts_col: str = PICKUP, fmt: str = "yyyy-MM",
                    name: str = "year_month") -> DataFrame:
    """Add a formatted period column (``yyyy-MM`` of the pickup by default)."""
    return df.withColumn(name, F.date_format(F.col(ts_col), fmt))


def write_export(enriched: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write enriched trips as JSON lines under ``vendor=<label>/year_month=<yyyy-MM>``."""
    export_table("", path).write(with_year_month(enriched), mode)


def export_schema(enriched_schema: T.StructType) -> T.StructType:
    """Schema of the export: the enriched columns, then ``year_month``."""
    fields = list(enriched_schema.fields)
    if "year_month" not in enriched_schema.fieldNames():
        fields.append(T.StructField("year_month", T.StringType()))
    return T.StructType(fields)


def read_export_folder(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export folder with its declared schema; partition values come from
    the folder names."""
    return spark.read.options(**JSON_OPTIONS).schema(schema).json(path)


def register_export_table(spark: SparkSession, name: str, path: str, schema: T.StructType) -> DataFrame:
    """Register existing export files as an external table with a declared schema,
    discover their partitions and return the table."""
    return export_table(name, path).register(spark, schema)


def month_files(spark: SparkSession, path: str, months: list[str]) -> set[str]:
    """The export's files of some months (as in the folder names); listed, not read."""
    found = [f"{path}/vendor=*/year_month={month}/*.json*" for month in months]
    found = [pattern for pattern in found if has_entries(spark, pattern)]
    return {r.path for r in spark.read.format("binaryFile").load(found).select("path").collect()} if found else set()


def append_and_read_back(enriched: DataFrame, name: str, path: str) -> DataFrame:
    """Append stored trips to the export, and return the records of the files that this wrote."""
    spark, rows = enriched.sparkSession, with_year_month(enriched)
    months = [r[0] for r in rows.select(F.coalesce("year_month", F.lit(NULL_FOLDER))).distinct().collect()]
    before = month_files(spark, path, months)
    table = export_table(name, path).save(rows)
    written = sorted(month_files(spark, path, months) - before)
    if not written:
        return table.where(F.lit(False))
    reader = spark.read.options(**JSON_OPTIONS).schema(table.schema).option("basePath", path)
    return reader.json(written)


def replace_export_months(spark: SparkSession, enriched: DataFrame, table: str, months: list[str]) -> None:
    """Make the registered export hold exactly ``enriched``'s rows for ``months``.

    One dynamic partition overwrite puts the new rows in the place of the old. Only then are folders of vendors
    that have no more trips in a month emptied. Other months are untouched.
    """
    location = table_location(spark, table)
    rows = with_year_month(enriched)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with session_settings(spark, LAYER_WRITES):
        writer.options(**JSON_OPTIONS).partitionBy(*EXPORT_PARTITIONS).json(location)
    held = {(r.vendor, r.year_month) for r in rows.select(*EXPORT_PARTITIONS).distinct().collect()}
    empty = spark.createDataFrame([], spark.table(table).drop(*EXPORT_PARTITIONS).schema)
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        spec = {k: unquote(v) for k, v in (part.split("=", 1) for part in row[0].split("/"))}
        if spec["year_month"] in months and (spec["vendor"], spec["year_month"]) not in held:
            where = ", ".join(f"{k} = {literal(v)}" for k, v in spec.items())
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({where}) SELECT * FROM {{empty}}", empty=empty)
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)
