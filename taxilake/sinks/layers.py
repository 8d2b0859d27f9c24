"""Layer tables: bronze, silver and gold as external parquet tables.

Each table lives in a database named after its layer, at a folder under one root, and
is partitioned by the ``yyyy-MM`` month of its pickup time (``pickup_month``). Loads
append or overwrite; maintenance replaces or empties single months with static
partition overwrites, so a purge or a month rerun rewrites one month, never the
table. Rows with a NULL pickup sit in the NULL month, which month operations leave
alone. Readers get the table without the partition column, in the layer's own
column order.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.functions.time import month_start, ntz, to_date_value, year_month
from taxilake.schemas import PARTITION_MONTH, PICKUP

# The folder name of rows whose partition value is NULL.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"

# A task keeps a file open in each folder that it has rows for. Otherwise Spark sorts all rows by folder before it
# writes them, which spills large inputs to disk. Tasks with rows for more folders sort just what is left.
OPEN_FOLDERS = {"spark.sql.maxConcurrentOutputFileWriters": "100"}

# When Spark deals files out to tasks, it counts 4 MB for opening each. A month has a few larger files among many small
# ones with late trips, so all the larger ones would fall to one task.
EVEN_TASKS = {"spark.sql.files.openCostInBytes": str(256 * 1024)}
LAYER_WRITES = OPEN_FOLDERS | EVEN_TASKS


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Run a block with some SQL settings changed, and restore them after it."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


class Lakehouse:
    """Layer tables under ``root``; database names may carry a prefix so several
    independent lakehouses can share one session catalog."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    # ------------------------------------------------------------ names

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def location(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def ensure_database(self, layer: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} LOCATION '{self.root}/{layer}'"
        )

    def exists(self, layer: str, table: str) -> bool:
        """Whether this lakehouse holds the table.

        Its folder decides, not the catalog: if the folder has months but the table's
        name is free or points elsewhere (another lakehouse in the same session), the
        name is pointed here first, so a write that follows adds to what is there.
        """
        name, location = self.name(layer, table), self.location(layer, table)
        if self.holds(layer, table):
            return True
        if not has_entries(self.spark, f"{location}/{PARTITION_MONTH}=*"):
            return False
        self.ensure_database(layer)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")  # external: its files stay
        self.spark.catalog.createTable(name, path=location, source="parquet")
        self.spark.catalog.recoverPartitions(name)
        return True

    def holds(self, layer: str, table: str) -> bool:
        """Whether the catalog's table of this name lies in this lakehouse."""
        return is_inside(self.spark, table_location(self.spark, self.name(layer, table)), self.location(layer, table))

    # ------------------------------------------------------------ writes

    @staticmethod
    def _with_month(df: DataFrame, month_of: str) -> DataFrame:
        return df.withColumn(PARTITION_MONTH, year_month(month_of))

    def overwrite(self, df: DataFrame, layer: str, table: str, month_of: str = PICKUP) -> None:
        """Create or replace the table with ``df``'s rows."""
        self.ensure_database(layer)
        with session_settings(self.spark, LAYER_WRITES):
            (
                self._with_month(df, month_of)
                .write.mode("overwrite")
                .format("parquet")
                .partitionBy(PARTITION_MONTH)
                .option("path", self.location(layer, table))
                .saveAsTable(self.name(layer, table))
            )

    def append(self, df: DataFrame, layer: str, table: str, month_of: str = PICKUP) -> None:
        """Append rows with no duplicate check. Columns match by position, so a
        layer keeps its first writer's names."""
        if not self.exists(layer, table):
            self.overwrite(df, layer, table, month_of)
            return
        with session_settings(self.spark, LAYER_WRITES):
            self._with_month(df, month_of).write.insertInto(self.name(layer, table), overwrite=False)

    def replace_month(self, df: DataFrame, layer: str, table: str, month, month_of: str = PICKUP) -> None:
        """Replace one month with ``df``'s rows of that month; with no rows the month
        ends up empty. Other months are untouched."""
        first = month_start(month)
        key = first.strftime("%Y-%m")
        rows = df.where(year_month(month_of) == F.lit(key))
        if not self.exists(layer, table):
            self.overwrite(rows, layer, table, month_of)
            return
        self._overwrite_partition(rows, layer, table, key)

    def _overwrite_partition(self, rows: DataFrame, layer: str, table: str, key: str) -> None:
        view = f"_taxilake_rows_{uuid.uuid4().hex[:10]}"
        rows.createOrReplaceTempView(view)
        cols = ", ".join(f"`{c}`" for c in rows.columns)
        try:
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.name(layer, table)} "
                f"PARTITION ({PARTITION_MONTH} = '{key}') SELECT {cols} FROM {view}"
            )
        finally:
            self.spark.catalog.dropTempView(view)

    def replace_months(self, df: DataFrame, layer: str, table: str, month_of: str = PICKUP,
                       staging: str | None = None, reads_table: bool = True) -> None:
        """Replace exactly the months (the NULL month included) that ``df`` has
        rows for, leaving every other month as it is.

        ``df`` may read this very table: it is staged to parquet first, then written
        with a dynamic partition overwrite. If it does not (``reads_table``), it is written at once.
        """
        if not self.exists(layer, table):
            self.overwrite(df, layer, table, month_of)
            return
        rows = self._with_month(df, month_of)
        folder = f"{staging or self.root + '/_staging'}/{layer}-{table}-{uuid.uuid4().hex[:8]}"
        if reads_table:
            rows.write.mode("overwrite").parquet(folder)
            rows = self.spark.read.parquet(folder)
        with session_settings(self.spark, LAYER_WRITES | {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
            rows.write.insertInto(self.name(layer, table), overwrite=True)
        if reads_table:
            remove_staged(self.spark, folder)

    def rewrite_months(self, df: DataFrame, layer: str, table: str, months: list[str], month_of: str = PICKUP) -> None:
        """Replace ``months`` (as in the folder names) by ``df``'s rows, which may come from this very table and lie
        in no other month. Months that ``df`` has no rows for end up empty."""
        held = {r[0] for r in df.select(F.coalesce(year_month(month_of), F.lit(NULL_FOLDER))).distinct().collect()}
        if held:
            self.replace_months(df, layer, table, month_of)
        empty = self.spark.createDataFrame([], self.read(layer, table).schema)
        for month in set(months) - held:
            self._overwrite_partition(empty, layer, table, month)

    def replace_table(self, df: DataFrame, layer: str, table: str) -> None:
        """Replace a small unpartitioned table (the zone dimension) in one write.

        The new rows go to a fresh version folder and the table is then pointed at
        it in one catalog step, so a plan that reads the current version can produce the next
        one, and a job that ends at any point leaves a readable table.
        """
        self.ensure_database(layer)
        folder = f"{self.location(layer, table)}/v-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(folder)
        name = self.name(layer, table)
        stored = self.spark.read.parquet(folder).schema
        if self.holds(layer, table) and self.spark.table(name).schema == stored:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
            self.spark.catalog.refreshTable(name)
            return
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.catalog.createTable(name, path=folder, source="parquet")

    # ------------------------------------------------------------ reads

    def read(self, layer: str, table: str, since=None, until=None) -> DataFrame:
        """The table's rows; ``since`` and ``until`` (days) keep whole months from the
        one's to the other's, so files of other months are not opened."""
        df = self.spark.table(self.name(layer, table))
        if since is not None:
            df = df.where(F.col(PARTITION_MONTH) >= to_date_value(since).strftime("%Y-%m"))
        if until is not None:
            df = df.where(F.col(PARTITION_MONTH) <= to_date_value(until).strftime("%Y-%m"))
        return df.drop(PARTITION_MONTH) if PARTITION_MONTH in df.columns else df

    def read_months(self, layer: str, table: str, months: list[str]) -> DataFrame:
        """The rows of some months, named as their folders are."""
        month = F.coalesce(F.col(PARTITION_MONTH), F.lit(NULL_FOLDER))
        return self.spark.table(self.name(layer, table)).where(month.isin(months)).drop(PARTITION_MONTH)

    def months(self, layer: str, table: str) -> list[str | None]:
        """Stored months (partition values); catalog metadata, not data."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name(layer, table)}").collect()
        months = []
        for r in rows:
            value = r[0].split("=", 1)[1]
            months.append(None if value == NULL_FOLDER else value)
        return months

    # ------------------------------------------------------------ maintenance

    def purge_from(self, layer: str, table: str, day, ts_col: str = PICKUP, staging: str | None = None) -> None:
        """Delete rows with ``ts_col`` on or after ``day``; NULL times stay.

        Later months are emptied outright; only the month holding ``day`` is
        rewritten, through a staged copy, because Spark does not overwrite a table
        it reads in the same statement.
        """
        first_day = to_date_value(day)
        boundary = first_day.strftime("%Y-%m")
        for month in self.months(layer, table):
            if month is None or month < boundary:
                continue
            if month > boundary or first_day.day == 1:
                empty = self.spark.createDataFrame([], self.read(layer, table).schema)
                self._overwrite_partition(empty, layer, table, month)
                continue
            stored = self.read(layer, table, first_day, first_day)
            kept = stored.where(F.col(ts_col) < _bound(ts_col, first_day, stored))
            folder = f"{staging or self.root + '/_staging'}/{layer}-{table}-{month}-{uuid.uuid4().hex[:8]}"
            kept.write.mode("overwrite").parquet(folder)
            self._overwrite_partition(self.spark.read.parquet(folder), layer, table, month)
            remove_staged(self.spark, folder)


def table_location(spark: SparkSession, name: str) -> str:
    """The folder a catalog table reads, or an empty string when there is none."""
    if not spark.catalog.tableExists(name):
        return ""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else ""


def _hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, as Spark's own readers and writers resolve them."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualified_path(spark: SparkSession, path: str) -> str:
    """A path with its scheme and without doubled slashes, so that paths can be compared."""
    found, store = _hadoop_path(spark, path)
    return store.makeQualified(found).toString().rstrip("/")


def is_inside(spark: SparkSession, path: str, folder: str) -> bool:
    """Whether ``path`` is ``folder`` or lies in it; an empty path is nowhere."""
    if not path:
        return False
    here = qualified_path(spark, folder)
    return f"{qualified_path(spark, path)}/".startswith(f"{here}/")


def has_entries(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches a path pattern."""
    found, store = _hadoop_path(spark, pattern)
    return bool(store.globStatus(found))


def remove_staged(spark: SparkSession, folder: str) -> None:
    """Delete a staged copy that the caller wrote under a fresh name and has used up."""
    found, store = _hadoop_path(spark, folder)
    store.delete(found, True)


def _bound(ts_col: str, day: dt.date, df: DataFrame):
    """A literal of ``day`` typed like ``ts_col``: a date for dates, a wall-clock
    timestamp otherwise."""
    if dict(df.dtypes)[ts_col] == "date":
        return F.lit(day)
    return ntz(day)
