"""External tables as the caller describes them: name, folder, format and partition columns.

One description serves writing, appending, registering files that are there already and reading, so that a
table always shows what was written. Columns keep their declared types, partition columns included. Spark's
folder names can't tell an empty text from NULL, so a text column to partition by should have no empty texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from taxilake.sinks.layers import LAYER_WRITES, is_inside, session_settings, table_location

# JSON cuts times to milliseconds and leaves out NULL fields unless told otherwise. As plain text it takes some 25 times
# the room of parquet. Compressed files are read whole by one task, so each holds a bounded number of records.
JSON_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "1000000",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}
OPTIONS = {"json": JSON_OPTIONS, "parquet": {}}


def quoted(name: str) -> str:
    """A table or column name as SQL takes it, whatever characters it has."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class ExternalTable:
    """A table over the files of ``path``. ``format`` is ``parquet`` or ``json``.

    ``clustered`` says that the rows to be written come mostly folder by folder, so that they need no shuffle.
    """

    name: str
    path: str
    format: str = "parquet"
    partitions: tuple[str, ...] = ()
    clustered: bool = False

    def write(self, rows: DataFrame, mode: str = "append") -> None:
        """Write ``rows`` to the folder; ``mode`` is ``append`` or ``overwrite``.

        A rebalance on the partition columns lets adaptive execution cut the rows into evenly sized files
        per folder instead of one file per task and folder.
        """
        if self.partitions and not self.clustered:
            rows = rows.hint("rebalance", *self.partitions)
        writer = rows.write.mode(mode).format(self.format).options(**OPTIONS[self.format])
        with session_settings(rows.sparkSession, LAYER_WRITES):
            (writer.partitionBy(*self.partitions) if self.partitions else writer).save(self.path)

    def register(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """Point the table's name at the folder, whose files have ``schema``, and find their partitions."""
        if "." in self.name:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(self.name.rsplit('.', 1)[0])}")
        spark.sql(f"DROP TABLE IF EXISTS {quoted(self.name)}")  # external: its files stay
        fields = [f for f in schema if f.name not in self.partitions] + [schema[c] for c in self.partitions]
        columns = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in fields)
        options = ", ".join(f"{literal(k)} {literal(v)}" for k, v in OPTIONS[self.format].items())
        spark.sql(
            f"CREATE TABLE {quoted(self.name)} ({columns}) USING {self.format}"
            + (f" OPTIONS ({options})" if options else "")
            + (f" PARTITIONED BY ({', '.join(map(quoted, self.partitions))})" if self.partitions else "")
            + f" LOCATION {literal(self.path)}"
        )
        if self.partitions:
            spark.catalog.recoverPartitions(self.name)
        return spark.table(self.name)

    def save(self, rows: DataFrame, mode: str = "append") -> DataFrame:
        """Write ``rows``, make sure that the table shows them, and return it."""
        spark = rows.sparkSession
        self.write(rows, mode)
        if mode == "overwrite" or not is_inside(spark, table_location(spark, self.name), self.path):
            return self.register(spark, rows.schema)
        if self.partitions:
            spark.catalog.recoverPartitions(self.name)
        spark.catalog.refreshTable(self.name)
        return spark.table(self.name)
