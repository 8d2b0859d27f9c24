"""The landed trip rows.

The trip table holds one row per landed trip with ``source_file``, the landing path of
the monthly file it came in (``landing/trips/YYYY-MM/<file>.parquet``). Selecting the
rows of some files is a filter on that column, which the parquet scan evaluates.
"""

from __future__ import annotations

from string import Template

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.schemas import SOURCE_FILE
from taxilake.sources.tables import read_named_table

TRIP_TABLE = "trip_records"
DEFAULT_FOLDER_TEMPLATE = "landing/trips/$year-$month"


def read_landed_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed trip row, repeats kept."""
    return read_named_table(spark, folder, TRIP_TABLE)


def _folder_prefix(folder: str) -> str:
    return folder.rstrip("/") + "/"


def trips_of_folder(trips: DataFrame, landing_folder: str) -> DataFrame:
    """Rows of the files landed in one folder, e.g. ``landing/trips/2025-11``."""
    return trips.where(F.col(SOURCE_FILE).startswith(_folder_prefix(landing_folder)))


def landed_files_in_month_range(
    year: int, months: range | list[int], template: str = DEFAULT_FOLDER_TEMPLATE
) -> list[str]:
    """Folders named by a ``$year`` / ``$month`` template, the month zero-padded."""
    pattern = Template(template)
    return [pattern.substitute(year=f"{year:04d}", month=f"{m:02d}") for m in months]


def rows_of_folders(trips: DataFrame, folders: list[str]) -> DataFrame:
    """Rows of the files landed in any of ``folders``, read in one scan. Only
    parquet trip files count; other files (checksums, markers) hold no rows."""
    cond = None
    for folder in folders:
        c = F.col(SOURCE_FILE).startswith(_folder_prefix(folder))
        cond = c if cond is None else (cond | c)
    cond = cond & F.col(SOURCE_FILE).endswith(".parquet")
    return trips.where(cond)


def rows_of_files(trips: DataFrame, files: DataFrame, file_column: str = "path") -> DataFrame:
    """Rows of the files listed in ``files``. The file list is de-duplicated first so
    a file listed twice is read once; the join is a semi join, so trip rows are never
    multiplied."""
    listed = files.select(F.col(file_column).alias(SOURCE_FILE)).distinct()
    return trips.join(listed, SOURCE_FILE, "left_semi").select(*trips.columns)
