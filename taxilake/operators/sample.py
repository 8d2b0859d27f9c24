"""Stratified sampling of trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILE_ROW = ("_metadata.file_name", "_metadata.row_index")

def stratified_sample(rows: DataFrame, fraction: float, seed: int, row_id: tuple[str, ...] = ()) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    Every stratum (vendor code and pickup month, or any other) then yields about
    ``fraction`` of its rows, within a few standard deviations, with no per-stratum
    state: one pass, no shuffle, however large or skewed a stratum is. The draw is a
    hash of ``row_id`` and the seed, so the same seed gives the same sample however the
    input is split. ``FILE_ROW`` tells the rows of parquet files apart, repeats of a row included;
    without a ``row_id`` the whole row is hashed, and its exact repeats are drawn together.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    draw = F.pmod(F.xxhash64(F.lit(seed), *(row_id or rows.columns)), F.lit(2**31)) / F.lit(2.0**31)
    return rows.where(draw < F.lit(fraction))
