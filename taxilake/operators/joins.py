"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension side up to this many rows is shipped to every task instead of shuffling
# the trip side; a zone lookup holds a few hundred rows.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_bounded(side: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``side`` for a broadcast join only after checking its row count.

    Within the bound the large side is never shuffled, so a hot key on it (one zone
    holding a third of the trips) costs nothing extra. Beyond the bound the side is
    returned unmarked and Spark shuffles both sides; adaptive execution then splits
    skewed partitions of the large side.
    """
    counted = side.limit(max_rows + 1).count()
    return F.broadcast(side) if counted <= max_rows else side
