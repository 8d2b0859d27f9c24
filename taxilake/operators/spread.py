"""Tasks of a bounded size for steps that compare whole rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Whole trips kept for comparison take some 350 bytes each.
ROWS_PER_TASK = 100_000

# Up to this many partitions, Spark writes shuffled rows straight to files (spark.shuffle.sort.bypassMergeThreshold).
# With more, each task first gathers its rows in memory.
MOST_TASKS = 200


def spread_rows(rows: DataFrame, *columns: str) -> DataFrame:
    """Bring rows that are equal in ``columns`` together, ``ROWS_PER_TASK`` to a partition.

    There are no more than ``MOST_TASKS`` partitions; those of larger tables hold more rows. A grouping on these columns,
    or on more, needs no further shuffle. Leave out fractions: 0.0 and -0.0 are equal, but need not come together.
    """
    return rows.repartition(min(rows.count() // ROWS_PER_TASK + 1, MOST_TASKS), *columns)
