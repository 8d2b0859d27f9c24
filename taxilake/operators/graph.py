"""PageRank over the zone-to-zone trip graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.operators.joins import broadcast_if_bounded
from taxilake.session import shared_folder


def zone_trip_edges(trips: DataFrame) -> DataFrame:
    """Directed weighted edges: trips from each pickup zone to each drop-off zone.
    Their number is bounded by the square of the zone count, whatever the trips."""
    return (
        trips.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
        .groupBy(F.col("PULocationID").cast("bigint").alias("src"), F.col("DOLocationID").cast("bigint").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-13, max_iter: int = 400) -> DataFrame:
    """Weighted PageRank; returns ``(id, rank)``, ranks adding up to 1.

    A step sends each vertex's rank along its edges, ``s(v) = damping * sum_u r(u) w(u,v)/W(u)``. What is missing
    from a total of 1, by teleports and at vertices without out-edges, is spread evenly. As the total is right from
    the start, the error shrinks with the graph's mixing and not just with ``damping``: in a dense graph, such as
    trips between zones, a few dozen steps are enough.

    Each step is a join with the edges and a grouping, checkpointed to the shared folder, which cuts the lineage.
    Ranks that have not settled to ``tol`` after ``max_iter`` steps raise an error.
    """
    shared_folder(edges.sparkSession)
    edges = edges.where(F.col("w") > 0).checkpoint()  # read several times below
    ids = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
    unsent = ids.withColumn("x", F.lit(0.0)).checkpoint()
    n = unsent.count()
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("_W"))
    matrix = edges.join(out_weight, "src").select("src", "dst", (F.lit(damping) * F.col("w") / F.col("_W")).alias("a")).checkpoint()
    operator = broadcast_if_bounded(matrix)
    sent, total = unsent, 0.0
    for _ in range(max_iter):
        if n == 0:
            break
        ranks = sent.select(F.col("id").alias("src"), (F.col("x") + (1 - total) / n).alias("r"))
        moved = ranks.join(operator, "src").select(F.col("dst").alias("id"), (F.col("r") * F.col("a")).alias("x"))
        before, sent = sent, unsent.unionByName(moved).groupBy("id").agg(F.sum("x").alias("x")).checkpoint()
        both = sent.join(before.withColumnRenamed("x", "_old"), "id")
        total, change = both.agg(F.sum("x"), F.sum(F.abs(F.col("x") - F.col("_old")))).first()
        if change < tol:
            break
    else:
        raise RuntimeError(f"PageRank has not converged to {tol} after {max_iter} steps; raise max_iter or tol")
    return sent.select("id", (F.col("x") + (1 - total) / max(n, 1)).alias("rank"))
