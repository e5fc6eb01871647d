"""Tolerance-based PageRank on DataFrames (the delta form of the recurrence).

Every vertex starts at rank = delta = reset. Each round, the vertices whose delta
exceeds ``tol`` send delta / out-degree along each distinct out-edge; a vertex
that receives sets delta to (1 − reset) × the sum and adds it to its rank, and
every other vertex's delta becomes 0. The loop stops when a round sends nothing.
Rank that reaches a vertex with no out-edge is not passed on. Finally ranks are
scaled to sum to the number of vertices. Edge weights are ignored.

Scale: the edges are hash-partitioned by source once and cached, so the per-round
join of active vertices with their edges never shuffles the edges (a small active
set is broadcast instead). The edges of a source with very many are spread over several
slices, and the source sends to each of them. The number of partitions follows the number of edges.
Messages are summed per destination with a partial aggregate (hot destinations
collapse map-side). Each round's state is checkpointed to the shared checkpoint
folder in one job, which keeps the plan from growing (a round reads the state
twice, so an uncut plan would double every round) and lets a lost executor
recover from the last round; the state before it is removed then. Every ``check_every`` rounds a light job over the
checkpoint asks whether any vertex received a message; only that answer reaches
the driver. Rounds after convergence send nothing and change no rank, so
checking periodically never changes the result.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrail.operators.graph import PARSE_SOCIAL_LINKS_SQL
from skytrail.workspace import remove_checkpoint, shared_root


class PageRankDidNotConverge(RuntimeError):
    pass


# Distinct edges per partition of the cached edge table; a source with more than a slice is split.
EDGES_PER_PARTITION = 2_000_000
EDGES_PER_SLICE = 200_000


def pagerank_scores(
    vertices: DataFrame,
    edges: DataFrame,
    tol: float = 1e-4,
    reset: float = 0.15,
    max_iter: int = 500,
    partitions: int | None = None,
    check_every: int = 4,
    edges_per_slice: int = EDGES_PER_SLICE,
) -> DataFrame:
    """``(id, rank)`` for every vertex; ranks sum to the vertex count."""
    spark = vertices.sparkSession
    shared_root(spark)
    pairs = edges.select("src", "dst").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    parts = partitions or max(spark.sparkContext.defaultParallelism, -(-pairs.count() // EDGES_PER_PARTITION))
    degrees = pairs.groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
    slices = F.ceil(F.col("degree") / edges_per_slice)
    out_edges = (
        pairs.join(degrees, "src")
        .select("src", F.pmod(F.xxhash64("dst"), slices).alias("slice"), "dst")
        .repartition(parts, "src", "slice")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    out_edges.count()
    state = (
        vertices.join(degrees.withColumnRenamed("src", "id"), "id", "left")
        .select("id", "degree", F.lit(reset).alias("rank"), F.lit(reset).alias("delta"))
        .repartition(parts, "id")
        .checkpoint(eager=True)
    )
    pairs.unpersist()
    damping = 1.0 - reset
    rounds = 0
    try:
        while True:
            if rounds >= max_iter:
                raise PageRankDidNotConverge(f"PageRank did not converge in {max_iter} rounds")
            rounds += 1
            active = state.where((F.col("delta") > F.lit(tol)) & F.col("degree").isNotNull()).select(
                F.col("id").alias("src"),
                (F.col("delta") / F.col("degree")).alias("sent"),
                F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)).alias("slice"),
            )
            messages = (
                active.join(out_edges, ["src", "slice"]).groupBy(F.col("dst").alias("id")).agg(F.sum("sent").alias("msg"))
            )
            received = F.coalesce(F.col("msg") * damping, F.lit(0.0))
            step = (
                state.join(messages, "id", "left")
                .select("id", "degree", (F.col("rank") + received).alias("rank"), received.alias("delta"))
                .checkpoint(eager=True)
            )
            remove_checkpoint(state)
            state = step
            # A round after convergence sends nothing and changes no rank, so the
            # driver only needs to look every few rounds.
            if rounds % check_every == 0 and step.where(F.col("delta") > 0).limit(1).count() == 0:
                break
    finally:
        out_edges.unpersist()
    state = state.select("id", "rank")

    totals = state.agg(F.count(F.lit(1)).alias("n"), F.sum("rank").alias("s")).first()
    if not totals or not totals["n"]:
        return state.select("id", F.col("rank").cast("double").alias("rank"))
    scale = float(totals["n"]) / float(totals["s"])
    return state.select("id", (F.col("rank") * F.lit(scale)).alias("rank"))


def top_pagerank(ranks: DataFrame, k: int = 1, rel_tol: float = 1e-9) -> DataFrame:
    """The ``k`` vertices with the largest rank, ties going to the smaller id.

    Each pick takes the largest remaining rank ``m`` and, among the vertices whose rank is at
    least ``m · (1 − rel_tol)``, the smallest id; so ranks that differ only by floating-point
    noise tie. Picks come from at most 2k vertices: the k largest ranks, and the k smallest ids
    of those not below the k-th rank.
    """
    ranks = ranks.where(F.col("rank").isNotNull()).select("id", "rank")
    largest = ranks.orderBy(F.desc("rank"), "id").limit(k).collect()
    lowest = min((r["rank"] for r in largest), default=0.0) * (1.0 - rel_tol)
    smallest_ids = ranks.where(F.col("rank") >= lowest).orderBy("id").limit(k).collect()
    remaining, picked = {r["id"]: r["rank"] for r in largest + smallest_ids}, []
    while remaining and len(picked) < k:
        limit = max(remaining.values()) * (1.0 - rel_tol)
        best = min(i for i, rank in remaining.items() if rank >= limit)
        picked.append((best, remaining.pop(best)))
    return ranks.sparkSession.createDataFrame(picked, ranks.schema)


# The same recurrence as a recursive query over the parsed links. Each step reads the
# previous state once per branch: the rank of a vertex rides on its first out-edge (or
# on itself without one), and active vertices send delta / out-degree along every
# edge; a step runs only while the previous one delivered a message.
PAGERANK_SCORES_SQL = "WITH RECURSIVE links AS (" + PARSE_SOCIAL_LINKS_SQL.strip() + """),
e AS (SELECT DISTINCT src, dst FROM links),
oe AS (
  SELECT src, dst, 1.0 / count(*) OVER (PARTITION BY src) AS share,
         row_number() OVER (PARTITION BY src ORDER BY dst) = 1 AS first FROM e
),
v AS (SELECT DISTINCT id FROM (SELECT src AS id FROM e UNION ALL SELECT dst FROM e)),
pr(it, id, rank, delta, go) AS (
  SELECT 0, id, 0.15::DOUBLE, 0.15::DOUBLE, true FROM v
  UNION ALL
  SELECT it, id, r0 + 0.85 * coalesce(m, 0.0), 0.85 * coalesce(m, 0.0),
         bool_or(m IS NOT NULL) OVER () FROM (
    SELECT x.it + 1 AS it, x.v AS id, sum(x.r) AS r0, sum(x.m) AS m FROM (
      SELECT p.it, p.id AS v, CASE WHEN coalesce(o.first, true) THEN p.rank END AS r, NULL::DOUBLE AS m
      FROM pr p LEFT JOIN oe o ON o.src = p.id WHERE p.go
      UNION ALL
      SELECT p.it, o.dst, NULL, CASE WHEN p.delta > 0.0001 THEN p.delta * o.share END
      FROM pr p JOIN oe o ON o.src = p.id WHERE p.go
    ) x GROUP BY x.it, x.v
  )
)
SELECT id, rank * (count(*) OVER () / sum(rank) OVER ()) AS rank
FROM pr WHERE it = (SELECT max(it) FROM pr)
"""

TOP_PAGERANK_SQL = """
WITH ranks AS (""" + PAGERANK_SCORES_SQL.strip() + """)
SELECT id, rank FROM ranks WHERE rank >= (SELECT max(rank) FROM ranks) * (1 - 1e-9)
ORDER BY id LIMIT 1
"""
