"""Exact nearest neighbours by inner product, with a ball tree per shard and branch and bound.

Vectors are split into shards, each with a tree of balls (centre and radius). For a query ``q`` no vector
of a ball scores above ``q . centre + |q| radius``. A ball is skipped for all queries whose bound lies below
their current k-th score; the balls with the highest bounds come first. That score is shared: a first round
scores every query against one leaf per shard, and the k-th best score of all shards is the starting
point of every search of the second round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrail.llm.stored import stored

SHARD_ROWS = 16_384
QUERY_ROWS = 1_024
LEAF_ROWS = 128
SCALE = 64


def whole_components(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) with every component x as floor(64 x); unusable vectors are left out.

    Those are null vectors and ones with a null or non-finite component.
    """
    number = lambda x: x.cast("double")
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(number(x)) < float("inf"))
    return vectors.where(F.col("embedding").isNotNull() & F.forall("embedding", fine)).select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", lambda x: F.floor(number(x) * SCALE).cast("double")).alias("vector"),
    )


def _vectors(rows: pa.StructArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and matrix of (vec_id, vector) rows; shorter vectors end in zeros."""
    vectors = rows.field("vector")
    out = np.zeros((len(rows), width))
    out[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = vectors.flatten().to_numpy()
    return rows.field("vec_id").to_numpy(), out


def balls(points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Leaves of a ball tree: rows, centre and radius. Splits run along the widest direction.

    Equal vectors are split too, so that a very common one does not make a large leaf.
    """
    leaves, waiting = [], [np.arange(len(points))]
    while waiting:
        rows = waiting.pop()
        own = points[rows]
        centre = own.mean(axis=0)
        distance = np.linalg.norm(own - centre, axis=1)
        if len(rows) <= LEAF_ROWS:
            leaves.append((rows, centre, float(distance.max())))
            continue
        far = own[distance.argmax()]
        other = own[np.linalg.norm(own - far, axis=1).argmax()]
        order = np.argsort(own @ (other - far), kind="stable")
        waiting += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return leaves


def _scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact whole-number inner products."""
    largest = np.abs(queries).max(initial=0) * np.abs(points).max(initial=0) * queries.shape[1]
    if largest < 2**53:
        return (queries @ points.T).astype(np.int64)
    return queries.astype(np.int64) @ points.astype(np.int64).T


def _search(query_ids, queries, ids, points, k: int, floor: np.ndarray, best_ball_only: bool):
    """Best k (query, vec_id, score) of one shard; only scores of at least ``floor`` matter."""
    tree = balls(points)
    lengths = np.linalg.norm(queries, axis=1)
    bounds = np.stack([queries @ centre + lengths * radius for _, centre, radius in tree], axis=1)
    bounds += 1e-6 * (1 + np.abs(bounds))  # rounding must not rule out a ball
    if best_ball_only:
        bounds[np.arange(len(tree)) != bounds.argmax(axis=1)[:, None]] = -np.inf
    best_score = np.full((len(queries), k), np.iinfo(np.int64).min)
    best_id = np.full((len(queries), k), np.iinfo(np.int64).max)
    # All queries that a ball is open to are scored together; only those with a score that counts are ranked anew.
    for node in np.argsort(-bounds.max(axis=0)):
        limit = np.maximum(floor, best_score[:, -1])
        own, members = np.flatnonzero(bounds[:, node] >= limit), tree[node][0]
        scores = _scores(queries[own], points[members])
        better = (scores >= limit[own, None]).any(axis=1)
        own = own[better]
        scores = np.concatenate([best_score[own], scores[better]], axis=1)
        found = np.concatenate([best_id[own], np.broadcast_to(ids[members], (len(own), len(members)))], axis=1)
        same = found == query_ids[own][:, None]
        scores[same], found[same] = np.iinfo(np.int64).min, np.iinfo(np.int64).max
        first = np.lexsort((found, ~scores), axis=1)[:, :k]
        best_score[own] = np.take_along_axis(scores, first, 1)
        best_id[own] = np.take_along_axis(found, first, 1)
    keep = (best_id < np.iinfo(np.int64).max) & (best_score >= floor[:, None])
    rows, _ = np.nonzero(keep)
    return query_ids[rows], best_id[keep], best_score[keep]


def top_inner_products(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """The k highest inner products of every query with all other vectors.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on vec_id. Returns query_id, rank
    (from 1), vec_id and score; equal scores go to the smaller vec_id. Shards meet blocks of queries,
    never single rows. Vectors of different lengths are compared on their common components.
    """
    whole = stored(whole_components(vectors), "whole_vectors")
    width = whole.agg(F.max(F.size("vector")).alias("w")).first().w or 1
    queries = whole.where(is_query)
    # Blocks are of even size by hash: no id order or gap matters.
    shards = max(1, -(-whole.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    deal = lambda n: F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(n)).cast("int")
    packed = lambda df, name, n: (
        df.groupBy(deal(n).alias(name))
        .agg(F.sort_array(F.collect_list(F.struct("vec_id", "vector"))).alias(f"{name}_rows"))
    )
    points = packed(whole, "shard", shards)
    asked = stored(packed(queries, "block", blocks), "query_blocks")
    tasks = points.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(floors: DataFrame | None) -> DataFrame:
        rows, first_round = tasks.join(asked, "block"), floors is None
        if not first_round:
            rows = rows.join(floors, "block")

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for n in range(batch.num_rows):
                    query_ids, queries = _vectors(batch["block_rows"][n].values, width)
                    ids, points = _vectors(batch["shard_rows"][n].values, width)
                    known = {} if first_round else {f["query_id"]: f["floor"] for f in batch["floors"][n].as_py() or []}
                    lowest = np.iinfo(np.int64).min
                    floor = np.array([known.get(q, lowest) for q in query_ids.tolist()])
                    found = _search(query_ids, queries, ids, points, k, floor, first_round)
                    yield pa.RecordBatch.from_arrays([pa.array(f) for f in found], ["query_id", "vec_id", "score"])

        return rows.mapInArrow(run, "query_id long, vec_id long, score long")

    ranked = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranks = lambda found: found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    floors = (
        ranks(search(None))
        .groupBy("query_id")
        .agg(F.when(F.count("*") == k, F.min("score")).otherwise(F.lit(-(2**63))).alias("floor"))
        .groupBy(F.pmod(F.xxhash64("query_id", F.lit(3)), F.lit(blocks)).cast("int").alias("block"))
        .agg(F.collect_list(F.struct("query_id", "floor")).alias("floors"))
    )
    all_blocks = asked.select("block").join(stored(floors, "query_floors"), "block", "left")
    return ranks(search(all_blocks)).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark, sf_dir: str) -> DataFrame:
    """The 20 best partners of every twentieth vector."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return top_inner_products(vectors, F.col("vec_id") % 20 == 0)
