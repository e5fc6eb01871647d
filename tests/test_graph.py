"""Graph operators: link parsing, edges, degrees and PageRank against a plain-Python run."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from skytrail.operators.pagerank import top_pagerank


def lines_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines, 1)), "line_no long, line string")


def brute_pagerank(edges, tol=1e-4, reset=0.15):
    verts = sorted({v for e in edges for v in e})
    out = defaultdict(list)
    for s, d in sorted(set(edges)):
        out[s].append(d)
    rank = {v: reset for v in verts}
    delta = dict(rank)
    while True:
        msgs = defaultdict(float)
        for v in verts:
            if delta[v] > tol:
                for d in out[v]:
                    msgs[d] += delta[v] / len(out[v])
        if not msgs:
            break
        delta = {v: 0.0 for v in verts}
        for d, m in msgs.items():
            delta[d] = (1 - reset) * m
            rank[d] += delta[d]
    total = sum(rank.values())
    return {v: rank[v] * len(verts) / total for v in verts}


def test_top_pagerank_ties_within_tolerance(spark):
    ranks = spark.createDataFrame([(3, 1.0000000004), (1, 0.9999999996), (2, 0.5), (4, 0.7), (5, 0.7000000000001)],
                                  "id long, rank double")
    assert [r.id for r in top_pagerank(ranks, k=1).collect()] == [1]
    assert [r.id for r in top_pagerank(ranks, k=4).collect()] == [1, 3, 4, 5]
    assert top_pagerank(ranks.limit(0)).count() == 0


def test_top_pagerank_of_many(spark):
    ranks = spark.range(1000).selectExpr("id", "cast(id div 2 as double) as rank")
    top = [r.id for r in top_pagerank(ranks, k=100).collect()]
    assert top == [i for high in range(998, 898, -2) for i in (high, high + 1)]


def _brute_suggestions(edges: set[tuple[int, int]], k: int) -> set[tuple[int, int, int, int]]:
    out = set()
    for user in {a for a, _ in edges}:
        mine = {b for a, b in edges if a == user}
        common = Counter(c for b in mine for a, c in edges if a == b and c != user and c not in mine)
        best = sorted(common.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        out |= {(user, rank, account, n) for rank, (account, n) in enumerate(best, 1)}
    return out


def steps_from(edges, source):
    steps, queue = {source: 0}, [source]
    for user in queue:
        for src, dst in edges:
            if dst == user and src not in steps:
                steps[src] = steps[user] + 1
                queue.append(src)
    return steps
