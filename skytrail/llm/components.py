"""Connected components of large graphs as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrail.llm.stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest id reachable from every node of an undirected graph.

    ``edges`` has two long columns, ``a`` and ``b``; the result has ``node`` and ``component``. Every round
    takes the smallest component among a node and its neighbours, then that component's own component,
    so that chains shorten quickly. Each round is written to the shared folder.
    """
    both = stored(
        edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        .select("e.a", "e.b")
        .distinct(),
        "component_edges",
    )
    labels = stored(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
        .select("node", F.least("node", "b").alias("component")),
        "components",
    )
    while True:
        near = (
            both.join(labels.select(F.col("node").alias("b"), "component"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("at"))
        onward = labels.select(F.col("node").alias("at"), F.col("component").alias("next"))
        new = stored(
            lower.join(onward, "at", "left").select(
                "node", F.least("at", "next").alias("component"), (F.least("at", "next") < F.col("old")).alias("changed")
            ),
            "components",
        )
        labels = new.drop("changed")
        if new.where("changed").isEmpty():
            return labels
