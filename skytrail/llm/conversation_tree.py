"""The tree of shared beginnings of conversations.

Conversations that start with the same turns share the nodes of those turns. Turns are laid out in blocks of
columns, eight to a row, and one ROLLUP over the columns sums every shared beginning of a block at once. Long
conversations go on in further rows, told apart by the node at which the row before ended, so all blocks are
summed in the same pass, whatever the longest conversation.

Nodes are named by running sums of 128-bit turn digests, each taken with the turn's position. They can be
computed for a row of columns and for a whole conversation alike, without following the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrail.llm.stored import stored

BLOCK = 8
_TURNS = [f"t{i}" for i in range(1, BLOCK + 1)]
_HALF = "decimal(20,0)"
_SUM = "decimal(38,0)"


def _name(x: Column, y: Column) -> Column:
    return F.concat_ws("-", x.cast(_SUM), y.cast(_SUM))


def _half(digest: Column, start: int) -> Column:
    return F.conv(F.substring(digest, start, 16), 16, 10).cast(_HALF)


def _blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every eight turns of a conversation, and one for those without turns.

    ``x`` and ``y`` name the node at which the row starts, ``t1`` to ``t8`` hold its turns, ``length`` counts
    all turns of the conversation, ``end_x`` and ``end_y`` name the node of its last turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # Texts stay behind before anything is shuffled; the role's length keeps role and text apart.
    content = F.sha2(F.concat_ws(":", F.length(role), role, text), 256)
    slim = turns.select("conv_id", "turn", content.alias("content"), F.octet_length(text).cast("long").alias("bytes"))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "content")
    placed = slim.select("*", (F.row_number().over(in_order) - 1).cast("long").alias("at"))
    digest = F.md5(F.concat_ws(":", "at", "content"))
    turn = F.struct(_half(digest, 1).alias("x"), _half(digest, 17).alias("y"), "bytes")
    placed = placed.select("conv_id", F.floor(F.col("at") / BLOCK).alias("block"), (F.col("at") % BLOCK).alias("column"), turn.alias("turn"))
    rows = placed.groupBy("conv_id", "block").agg(
        F.count("*").alias("filled"), F.sum("turn.x").cast(_SUM).alias("sum_x"), F.sum("turn.y").cast(_SUM).alias("sum_y"),
        *[F.max(F.when(F.col("column") == i, F.col("turn"))).alias(name) for i, name in enumerate(_TURNS)],
    )
    rows = conversations.select("conv_id").distinct().join(rows, "conv_id", "full")
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast(_SUM)
    return rows.select(
        "conv_id", F.coalesce("block", F.lit(0).cast("long")).alias("block"), *_TURNS,
        F.coalesce(F.sum("filled").over(whole), F.lit(0).cast("long")).alias("length"),
        *[F.coalesce(F.sum(f"sum_{a}").over(before).cast(_SUM), zero).alias(a) for a in "xy"],
        *[F.coalesce(F.sum(f"sum_{a}").over(whole).cast(_SUM), zero).alias(f"end_{a}") for a in "xy"],
    )


def _shared_beginnings(blocks: DataFrame, sums: str) -> DataFrame:
    """``sums`` over all conversations that share a beginning, for every beginning of every block.

    The node's ``depth`` counts its turns; ``node`` and ``parent`` name it and the node before it.
    """
    names = ", ".join(_TURNS)
    rolled = blocks.sparkSession.sql(
        f"SELECT block, x, y, {names}, {BLOCK} - bit_count(grouping_id()) AS level, {sums} "
        f"FROM {{blocks}} GROUP BY block, x, y, ROLLUP ({names})",
        blocks=blocks,
    )
    # The last column that is kept apart; null there means that the conversations ended before it.
    last = F.when(F.col("level") > 0, F.element_at(F.array(*_TURNS), F.greatest(F.col("level"), F.lit(1))))
    # Without turns a group is the node at which its block starts: the root, or known from the block before.
    rolled = rolled.withColumn("last", last).where("last IS NOT NULL OR (level = 0 AND block = 0)")
    at = {a: reduce(add, [F.coalesce(f"{t}.{a}", F.lit(0).cast(_HALF)).cast(_SUM) for t in _TURNS], F.col(a)) for a in "xy"}
    return rolled.select(
        (F.col("block") * BLOCK + F.col("level")).alias("depth"),
        _name(at["x"], at["y"]).alias("node"),
        F.when(last.isNotNull(), _name(at["x"] - F.col("last.x"), at["y"] - F.col("last.y"))).alias("parent"),
        *[c for c in rolled.columns if c not in {"block", "x", "y", "last", *_TURNS}],
    )


def _repeated_bytes(blocks: DataFrame, nodes: DataFrame) -> DataFrame:
    """Blocks with what their conversation adds to the sums of its nodes.

    Every node belongs to the smallest conversation that has it. A conversation shares its first nodes with
    smaller ones and owns all later ones, so one depth tells which of its turns are repeats.
    ``leaf`` is 1 if it owns a node at which the tree ends. ``s1`` to ``s8`` are the bytes of its repeated
    turns from that column of the block to its end.
    """
    own = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("own"), F.max((F.col("depth") == F.col("longest")).cast("long")).alias("leaf")
    )
    joined = blocks.join(own, "conv_id", "left")
    repeated = [
        F.when(F.col("own").isNull() | (F.col("block") * BLOCK + i < F.col("own")), F.col(f"{t}.bytes")).otherwise(0)
        for i, t in enumerate(_TURNS, 1)
    ]
    repeated = [F.coalesce(r, F.lit(0).cast("long")) for r in repeated]
    later = Window.partitionBy("conv_id").orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    joined = joined.withColumn("all", reduce(add, repeated))
    joined = joined.withColumn("later", F.coalesce(F.sum("all").over(later), F.lit(0).cast("long")))
    return joined.select(
        "conv_id", "block", "x", "y", *_TURNS, F.coalesce("leaf", F.lit(0).cast("long")).alias("leaf"),
        *[reduce(add, repeated[i:], F.col("later")).alias(f"s{i + 1}") for i in range(BLOCK)],
    )


def conversation_tree(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All shared beginnings of conversations as a tree, and where every conversation ends in it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` has every ``conv_id``, also
    those without turns. Other columns are ignored. Turns follow ``turn``, null first; equal ones have a fixed
    order by content, and repeated rows are turns of their own. A null role or text counts as empty. The root
    stands for no turns at all; without conversations there is no tree.

    The first table has a row per node: ``node``, ``parent`` (null for the root), ``depth``, ``conv_id`` (the
    smallest conversation that starts so), ``n_convs`` (how many do), ``parent_conv_id``, ``n_children``,
    ``n_leaves`` (ends of the tree at or below it) and ``saved_bytes`` (text that storing every node at or
    below it only once saves). The second has ``conv_id`` and the ``node`` of its last turn.
    """
    blocks = stored(_blocks(turns, conversations), "conversation_blocks")
    first = _shared_beginnings(blocks, "min(conv_id) AS conv_id, max(length) AS longest")
    sums = ", ".join(f"sum(s{i})" for i in range(1, BLOCK + 1))
    nodes = stored(
        _shared_beginnings(
            _repeated_bytes(blocks, first),
            f"min(conv_id) AS conv_id, count(*) AS n_convs, sum(leaf) AS n_leaves, array({sums}) AS saved",
        ).select(
            "node", "parent", "depth", "conv_id", "n_convs", "n_leaves",
            F.element_at("saved", F.greatest(F.col("level"), F.lit(1))).alias("saved_bytes"),
        ),
        "conversation_nodes",
    )
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = nodes.join(children, "node", "left").join(parents, "parent", "left").select(
        "node", "parent", "depth", "conv_id", "n_convs", "parent_conv_id",
        F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"), "n_leaves", "saved_bytes",
    )
    return tree, blocks.where("block = 0").select("conv_id", _name(F.col("end_x"), F.col("end_y")).alias("node"))


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each run of equal nodes, which may go on over many batches."""
    open_node, digest = None, None
    for batch in batches:
        nodes = batch["node"].to_numpy(zero_copy_only=False)
        ids = batch["conv_id"].cast(pa.string()).to_pylist()
        starts = [0, *(np.flatnonzero(nodes[1:] != nodes[:-1]) + 1), len(nodes)]
        done = []
        for start, end in zip(starts, starts[1:]):
            if start == end:
                continue
            if digest is not None and nodes[start] == open_node:
                digest.update(b",")
            else:
                if digest is not None:
                    done.append((open_node, digest.hexdigest()))
                open_node, digest = nodes[start], hashlib.sha256()
            digest.update(",".join(ids[start:end]).encode())
        yield _digest_rows(done)
    if digest is not None:
        yield _digest_rows([(open_node, digest.hexdigest())])


def _digest_rows(rows: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)], ["node", "ends_sha256"])


def ending_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 over the ids, ascending and comma-joined, of the conversations that end at each node.

    Ids stream through the hash in sorted order, so a node at which very many conversations end takes no
    more memory than another.
    """
    in_order = ends.repartition("node").sortWithinPartitions("node", "conv_id")
    return in_order.mapInArrow(_list_digests, "node string, ends_sha256 string")
