"""Remove every byte that lies in a long string which also starts earlier in the corpus.

Strings of ``LENGTH`` bytes are compared by suffix sorting with a difference cover. Of all suffixes,
those at two of every three places are sampled: their first three bytes are sorted and named, then
triples of names, and so on until a name stands for 81 bytes. Two suffixes at any places are at most two
bytes away from sampled ones, so names and one or two bytes order the remaining suffixes as well; equal
neighbours in that order are repeats.

Only places that can repeat are sorted. Every string contains an anchor, its smallest hash of
``ANCHOR`` bytes, so equal strings have equal anchors. Neighbouring strings with one anchor form a
stretch; stretches are brought together by anchor. A stretch seen before is a repeat as a whole, an
anchor with one stretch has none, and the different stretches of an anchor are sorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrail.llm.stored import stored
from skytrail.llm.text_batches import span_hashes, text_slices

LENGTH = 100
ANCHOR = 32
PLACE_BITS = 26


def stretches(docs: DataFrame) -> DataFrame:
    """(anchor, content, doc_id, start, strings): neighbouring strings that share their anchor."""
    reach = LENGTH - ANCHOR + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, slice_bytes=1_000_000):
            if len(data) < LENGTH:
                continue
            at = np.arange(len(data) - ANCHOR + 1)
            hashes = span_hashes(data, at, at + ANCHOR, exact=True)
            low = np.uint64((1 << PLACE_BITS) - 1)
            smallest, width = (hashes & ~low) | (at.astype(np.uint64) & low), 1
            while width < reach:  # the smallest of ever more neighbours
                step = min(width, reach - width)
                smallest = np.minimum(smallest[: len(smallest) - step], smallest[step:])
                width += step
            owner = np.repeat(np.arange(len(rows)), np.diff(offsets))[: len(smallest)]
            whole = np.flatnonzero(at[: len(smallest)] + LENGTH <= offsets[owner + 1])
            if not len(whole):
                continue
            mark, owner = smallest[whole], owner[whole]
            new = np.flatnonzero(np.concatenate([[True], (mark[1:] != mark[:-1]) | (owner[1:] != owner[:-1])]))
            first, strings = whole[new], np.diff(np.append(new, len(whole)))
            # The anchor's place, from its low bits and the stretch it belongs to.
            place = first + ((mark[new] - first.astype(np.uint64)) & low).astype(np.int64)
            content = span_hashes(data, first, first + strings + LENGTH - 1, exact=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(hashes[place].view(np.int64)),
                    pa.array(content.view(np.int64)),
                    rows["doc_id"].take(pa.array(owner[new])),
                    pa.array(first - offsets[owner[new]]),
                    pa.array(strings.astype(np.int32)),
                ],
                ["anchor", "content", "doc_id", "start", "strings"],
            )

    return docs.mapInArrow(run, "anchor long, content long, doc_id long, start long, strings int")


def _names(*parts: np.ndarray) -> np.ndarray:
    """Rank of each tuple among the different ones, in order."""
    names = parts[0]
    for part in parts[1:]:
        _, names = np.unique(names * (int(part.max(initial=0)) + 1) + part, return_inverse=True)
    return names.astype(np.int64)


def repeated_strings(texts: list[bytes], order: list[tuple[int, int]]) -> list[np.ndarray]:
    """Which strings of LENGTH bytes in ``texts`` occur earlier; ``order`` has each text's place."""
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64) + 1
    n = len(data)
    data = np.pad(data, (0, 3 * LENGTH))
    sample = np.flatnonzero(np.arange(n + 3) % 3 != 0)
    ahead = lambda values, by: values[sample + by]
    named = {3: _names(ahead(data, 0), ahead(data, 1), ahead(data, 2))}
    table = np.zeros(n + 3 * LENGTH + 3, np.int64)
    for size in (3, 9, 27):
        table[sample] = named[size] + 1
        named[3 * size] = _names(ahead(table, 0), ahead(table, size), ahead(table, 2 * size))
        if size == 27:  # 81 bytes and, from byte 69 on, 27 more are 96 together
            table[sample] = _names(named[81], ahead(table, 69))
    lengths = np.array([len(t) for t in texts])
    ends = np.cumsum(lengths)
    owner = np.repeat(np.arange(len(texts)), lengths)
    starts = np.flatnonzero(np.arange(n) + LENGTH <= ends[owner])
    offset = starts - (ends - lengths)[owner[starts]]
    docs, places = np.array(order, np.int64).reshape(-1, 2)[owner[starts]].T
    turn = np.empty(len(starts), np.int64)
    turn[np.lexsort((places + offset, docs))] = np.arange(len(starts))
    repeated = np.zeros(len(starts), bool)
    # Suffixes of any two of the three kinds are both sampled after 0, 1 or 2 bytes.
    for shift, left_out in ((0, 0), (1, 2), (2, 1)):
        own = np.flatnonzero(starts % 3 != left_out)
        at = starts[own]
        edges = [data[at + i] for i in range(shift)] + [data[at + i] for i in range(96 + shift, LENGTH)]
        names = _names(table[at + shift], *edges)
        sorting = np.lexsort((turn[own], names))
        repeated[own[sorting[1:][np.diff(names[sorting]) == 0]]] = True
    return np.split(repeated, np.cumsum(np.maximum(lengths - LENGTH + 1, 0))[:-1])


def without_repeated_strings(docs: DataFrame) -> DataFrame:
    """Documents (``doc_id``, ``text``) without bytes covered by strings that start earlier.

    Earlier means a smaller doc_id, or an earlier start in the same document. Returns doc_id, n_bytes,
    n_removed, n_spans (maximal removed runs) and kept_sha256, the digest of the bytes that stay. Null
    counts as empty. Rows with the same doc_id must be the same document; each is returned as if it were there once.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    same = Window.partitionBy("anchor", "content").orderBy("doc_id", "start")
    anchor = Window.partitionBy("anchor")
    grouped = stored(
        stretches(docs)
        .repartition("anchor")
        .dropDuplicates(["anchor", "doc_id", "start"])
        .withColumn("turn", F.row_number().over(same))
        .withColumn("differ", F.min("content").over(anchor) != F.max("content").over(anchor))
        .where("turn > 1 or differ")
        .select("anchor", "doc_id", "start", "strings", (F.col("turn") > 1).alias("seen")),
        "string_stretches",
    )

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            out = []
            for row, wanted in enumerate(rows["wanted"].to_pylist()):
                for w in wanted:
                    begin = offsets[row] + w["start"]
                    text = data[begin : begin + w["strings"] + LENGTH - 1].tobytes()
                    out.append((w["anchor"], rows["doc_id"][row].as_py(), w["start"], text))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["anchor", "doc_id", "start", "bytes"])

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole anchors are gathered until there is enough to sort."""
        held: list[tuple] = []

        def result() -> pa.RecordBatch:
            out = []
            for row, repeats in zip(held, repeated_strings([h[3] for h in held], [h[1:3] for h in held])):
                turns = np.flatnonzero(np.diff(np.concatenate([[False], repeats, [False]])))
                out += [(row[1], row[2] + int(a), int(b - a)) for a, b in zip(turns[::2], turns[1::2])]
            columns = list(zip(*out)) or [[], [], []]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "strings"])

        size = 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("anchor", "doc_id", "start", "bytes"))):
                if size > 500_000 and row[0] != held[-1][0]:
                    yield result()
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield result()

    wanted = (
        grouped.where("not seen").groupBy("doc_id")
        .agg(F.collect_list(F.struct("anchor", "start", "strings")).alias("wanted"))
    )
    sorted_out = (
        docs.join(wanted, "doc_id")
        .mapInArrow(cut_out, "anchor long, doc_id long, start long, bytes binary")
        .repartition("anchor")
        .dropDuplicates(["anchor", "doc_id", "start"])
        .sortWithinPartitions("anchor")
        .mapInArrow(sort_suffixes, "doc_id long, start long, strings long")
    )
    covered = (
        grouped.where("seen").select("doc_id", "start", F.col("strings").cast("long")).union(sorted_out)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "strings")).alias("repeats"))
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            out = []
            for row, repeats in enumerate(rows["repeats"]):
                own = data[offsets[row] : offsets[row + 1]]
                depth = np.zeros(len(own) + 1, np.int64)
                if repeats.is_valid:
                    starts, strings = (repeats.values.field(i).to_numpy() for i in (0, 1))
                    np.add.at(depth, starts, 1)
                    np.add.at(depth, starts + strings + LENGTH - 1, -1)
                gone = np.cumsum(depth)[:-1] > 0
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].any())
                out.append((len(own), int(gone.sum()), spans, hashlib.sha256(own[~gone].tobytes()).hexdigest()))
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            yield pa.RecordBatch.from_arrays([rows["doc_id"], *(pa.array(c) for c in zip(*out))], names)

    return docs.join(covered, "doc_id", "left").mapInArrow(
        digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def repeated_substrings(spark, sf_dir: str) -> DataFrame:
    """All documents without strings of 100 bytes that repeat earlier ones."""
    return without_repeated_strings(spark.read.parquet(f"{sf_dir}/documents.parquet"))
