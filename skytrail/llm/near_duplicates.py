"""Near-duplicate documents by HyperMinHash registers, banding and exact verification.

A document's set holds its distinct five-word shingles (the whole text if it is shorter). The hashes of
a set fall into buckets; of the smallest hash in each bucket a register keeps the number of leading
zeros and the ten bits after them. Documents that agree on all registers of a band are candidates.
The share of equal registers, corrected for chance collisions, estimates their similarity; candidates
that are not clearly below the threshold are compared on their full sets.

Documents with equal sets are linked at once and stand for one from then on. A group of many similar
documents is not compared pair by pair: first each document is only compared with one other, the one that
comes first in most of its buckets. Only pairs that share a bucket but are still in different
components are compared after that: directly in small buckets, over their rarest shingles in large ones, so
no link between components is missed.

Very short documents fill few registers, which says little about their similarity. Two similar sets of up to seven
shingles are equal once at most one shingle is taken out of each, so those sets have buckets for that as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrail.llm.components import connected_components
from skytrail.llm.stored import stored, stored_ids
from skytrail.llm.text_batches import mixed, text_slices, words

SHINGLE_WORDS = 5
LEAST_SIMILARITY = (3, 4)
BUCKET_BITS = 7
REGISTERS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
BAND_REGISTERS = 4
#: Chance that registers of unrelated sets agree: equal leading zeros, then equal bits.
COLLISION = 1 / 3 / (1 << MANTISSA_BITS)
#: Estimates this far below the threshold (over five standard errors) rule a pair out ...
ESTIMATE_MARGIN = 0.2
#: ... unless a set has so few shingles that it leaves most registers to chance.
FEW_SHINGLES = 32
#: Sets of up to so many shingles also share a bucket if they differ by one shingle.
TINY_SET = 7
#: Buckets of up to so many documents are compared pair by pair, larger ones over rare shingles.
SMALL_BUCKET = 8
#: Bytes of text handled at once; hashing takes several times their size.
SLICE_BYTES = 500_000

_edges = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS)
_detours = np.array([np.random.default_rng(j).permutation(REGISTERS) for j in range(REGISTERS)])


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    found = words(data, offsets)
    h, counts = found.hashes, np.diff(found.first)
    k, base = SHINGLE_WORDS, np.uint64(0xD6E8FEB86659FD93)
    rolling = np.zeros(max(0, len(h) - k + 1), np.uint64)
    for i in range(k):
        rolling = rolling * base + h[i : i + len(rolling)]
    rolling = mixed(rolling)
    sets = []
    for first, n in zip(found.first, counts):
        if n >= k:
            sets.append(np.unique(rolling[first : first + n - k + 1]))
        else:
            whole = np.full(min(n, 1), n, np.uint64)
            for i in range(n):
                whole = whole * base + h[first + i]
            sets.append(mixed(whole))
    return sets


def registers(hashes: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a non-empty sorted set; an empty bucket borrows from another."""
    first = np.searchsorted(hashes, _edges)
    smallest = hashes[np.minimum(first, len(hashes) - 1)]
    filled = (first < len(hashes)) & (smallest >> np.uint64(64 - BUCKET_BITS) == np.arange(REGISTERS))
    rest = (smallest << np.uint64(BUCKET_BITS)) | np.uint64(1)
    zeros = (64 - np.frexp(rest.astype(np.float64))[1]).clip(0).astype(np.uint64)
    bits = (rest << zeros << np.uint64(1)) >> np.uint64(64 - MANTISSA_BITS)
    values = ((zeros << np.uint64(MANTISSA_BITS)) | bits).astype(np.uint16)
    if not filled.all():
        empty = np.flatnonzero(~filled)
        source = _detours[empty, filled[_detours[empty]].argmax(axis=1)]
        values[empty] = values[source]
    return values


def _all_but_one(hashes: np.ndarray) -> bytes:
    """Keys of a tiny set and of what is left without each of its shingles; none for other sets."""
    if not 0 < len(hashes) <= TINY_SET:
        return b""
    spread = mixed(hashes ^ np.uint64(123))
    return mixed(spread.sum(dtype=np.uint64) - np.append(np.uint64(0), spread)).tobytes()


def fingerprints(docs: DataFrame) -> DataFrame:
    """n_shingles, a digest of the set, its registers (null for an empty set) and keys of tiny sets per document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, slice_bytes=SLICE_BYTES):
            sets = shingle_sets(data, offsets)
            digests = [
                np.array([s.sum(dtype=np.uint64), mixed(s ^ np.uint64(77)).sum(dtype=np.uint64)]).tobytes()
                for s in sets
            ]
            columns = [
                rows["doc_id"],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(digests, pa.binary()),
                pa.array([registers(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                pa.array([_all_but_one(s) for s in sets], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "registers", "all_but_one"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, registers binary, all_but_one binary"
    )


def _band_keys(prints: DataFrame) -> DataFrame:
    """(key, doc) for every band of every document, and for the further keys of tiny sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch["registers"].to_pylist()), np.uint64)
            bands = values.reshape(len(batch), -1)  # four 16-bit registers are one 64-bit number
            keys = mixed(bands + np.arange(1, bands.shape[1] + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            more = batch["all_but_one"].to_pylist()
            docs = batch["doc"].to_numpy()
            keys = np.concatenate([keys.reshape(-1).view(np.int64), np.frombuffer(b"".join(more), np.int64)])
            docs = np.concatenate([np.repeat(docs, bands.shape[1]), np.repeat(docs, [len(m) // 8 for m in more])])
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(docs)], ["key", "doc"])

    return prints.select("doc", "registers", "all_but_one").mapInArrow(run, "key long, doc long")


def _estimated(pairs: DataFrame, prints: DataFrame) -> DataFrame:
    """Pairs (a, b) that their registers do not rule out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (
                np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, REGISTERS)
                for c in ("registers_a", "registers_b")
            )
            similarity = ((a == b).mean(axis=1) - COLLISION) / (1 - COLLISION)
            keep = similarity >= LEAST_SIMILARITY[0] / LEAST_SIMILARITY[1] - ESTIMATE_MARGIN
            keep |= np.minimum(batch["n_a"].to_numpy(), batch["n_b"].to_numpy()) <= FEW_SHINGLES
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    side = lambda c: prints.select(
        F.col("doc").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("registers").alias(f"registers_{c}")
    )
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, "a long, b long")


def _documents(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """doc_id and text of the documents in ``wanted`` (doc_id), without moving the other texts if those are few."""
    ids = stored_ids(wanted, "near_duplicate_wanted")
    return docs.select(F.col("doc_id").cast("long"), "text").join(ids, "doc_id", "left_semi")


def _full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc, hashes) with the whole shingle set of the documents in ``wanted`` (doc_id)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, slice_bytes=SLICE_BYTES):
            sets = [s.tobytes() for s in shingle_sets(data, offsets)]
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(sets, pa.binary())], ["doc", "hashes"])

    return stored(_documents(docs, wanted).mapInArrow(run, "doc long, hashes binary").dropDuplicates(["doc"]), "near_duplicate_full_sets")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share, whole = LEAST_SIMILARITY
        for batch in batches:
            keep = []
            for a, b in zip(batch["hashes_a"], batch["hashes_b"]):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = np.sort(np.concatenate([a, b]), kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(whole * common >= share * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda c: sets.select(F.col("doc").alias(c), F.col("hashes").alias(f"hashes_{c}"))
    return stored(
        pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, "a long, b long"), "near_duplicate_links"
    )


def _linked(pairs: DataFrame, prints: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) that are similar enough, by their registers first and then by their full sets."""
    candidates = stored(_estimated(pairs, prints), "near_duplicate_candidates")
    both = candidates.select(F.explode(F.array("a", "b")).alias("doc_id"))
    return _verified(candidates, _full_sets(docs, both))


def _rare_shingles(sets: DataFrame) -> DataFrame:
    """(doc, size, place, shingle) such that similar documents in ``sets`` share a shingle here.

    Two similar sets differ in so few shingles that they must share one among the rarest quarter of
    each, by one order of all shingles. What only one document has comes first in that order, so an
    edited copy that is too different from all others has no row at all. ``place`` counts from 0 in
    that order; what lies before the first common shingle is not shared (see ``_room_for_overlap``).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(h.as_buffer()) // 8 for h in batch["hashes"]], np.int64)
            hashes = np.frombuffer(b"".join(batch["hashes"].to_pylist()), np.int64)
            columns = [batch["doc"].to_numpy(), sizes]
            columns = [pa.array(np.repeat(c, sizes)) for c in columns] + [pa.array(hashes)]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "size", "shingle"])

    share, whole = LEAST_SIMILARITY
    shingles = sets.mapInArrow(run, "doc long, size long, shingle long")
    counts = shingles.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    alone = F.col("size") - F.size("common")
    rarest = F.col("size") - F.ceil(F.col("size") * share / whole) + 1 - alone
    return (
        shingles.join(counts, "shingle")
        .groupBy("doc", "size")
        .agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("common"))
        .select(
            "doc",
            "size",
            alone.alias("alone"),
            F.posexplode(F.slice("common", F.lit(1), F.greatest(rarest, F.lit(0)).cast("int"))).alias("at", "rare"),
        )
        .select("doc", "size", (F.col("alone") + F.col("at")).alias("place"), "rare.shingle")
    )


def _room_for_overlap() -> Column:
    """Whether enough of both sets lies from their first common shingle on."""
    share, whole = LEAST_SIMILARITY
    overlap = (F.col("size") + F.col("other_size")) * share / (share + whole)
    return (F.col("size") - F.col("place") >= overlap - 1e-6) & (F.col("other_size") - F.col("other_place") >= overlap - 1e-6)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents (``doc_id``, ``text``) linked by a similarity of 0.75 or more.

    Returns doc_id, n_shingles, component_id (smallest doc_id reachable over links, itself included)
    and kept, true for that smallest document. A null, empty or blank text is linked with nothing. Rows
    with the same doc_id count as one document and come back one by one.
    """
    prints = stored(fingerprints(docs), "near_duplicate_prints")
    same = stored(
        prints.where("registers is not null")
        .groupBy("n_shingles", "digest")
        .agg(F.min("doc_id").alias("doc"), F.first("registers").alias("registers"), F.first("all_but_one").alias("all_but_one")),
        "near_duplicate_sets_once",
    )
    bands = _band_keys(same)
    firsts = bands.groupBy("key").agg(F.min("doc").alias("first"), F.count("*").alias("members")).where("members > 1")
    # Most buckets hold one document, so the rest is small.
    shared = stored(bands.join(firsts, "key").select("key", "doc", "first"), "near_duplicate_shared_buckets")
    to_first = (
        shared.where("doc <> first")
        .groupBy("doc", "first")
        .count()
        .groupBy(F.col("doc").alias("b"))
        .agg(F.max_by("first", F.struct("count", -F.col("first"))).alias("a"))
        .select("a", "b")
    )
    links = _linked(to_first, same, docs)
    groups = connected_components(links)

    # Members of one bucket that are still in different components.
    placed = stored(
        shared.join(groups.withColumnRenamed("node", "doc"), "doc", "left")
        .select("key", "doc", F.coalesce("component", "doc").alias("component")),
        "near_duplicate_buckets",
    )
    apart = placed.groupBy("key").agg(
        F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("members")
    ).where("x < y")
    open_rows = stored(placed.join(apart.select("key", "members"), "key"), "near_duplicate_open")
    small = open_rows.where(F.col("members") <= SMALL_BUCKET)
    in_small = (
        small.withColumnRenamed("doc", "a")
        .join(small.select("key", F.col("doc").alias("b"), F.col("component").alias("other")), "key")
        .where("a < b and component <> other")
        .select("a", "b")
        .distinct()
    )
    late = _linked(in_small, same, docs)

    large = open_rows.where(F.col("members") > SMALL_BUCKET)
    places = large.select("doc", "component").distinct()
    sets = _full_sets(docs, places.select(F.col("doc").alias("doc_id")))
    rare = stored(_rare_shingles(sets).join(places, "doc"), "near_duplicate_rare_shingles")
    mixed_up = rare.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    open_rows = rare.join(mixed_up.select("shingle"), "shingle")
    others = open_rows.select(
        "shingle",
        F.col("doc").alias("b"),
        F.col("component").alias("other"),
        F.col("size").alias("other_size"),
        F.col("place").alias("other_place"),
    )
    rest = (
        open_rows.withColumnRenamed("doc", "a")
        .join(others, "shingle")
        .where(F.expr("a < b and component <> other") & _room_for_overlap())
        .select("a", "b")
        .distinct()
    )
    late = late.union(_verified(_estimated(rest, same), sets))
    if not late.isEmpty():
        groups = connected_components(links.union(late))

    members = prints.join(
        same.join(groups.withColumnRenamed("node", "doc"), "doc", "left").select(
            "n_shingles", "digest", F.coalesce("component", "doc").alias("component_id")
        ),
        ["n_shingles", "digest"],
        "left",
    )
    component = F.coalesce("component_id", "doc_id")
    return members.select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def near_duplicates(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
