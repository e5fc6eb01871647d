"""Find documents that contain benchmark passages, word for word or reworded, by latent semantics.

Words are weighted by how few documents hold them. A randomised singular value decomposition of the
weighted benchmark passages gives a small latent space. Overlapping windows of all documents are put
into that space, and those close to a passage (by cosine) are candidates. A candidate counts if the
longest common subsequence of words covers most of the passage, or half of it with the passage's end,
where questions carry their answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrail.llm.text_batches import text_slices, words

FEATURES = 1 << 16
OVERSAMPLING = 32
#: Length of the shortest windows; others are twice as long each, up to the longest passage. All are
#: moved by half their length.
LEAST_WINDOW = 16
LEAST_COSINE = 0.6
#: Share of a window's weight that lies on words of the passages, below which no cosine is computed.
LEAST_KNOWN_SHARE = 0.75 * LEAST_COSINE**2
#: Passages that share a latent space, about; larger benchmarks are searched in several passes. The
#: space has a dimension for each of them: with fewer, it would hold some passages so badly that even
#: exact copies are missed.
PASSAGES_AT_ONCE = 400
MOST_OF_PASSAGE = 0.8
HALF_OF_PASSAGE = 0.55
#: The last part of a passage, and how much of it must be there if only half of the passage is.
ANSWER_SHARE, ANSWER_FOUND = 0.2, 0.8


def _features(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64)


def inverse_document_frequency(docs: DataFrame) -> np.ndarray:
    """Weight of every word feature, from all documents; FEATURES numbers reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(FEATURES + 1, np.int64)
        for _, data, offsets in text_slices(batches):
            found = words(data, offsets, punctuation=False)
            owner = np.repeat(np.arange(len(offsets) - 1), np.diff(found.first))
            once = np.unique(owner * FEATURES + _features(found.hashes)) % FEATURES
            counts[:FEATURES] += np.bincount(once, minlength=FEATURES)
            counts[FEATURES] += len(offsets) - 1
        present = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(present), pa.array(counts[present])], ["feature", "n"])

    rows = docs.select("text").mapInArrow(run, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    counts = np.zeros(FEATURES + 1)
    for row in rows.toLocalIterator():
        counts[row.feature] = row.n
    return np.log((1 + counts[FEATURES]) / (1 + counts[:FEATURES])).astype(np.float32)


def latent_space(passages: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Leading right singular vectors of the TF-IDF matrix of ``passages``, weights included.

    The rows of the matrix stay with their tasks. Two sketches are summed over them: the products of
    the random projections with each other, and with the features. The result (FEATURES x rank, at most
    the number of passages) turns word counts into latent vectors.
    """
    rank = passages.count()
    size = rank + OVERSAMPLING

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(3).standard_normal((FEATURES, size), np.float32)
        gram, sketch = np.zeros((size, size)), {}
        for _, data, offsets in text_slices(batches):
            found = words(data, offsets, punctuation=False)
            features = _features(found.hashes)
            for first, end in zip(found.first, found.first[1:]):
                own, counts = np.unique(features[first:end], return_counts=True)
                values = counts * weights[own]
                values = values / max(np.linalg.norm(values), 1e-9)
                projected = values @ random[own]
                gram += np.outer(projected, projected)
                for feature, value in zip(own.tolist(), values):
                    sketch[feature] = sketch.get(feature, 0) + value * projected
        # Rows of the first sketch come after the features.
        table = {**sketch, **{FEATURES + i: row for i, row in enumerate(gram)}}
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.array(list(table)), size)),
                pa.array(np.tile(np.arange(size), len(table))),
                pa.array(np.concatenate(list(table.values())).astype(np.float64)),
            ],
            ["row", "place", "value"],
        )

    summed = (
        passages.select(F.lower("text").alias("text")).mapInArrow(run, "row long, place long, value double")
        .groupBy("row", "place").agg(F.sum("value").alias("value"))
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("cells"))
        .select("row", "cells.value")
    )
    gram, sketch = np.zeros((size, size)), {}
    for row in summed.toLocalIterator():
        if row.row < FEATURES:
            sketch[row.row] = np.array(row.value)
        else:
            gram[row.row - FEATURES] = row.value
    # With Y the projections and A the matrix: an orthonormal basis of Y is Y W, and B = (Y W)' A.
    values, vectors = np.linalg.eigh(gram)
    good = values > 1e-9 * max(values.max(), 1e-300)
    basis = vectors[:, good] / np.sqrt(values[good])
    if not sketch or not basis.size:
        return np.zeros((FEATURES, 1), np.float32)
    features = np.array(list(sketch))
    small = np.array(list(sketch.values())) @ basis
    inner, turned = np.linalg.eigh(small.T @ small)
    leading = turned[:, ::-1][:, :rank] / np.sqrt(np.maximum(inner[::-1][:rank], 1e-12))
    space = np.zeros((FEATURES, leading.shape[1]), np.float32)
    space[features] = (small @ leading) * weights[features, None]
    return space


def common_subsequence(passage: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence of two sequences of word hashes."""
    best = np.zeros(len(text) + 1, np.int64)
    for word in passage:
        longer = best.copy()
        longer[1:] = np.maximum(longer[1:], np.where(text == word, best[:-1] + 1, 0))
        best = np.maximum.accumulate(longer)
    return int(best[-1])


def leaked_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents (``doc_id``, ``text``) that contain a passage of ``benchmark`` (``item_id``, ``text``).

    One row per document and passage: doc_id, item_id, cosine, coverage (share of the passage's words
    found in order) and answer_coverage (the same for its end). Null and empty texts on either side
    match nothing; repeated rows give one result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.lower("text").alias("text"))
    weights = inverse_document_frequency(docs)
    passes = max(1, -(-benchmark.count() // PASSAGES_AT_ONCE))
    part = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    found = [_search(docs, benchmark.where(part == i), weights) for i in range(passes)]
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    best = F.max(F.struct("coverage", "answer_coverage", "cosine")).alias("best")
    return result.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.cosine", "best.coverage", "best.answer_coverage"
    )


def _search(docs: DataFrame, benchmark: DataFrame, weights: np.ndarray) -> DataFrame:
    """The search for a bounded number of passages."""
    space = latent_space(benchmark, weights)
    items, passages, latent = [], [], []
    number = np.full(FEATURES, -1)
    for row in benchmark.select(F.col("item_id").cast("long"), F.lower("text").alias("text")).toLocalIterator():
        data = np.frombuffer((row.text or "").encode(), np.uint8)
        hashes = words(data, np.array([0, len(data)]), punctuation=False).hashes
        vector = space[_features(hashes)].sum(axis=0)
        if vector.any():
            number[_features(hashes)] = 0
            items.append(row.item_id)
            passages.append(hashes)
            latent.append(vector / np.linalg.norm(vector))
    window_words = [LEAST_WINDOW]
    while window_words[-1] < max(map(len, passages), default=0):
        window_words.append(2 * window_words[-1])
    known = np.flatnonzero(number == 0)
    number[known] = np.arange(len(known))
    # What each word of the passages adds to the product of a window with every passage.
    products = space[known] @ np.array(latent, np.float32).reshape(len(items), space.shape[1]).T
    energy = (weights**2).astype(np.float64)

    def candidates(features: np.ndarray) -> dict[tuple[int, int], tuple[float, int]]:
        """The best cosine and its window's middle, per passage and stretch of the text."""
        numbers = number[features]
        at_known = np.flatnonzero(numbers >= 0)
        numbers = numbers[at_known]
        total = np.concatenate([[0], np.cumsum(energy[features])])
        shared = np.concatenate([[0], np.cumsum(energy[features[at_known]])])
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for size in window_words:
            starts = np.arange(0, max(1, len(features) - size // 2), size // 2)
            ends = np.minimum(starts + size, len(features))
            low, high = np.searchsorted(at_known, starts), np.searchsorted(at_known, ends)
            whole = total[ends] - total[starts]
            close = np.flatnonzero((high > low) & (shared[high] - shared[low] > LEAST_KNOWN_SHARE * whole))
            for own in np.array_split(close, len(close) // 512 + 1) if len(close) else []:
                counts = high[own] - low[own]
                first = np.cumsum(counts) - counts
                flat = np.arange(counts.sum()) + np.repeat(low[own] - first, counts)
                cosines = np.add.reduceat(products[numbers[flat]], first, axis=0) / np.sqrt(whole[own])[:, None]
                for window, item in np.argwhere(cosines >= LEAST_COSINE).tolist():
                    middle = int(starts[own[window]] + ends[own[window]]) // 2
                    place = item, middle // LEAST_WINDOW
                    best[place] = max(best.get(place, (0.0, 0)), (float(cosines[window, item]), middle))
        return best

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "item_id", "cosine", "coverage", "answer_coverage"]
        for rows, data, offsets in text_slices(batches):
            found = words(data, offsets, punctuation=False)
            out = []
            # A window may reach into the next text; the comparison of words stays in one text.
            near = candidates(_features(found.hashes)) if items else {}
            for (item, _), (cosine, middle) in near.items():
                passage = passages[item]
                low, high = middle - len(passage) - 8, middle + len(passage) + 8
                owners = np.searchsorted(found.first, [low, middle, high], "right") - 1
                for owner in set(owners.clip(0, len(rows) - 1).tolist()):
                    text = found.hashes[max(found.first[owner], low) : max(0, min(found.first[owner + 1], high))]
                    agreed = agreement(passage, text)
                    if agreed:
                        out.append((rows["doc_id"][owner].as_py(), items[item], cosine, *agreed))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names)

    return docs.mapInArrow(
        run, "doc_id long, item_id long, cosine double, coverage double, answer_coverage double"
    )


def agreement(passage: np.ndarray, text: np.ndarray) -> tuple[float, float] | None:
    """Shares of the passage and of its end that ``text`` holds in order; None if it is no leak."""
    if np.isin(passage, text).mean() < HALF_OF_PASSAGE:  # an upper bound that is quick to see
        return None
    coverage = common_subsequence(passage, text) / len(passage)
    answer = passage[-max(1, round(ANSWER_SHARE * len(passage))) :]
    answered = common_subsequence(answer, text) / len(answer)
    half = coverage >= HALF_OF_PASSAGE and answered >= ANSWER_FOUND
    return (coverage, answered) if coverage >= MOST_OF_PASSAGE or half else None


def benchmark_leaks(spark, sf_dir: str) -> DataFrame:
    """Benchmark passages found in all documents."""
    return leaked_passages(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
