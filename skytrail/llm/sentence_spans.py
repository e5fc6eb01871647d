"""Remove passages that repeat across documents, by hashing every run of consecutive sentences.

Sentences end at a full stop, question or exclamation mark before white space, at such a mark of another
script, or at a line's end; quotes and brackets that close after the mark belong to them. Long sentences
are split after words whose hash is the smallest around, so that the same words are split alike in any
surroundings; the parts count as sentences. In scripts without spaces each character counts as a word.

Every run of three sentences is hashed, and shorter runs if they have enough words. Runs that also occur earlier (in a document with a
smaller id, or before in the same one) mark their sentences; marked stretches with enough words go, so
the first occurrence of a passage stays whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrail.llm.stored import stored
from skytrail.llm.text_batches import mixed, text_slices, words

MOST_SENTENCES = 3
#: Shorter stretches are everyday phrases rather than passages.
LEAST_WORDS = 20
#: Sentences with more words are split.
LONG_SENTENCE = 40
#: Words on either side that a place to split depends on.
SPLIT_REACH = 4

_closers = "(?:" + "|".join(map(re.escape, "\"')]’”»」』）")) + ")*"
_ends = re.compile(f"[.!?]{_closers}(?=[ \t-\r])".encode())
_other_ends = re.compile(f"(?:{'|'.join('。！？｡．।॥؟۔።။។։')}){_closers}".encode())


def sentences(data: np.ndarray, offsets: np.ndarray):
    """Hash, words, start and text of every sentence; sentences touch, so they cover their text."""
    found = words(data, offsets, characters=True)
    after = np.zeros(len(found.starts), bool)  # does a sentence end with this word?
    if len(after):
        text, patterns = data.tobytes(), (_ends, _other_ends) if data.max() >= 0x80 else (_ends,)
        marks = [
            m.end()
            for begin, end in zip(offsets.tolist(), offsets[1:].tolist())
            for pattern in patterns
            for m in pattern.finditer(text, begin, end)
        ]
        at = np.searchsorted(found.starts, np.array(marks, np.int64)) - 1
        after[at] = True
        line_ends = np.concatenate([[0], np.cumsum(data == 10)])
        after[:-1] |= line_ends[found.starts[1:]] > line_ends[found.ends[:-1]]
        lasts = found.first[1:] - 1
        after[lasts[np.diff(found.first) > 0]] = True
        after |= _splits(found.hashes, np.cumsum(after) - after)
    first = np.concatenate([[0], np.flatnonzero(after) + 1])[:-1]
    counts = np.diff(np.append(first, len(after)))
    place = np.arange(len(after)) - np.repeat(first, counts)
    weights = np.uint64(0x9E3779B97F4A7C15) * (2 * place.astype(np.uint64) + np.uint64(1))
    hashes = mixed(np.add.reduceat(mixed(found.hashes * weights), first)) if len(first) else found.hashes
    owner = np.searchsorted(found.first, first, "right") - 1
    return hashes, counts, found.starts[first], owner


def _splits(hashes: np.ndarray, sentence: np.ndarray) -> np.ndarray:
    """After which words long sentences are split; ``sentence`` numbers the sentence of each word."""
    values = mixed(hashes)
    smallest = np.bincount(sentence)[sentence] > LONG_SENTENCE
    for d in range(1, SPLIT_REACH + 1):
        apart = sentence[d:] != sentence[:-d]
        smallest[d:] &= apart | (values[d:] < values[:-d])
        smallest[:-d] &= apart | (values[:-d] <= values[d:])
    return smallest


def sentence_runs(docs: DataFrame) -> DataFrame:
    """(run, doc_id, place) for every run of sentences.

    The place is the first sentence's number times ``MOST_SENTENCES``, plus the number of further ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            hashes, counts, _, owner = sentences(data, offsets)
            total = np.concatenate([[0], np.cumsum(counts)])
            place = np.arange(len(hashes)) - np.searchsorted(owner, owner)
            for more in range(min(MOST_SENTENCES, len(hashes))):
                n = len(hashes) - more
                runs = np.full(n, more, np.uint64)
                for i in range(more + 1):
                    runs = runs * np.uint64(0xD6E8FEB86659FD93) + hashes[i : i + n]
                wanted = owner[:n] == owner[more:]
                if more + 1 < MOST_SENTENCES:
                    wanted &= total[more + 1 :] - total[:n] >= LEAST_WORDS
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(mixed(runs)[wanted].view(np.int64)),
                        rows["doc_id"].take(pa.array(owner[:n][wanted])),
                        pa.array((place[:n] * MOST_SENTENCES + more)[wanted].astype(np.int32)),
                    ],
                    ["run", "doc_id", "place"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "run long, doc_id long, place int")


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents (``doc_id``, ``text``) without sentences that repeat earlier ones.

    Returns doc_id, n_sentences, n_removed, removed_words and text, in which the sentences that stay are
    unchanged. A text without repeats stays as it is; null stays null. Rows that share a doc_id count as
    one document.
    """
    runs = stored(sentence_runs(docs), "sentence_runs")
    # Stored, so that Spark can split the join's partitions where one run is very common.
    firsts = stored(
        runs.groupBy("run")
        .agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n"))
        .where("n > 1"),
        "sentence_run_firsts",
    )
    repeated = (
        runs.join(firsts, "run")
        .where(F.struct("doc_id", "place") > F.col("first"))
        .groupBy("doc_id")
        .agg(F.collect_set("place").alias("places"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            _, counts, starts, owner = sentences(data, offsets)
            first = np.searchsorted(owner, np.arange(len(rows) + 1))
            kept, removed, removed_words = [], [], []
            for row, places in enumerate(rows["places"].to_pylist()):
                own = slice(first[row], first[row + 1])
                gone = np.zeros(first[row + 1] - first[row] + 1, bool)
                begin, more = np.divmod(np.array(places or [], np.int64), MOST_SENTENCES)
                for i in range(MOST_SENTENCES):
                    gone[begin[more >= i] + i] = True
                turns = np.flatnonzero(np.diff(np.concatenate([[False], gone])))
                for begin, end in zip(turns[::2], turns[1::2]):
                    gone[begin:end] = counts[own][begin:end].sum() >= LEAST_WORDS
                gone = gone[:-1]
                if not gone.any():
                    kept.append(rows["text"][row].as_py())
                else:
                    edges = np.append(starts[own], offsets[row + 1])
                    edges[0] = offsets[row]
                    parts = [data[edges[i] : edges[i + 1]].tobytes() for i in np.flatnonzero(~gone)]
                    kept.append(b"".join(parts).decode("utf-8", "replace"))
                removed.append(int(gone.sum()))
                removed_words.append(int(counts[own][gone].sum()))
            yield pa.RecordBatch.from_arrays(
                [
                    rows["doc_id"],
                    pa.array(np.diff(first)),
                    pa.array(removed, pa.int64()),
                    pa.array(removed_words, pa.int64()),
                    pa.array(kept, pa.string()),
                ],
                ["doc_id", "n_sentences", "n_removed", "removed_words", "text"],
            )

    return (
        docs.select(F.col("doc_id").cast("long"), "text")
        .join(repeated, "doc_id", "left")
        .mapInArrow(cut, "doc_id long, n_sentences long, n_removed long, removed_words long, text string")
    )


def repeated_passages(spark, sf_dir: str) -> DataFrame:
    """All documents without passages that repeat earlier ones."""
    return without_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
