"""Tell the language of texts with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are bound into one vector: the
first letter's rotated twice, the second's rotated once and the third's, multiplied. A document's
profile is the sum of the vectors of all its letter triples; a language's prototype is the sum of its
labelled documents' profiles, each scaled to length 1. A document gets the language whose prototype has
the largest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrail.llm.text_batches import text_slices

UNDETERMINED = "und"
DIMENSIONS = 1024
#: Letters a to z have codes of their own, all others share the rest; 0 stands between words.
CODES = 96
SLICE_BYTES = 1_000_000


@cache
def _letter_codes() -> np.ndarray:
    """Code of every Unicode character; 0 if it is no letter. Upper and lower case are alike."""
    codes = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        if (letter := chr(point)).isalpha():
            lower = ord(letter.lower()[0])
            codes[point] = lower - 96 if 97 <= lower <= 122 else 27 + lower * 2654435761 % 2**32 % (CODES - 27)
    return codes


@cache
def _letter_vectors() -> np.ndarray:
    signs = np.random.default_rng(11).integers(0, 2, (CODES, DIMENSIONS), dtype=np.int8)
    return signs * np.int8(2) - np.int8(1)


def triple_vectors(triples: np.ndarray) -> np.ndarray:
    """The bound vectors of letter triples, each given as one number."""
    letters = _letter_vectors()
    first, second, third = triples // CODES**2, triples // CODES % CODES, triples % CODES
    return np.roll(letters, 2, axis=1)[first] * np.roll(letters, 1, axis=1)[second] * letters[third]


def profiles(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Profiles of the texts in ``data``, scaled to length 1; all zero for a text without letters."""
    # Characters are the bytes that don't continue one.
    begins = (data & 0xC0) != 0x80
    text = np.frombuffer(data.tobytes().decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), "<u4")
    places = np.concatenate([[0], np.cumsum(begins)])[offsets]
    # Each text gets a gap before and after it, so that no triple crosses texts.
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(places))
    codes = np.zeros(len(text) + 2 * len(offsets), np.int32)
    owners = np.zeros(len(codes), np.int64)
    at = np.arange(len(text)) + 2 * owner + 1
    codes[at], owners[at] = _letter_codes()[text], owner
    triples = (codes[:-2] * CODES + codes[1:-1]) * CODES + codes[2:]
    # A triple belongs to the text of its middle letter; gaps between words are no middle letters.
    middle = codes[1:-1] > 0
    triples, owner = triples[middle], owners[1:-1][middle]
    present = np.flatnonzero(np.bincount(triples, minlength=CODES**3))
    number = np.zeros(CODES**3, np.int32)
    number[present] = np.arange(len(present))
    rows = len(offsets) - 1
    sums = np.zeros((rows, DIMENSIONS), np.float32)
    vectors = triple_vectors(present).astype(np.float32)
    for row in range(0, rows, 256):  # bounds the table of counts
        own = (owner >= row) & (owner < row + 256)
        n = min(256, rows - row)
        counts = np.bincount((owner[own] - row) * len(present) + number[triples[own]], minlength=n * len(present))
        sums[row : row + n] = counts.reshape(n, -1).astype(np.float32) @ vectors
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)


def learn_languages(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Prototypes from all documents with ``text`` and a non-null ``lang``, by language.

    Tasks add up their documents first; one vector per language reaches the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for rows, data, offsets in text_slices(batches, slice_bytes=SLICE_BYTES):
            vectors, langs = profiles(data, offsets), np.array(rows["lang"].to_pylist(), object)
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(axis=0, dtype=np.float64)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.array(list(sums), object), DIMENSIONS), pa.string()),
                pa.array(np.tile(np.arange(DIMENSIONS), len(sums))),
                pa.array(np.concatenate([*sums.values(), []])),
            ],
            ["lang", "dimension", "value"],
        )

    rows = (
        labelled.where("lang is not null")
        .select("text", "lang")
        .mapInArrow(run, "lang string, dimension long, value double")
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("dimension", "value"))).alias("vector"))
        .select("lang", "vector.value")
        .collect()
    )
    return {r.lang: np.array(r.value) for r in rows if any(r.value)}


def predict_language(docs: DataFrame, prototypes: dict[str, np.ndarray], *keep: str) -> DataFrame:
    """``docs``' columns ``keep`` with lang_pred and score, the cosine with the prototype (0 to 1).

    Only ``text`` is looked at. A null text or one without letters is ``und`` with score 0, and so is
    everything if no language was learned. Equal cosines go to the first language by name.
    """
    names = sorted(prototypes)
    known = np.array([prototypes[n] / np.linalg.norm(prototypes[n]) for n in names], np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, slice_bytes=SLICE_BYTES):
            vectors = profiles(data, offsets)
            cosines = vectors @ known.T if names else np.full((len(rows), 1), -1.0)
            best = cosines.argmax(axis=1)
            told = vectors.any(axis=1) & bool(names)
            langs = [names[b] if t else UNDETERMINED for b, t in zip(best, told)]
            score = np.where(told, np.clip(cosines.max(axis=1), 0, 1), 0).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [*(rows[k] for k in keep), pa.array(langs, pa.string()), pa.array(score)],
                [*keep, "lang_pred", "score"],
            )

    kept = docs.select(*keep, *(["text"] if "text" not in keep else []))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)])
    return kept.mapInArrow(run, f"{schema}, lang_pred string, score double")


def held_out():
    """Whether a document is kept from learning: a fixed quarter of the ids."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def language_predictions(spark, sf_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("held_out", held_out())
    return predict_language(docs, learn_languages(docs.where("not held_out")), "doc_id", "held_out")
