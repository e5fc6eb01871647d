"""Phrases whose words stand together more often than their parts would suggest, per language.

Every word of a text opens one window: the word and those that follow it in the same piece of the text,
padded with 0 at the piece's end. Only these longest windows are counted. Their counts are summed to those of
all shorter phrases, since a phrase occurs exactly where a window starts with it; no n-grams are exploded
apart. Windows are shuffled once, by their first two words, so that these sums need no further shuffle; single
words have been counted before.

Windows hold word numbers, hashes of 64 bits, since counting strings takes several times as long. If a
frequent word shares its number with another, all words are numbered anew by another hash. Windows end before
rare words, as far as a bitmap of fixed size knows them. Only words of phrases that remain are spelled out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import blake2b
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytrail.llm.stored import stored
from skytrail.llm.text_batches import mixed, powers, text_slices
from skytrail.sources import tables

#: The language of texts without one.
NO_LANGUAGE = "und"

#: Words are looked up in a bitmap of 2 ** 23 places.
PLACE_BITS = 23
PLACE_MASK = (1 << PLACE_BITS) - 1

_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32
#: Marks and line ends that no phrase crosses; words also end at spaces and tabs.
_ends_piece = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_in_word = ~_ends_piece & ~np.isin(np.arange(256), list(b" \t"))


@dataclass
class _Words:
    """The words of several texts that lie one after the other in ``data``, in lower case."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    #: Place of each word's language in ``names``.
    language: np.ndarray
    names: list[str]
    #: Counts the ends of pieces and texts before each word.
    piece: np.ndarray

    def numbers(self, seed: int, bits: int = 64) -> np.ndarray:
        """A number of so many bits for each word of a language, never 0; each seed gives other numbers."""
        up, down = powers(len(self.data) + 1)
        letters = np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(letters[self.data] * up[: len(self.data)], out=sums[1:])
        hashes = mixed((sums[self.ends] - sums[self.starts]) * down[self.starts])
        of_names = [int.from_bytes(blake2b(n.encode(), digest_size=8, key=b"%d" % seed).digest()) for n in self.names]
        hashes = mixed(hashes ^ np.array(of_names, np.uint64)[self.language]) >> np.uint64(64 - bits)
        return np.maximum(hashes, np.uint64(1)).view(np.int64)


def _word_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[_Words]:
    for rows, data, offsets in text_slices(batches):
        data = _lower[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = _in_word[data]
        text_start = np.zeros(len(data) + 1, bool)
        text_start[offsets] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | text_start))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | text_start))
        languages = rows["lang"].dictionary_encode()
        language = languages.indices.to_numpy()[np.searchsorted(offsets, starts, "right") - 1]
        piece = np.cumsum(_ends_piece[data] | text_start[:-1])[starts]
        yield _Words(data, starts, ends, language, languages.dictionary.to_pylist(), piece)


def _runs(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """First place and length of each group of equal keys, in the order of the keys."""
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order[1:]] != k[order[:-1]] for k in keys], axis=0)
    return order[new], np.diff(np.append(np.flatnonzero(new), len(order)))


def _word_counts(docs: DataFrame, seed: int, bits: int) -> DataFrame:
    """Count ``n`` of every word ``number``; ``clash`` tells that several words have it."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _word_slices(batches):
            numbers, other = words.numbers(seed, bits), words.numbers(seed + 1, 31).astype(np.int32)
            first, counts = _runs([numbers, other])
            yield pa.RecordBatch.from_arrays([pa.array(numbers[first]), pa.array(other[first]), pa.array(counts)], ["number", "other", "n"])

    words = docs.mapInArrow(counted, "number long, other int, n long")
    return words.groupBy("number").agg(F.sum("n").alias("n"), (F.min("other") != F.max("other")).alias("clash"))


def _spelled_words(docs: DataFrame, wanted: DataFrame, seed: int, bits: int) -> DataFrame:
    """``lang`` and ``word`` of the ``wanted`` numbers, and perhaps of others.

    Rows with a null word have the number of all words of a language, ``n``.
    """
    frequent = _place_bits(wanted)

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = _unpacked(frequent)
        for words in _word_slices(batches):
            numbers = words.numbers(seed, bits)
            first, _ = _runs([np.where(places[numbers & PLACE_MASK], numbers, 0)])
            raw = words.data.tobytes()
            texts = [raw[s:e] for s, e in zip(words.starts[first].tolist(), words.ends[first].tolist())]
            totals = np.bincount(words.language, minlength=len(words.names))
            names = pa.array(words.names, pa.string())
            columns = [
                pa.array(np.append(numbers[first], np.zeros_like(totals))),
                pa.concat_arrays([names.take(pa.array(words.language[first])), names]),
                pa.array(texts + [None] * len(totals), pa.binary()).cast(pa.string()),
                pa.array(np.append(np.zeros_like(first), totals)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["number", "lang", "word", "n"])

    words = docs.mapInArrow(spelled, "number long, lang string, word string, n long")
    return words.groupBy("number", "lang", "word").agg(F.sum("n").alias("n"))


def _unpacked(bits: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")


def _place_bits(words: DataFrame) -> bytes:
    """A bitmap of 1 MB in which the places of these word numbers are set, and by chance those of some others."""
    place = F.pmod("number", F.lit(1 << PLACE_BITS)) + 1
    parts = words.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = bytearray((1 << PLACE_BITS) // 8)
    for row in parts.collect():
        start = (row.part - 1) * len(row.bits)
        bits[start : start + len(row.bits)] = row.bits
    return bytes(bits)


def _windows(docs: DataFrame, size: int, frequent: bytes, seed: int, bits: int) -> DataFrame:
    """Windows of a word's number in ``w1``, those of the words after it in ``w2`` and so on, and their count ``n``.

    A window ends with its piece or before a rare word, since no phrase with that word is frequent. Equal
    windows of neighbouring texts come as one row, in order, which lets the shuffle pack them closely.
    """
    columns = [f"w{n}" for n in range(1, size + 1)]

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = _unpacked(frequent)
        for words in _word_slices(batches):
            numbers, piece = words.numbers(seed, bits), words.piece
            numbers = np.where(places[numbers & PLACE_MASK], numbers, 0)
            following = [numbers]
            for n in range(1, size):
                later = np.zeros_like(numbers)
                later[:-n] = np.where((piece[n:] == piece[:-n]) & (following[-1][:-n] != 0), numbers[n:], 0)
                following.append(later)
            first, counts = _runs(following)
            yield pa.RecordBatch.from_arrays([*(pa.array(f[first]) for f in following), pa.array(counts)], [*columns, "n"])

    return docs.mapInArrow(windows, ", ".join(f"{c} long" for c in [*columns, "n"]))


def phrase_counts(docs: DataFrame, max_words: int = 3, min_count: int = 10, bits: int = 64) -> tuple[DataFrame, int]:
    """How often each phrase of up to ``max_words`` words occurs in a language.

    Returns ``words`` (an array of word numbers, which differ between languages) and ``n`` for phrases that
    occur ``min_count`` times or more, and the seed of the numbers. Fewer ``bits`` make numbers clash more often.
    """
    for seed in count():
        frequent = stored(_word_counts(docs, seed, bits).where(F.col("n") >= min_count), "frequent_words")
        if frequent.where("clash").isEmpty():
            break
    columns = [f"w{n}" for n in range(1, max_words + 1)]
    windows = _windows(docs, max_words, _place_bits(frequent), seed, bits)
    longest = windows.repartition(*columns[:2]).groupBy(*columns).agg(F.sum("n").alias("n"))
    # A phrase's count is null where the window ended before the phrase did. All sizes read the same shuffled
    # windows, as long as no filter on columns alone moves below them.
    counts = [frequent.select(F.array("number").alias("words"), "n")]
    for size in range(2, max_words + 1):
        names = columns[:size]
        sums = longest if size == max_words else longest.groupBy(*names).agg(F.sum("n").alias("n"))
        counts.append(sums.where(F.when(F.col(names[-1]) != 0, F.col("n")) >= min_count).select(F.array(*names).alias("words"), "n"))
    return stored(reduce(DataFrame.unionByName, counts), "phrases"), seed


def _part(start: Column, length: Column) -> Column:
    return F.slice("words", start, length)


def collocations(
    docs: DataFrame, max_words: int = 3, min_count: int = 10, top: int = 2000, inside_percent: int = 50, bits: int = 64
) -> DataFrame:
    """The ``top`` phrases of every language by how firmly their words belong together.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored. A phrase has 2 to ``max_words`` words and
    occurs ``min_count`` times or more. Cut in two, its score is a * a / (l * r) in millionths, rounded down,
    for its own count a and those of its parts l and r. The cut with the lowest score counts, among equals
    the earliest. A phrase is left out if a longer one contains it and occurs at least ``inside_percent`` %
    as often. Equal scores go by count, then by the phrase's bytes.

    Null and empty texts have no words; a null language is ``und``; repeated rows count each time.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language), ``score``.
    """
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    counts, seed = phrase_counts(docs, max_words, min_count, bits)
    size = F.size("words")
    phrases = counts.where(size >= 2)

    # Parts are at least as frequent as the phrase, so they are all among the counts.
    cuts = phrases.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("*", _part(F.lit(1), F.col("k")).alias("first"), _part(F.col("k") + 1, size).alias("rest"))
    parts = counts.where(size < max_words)
    cuts = cuts.join(parts.select(F.col("words").alias("first"), F.col("n").alias("l")), "first")
    cuts = cuts.join(parts.select(F.col("words").alias("rest"), F.col("n").alias("r")), "rest")
    # Products of counts may pass 64 bits; whole decimals keep them exact.
    score = F.expr("CAST(a AS DECIMAL(15, 0)) * CAST(a AS DECIMAL(15, 0)) * 1000000 DIV (CAST(l AS DECIMAL(15, 0)) * CAST(r AS DECIMAL(15, 0)))")
    scored = cuts.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), size - 1),
            lambda length: F.transform(F.sequence(F.lit(1), size - length + 1), lambda start: _part(start, length)),
        )
    )
    inside = phrases.where(size >= 3).select(F.explode(inner).alias("words"), "n")
    inside = inside.groupBy("words").agg(F.max("n").alias("longer"))
    longer = F.col("longer")
    alone = scored.join(inside, "words", "left").where(longer.isNull() | (longer * 100 < F.col("a") * inside_percent))
    alone = stored(alone.select("*", F.posexplode("words").alias("at", "number")), "firm_phrases")

    vocabulary = stored(_spelled_words(docs, alone, seed, bits), "vocabulary")
    spelled = (
        alone.join(vocabulary.where("word IS NOT NULL").select("number", "lang", "word"), "number")
        .groupBy("lang", "words", "a", "cut")
        .agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelled"))
        .select("lang", F.array_join("spelled.word", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelled.select("*", F.row_number().over(order).cast("long").alias("rank")).where(F.col("rank") <= top)
    totals = vocabulary.where("word IS NULL").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of two and three words in every language of a folder's documents."""
    return collocations(tables.read_table(spark, data_dir, "documents"))


COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang,
         unnest(string_split_regex(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                   '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents
), words AS (
  SELECT lang, list_filter(string_split_regex(piece, '[ \t]+'), lambda x: x <> '') AS w FROM pieces
), grams AS (
  SELECT lang, w[i : i + size - 1] AS g, count(*)::HUGEINT AS f
  FROM (SELECT lang, w, size, unnest(range(1, len(w) - size + 2)) AS i FROM words, (VALUES (1), (2), (3)) s(size))
  GROUP BY ALL
), totals AS (
  SELECT lang, sum(len(w))::BIGINT AS n FROM words GROUP BY lang
), cuts AS (
  SELECT c.lang, c.g, c.f AS a, k, l.f AS l, r.f AS r, 1000000 * c.f * c.f // (l.f * r.f) AS score
  FROM (SELECT *, unnest(range(1, len(g))) AS k FROM grams WHERE len(g) >= 2 AND f >= 10) c
  JOIN grams l ON l.lang = c.lang AND l.g = c.g[1 : k]
  JOIN grams r ON r.lang = c.lang AND r.g = c.g[k + 1 : len(c.g)]
), scored AS (
  SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, g ORDER BY score, k) = 1
), alone AS (
  SELECT * FROM scored s WHERE len(g) = 3 OR NOT EXISTS (
    FROM grams t WHERE t.lang = s.lang AND len(t.g) = 3 AND t.f >= 10 AND t.g[1 : 2] = s.g AND 100 * t.f >= 50 * s.a
  ) AND NOT EXISTS (
    FROM grams t WHERE t.lang = s.lang AND len(t.g) = 3 AND t.f >= 10 AND t.g[2 : 3] = s.g AND 100 * t.f >= 50 * s.a
  )
), ranked AS (
  SELECT lang, array_to_string(g, ' ') AS phrase, a, l, r, score,
         row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(g, ' ')) AS rank
  FROM alone
)
SELECT lang, rank, phrase, a::BIGINT AS a, l::BIGINT AS l, r::BIGINT AS r, n, score::BIGINT AS score
FROM ranked JOIN totals USING (lang) WHERE rank <= 2000
"""
