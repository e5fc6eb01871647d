"""Turn documents into compressed files of token ids, and read them back.

Texts are tokenized, each document ends with an end id, and ids are written in ascending ``doc_id``
order as blocks of whole documents (see ``range_coder``). A folder holds two Parquet tables:
``frequencies`` (id, count), shared by all blocks, and ``blocks``: the part of the ``doc_id`` order and
the first token's place in it, the documents' ids and lengths, and the coded ids. Every block can be
decoded on its own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrail import workspace
from skytrail.llm.range_coder import FrequencyTable, decode, encode
from skytrail.llm.stored import brief_tables, stored
from skytrail.llm.text_batches import span_hashes, text_slices

END_ID = 0
BLOCK_TOKENS = 1 << 19
#: Bytes of text coded at once.
SLICE_BYTES = 1_000_000
#: Bytes of different pieces that a process remembers; when there are more, it starts afresh.
REMEMBERED_BYTES = 6_000_000
#: Kinds of bytes. After a space, ``SOLID`` ones surely start a new word for the tokenizer; ``LEAD`` is the first
#: byte of a Latin or Cyrillic letter of two bytes; ``MARK`` is ASCII and no letter.
SOLID, LETTER, LEAD, MARK = 1, 2, 4, 8

#: Characters by which GPT-2's vocabulary shows bytes: printable ones as they are, the others from 256 on.
_shown = np.arange(256, dtype="<u4")
_shown[[*range(33), *range(127, 161), 173]] = 256 + np.arange(68)
#: Stands between words that are coded together.
_shown[10] = 10


BLOCKS = (
    "part int, start long, n_tokens long, doc_ids array<long>, lengths array<long>, coded binary"
)


def _byte_kind(byte: int) -> int:
    if byte < 128:
        return SOLID * (byte > 32 and byte != 127) | (LETTER if chr(byte).isalpha() else MARK)
    return SOLID * (byte not in (0xC2, 0xE1, 0xE2, 0xE3)) | LEAD * (byte in (*range(0xC3, 0xCA), 0xD0, 0xD1))


def _ends_letter(data: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Which bytes end an ASCII letter or a Latin or Cyrillic one of two bytes."""
    ends = (kinds & LETTER) != 0
    # Two characters among those letters are signs.
    sign = (data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7))
    ends[1:] |= ((kinds[:-1] & LEAD) != 0) & ~sign
    return ends


class WordTokenizer:
    """Byte-level BPE of whole texts, which looks up words seen before.

    The tokenizer splits a text before each space that a word follows and codes the pieces one by one, so the
    ids of a text are those of its pieces put together. GPT-2's rules also split it between a letter and an
    ASCII mark or space, and around a line feed before a letter. Each different piece is coded once and then kept, with its bytes and
    ids in a few arrays, under a hash.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        #: Ids take two bytes if all of the vocabulary fits.
        self.id_type = "<u2" if max(vocabulary.values()) < 1 << 16 else "<u4"
        self.characters = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.characters[list(vocabulary.values())] = [len(token) for token in vocabulary]

        # Added tokens are found before the text is split, so no piece may begin inside one.
        added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        rules = self.tokenizer.pre_tokenizer
        self.gpt2 = (
            self.tokenizer.normalizer is None
            and isinstance(rules, pre_tokenizers.ByteLevel)
            and rules.use_regex
            and not rules.add_prefix_space
            and not any(t.replace(b" ", b"").isalpha() for t in added)
        )
        inside_added = set(b"".join(added))
        self.kinds = bytes(_byte_kind(b) & ~(MARK * (not self.gpt2 or b in inside_added)) for b in range(256))
        #: The same model for words that need no more splitting.
        self.words = Tokenizer(self.tokenizer.model)
        self.words.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self._forget()

    def _forget(self) -> None:
        """Remember only the end id, as an empty piece at place 0."""
        self.hashes, self.places = np.array([-1]).astype(np.uint64), np.zeros(1, np.int32)
        self.text, self.text_ends = np.zeros(0, np.uint8), np.zeros(1, np.int32)
        self.ids, self.id_ends = np.array([END_ID], self.id_type), np.ones(1, np.int32)

    def _coded(self, words: list[bytes], others: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, and how many each has. ``words`` are letters, perhaps after one space."""
        ids, counts = [], []
        if words:
            joined = _shown[np.frombuffer(b"\n".join(words), np.uint8)].tobytes().decode("utf-32-le")
            ids.append(np.array(self.words.encode_batch_fast([joined], add_special_tokens=False)[0].ids, self.id_type))
            ends = np.cumsum(self.characters[ids[0]])
            last = np.searchsorted(ends, np.cumsum([len(w) for w in words]))
            counts.append(np.diff(last, prepend=-1))
        if others:
            coded = [c.ids for c in self.tokenizer.encode_batch_fast([p.decode() for p in others], add_special_tokens=False)]
            ids.append(np.array([i for own in coded for i in own], self.id_type))
            counts.append(np.array([len(own) for own in coded]))
        return np.concatenate(ids), np.concatenate(counts)

    def _learn(self, hashes: np.ndarray, raw: bytes, starts: np.ndarray, lengths: np.ndarray, is_word: np.ndarray) -> None:
        """Code pieces with new ``hashes``, which are in order, and keep them."""
        order, n_words = np.argsort(~is_word, kind="stable"), np.count_nonzero(is_word)
        pieces = [raw[s : s + n] for s, n in zip(starts[order].tolist(), lengths[order].tolist())]
        ids, counts = self._coded(pieces[:n_words], pieces[n_words:])
        places = np.empty(len(order), np.int32)
        places[order] = len(self.text_ends) + np.arange(len(order))
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.places = np.insert(self.hashes, at, hashes), np.insert(self.places, at, places)
        self.text_ends = np.append(self.text_ends, len(self.text) + np.cumsum(lengths[order], dtype=np.int32))
        self.text = np.append(self.text, np.frombuffer(b"".join(pieces), np.uint8))
        self.id_ends = np.append(self.id_ends, len(self.ids) + np.cumsum(counts, dtype=np.int32))
        self.ids = np.append(self.ids, ids)

    def _piece_starts(self, data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray, ends_letter: np.ndarray) -> np.ndarray:
        begins = np.zeros(len(data) + 1, bool)
        same_text = np.ones(len(data) + 1, bool)
        same_text[offsets] = False
        if len(data):
            begins[:-2] = (data[:-1] == 32) & ((kinds[1:] & SOLID) != 0) & same_text[1:-1]
            begins[1:-1] |= ends_letter[:-1] & ((kinds[1:] & MARK) != 0)
            if self.kinds[10] & MARK:
                line = np.flatnonzero((data[:-1] == 10) & ((kinds[1:] & LETTER) != 0) & same_text[1:-1])
                begins[line] = begins[line + 1] = True
        begins[offsets] = True
        return np.flatnonzero(begins[:-1])

    def _are_words(self, data: np.ndarray, kinds: np.ndarray, ends_letter: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Which pieces are nothing but letters, perhaps after one space."""
        letters = ends_letter.copy()
        letters[:-1] |= ((kinds[:-1] & LEAD) != 0) & ends_letter[1:]
        others = np.append(0, np.cumsum(~letters, dtype=np.int32))
        space = data[starts] == 32
        return self.gpt2 & (others[starts + lengths] - others[starts] == space) & (lengths > space)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts that lie one after the other in ``data``, with end ids, and the texts' places in them."""
        if len(self.text) > REMEMBERED_BYTES:
            self._forget()
        raw = data.tobytes()
        kinds = np.frombuffer(raw.translate(self.kinds), np.uint8)
        ends_letter = _ends_letter(data, kinds)
        starts = self._piece_starts(data, offsets, kinds, ends_letter)
        lengths = np.diff(starts, append=len(data))
        hashes, first, piece = np.unique(span_hashes(data, starts, starts + lengths, exact=True), return_index=True, return_inverse=True)
        new = self.hashes[np.searchsorted(self.hashes, hashes)] != hashes
        if new.any():
            own = starts[first[new]], lengths[first[new]]
            self._learn(hashes[new], raw, *own, self._are_words(data, kinds, ends_letter, *own))
        place = self.places[np.searchsorted(self.hashes, hashes)][piece]

        # Pieces whose bytes differ from the known one with their hash are coded on their own.
        known_lengths = np.diff(self.text_ends, prepend=0)[place]
        shift = (self.text_ends[place] - known_lengths - starts).astype(np.int32)
        at = np.repeat(shift, lengths)
        at += np.arange(len(data), dtype=np.int32)
        differs = np.flatnonzero(self.text.take(at, mode="clip") != data) if len(data) else starts
        other = np.union1d(np.searchsorted(starts, differs, "right") - 1, np.flatnonzero(known_lengths != lengths))
        ids, id_ends = self.ids, self.id_ends
        if len(other):
            more, counts = self._coded([], [raw[starts[p] : starts[p] + lengths[p]] for p in other])
            place[other] = len(id_ends) + np.arange(len(other))
            ids, id_ends = np.append(ids, more), np.append(id_ends, len(ids) + np.cumsum(counts, dtype=np.int32))

        # One more piece, the end id, follows every text.
        of_text = np.searchsorted(starts, offsets)
        place = np.insert(place, of_text[1:], 0)
        counts = np.diff(id_ends, prepend=0)[place]
        ends = np.cumsum(counts)
        at = np.repeat((id_ends[place] - ends).astype(np.int32), counts)
        at += np.arange(len(at), dtype=np.int32)
        return ids[at], np.append(0, ends)[of_text + np.arange(len(offsets))]


_tokenizers: dict[str, WordTokenizer] = {}


def word_tokenizer(tokenizer_file: str) -> WordTokenizer:
    """The tokenizer of a file; each process keeps it with the words that it has seen."""
    if tokenizer_file not in _tokenizers:
        _tokenizers[tokenizer_file] = WordTokenizer(tokenizer_file)
    return _tokenizers[tokenizer_file]


def tokenized(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian in the tokenizer's ``id_type``, end id included) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file)
        for rows, data, offsets in text_slices(batches, slice_bytes=SLICE_BYTES):
            ids, places = tokenizer.encode(data, offsets)
            ends = pa.py_buffer((places * ids.itemsize).astype(np.int32))
            own = pa.Array.from_buffers(pa.binary(), len(rows), [None, ends, pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([rows["doc_id"], own], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


def count_ids(tokens: DataFrame, id_type: str) -> DataFrame:
    """How often each id occurs: counted per task first, then summed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            counts = np.bincount(np.frombuffer(b"".join(batch["ids"].to_pylist()), id_type))
            if len(counts) > len(total):
                counts, total = total, counts
            total[: len(counts)] += counts
        present = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(present), pa.array(total[present])], ["id", "count"])

    counted = tokens.select("ids").mapInArrow(run, "id long, count long")
    return counted.groupBy("id").agg(F.sum("count").alias("count"))


def _table(frequencies: DataFrame) -> FrequencyTable | None:
    """The shared table; its size is bounded by the vocabulary. None if there are no tokens."""
    rows = frequencies.toPandas()
    if rows.empty:
        return None
    counts = np.zeros(int(rows["id"].max()) + 1, np.int64)
    counts[rows["id"]] = rows["count"]
    return FrequencyTable.from_counts(counts)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Write the ids of all documents (``doc_id``, ``text``; null is empty) in ``doc_id`` order."""
    spark = docs.sparkSession
    tokens = stored(tokenized(docs, tokenizer_file), "tokens")
    id_type = word_tokenizer(tokenizer_file).id_type
    width = np.dtype(id_type).itemsize
    count_ids(tokens, id_type).coalesce(1).write.parquet(f"{path}/frequencies")
    table = _table(spark.read.parquet(f"{path}/frequencies"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, doc_ids, ids, held = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            lengths = [len(i) // width for i in ids]
            coded = encode(np.frombuffer(b"".join(ids), id_type), table)
            columns = [[part], [start], [sum(lengths)], [doc_ids], [lengths], [coded]]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                ["part", "start", "n_tokens", "doc_ids", "lengths", "coded"],
            )

        for batch in batches:
            for doc_id, own in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
                doc_ids.append(doc_id)
                ids.append(own)
                held += len(own) // width
                if held >= BLOCK_TOKENS:
                    yield block()
                    start, doc_ids, ids, held = start + held, [], [], 0
        if ids:
            yield block()

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens and ids."""
    table = _table(spark.read.parquet(f"{path}/frequencies"))
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    # One number per written part goes to the decoders, so the coded blocks stay where they are.
    part_start, total = {}, 0
    for row in blocks.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens")).orderBy("part").collect():
        part_start[row.part], total = total, total + row.n_tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids = decode(batch["coded"][row].as_py(), table).astype("<u4")
                lengths = np.array(batch["lengths"][row].as_py())
                ends = np.cumsum(lengths)
                own = [ids[e - n : e].tobytes() for e, n in zip(ends, lengths)]
                starts = batch["start"][row].as_py() + ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_ids"][row].values,
                        pa.array(starts + part_start[batch["part"][row].as_py()]),
                        pa.array(lengths),
                        pa.array(own, pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return blocks.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def token_digests(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write token files for ``docs`` in the shared folder and return what they hold per document.

    Columns: doc_id, start, n_tokens (end id included) and ids_crc32, the unsigned CRC-32 of the
    document's ids as little-endian unsigned 32-bit integers. The tokenizer defaults to
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    spark = docs.sparkSession
    path = workspace.job_folder(spark, "llm/token_files")
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with brief_tables(spark):
        write_token_files(docs, path, tokenizer_file)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_output(spark, sf_dir: str) -> DataFrame:
    """Token files of all documents, read back."""
    return token_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"))
