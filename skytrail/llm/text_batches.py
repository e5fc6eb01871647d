"""Read words and characters of many texts at once, straight from Arrow's buffers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once, so that a task's memory does not follow the batch size.
SLICE_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)
_letters = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32
_lower_letters = _letters[_lower]
_in_word = np.ones(256, bool)
_in_word[[32, 9, 10, 11, 12, 13]] = False
_alphanumeric = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows of bounded total length with their UTF-8 bytes and the texts' offsets in them.

    A null text counts as empty. A single text above the bound comes alone, whole.
    """
    for batch in batches:
        texts = pc.fill_null(batch[column], "").cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
        at = 0
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + slice_bytes, "right")) - 1)
            yield batch.slice(at, end - at), data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
            at = end


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base modulo 2 ** 64, and their inverses."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        both = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        _powers = both[0], both[1]
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, exact: bool = False) -> np.ndarray:
    """64-bit hashes of byte spans, blind to the case of A-Z unless ``exact``; equal spans agree."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    letters = _letters if exact else _lower_letters
    np.cumsum(letters[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """Words (runs of anything but ASCII white space) of several texts, in order."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    #: Place of each text's first word; one more entry than texts.
    first: np.ndarray


def _unspaced(data: np.ndarray) -> np.ndarray:
    """Where characters of scripts without spaces start: Chinese, Japanese, Thai, Lao, Burmese, Khmer."""
    after = np.append(data[1:], 0)
    return (
        ((data >= 0xE3) & (data <= 0xE9))
        | ((data == 0xE0) & (after >= 0xB8) & (after <= 0xBB))
        | ((data == 0xE1) & (((after >= 0x80) & (after <= 0x82)) | (after == 0x9E) | (after == 0x9F)))
        | ((data == 0xF0) & (after >= 0xA0) & (after <= 0xB3))
    )


def words(data: np.ndarray, offsets: np.ndarray, punctuation: bool = True, characters: bool = False) -> Words:
    """The words of the texts that lie one after the other in ``data``.

    Without ``punctuation``, ASCII characters other than letters and digits separate words too. With
    ``characters``, each character of a script without spaces starts a word.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (_in_word if punctuation else _alphanumeric)[data]
    text_start = np.zeros(len(data) + 1, bool)
    text_start[offsets] = True
    if characters and data.max(initial=0) >= 0xE0:
        text_start[:-1] |= _unspaced(data)
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | text_start))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | text_start))
    return Words(starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, offsets))
