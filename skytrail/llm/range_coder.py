"""Static range asymmetric numeral system for token ids, in independent interleaved blocks.

All blocks share one frequency table. In a block, token ``i`` belongs to lane ``i % lanes``; every lane
has its own 64-bit state, and all lanes read 32-bit words from one stream. Checkpoints hold the states
of all lanes and the place in the stream at regular steps, so that the stretches between them can be
decoded at the same time.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

SCALE_BITS = 20
LOWEST = np.uint64(1 << 31)
WORD = np.uint64(32)
LANES = 1024
CHECKPOINT_STEPS = 512


@dataclass
class FrequencyTable:
    """Scaled frequency and first slot of every id; the frequencies add up to 2 ** SCALE_BITS."""

    frequency: np.ndarray
    first: np.ndarray
    of_slot: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Every id that occurs gets at least one slot, the rest go by count."""
        present = int(np.count_nonzero(counts))
        free = (1 << SCALE_BITS) - present
        if not present or free < 0:
            raise ValueError(f"{present} different ids; between 1 and {1 << SCALE_BITS} can be coded")
        share = np.floor(counts / counts.sum() * free).astype(np.int64) + (counts > 0)
        share[np.argmax(counts)] += (1 << SCALE_BITS) - share.sum()
        return cls(
            share.astype(np.uint64),
            (np.cumsum(share) - share).astype(np.uint64),
            np.repeat(np.arange(len(share), dtype=np.uint32), share),
        )


def encode(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """One block: a header (tokens, words, checksum), the checkpoints, and the stream of words."""
    lanes, steps = LANES, -(-len(ids) // LANES)
    frequency, first = table.frequency[ids], table.first[ids]
    states = np.full(lanes, LOWEST)
    words, used, checkpoints = [], [], []
    for step in range(steps - 1, -1, -1):
        f, c = frequency[step * lanes : (step + 1) * lanes], first[step * lanes : (step + 1) * lanes]
        x = states[: len(f)]
        full = x >= f << np.uint64(63 - SCALE_BITS)
        out = x[full]
        words.append(out.astype(np.uint32))
        used.append(len(out))
        x[full] = out >> WORD
        quotient = x // f
        states[: len(f)] = (quotient << np.uint64(SCALE_BITS)) + (x - quotient * f) + c
        if step % CHECKPOINT_STEPS == 0:
            checkpoints.append(states.copy())
    stream = np.concatenate(words[::-1]) if words else np.empty(0, np.uint32)
    places = np.concatenate([[0], np.cumsum(used[::-1])])[:-1:CHECKPOINT_STEPS] if words else np.empty(0)
    marks = np.concatenate(checkpoints[::-1]) if words else np.empty(0, np.uint64)
    check = zlib.crc32(ids.astype("<u4").tobytes())
    head = np.array([len(ids), len(stream), check], dtype="<u8")
    return b"".join(
        a.tobytes() for a in (head, places.astype("<u8"), marks.astype("<u8"), stream.astype("<u4"))
    )


def decode(block: bytes, table: FrequencyTable) -> np.ndarray:
    """The ids of a block; all stretches between checkpoints advance together."""
    tokens, _, check = (int(v) for v in np.frombuffer(block, "<u8", 3))
    steps = -(-tokens // LANES)
    parts = -(-steps // CHECKPOINT_STEPS)
    places = np.frombuffer(block, "<u8", parts, 24).astype(np.int64)
    states = np.frombuffer(block, "<u8", parts * LANES, 24 + 8 * parts).reshape(parts, LANES).copy()
    stream = np.frombuffer(block, "<u4", offset=24 + 8 * parts * (1 + LANES))
    stream = np.append(stream, np.uint32(0)).astype(np.uint64)
    ids = np.zeros((parts, CHECKPOINT_STEPS, LANES), np.uint32)
    index = np.arange(LANES)
    for step in range(min(steps, CHECKPOINT_STEPS)):
        slot = states & np.uint64((1 << SCALE_BITS) - 1)
        found = table.of_slot[slot]
        ids[:, step] = found
        states = table.frequency[found] * (states >> np.uint64(SCALE_BITS)) + slot - table.first[found]
        # Lanes past the last token hold no further words.
        left = tokens - (np.arange(parts) * CHECKPOINT_STEPS + step) * LANES
        low = (states < LOWEST) & (index < left[:, None])
        at = places[:, None] + np.cumsum(low, axis=1) - 1
        states[low] = (states[low] << WORD) | stream[at[low]]
        places += low.sum(axis=1)
    ids = ids.reshape(-1)[:tokens]
    if zlib.crc32(ids.astype("<u4").tobytes()) != check:
        raise ValueError("the checksum of a token block does not match")
    return ids
