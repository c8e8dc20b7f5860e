"""Hashes of word sequences in numpy, whole texts at a time."""

from __future__ import annotations

import numpy as np

WORDS_AT_ONCE = 1 << 17
BASE, BACK = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {BASE: np.ones(1, np.uint64), BACK: np.ones(1, np.uint64)}


def _power_table(base: int, length: int) -> np.ndarray:
    """base^0, base^1, ... modulo 2^64; the table grows with the longest call."""
    if len(_powers[base]) < length:
        factors = np.full(1 << (length - 1).bit_length(), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base][:length]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each span, equal for equal contents wherever they are."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(BASE, len(values)), out=sums[1:])
    mixed = (sums[ends] - sums[starts]) * _power_table(BACK, len(values) + 1)[starts]
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A hash of each word."""
    parts = []
    for at in range(0, len(words), WORDS_AT_ONCE):
        part = words[at:at + WORDS_AT_ONCE]
        ends = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)))
        starts = np.concatenate([[0], ends[:-1]])
        parts.append(span_hashes(BYTE_VALUES[np.frombuffer(b"".join(part), np.uint8)], starts, ends)
                     + (ends - starts).astype(np.uint64))
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words, by its start."""
    starts = np.arange(max(0, len(hashes) - length + 1))
    return span_hashes(hashes, starts, starts + length)
