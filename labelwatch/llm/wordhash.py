"""Words of Arrow text columns as NumPy arrays: where they lie, and a 64-bit hash of each.

A word is a maximal run of characters other than space and ``\\t \\n \\v \\f \\r``. Everything is
computed on the UTF-8 bytes of a whole Arrow batch, so no Python object is made per word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
CHECK_BASE = np.uint64(0xC2B2AE3D27D4EB4F)
WORD_BASE = np.uint64(0xD6E8FEB86659FD93)
#: Bytes hashed at a time; the work arrays of a slice then stay in the processor's cache.
SLICE = 1 << 17

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_SIGN = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


class Words(NamedTuple):
    """The words of a batch in reading order."""

    data: np.ndarray  #: the batch's UTF-8 bytes
    start: np.ndarray  #: first byte of each word
    end: np.ndarray  #: byte after each word
    hash: np.ndarray  #: 64-bit hash of each word's bytes
    first: np.ndarray  #: for each text, its first word; one more entry closes the last text


class _Powers:
    """Powers of an odd base modulo 2**64 and their inverses, grown on demand."""

    def __init__(self, base: np.uint64):
        self.base, self.inverse = int(base), pow(int(base), -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = 1 << (n - 1).bit_length()
            self.up, self.down = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]))
                for b in (self.base, self.inverse)
            )
        return self.up[:n], self.down[:n]


_byte_powers, _check_powers, _word_powers = _Powers(BYTE_BASE), _Powers(CHECK_BASE), _Powers(WORD_BASE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each text's offsets in them; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return (data[offsets[0] : offsets[-1]], offsets - offsets[0]) if len(offsets) else (data[:0], np.zeros(1, np.int64))


def words(column: pa.Array, fold_case: bool = False, punctuation: bool = True) -> Words:
    """Split every text of ``column``; ``fold_case`` hashes A-Z as a-z. Without ``punctuation``, words end
    at every ASCII character that is no letter or digit."""
    data, offsets = text_bytes(column)
    inside = np.concatenate([[False], ~(_SPACE if punctuation else _SIGN)[data], [False]])
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return Words(data, start, end, *span_hashes(data, start, end, fold_case), np.searchsorted(start, offsets))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False, twice: bool = False) -> tuple[np.ndarray, ...]:
    """A 64-bit hash of each span of bytes, and with ``twice`` a second one from another base.
    Spans are in order and don't overlap."""
    return tuple(_hashes(data, start, end, fold_case, powers) for powers in (_byte_powers, _check_powers)[: 1 + twice])


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool, powers: _Powers) -> np.ndarray:
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + SLICE)))
        low, high = start[i], end[j - 1]
        piece = data[low:high]
        up, down = powers(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((_LOWER[piece] if fold_case else piece) * up[:-1] + up[:-1], out=sums[1:])
        s, e = start[i:j] - low, end[i:j] - low
        out[i:j] = mix((sums[e] - sums[s]) * down[s])
        i = j
    return out


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words, by its first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = _word_powers(len(hashes))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up, out=sums[1:])
    return mix((sums[length:] - sums[:n]) * down[:n])


def owners(first: np.ndarray) -> np.ndarray:
    """For each word, the index of its text."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))
