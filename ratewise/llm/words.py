"""64-bit hashes of the words of many texts at once.

The bytes of a whole batch are summed with weights that are powers of an odd
number, modulo 2**64, so the hash of any stretch of text is a difference of two
sums.  A word's hash does not depend on where it stands.  A to Z count as a to z.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ODD = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(20_24).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NOT_SPACE = ~SPACES
#: Bytes inside words; outside ASCII, ``part_words`` must first take out what is no letter or digit.
LETTERS = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])


def part_words(texts: pa.Array) -> pa.Array:
    """Put a space in place of characters outside ASCII that are neither letters, their marks nor digits."""
    return pc.replace_substring_regex(texts.cast(pa.large_string()), r"[^\x00-\x7F\p{L}\p{M}\p{N}]+", " ")


def mix(h: np.ndarray) -> np.ndarray:
    """Spread differences over all bits of 64-bit numbers."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class HashedTexts:
    """Words of some texts: text ``i`` has the words ``bounds[i] .. bounds[i + 1]``."""

    def __init__(self, texts: pa.Array, letters: np.ndarray):
        texts = texts.cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        size = 1 << int(len(data)).bit_length()
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * _powers(_ODD, size)[: len(data)], out=self.sums[1:])
        self.back = _powers(pow(_ODD, -1, 2**64), size)
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = letters[data]
        begins, stops = inside.copy(), np.zeros(len(data) + 1, bool)
        begins[1:] &= ~inside[:-1]
        stops[1:] = inside[:-1] & ~inside[1:]
        seams = offsets[1:-1]
        seams = seams[(seams > 0) & (seams < len(data))]
        seams = seams[inside[seams]]  # a word does not run on into the next text
        begins[seams] = True
        stops[seams] |= inside[seams - 1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops)
        self.bounds = np.searchsorted(self.starts, offsets)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def words(self) -> np.ndarray:
        return self.spans(self.starts, self.ends)


def hashed(texts: pa.Array, letters: np.ndarray, size: int = 1 << 20) -> Iterator[tuple[slice, HashedTexts]]:
    """Hash a column of strings in slices of about ``size`` bytes; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset + 1 : texts.offset + len(texts) + 1]
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else np.frombuffer(texts.buffers()[1], np.int64)[texts.offset]
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield slice(start, stop), HashedTexts(texts.slice(start, stop - start), letters)
        start = stop
