"""Words of Arrow text columns as 64-bit hashes, computed with numpy for whole batches.

A word is a run of bytes of a given class. All classes used here treat every byte of a
non-ASCII character alike, so working on UTF-8 bytes gives the same words as working on
code points. Hashes of runs of words come from prefix sums, at a cost that does not depend
on the length of the run. The same words give the same hash in every process.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SEED = np.random.default_rng(20240229)
_BYTE_VALUES = _SEED.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_BASE = 0x9E3779B97F4A7C15 - 2  # odd, and 3 modulo 8
_WORD_BASE = 0xC2B2AE3D27D4EB4F - 4
_BLOCK = 1 << 18

#: Words split at ASCII white space only.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Words of lower-case letters, digits and non-ASCII characters.
LETTER_OR_DIGIT = np.zeros(256, bool)
LETTER_OR_DIGIT[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(base, -1, 2**64)
    out = []
    for b in (base, inverse):
        p = np.full(n, b, np.uint64)
        p[:1] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


_BYTE_POWERS = _powers(_BYTE_BASE, _BLOCK + 1)
_WORD_POWERS = _powers(_WORD_BASE, _BLOCK + 1)


def _run_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int,
              table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Polynomial hash of ``values[s:e]`` for runs in ascending order, in blocks of bounded size."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + _BLOCK, "right")))
        size = int(ends[j - 1] - first)
        up, down = table if size <= _BLOCK else _powers(base, size + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[first:first + size] * up[:size], out=sums[1:])
        s, e = starts[i:j] - first, ends[i:j] - first
        out[i:j] = (sums[e] - sums[s]) * down[s]
        i = j
    return out


@dataclass
class Words:
    """The words of a batch of texts, in order.

    ``first`` has one entry more than there are texts: text ``i`` owns words
    ``first[i]:first[i + 1]``. ``start`` and ``end`` are byte positions in ``data``.
    """

    data: np.ndarray
    text_start: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all runs of ``n`` words inside one text, and the runs' hashes."""
        total = len(self.hash)
        inside = np.ones(total, bool)
        if n > 1:
            tail = (self.first[1:, None] - np.arange(1, n)[None, :]).ravel()
            inside[tail[tail >= 0]] = False
        at = np.flatnonzero(inside)
        return at, self.run_hashes(at, at + n)

    def run_hashes(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hashes of the runs of words ``first[i]:last[i]``, which must be in ascending order."""
        return mix(_run_sums(self.hash, first, last, _WORD_BASE, _WORD_POWERS))

    def owner(self, at: np.ndarray) -> np.ndarray:
        """Index of the text that holds each of these words."""
        return np.searchsorted(self.first, at, "right") - 1

    def joined(self, i: int) -> bytes:
        """The words of text ``i`` with one space between them."""
        a, b = self.first[i], self.first[i + 1]
        return b" ".join(self.data[s:e].tobytes() for s, e in zip(self.start[a:b], self.end[a:b]))


def words_of(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Split and hash the texts of an Arrow string column; null has no words."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data else np.zeros(0, np.uint8)
    at = at - at[0]
    if lower:
        fold = np.arange(256, dtype=np.uint8)
        fold[0x41:0x5B] += 32
        raw = fold[raw]
    inside = word_bytes[raw]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edge = at[(at > 0) & (at < len(raw))]
    opens[edge] = inside[edge]
    closes[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = np.empty(len(start), np.uint64)
    for i in range(0, len(start), _BLOCK):
        s, e = start[i:i + _BLOCK], end[i:i + _BLOCK]
        part = _BYTE_VALUES[raw[s[0]:e[-1]]]
        hashes[i:i + _BLOCK] = _run_sums(part, s - s[0], e - s[0], _BYTE_BASE, _BYTE_POWERS)
    return Words(raw, at, np.searchsorted(start, at), start, end, mix(hashes))


def in_slices(batches, max_bytes: int = 2 << 20, column: str = "text"):
    """Cut record batches so that their texts hold about ``max_bytes`` at most, or one text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        cut = np.flatnonzero(np.diff(np.cumsum(sizes.astype(np.int64)) // max_bytes)) + 1
        for a, b in zip([0, *cut], [*cut, len(sizes)]):
            if b > a:
                yield batch.slice(a, b - a)
