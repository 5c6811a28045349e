"""Words of whole texts and 64-bit hashes of word sequences, computed on Arrow string buffers.

A word is a run of bytes other than space and the control characters 9 to 13.  All
functions work on the UTF-8 bytes of many texts at once, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_words(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit numbers."""
    with np.errstate(over="ignore"):
        return mix(np.arange(1, n + 1, dtype=np.uint64) * _GOLDEN + np.uint64(seed))


_TURN = random_words(64, 3) | np.uint64(1)
# Keeps the first 0 to 8 bytes of a little-endian number.
_FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], dtype=np.uint64)


@dataclass
class Words:
    """The words of consecutive texts, in order."""

    data: np.ndarray     # the bytes of all texts
    first: np.ndarray    # per text, the number of words before it; one more entry closes the last text
    start: np.ndarray    # per word, its first byte in ``data``
    end: np.ndarray      # per word, the byte after its last
    hashes: np.ndarray   # per word, 64 bits

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def strings(self, which: np.ndarray) -> list[str]:
        """The words with the given numbers, as text."""
        data = self.data.tobytes()
        return [data[a:b].decode() for a, b in zip(self.start[which].tolist(), self.end[which].tolist(), strict=True)]


def string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than texts, starting at 0) and bytes of an Arrow string or binary array."""
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.zeros(len(texts) + 1, dtype=np.int64), np.zeros(0, dtype=np.uint8)
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None:
        return offsets - offsets[0], np.zeros(0, dtype=np.uint8)
    return offsets - offsets[0], np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]]


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut an array into slices of about ``block_bytes``, whole texts each, with their first row."""
    offsets, _ = string_buffers(texts)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield row, texts.slice(row, stop - row)
        row = stop


def words_of(texts: pa.Array, any_case: bool = False) -> Words:
    """Find and hash the words of every text; ``any_case`` ignores the case of A to Z.  Null has no words."""
    offsets, data = string_buffers(texts)
    if any_case:
        data = data + ((data - np.uint8(65) < 26).view(np.uint8) << np.uint8(5))
    inside = (data > 32) | (data < 9) | ((data > 13) & (data < 32))
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = np.diff(offsets) > 0
    opens[offsets[:-1][filled]] = inside[offsets[:-1][filled]]
    closes[offsets[1:][filled] - 1] = inside[offsets[1:][filled] - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, np.searchsorted(start, offsets), start, end, hash_spans(data, start, end - start))


def hash_spans(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eights = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    hashes = size.astype(np.uint64) * _GOLDEN
    rows, at, left = slice(None), start, size
    while len(at):
        part = eights[at] & _FIRST_BYTES[np.minimum(left, 8)]
        part = (hashes[rows] ^ part) * _TURN[0]
        hashes[rows] = part ^ (part >> np.uint64(32))
        more = np.flatnonzero(left > 8)
        rows = more if isinstance(rows, slice) else rows[more]
        at, left = at[more] + 8, left[more] - 8
    return mix(hashes)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` consecutive words from each position on; positions too near the end are left out."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        total += hashes[k:k + n] * _TURN[k]
    return mix(total)


def shingles_of(words: Words, size: int) -> Iterator[np.ndarray]:
    """Per text, the distinct hashes of its runs of ``size`` words; fewer words make one run, none make none."""
    runs = sequence_hashes(words.hashes, size)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        yield np.unique(runs[a:b - size + 1] if b - a >= size else sequence_hashes(words.hashes[a:b], max(b - a, 1)))


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` with the given starts and sizes, one after another."""
    shift = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    return values[np.arange(len(shift)) + shift]
