"""Byte-pair encoding and decoding of whole texts with a lower-casing, word-end BPE vocabulary.

Every short word is a row of a contiguous array that holds its parts and the merge ranks of
adjacent parts.  The row is scanned for its lowest rank, the boundary there is deleted, and the two
ranks beside it are looked up again, until no rank is left.  numpy does this for all distinct words
of a block of texts at once.  A word too long for an array row keeps its ranks in a heap.

The ids equal those of the ``tokenizers`` library for the same vocabulary file, without added
special tokens, truncation or padding.  Null and empty texts have no ids.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession

from partsline.llm.words import Words, blocks, gather, words_of

# The pretokenizer of the vocabulary file: contractions, letter runs, single digits, other marks.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
LONGEST_ROW = 128
TEXT_BLOCK = 4 << 20
MOST_KNOWN = 2_000_000

_NONE = np.int32(2**31 - 1)


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordEncoder:
    """Encodes words with the vocabulary and merges of a tokenizer file given as JSON text."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        end = spec["model"]["end_of_word_suffix"]
        self.tokens = {i: token for token, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens.update({i: token for token, i in self.special.items()})
        self.inner = np.array([vocab[c] for c in _byte_characters()], dtype=np.int32)
        self.last = np.array([vocab[c + end] for c in _byte_characters()], dtype=np.int32)
        pairs = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pairs.setdefault(vocab[left] << 32 | vocab[right], (rank, vocab[left + right]))
        keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_keys = np.append(keys, np.int64(2**62))
        self.pair_ranks = np.array([pairs[k][0] for k in keys.tolist()] + [_NONE], dtype=np.int32)
        self.merged = np.array([vocab_id for _, vocab_id in sorted(pairs.values())], dtype=np.int32)
        self.rank_of_merge = np.array([rank for rank, _ in sorted(pairs.values())], dtype=np.int32)
        self.split = regex.compile(SPLIT + r"|\n")
        self.find_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        # Most pairs are no merge: a bit per hashed pair answers those without a search.
        self.maybe = np.zeros(1 << 22, dtype=bool)
        self.maybe[self._slot(keys)] = True

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys ^ (keys >> 21)) & ((1 << 22) - 1))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of neighbours, or a number above all ranks."""
        keys = left.astype(np.int64) << 32 | right
        found = np.full(keys.shape, _NONE, dtype=np.int32)
        likely = np.nonzero(self.maybe[self._slot(keys)] & (right >= 0))
        wanted = keys[likely]
        at = np.searchsorted(self.pair_keys, wanted)
        found[likely] = np.where(self.pair_keys[at] == wanted, self.pair_ranks[at], _NONE)
        return found

    def result_of(self, ranks: np.ndarray) -> np.ndarray:
        return self.merged[np.searchsorted(self.rank_of_merge, ranks)]

    def _merge_rows(self, parts: np.ndarray) -> np.ndarray:
        """Merge every row of part ids (-1 after the end) as far as it goes, in place."""
        n, width = parts.shape
        ranks = np.full((n, width), _NONE, dtype=np.int32)
        ranks[:, :-1] = self.ranks(parts[:, :-1], parts[:, 1:])
        done = np.empty_like(parts)
        rows = np.arange(n)
        while len(rows):
            at = ranks.argmin(axis=1)
            here = np.arange(len(rows))
            lowest = ranks[here, at]
            stop = lowest == _NONE
            if stop.any():
                done[rows[stop]] = parts[stop]
                go = ~stop
                rows, parts, ranks, at, lowest = rows[go], parts[go], ranks[go], at[go], lowest[go]
                here = np.arange(len(rows))
                if not len(rows):
                    break
            parts[here, at] = self.result_of(lowest)
            # Delete the boundary after ``at``: everything behind it moves one place forward.
            behind = np.arange(parts.shape[1] - 1) > at[:, None]
            np.copyto(parts[:, :-1], parts[:, 1:].copy(), where=behind)
            np.copyto(ranks[:, :-1], ranks[:, 1:].copy(), where=behind)
            parts[:, -1] = -1
            ranks[:, -1] = _NONE
            after = np.minimum(at + 1, parts.shape[1] - 1)
            ranks[here, at] = self.ranks(parts[here, at], np.where(after > at, parts[here, after], -1))
            before = np.maximum(at - 1, 0)
            ranks[here, before] = np.where(at > 0, self.ranks(parts[here, before], parts[here, at]),
                                           ranks[here, before])
        return done

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Merge one long word with a heap of ranks instead of repeated scans."""
        n = len(ids)
        following, previous = list(range(1, n + 1)), list(range(-1, n - 1))
        left, right = np.array(ids[:-1], dtype=np.int32), np.array(ids[1:], dtype=np.int32)
        heap = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(self.ranks(left, right).tolist()) if r != _NONE]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = following[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i] = int(self.result_of(np.array([rank]))[0])
            ids[j] = -1
            following[i] = following[j]
            if following[i] < n:
                previous[following[i]] = i
            for k in (previous[i], i):
                if k >= 0 and following[k] < n:
                    pair = ids[k], ids[following[k]]
                    r = int(self.ranks(np.array(pair[:1]), np.array(pair[1:]))[0])
                    if r != _NONE:
                        heapq.heappush(heap, (r, k, *pair))
        return [i for i in ids if i >= 0]

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pretokenized pieces, one after another, and how many each has."""
        encoded = [p.encode() for p in pieces]
        sizes = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        data = np.frombuffer(b"".join(encoded), dtype=np.uint8)
        starts = np.cumsum(sizes) - sizes
        counts = sizes.copy()
        found: list[tuple[np.ndarray, np.ndarray]] = []
        low, width = 0, 4
        while low < LONGEST_ROW:
            rows = np.flatnonzero((sizes > low) & (sizes <= width))
            if len(rows):
                column = np.arange(width)
                inside = column < sizes[rows, None]
                byte = data[np.minimum(starts[rows, None] + column, len(data) - 1)]
                parts = np.where(inside, self.inner[byte], np.int32(-1))
                parts[np.arange(len(rows)), sizes[rows] - 1] = self.last[data[starts[rows] + sizes[rows] - 1]]
                parts = self._merge_rows(parts)
                counts[rows] = (parts >= 0).sum(axis=1)
                found.append((rows, parts[parts >= 0]))
            low, width = width, width * 2
        for row in np.flatnonzero(sizes > low).tolist():
            byte = data[starts[row]:starts[row] + sizes[row]]
            ids = self._merge_long([*self.inner[byte[:-1]].tolist(), int(self.last[byte[-1]])])
            counts[row] = len(ids)
            found.append((np.array([row]), np.array(ids, dtype=np.int32)))
        return scatter(found, counts), counts

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words without ASCII white space, one after another, and how many each word has."""
        text = "\n".join(words)
        if any(s in text for s in self.special):
            return self._encode_with_special(words)
        if not words:
            return np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)
        pieces = self.split.findall(self._normal(text))
        number = {"\n": -1} | {p: i for i, p in enumerate(filter("\n".__ne__, dict.fromkeys(pieces)))}
        used = np.fromiter(map(number.__getitem__, pieces), dtype=np.int64, count=len(pieces))
        word, inside = np.cumsum(used < 0), used >= 0
        used, word = used[inside], word[inside]
        ids, counts = self._encode_pieces([p for p in number if p != "\n"])
        sizes = np.bincount(word, weights=counts[used], minlength=len(words)).astype(np.int64)
        return gather(ids, (np.cumsum(counts) - counts)[used], counts[used]), sizes

    @staticmethod
    def _normal(text: str) -> str:
        # Lower case goes letter by letter, so a final capital sigma gets no special form.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def _encode_with_special(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words that may hold special tokens, which stand for themselves wherever they occur."""
        plain = [not any(s in w for s in self.special) for w in words]
        ids, counts = self.encode_words([w if ok else "" for w, ok in zip(words, plain, strict=True)])
        found = [(np.flatnonzero(plain), ids)]
        for row, word in enumerate(words):
            if not plain[row]:
                own: list[int] = []
                for piece in filter(None, self.find_special.split(word)):
                    own += [self.special[piece]] if piece in self.special else self.encode_words([piece])[0].tolist()
                counts[row] = len(own)
                found.append((np.array([row]), np.array(own, dtype=np.int32)))
        return scatter(found, counts), counts

    def text_of(self, ids: list[int]) -> str:
        """Decode ids: this vocabulary has no decoder, so its tokens are joined by single spaces."""
        return " ".join(self.tokens[i] for i in ids)


def scatter(found: list[tuple[np.ndarray, np.ndarray]], counts: np.ndarray) -> np.ndarray:
    """Put runs of values, given for some rows at a time, into the order of the rows."""
    out = np.empty(int(counts.sum()), dtype=np.int32)
    starts = np.cumsum(counts) - counts
    for rows, values in found:
        sizes = counts[rows]
        shift = np.repeat(starts[rows] - (np.cumsum(sizes) - sizes), sizes)
        out[np.arange(len(values)) + shift] = values
    return out


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of a tokenizer file's text, built once per Python worker."""
    return WordEncoder(tokenizer_json)


def ship_tokenizer(spark: SparkSession, tokenizer_file: str) -> Broadcast[str]:
    """Read a tokenizer file on the driver and send its text, of fixed size, to all tasks."""
    return spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))


class KnownWords:
    """Ids of the words met so far, found by the words' hashes; starts afresh when it has grown too large."""

    def __init__(self, words: WordEncoder):
        self.words = words
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.starts = self.sizes = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.int32)

    def learn(self, found: Words, hashes: np.ndarray, sample: np.ndarray) -> None:
        """Encode the words among ``hashes`` (sorted, with a place each in ``found``) that are new."""
        if len(self.hashes) > MOST_KNOWN:
            self.clear()
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), dtype=bool)
        if len(self.hashes):
            new = self.hashes[np.minimum(at, len(self.hashes) - 1)] != hashes
        if new.any():
            ids, sizes = self.words.encode_words(found.strings(sample[new]))
            starts = np.cumsum(sizes) - sizes + len(self.ids)
            self.ids = np.concatenate([self.ids, ids])
            self.starts = np.insert(self.starts, at[new], starts)
            self.sizes = np.insert(self.sizes, at[new], sizes)
            self.hashes = np.insert(self.hashes, at[new], hashes[new])


@lru_cache(maxsize=2)
def known_words(tokenizer_json: str) -> KnownWords:
    """One growing word table per Python worker and tokenizer."""
    return KnownWords(encoder(tokenizer_json))


def encode_texts(texts: pa.Array, tokenizer_json: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Encode texts in blocks of bounded size.

    Yields the first row of each block, its ids in order (int32), and per text the number of ids
    before it, with one more entry at the end.
    """
    known = known_words(tokenizer_json)
    for row, block in blocks(texts, TEXT_BLOCK):
        found = words_of(block)
        hashes, sample, word = np.unique(found.hashes, return_index=True, return_inverse=True)
        known.learn(found, hashes, sample)
        at = np.searchsorted(known.hashes, hashes)[word]
        sizes = known.sizes[at]
        before = np.concatenate([[0], np.cumsum(sizes)])
        yield row, gather(known.ids, known.starts[at], sizes), before[found.first]


def default_tokenizer() -> str:
    """The lower-casing word vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
