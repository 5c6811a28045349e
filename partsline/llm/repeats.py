"""Removal of passages that documents repeat, located with sharded Aho-Corasick automata.

Documents are dealt into shards of bounded size.  Of every passage the same few phrases are sampled wherever it stands, so
their hashes tell which phrases recur anywhere.  Each shard compiles its recurring phrases into an automaton and streams its
documents through it; only passages around the places that it finds are judged.  A passage is repeated when the same words,
by their hash, also start earlier, in a document with a smaller id or further ahead in the same one.

What shards ask each other travels as sorted arrays of hashes, an array per shard and range of hashes.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsline.llm.storage import stored
from partsline.llm.words import Words, gather, sequence_hashes, words_of
from partsline.sources.tables import read_table

PASSAGE_WORDS = 20
PHRASE_WORDS = 10
SHARD_BYTES = 8 << 20
RANGE_BYTES = 32 << 20
# The automaton reads a word as one of this many letters.  It looks through the letters of a state one by one, so few are fast.
LETTERS = 64

# Marks the rows that a shard leaves for itself, in place of a range of hashes.
OWN = -1

_KEYS = "bucket int, shard int, keys binary, firsts binary"
_ANSWERS = "shard int, keys binary, firsts binary"
_KEPT = "doc_id long, n_words long, n_removed long, kept_text string"


class Shard:
    """The words of a shard's documents, by ascending doc_id; null comes first."""

    def __init__(self, table: pa.Table):
        ids = table["doc_id"].cast(pa.int64())
        # Rows that share an id are ordered by text, so that every step numbers the words alike.
        table = pa.table({"id": ids, "place": pc.fill_null(ids, np.iinfo(np.int64).min), "text": table["text"]}).sort_by(
            [("place", "ascending"), ("text", "ascending")]).combine_chunks()
        self.ids, self.doc_ids = table["id"], table["place"].to_numpy()
        self.words: Words = words_of(table["text"].chunk(0) if len(table) else pa.array([], pa.string()))
        self.owner = self.words.text_of_word()
        self._runs: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the runs of ``length`` words from each word on, and which of them lie in one document."""
        if length not in self._runs:
            runs = sequence_hashes(self.words.hashes, length)
            self._runs[length] = runs, self.owner[:len(runs)] == self.owner[length - 1:length - 1 + len(runs)]
        return self._runs[length]

    def phrases(self) -> np.ndarray:
        """Starts of the sampled phrases: in every passage, the phrase with the smallest hash."""
        runs, whole = self.runs(PHRASE_WORDS)[0], self.runs(PASSAGE_WORDS)[1]
        if not whole.any():
            return np.zeros(0, dtype=np.int64)
        choices = PASSAGE_WORDS - PHRASE_WORDS + 1
        smallest = np.where(whole, _sliding(np.minimum, runs, choices), np.uint64(0))
        # A phrase is sampled if it is the smallest of any passage around it; no passage there has a greater smallest one.
        edge = np.zeros(choices - 1, dtype=np.uint64)
        return np.flatnonzero((_sliding(np.maximum, np.concatenate([edge, smallest, edge]), choices) == runs)
                              & self.runs(PHRASE_WORDS)[1])


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The ``best`` of each ``width`` consecutive values."""
    known = 1
    while known < width:
        step = min(known, width - known)
        values = best(values[:-step], values[step:])
        known += step
    return values


def _blob(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).tobytes()


def _by_range(shard: int, keys: np.ndarray, firsts: np.ndarray | None, buckets: int) -> pa.Table:
    """Cut sorted distinct keys into ranges of hashes, a row each."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    edges = np.flatnonzero(np.diff(bucket, prepend=np.uint64(buckets))).tolist()
    spans = [(int(bucket[i]), i, j) for i, j in zip(edges, [*edges, len(keys)][1:], strict=True)]
    return pa.table({
        "bucket": pa.array([b for b, _, _ in spans], pa.int32()), "shard": pa.array([shard] * len(spans), pa.int32()),
        "keys": pa.array([_blob(keys[i:j]) for _, i, j in spans], pa.binary()),
        "firsts": pa.array([b"" if firsts is None else _blob(firsts[i:j]) for _, i, j in spans], pa.binary())})


def _shared_keys(asked: pa.Table) -> pa.Table:
    """Tell each shard which of its keys other shards have too, and the smallest doc_id that has them."""
    keys = [np.frombuffer(k, dtype=np.uint64) for k in asked["keys"].to_pylist()]
    firsts = [np.frombuffer(f, dtype=np.int64) for f in asked["firsts"].to_pylist()]
    distinct, place, count = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    first = np.full(len(distinct), np.iinfo(np.int64).max)
    if any(map(len, firsts)):
        np.minimum.at(first, place, np.concatenate(firsts))
    rows, start = [], 0
    for shard, own in zip(asked["shard"].to_pylist(), keys, strict=True):
        at = place[start:start + len(own)]
        start += len(own)
        at = at[count[at] > 1]
        if len(at):
            rows.append((shard, _blob(distinct[at]), _blob(first[at]) if any(map(len, firsts)) else b""))
    columns = list(zip(*rows, strict=True)) or [[]] * 3
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary()), strict=True)],
                    names=["shard", "keys", "firsts"])


def _answer(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Keys and first doc_ids of all answers to a shard, sorted by key."""
    keys = np.frombuffer(b"".join(answers["keys"].to_pylist()), dtype=np.uint64)
    firsts = np.frombuffer(b"".join(answers["firsts"].to_pylist()), dtype=np.int64)
    order = np.argsort(keys, kind="stable")
    return keys[order], firsts[order] if len(firsts) else firsts


def _among(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each value in sorted ``keys``, or -1."""
    if not len(keys):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[at] == values, at, -1)


def recurring_phrases(shard: Shard, elsewhere: np.ndarray) -> np.ndarray:
    """One start for each sampled phrase that stands twice in the shard or is among the sorted hashes ``elsewhere``."""
    phrases = shard.phrases()
    hashes, first, count = np.unique(shard.runs(PHRASE_WORDS)[0][phrases], return_index=True, return_counts=True)
    return phrases[first[(count > 1) | (_among(hashes, elsewhere) >= 0)]]


def locate(shard: Shard, starts: np.ndarray) -> np.ndarray:
    """Starts of all occurrences, in the shard's documents, of the phrases that begin at ``starts``.

    Words become letters, so that one automaton step reads one word.  Words may share a letter; what the automaton finds is
    therefore held against the hashes of the phrases.
    """
    if not len(starts):
        return starts
    letters = (shard.words.hashes % np.uint64(LETTERS) + np.uint64(1)).astype(np.uint8).tobytes().decode("ascii")
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for start in starts.tolist():
        automaton.add_word(letters[start:start + PHRASE_WORDS])
    automaton.make_automaton()
    found = np.fromiter((end for end, _ in automaton.iter(letters)), dtype=np.int64) - (PHRASE_WORDS - 1)
    runs, whole = shard.runs(PHRASE_WORDS)
    found = found[whole[found]]
    return found[_among(runs[found], np.sort(runs[starts])) >= 0]


def passages_around(shard: Shard, phrases: np.ndarray) -> np.ndarray:
    """Starts of the passages that contain a phrase beginning at one of ``phrases``."""
    _, whole = shard.runs(PASSAGE_WORDS)
    change = np.zeros(len(whole) + 1, dtype=np.int64)
    if len(whole):
        np.add.at(change, np.clip(phrases - (PASSAGE_WORDS - PHRASE_WORDS), 0, len(whole)), 1)
        np.add.at(change, np.clip(phrases + 1, 0, len(whole)), -1)
    return np.flatnonzero((np.cumsum(change[:-1]) > 0) & whole)


def covered_words(shard: Shard, starts: np.ndarray, keys: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Which words lie in one of the passages at ``starts`` that also starts earlier, here or, by ``keys`` and ``firsts``, elsewhere."""
    runs, _ = shard.runs(PASSAGE_WORDS)
    _, first_here, which = np.unique(runs[starts], return_index=True, return_inverse=True)
    doc_id, in_doc = shard.doc_ids[shard.owner[starts]], starts - shard.words.first[shard.owner[starts]]
    here = first_here[which]
    earlier = (doc_id[here] < doc_id) | ((doc_id[here] == doc_id) & (in_doc[here] < in_doc))
    at = _among(runs[starts], keys)
    if len(keys):
        earlier |= (at >= 0) & (firsts[at] < doc_id)
    change = np.zeros(len(shard.owner) + 1, dtype=np.int64)
    change[starts[earlier]] += 1
    change[starts[earlier] + PASSAGE_WORDS] -= 1
    return np.cumsum(change[:-1]) > 0


def _kept_texts(shard: Shard, kept: np.ndarray) -> list[str]:
    """The kept words of each document, joined by single spaces."""
    sizes = (shard.words.end - shard.words.start)[kept] + 1
    data = gather(np.append(shard.words.data, np.uint8(32)), shard.words.start[kept], sizes)
    stops = np.cumsum(sizes)
    data[stops - 1] = 32
    data = data.tobytes()
    bounds = np.concatenate([[0], stops])[np.concatenate([[0], np.cumsum(kept)])[shard.words.first]].tolist()
    return [data[a:max(a, b - 1)].decode() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def remove_repeats(docs: DataFrame, shard_bytes: int = SHARD_BYTES, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``.

    A word is removed when it lies in 20 consecutive words of its document that also start earlier.  All
    passages are judged on the input.  ``kept_text`` joins the words that stay by single spaces.  Null and
    empty texts have no words; rows that repeat a document don't count as earlier.  Rows without a ``doc_id`` count as one
    document before all others.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards, buckets = -(-size // shard_bytes) or 1, -(-size // range_bytes) or 1
    dealt = docs.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int"))

    def ask_phrases(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        shard = Shard(table)
        return _by_range(key[0].as_py(), np.unique(shard.runs(PHRASE_WORDS)[0][shard.phrases()]), None, buckets)

    def ask_passages(key: tuple[pa.Scalar], table: pa.Table, answers: pa.Table) -> pa.Table:
        shard = Shard(table)
        passages = passages_around(shard, locate(shard, recurring_phrases(shard, _answer(answers)[0])))
        keys, first = np.unique(shard.runs(PASSAGE_WORDS)[0][passages], return_index=True)
        asked = _by_range(key[0].as_py(), keys, shard.doc_ids[shard.owner[passages[first]]], buckets)
        # The places themselves stay with the shard: first and last passage of every unbroken row of them.
        breaks = np.flatnonzero(np.diff(passages) != 1)
        rows = np.concatenate([passages[:1], passages[breaks + 1]]), np.concatenate([passages[breaks], passages[-1:]])
        own = pa.table([pa.array([c], t) for c, t in zip((OWN, key[0].as_py(), *map(_blob, rows)), asked.schema.types,
                                                         strict=True)], schema=asked.schema)
        return pa.concat_tables([asked, own])

    def remove(key: tuple[pa.Scalar], table: pa.Table, answers: pa.Table) -> pa.Table:
        shard = Shard(table)
        own = pc.equal(answers["bucket"], OWN)
        first, last = (np.frombuffer(b"".join(answers.filter(own)[c].to_pylist()), dtype=np.int64) for c in ("keys", "firsts"))
        starts = gather(np.arange(len(shard.owner)), first, last - first + 1)
        covered = covered_words(shard, starts, *_answer(answers.filter(pc.invert(own))))
        removed = np.diff(np.concatenate([[0], np.cumsum(covered)])[shard.words.first])
        return pa.table({"doc_id": shard.ids, "n_words": pa.array(np.diff(shard.words.first)),
                         "n_removed": pa.array(removed), "kept_text": pa.array(_kept_texts(shard, ~covered), pa.string())})

    def answered(asked: DataFrame) -> DataFrame:
        return asked.groupBy("bucket").applyInArrow(_shared_keys, _ANSWERS)

    by_shard = dealt.groupBy("shard")
    phrases = answered(by_shard.applyInArrow(ask_phrases, _KEYS)).groupBy("shard")
    passages = stored(by_shard.cogroup(phrases).applyInArrow(ask_passages, _KEYS), "passages")
    answers = answered(passages.where(F.col("bucket") != OWN)).withColumn("bucket", F.lit(0))
    return by_shard.cogroup(answers.unionByName(passages.where(F.col("bucket") == OWN)).groupBy("shard")).applyInArrow(remove, _KEPT)


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without the passages that start earlier; texts without any stay as they are, emptied ones go.

    Every row needs a ``doc_id``.  Repeated rows of a document are cut alike, and stay as many as they were.
    """
    cut = (remove_repeats(docs).where("n_removed > 0").select("doc_id", "n_words", "n_removed", "kept_text")
           .dropDuplicates(["doc_id"]))
    found = docs.join(cut.select(F.col("doc_id"), F.struct("n_words", "n_removed", "kept_text").alias("_cut")), "doc_id", "left")
    return (found.where("_cut is null or _cut.n_removed < _cut.n_words")
            .withColumn("text", F.coalesce("_cut.kept_text", "text")).select(*docs.columns))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of the words that stay."""
    kept = remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
