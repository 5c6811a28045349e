"""Ranked lexical search without an index: one automaton of all search terms reads every document.

The terms of all items become an Aho-Corasick automaton, each between two spaces as guards of its boundaries.
Documents are read as they are, with every separator turned into a space, so an occurrence is a whole term.
A first reading counts in how many documents each term occurs.  A second one scores the documents and keeps,
in every task, only the best of each item; these few are ranked at the end.

Items are taken in blocks of bounded size, whose terms go to every task; each block reads the documents anew.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsline.llm.words import blocks
from partsline.sources.tables import read_table

BEST = 50
# The driver reads items, and sends their terms to all tasks, in blocks of about this many bytes of text.
ITEM_BYTES = 4 << 20
# Texts that a task reads at once, and scores that it holds at once, one for each document and item.
TEXT_BYTES = 1 << 20
SCORES = 1 << 22
# A document's length counts for half in its scores, and weighs as much as this many hundredths of an occurrence.
LENGTH_SHARE = 50
LENGTH_WEIGHT = 20
# Groups of tasks whose leaders are ranked together before those of all tasks are.
SHARES = 200

# Digits, letters and the bytes of other characters make terms.  A to Z are read as a to z, all else as a space.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
_NO_ID = np.iinfo(np.int64).max
_BEST = "item_id long, doc_id long, score long"


@dataclass(frozen=True)
class Occurrences:
    """How many terms each text has, and how often each search term occurs in which text."""

    sizes: np.ndarray
    text: np.ndarray
    term: np.ndarray
    times: np.ndarray


class Reader:
    """Finds search terms in texts."""

    def __init__(self, terms: list[bytes]):
        self.n_terms = len(terms)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for place, term in enumerate(terms):
            self.automaton.add_word(f" {term.decode('latin-1')} ", place)
        self.automaton.make_automaton()

    def read(self, texts: pa.Array) -> Occurrences:
        parts = [(text or "").encode().translate(_TERM_BYTES) for text in texts.to_pylist()]
        data = b" " + b" ".join(parts) + b" "
        starts = np.cumsum([1] + [len(part) + 1 for part in parts])
        inside = np.frombuffer(data, dtype=np.uint8) != 32
        begins = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        hits = np.fromiter(chain.from_iterable(self.automaton.iter(data.decode("latin-1"))), dtype=np.int64).reshape(-1, 2)
        text = np.searchsorted(starts, hits[:, 0] - 1, side="right") - 1
        pairs, times = np.unique(text * self.n_terms + hits[:, 1], return_counts=True)
        return Occurrences(np.diff(np.searchsorted(begins, starts)), *np.divmod(pairs, self.n_terms), times)


def item_terms(texts: Iterable[tuple[int, str | None]]) -> dict[int, set[bytes]]:
    """The terms of each item; several rows of one item are one text."""
    found: dict[int, set[bytes]] = {}
    for item, text in texts:
        found.setdefault(item, set()).update((text or "").encode().translate(_TERM_BYTES).split())
    return found


def _frequencies(docs: DataFrame, terms: list[bytes]) -> tuple[int, int, np.ndarray]:
    """Documents with a term at all, terms in all documents, and for each search term the documents that have it."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, totals = Reader(terms), np.zeros(len(terms) + 2, dtype=np.int64)
        for batch in batches:
            for _, texts in blocks(batch["text"], TEXT_BYTES):
                found = reader.read(texts)
                totals[:-2] += np.bincount(found.term, minlength=len(terms))
                totals[-2:] += (np.count_nonzero(found.sizes), found.sizes.sum())
        places = np.flatnonzero(totals)
        yield pa.record_batch({"place": pa.array(places), "n": pa.array(totals[places])})

    totals = np.zeros(len(terms) + 2, dtype=np.int64)
    for row in docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        totals[row[0]] = row[1]
    return int(totals[-2]), int(totals[-1]), totals[:-2]


class Leaders:
    """The best documents of each item so far."""

    def __init__(self, n_items: int, best: int):
        self.best = best
        self.least = np.ones(n_items, dtype=np.int64)     # lower scores can't enter any more
        self.rows = np.zeros((3, 0), dtype=np.int64)      # item, negative score, doc_id
        self.new: list[np.ndarray] = []
        self.waiting = 0

    def add(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Take the scores of documents (rows) for all items (columns)."""
        doc, item = np.nonzero(scores >= self.least)
        self.new.append(np.stack([item, -scores[doc, item], doc_ids[doc]]))
        self.waiting += len(doc)
        if self.waiting > max(self.best * len(self.least), SCORES):
            self.settle()

    def settle(self) -> np.ndarray:
        rows = np.concatenate([self.rows, *self.new], axis=1)
        rows = rows[:, np.lexsort(rows[::-1])]
        rank = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        last = rows[:, rank == self.best - 1]
        self.least[last[0]] = -last[1]
        self.rows, self.new, self.waiting = rows[:, rank < self.best], [], 0
        return self.rows


def _best_of_block(docs: DataFrame, texts: Iterable[tuple[int, str | None]], best: int) -> DataFrame | None:
    """The best documents of a block of items: ``item_id``, ``doc_id`` and ``score``, from every task; None without terms."""
    items = item_terms(texts)
    ids, having = sorted(items), {}
    for place, item in enumerate(ids):
        for term in items[item]:
            having.setdefault(term, []).append(place)
    terms = sorted(having)
    if not terms:
        return None
    n_docs, n_terms, frequency = _frequencies(docs, terms)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in frequency], dtype=np.int64)
    many = np.array([len(having[t]) for t in terms])
    first = np.cumsum(many) - many
    having_items = np.array([place for t in terms for place in having[t]], dtype=np.int64)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, leaders, step = Reader(terms), Leaders(len(ids), best), max(1, SCORES // len(ids))
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for row, block in blocks(batch["text"], TEXT_BYTES):
                for start in range(0, len(block), step):
                    texts = block.slice(start, step)
                    found = reader.read(texts)
                    length = 100 - LENGTH_SHARE + LENGTH_SHARE * found.sizes * n_docs // max(n_terms, 1)
                    part = weights[found.term] * (10**9 * found.times // (1000 * found.times + LENGTH_WEIGHT * length[found.text]))
                    times = many[found.term]
                    at = np.arange(times.sum()) + np.repeat(first[found.term] - (np.cumsum(times) - times), times)
                    scores = np.zeros(len(texts) * len(ids), dtype=np.int64)
                    np.add.at(scores, np.repeat(found.text, times) * len(ids) + having_items[at], np.repeat(part, times))
                    leaders.add(doc_ids[row + start:row + start + len(texts)], scores.reshape(len(texts), len(ids)))
        item, less, doc_id = leaders.settle()
        yield pa.record_batch({"item_id": pa.array(np.array(ids)[item]), "doc_id": pa.array(doc_id), "score": pa.array(-less)})

    return docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"), "text").mapInArrow(score, _BEST)


def search(docs: DataFrame, items: DataFrame, best: int = BEST, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """The ``best`` documents of each item by score: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    A document's score sums, over the distinct terms of the item, the term's rarity times its frequency in the document,
    which longer documents need more of.  Only scores above 0 count; equal scores rank by ascending ``doc_id``, a null id
    last.  Rows of one ``item_id`` are one item, rows without ``item_id`` none.  Null and empty texts have no terms: such
    documents and items give no rows.  Repeated rows of a document are ranked each.  Other columns are ignored.
    """
    items = items.where("item_id is not null").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-size // item_bytes) or 1
    found = []
    for block in range(n_blocks):
        texts = items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).toLocalIterator()
        leaders = _best_of_block(docs, texts, best)
        if leaders is not None:
            found.append(leaders)
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    # Ranked among a share of the tasks first, so that no task gets the leaders of all of them.
    order = [F.desc("score"), F.asc("doc_id")]
    leaders = reduce(DataFrame.unionByName, found).withColumn("share", F.pmod(F.spark_partition_id(), F.lit(SHARES)))
    for keys in (["item_id", "share"], ["item_id"]):
        leaders = leaders.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= best)
    return leaders.select("item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that share most with each benchmark item."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
