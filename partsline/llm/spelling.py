"""Spelling variants: words one letter apart, found by walking every word through distributed tries.

There is a trie for each word length and reading direction.  A word one letter away shares either the first
or the second half with its neighbour, so a walk starts halfway down, at the node that the shared half leads
to, and the edit lies below it.  All walks advance together: the frontier holds a state (word, position,
node, edits) for each of them, and every level joins it with the edges that leave the nodes of that level.
A state may replace a letter, or leave one out to reach a word one letter shorter; afterwards its letters
have to match.  Nodes with at most two words below end a walk at once, because their edges carry the words.
Only crowded nodes get a next level, so the number of levels follows how alike words are, not how long.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsline.llm.storage import stored
from partsline.sources.tables import read_table

SHORTEST = 7
FEWEST = 2
FORM_RATIO = 10
# One lower-cased run of letters in so many, counted by its checksum, loses a letter.
LOSES_LETTER = 31
# A task hands on its word counts when it holds this many words.
COUNTED_WORDS = 300_000

_RUN = re.compile(f"[a-zÀ-ÿ]{{{SHORTEST},}}")


def words_with_slips(doc_id: int | None, text: str | None) -> Iterator[tuple[str, int]]:
    """The longer words of a text and how often each occurs; typing slips are simulated.

    Words are maximal runs of letters up to U+00FF with A to Z in lower case.  A run whose checksum with the document's id
    is a multiple of ``LOSES_LETTER`` lacks one letter throughout that document.  A null id counts as empty text.
    """
    start = zlib.crc32(b":" if doc_id is None else b"%d:" % doc_id)
    lowered = (text or "").encode().lower().decode()
    for word, n in Counter(_RUN.findall(lowered)).items():
        check = zlib.crc32(word.encode(), start)
        if check % LOSES_LETTER == 0:
            at = check % len(word)
            word = word[:at] + word[at + 1:]
        if len(word) >= SHORTEST:
            yield word, n


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` for every word of ``docs`` that occurs at least twice."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()

        def batch() -> pa.RecordBatch:
            return pa.record_batch({"word": pa.array(total.keys(), pa.string()), "n": pa.array(total.values(), pa.int64())})

        for rows in batches:
            for doc_id, text in zip(rows["doc_id"].to_pylist(), rows["text"], strict=True):
                for word, n in words_with_slips(doc_id, text.as_py()):
                    total[word] += n
                if len(total) > COUNTED_WORDS:
                    yield batch()
                    total.clear()
        yield batch()

    counted = docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= FEWEST)


def _letter(at: Column) -> Column:
    """The letter of ``letters`` at a position counted from 0; empty behind the last."""
    return F.substring(F.col("letters"), at + 1, F.lit(1))


def _rest(at: Column) -> Column:
    """Hash of ``letters`` from a position on."""
    return F.xxhash64(F.substring(F.col("letters"), at + 1, F.char_length("letters")))


def _word() -> Column:
    return F.when(F.col("backward"), F.reverse("letters")).otherwise(F.col("letters"))


def _walkers(words: DataFrame, shorter: int) -> DataFrame:
    """Every word in both reading directions, at its start node in the trie of words ``shorter`` letters shorter."""
    size = F.char_length("word") - shorter
    half = F.floor(size / 2).cast("int")
    backward = F.col("backward")
    return (words.withColumn("backward", F.explode(F.array(F.lit(False), F.lit(True))))
            .select("n", "backward", F.lit(shorter).alias("shorter"), F.lit(0).alias("edits"), size.alias("size"),
                    F.when(backward, F.reverse("word")).otherwise(F.col("word")).alias("letters"),
                    F.when(backward, size - half).otherwise(half).alias("at"))
            .withColumn("node", F.xxhash64("backward", "size", F.substring(F.col("letters"), F.lit(1), F.col("at"))))
            .drop("size"))


def _below(members: DataFrame, keys: list[str], at: Column) -> DataFrame:
    """How many words each key leads to, and two of them: the hash of their letters from ``at`` on, and their number."""
    word = F.struct(_rest(at).alias("rest"), F.xxhash64(_word()).alias("id"))
    return members.groupBy(*keys).agg(F.count("*").alias("below"), F.min(word).alias("first"), F.max(word).alias("last"))


def _useful(states: DataFrame) -> DataFrame:
    """States that can go on or end in a neighbour: once edited, their ``rest`` must be that of a word below."""
    open_end = (F.col("edits") == 0) & ((F.col("shorter") == 1) | (F.col("below") == 2))
    same_rest = (F.col("edits") == 1) & ((F.col("first.rest") == F.col("rest")) | (F.col("last.rest") == F.col("rest")))
    return states.where((F.col("below") > 2) | open_end | same_rest).drop("rest")


def _moves(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """All states one edge further: with the same letter, or with the edit here.

    A letter is only replaced by a greater one, so that of two neighbours one finds the other.
    """
    def move(letter: Column, edits: Column, read: int) -> Column:
        return F.struct(letter.alias("letter"), edits.alias("edits"), (F.col("at") + read).alias("at"), _rest(F.col("at") + read).alias("rest"))

    here, following = _letter(F.col("at")), _letter(F.col("at") + 1)
    kept = move(here, F.col("edits"), 1)
    # Where two equal letters follow each other, leaving out the second is enough.
    leaves_out = (F.col("edits") == 0) & (F.col("shorter") == 1) & (here != following)
    own = ["n", "backward", "shorter", "letters", "node"]
    known = (frontier.select(*own, F.inline(F.when(leaves_out, F.array(kept, move(following, F.lit(1), 2))).otherwise(F.array(kept))))
             .join(edges, ["node", "letter"]))
    replaced = (frontier.where("edits = 0 and shorter = 0")
                .select(*own, here.alias("here"), F.inline(F.array(move(here, F.lit(1), 1)))).drop("letter")
                .join(edges, "node").where("letter > here").drop("here"))
    return known.unionByName(replaced).withColumn("node", F.xxhash64("node", "letter")).drop("letter")


def neighbours(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (distinct ``word``, with ``n``) that differ by one inserted, deleted or replaced letter.

    Each pair comes once, as structs ``a`` and ``b`` of a word and its ``n``.
    """
    members = _walkers(words, 0)
    starts = _below(members, ["node"], F.col("at"))
    walkers = members.unionByName(_walkers(words, 1)).withColumn("rest", F.lit(0).cast("long"))
    states = stored(_useful(walkers.join(starts, "node")), "trie-starts")
    levels = [states]
    members = states.where("shorter = 0 and below > 2").select("backward", "letters", "node", "at")
    while not (frontier := states.where("below > 2").drop("below", "first", "last")).isEmpty():
        members = members.withColumn("letter", _letter(F.col("at")))
        edges = stored(_below(members, ["node", "letter"], F.col("at") + 1), "trie-edges")
        states = stored(_useful(_moves(frontier, edges)), "trie-states")
        levels.append(states)
        members = stored(members.join(edges.where("below > 2"), ["node", "letter"], "left_semi").select(
            "backward", "letters", F.xxhash64("node", "letter").alias("node"), (F.col("at") + 1).alias("at")), "trie-members")
    ends = [level.where("below <= 2").select(_word().alias("word"), "n", F.explode(F.array_distinct(F.array("first.id", "last.id")))
                                             .alias("other")) for level in levels]
    found = reduce(DataFrame.unionByName, ends).where(F.col("other") != F.xxhash64("word"))
    others = words.select(F.xxhash64("word").alias("other"), F.struct("word", "n").alias("b"))
    a = F.struct("word", "n")
    return (found.join(others, "other").where(F.levenshtein("word", "b.word", 1) == 1)
            .select(F.least(a, F.col("b")).alias("a"), F.greatest(a, F.col("b")).alias("b")).distinct())


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root`` to words with their ``form``: the word that forms lead to in the end, the word itself without one.

    Forms grow more frequent from step to step, so there are no circles and few steps.
    """
    steps = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "spelling-steps")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                  F.col("next").isNotNull().alias("moved")), "spelling-steps")
        steps = joined.drop("moved")
        if joined.where("moved").isEmpty():
            return forms.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """One row per word of ``docs``: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words have at least seven letters and two occurrences (see ``words_with_slips``).  ``n_near`` counts the words one
    letter away.  ``form`` is the most frequent of them, ties to the first in code-point order, if it occurs at least ten
    times as often as the word, and ``form_n`` its count; otherwise both are null.  ``root`` is where forms lead in the end.
    Null and empty texts have no words; repeated rows count as often as they occur; an empty table gives no rows.
    Columns besides ``doc_id`` and ``text`` are ignored.
    """
    words = stored(word_counts(docs), "spelling-words")
    both = F.explode(F.array(F.struct(F.col("a.word").alias("word"), F.col("b").alias("near")),
                             F.struct(F.col("b.word").alias("word"), F.col("a").alias("near"))))
    best = F.min(F.struct((-F.col("pair.near.n")).alias("less"), F.col("pair.near.word").alias("word")))
    near = neighbours(words).select(both.alias("pair")).groupBy("pair.word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.less") >= FORM_RATIO * F.col("n")
    forms = stored(words.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n")), "spelling-forms")
    return with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(read_table(spark, folder, "documents"))
