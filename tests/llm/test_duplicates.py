"""Exact and near duplicates and repeated passages against brute force on small made-up texts."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from partsline.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, fingerprints
from partsline.llm.fingerprints import near_duplicates_by_fingerprint
from partsline.llm.lookup import likely_texts
from partsline.llm.near_dedup import hopeful, marks, near_duplicates
from partsline.llm.repeats import Shard, covered_words, cut_repeats, locate, passages_around, recurring_phrases, remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows_of(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def made_up_texts(seed, n=120):
    """Random words with exact copies, near copies, shared passages, blank, null and very long texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 5)))
    passage = [word() for _ in range(60)]
    texts = []
    for i in range(n):
        kind = rng.random()
        if kind < 0.25 and texts:
            texts.append(rng.choice(texts))
        elif kind < 0.5 and any(texts):
            words = (rng.choice([t for t in texts if t])).split()
            words[rng.randrange(len(words))] = word()
            texts.append(" ".join(words))
        else:
            words = [word() for _ in range(rng.choice([1, 3, 4, 19, 20, 21, 80, 300]))]
            if rng.random() < 0.4:
                at, start = rng.randrange(len(words)), rng.randrange(30)
                words[at:at] = passage[start:start + 30]
            texts.append("\n".join(words))
    return [*texts, None, "", " \t", "Same Case", "same case", " ".join(word() for _ in range(30_000))]


@pytest.mark.parametrize(("chunk_bytes", "primes"), [(1 << 16, None), (7, None), (5, (3, 5))])
def test_exact_duplicates_even_when_fingerprints_collide(make_docs, chunk_bytes, primes):
    texts = made_up_texts(1, 40)[:-1]
    options = {"primes": primes} if primes else {}
    last, size = {}, {}
    for i, t in enumerate(texts):
        last[t or ""] = i
        size[t or ""] = size.get(t or "", 0) + 1
    got = rows_of(exact_duplicates(make_docs(texts), chunk_bytes, **options), "keep_id", "group_size", "kept")
    assert got == {i: (last[t or ""], size[t or ""], last[t or ""] == i) for i, t in enumerate(texts)}


def test_fingerprint_does_not_depend_on_the_chunks(make_docs):
    docs = make_docs(["a" * 100, "", None, "\x00" * 9, "é" * 33])
    whole, cut = (rows_of(fingerprints(docs, size), "size", "a", "b") for size in (1 << 16, 4))
    assert whole == cut


def test_repeated_rows_and_empty_tables(make_docs):
    docs = make_docs({1: "one two", 2: "one two", 3: None})
    assert rows_of(exact_duplicates(docs.unionByName(docs)), "keep_id", "group_size") == {1: (2, 2), 2: (2, 2), 3: (3, 1)}
    empty = docs.where("false")
    for operator in (exact_duplicates, near_duplicates, remove_repeats, drop_exact_duplicates, cut_repeats):
        assert operator(empty).collect() == []


def test_exact_stage_keeps_one_row_of_every_text(spark):
    rows = [(1, "one"), (1, "one"), (2, "two"), (3, "two"), (3, "two"), (None, "one"), (None, "nameless"),
            (None, "nameless"), (None, "other"), (7, "old form"), (7, "new form"), (7, "new form")]
    kept = drop_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(r["text"] for r in kept) == ["nameless", "new form", "old form", "one", "other", "two"]
    ids = {r["text"]: r["doc_id"] for r in kept}
    assert len({*ids.values()} - {None}) == 6
    assert (ids["one"], ids["two"]) == (1, 3)
    assert 7 in (ids["old form"], ids["new form"])


def test_repeated_rows_are_cut_alike_and_not_multiplied(make_docs):
    passage = " ".join(f"w{i}" for i in range(25))
    docs = make_docs({1: passage, 2: f"{passage} end"})
    cut = cut_repeats(docs.unionByName(docs).unionByName(docs)).collect()
    assert sorted((r["doc_id"], r["text"]) for r in cut) == [(1, passage)] * 3 + [(2, "end")] * 3


@pytest.mark.parametrize(("operator", "any_case"), [(near_duplicates, True), (near_duplicates_by_fingerprint, False)])
def test_near_duplicates_equal_brute_force(make_docs, operator, any_case):
    texts = made_up_texts(2)
    sets = []
    for t in texts:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) if any_case else w for w in WORD.findall(t or "")]
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = rows_of(operator(make_docs(texts)), "n_shingles", "component_id", "kept")
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}


def test_repeats_equal_brute_force(make_docs):
    texts = made_up_texts(3)
    seen, expected = set(), {}
    for i, t in enumerate(texts):
        words = WORD.findall(t or "")
        covered = [False] * len(words)
        for start in range(len(words) - 19):
            passage = tuple(words[start:start + 20])
            if passage in seen:
                covered[start:start + 20] = [True] * 20
            seen.add(passage)
        expected[i] = (len(words), sum(covered), " ".join(w for w, c in zip(words, covered, strict=True) if not c))
    docs = make_docs(texts)
    for shard_bytes in (1 << 23, 2_000):
        got = rows_of(remove_repeats(docs, shard_bytes, shard_bytes), "n_words", "n_removed", "kept_text")
        assert got == expected
    cut = rows_of(cut_repeats(docs), "text", "rep")
    assert cut == {i: (texts[i] if not gone else kept, "x") for i, (n, gone, kept) in expected.items()
                   if not gone or gone < n}


def test_automaton_decides_which_passages_are_judged():
    passage = " ".join(f"word{i}" for i in range(20))
    shard = Shard(pa.table({"doc_id": [3, None, 2], "text": [f"{passage} c", f"a {passage}", f"b b {passage} {passage}"]}))
    nothing = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    phrases = recurring_phrases(shard, nothing[0])
    found = locate(shard, phrases)
    assert len(phrases) and sorted(found) == sorted(p % 20 + at for p in (phrases - 1) for at in (1, 23, 43, 63))
    judged = passages_around(shard, found)
    assert covered_words(shard, judged, *nothing).tolist() == [False] * 23 + [True] * 60 + [False]
    # Without the finds around the last document's passage, that passage stays.
    missed = passages_around(shard, found[found < 63])
    assert not covered_words(shard, missed, *nothing)[63:].any()


def test_repeats_in_rows_without_an_id(spark):
    passage = " ".join(f"word{i}" for i in range(20))
    docs = spark.createDataFrame([(None, passage), (None, None), (5, f"{passage} end")], "doc_id long, text string")
    got = {(r["doc_id"], r["n_removed"], r["kept_text"]) for r in remove_repeats(docs).collect()}
    assert got == {(None, 0, passage), (None, 0, ""), (5, 20, "end")}


def test_marks_never_rule_out_similar_sets(spark):
    rng = np.random.default_rng(5)
    rows = []
    for size in (1, 5, 40, 300, 5000):
        common = rng.integers(0, 2**64, size, dtype=np.uint64)
        for extra in (0, size // 8, size // 4):
            ours, theirs = (np.concatenate([common, rng.integers(0, 2**64, k, dtype=np.uint64)]) for k in (0, extra))
            rows.append(tuple((len(s), marks(s).tolist()) for s in (ours, theirs)))
    side = "struct<n_shingles:long,marks:array<long>>"
    pairs = spark.createDataFrame(rows, f"a {side}, b {side}")
    assert pairs.where(hopeful("a", "b", 80)).count() == len(rows)
    apart = [tuple((200, marks(rng.integers(0, 2**64, 200, dtype=np.uint64)).tolist()) for _ in "ab")]
    assert spark.createDataFrame(apart, f"a {side}, b {side}").where(hopeful("a", "b", 80)).count() == 0


def test_likely_texts_hold_all_that_are_wanted_and_few_others(spark):
    docs = spark.range(-5_000, 15_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"), F.lit(1).alias("bit"))
    docs = docs.unionByName(docs.where("doc_id = 7")).unionByName(spark.createDataFrame([(None, "x", 1)], "doc_id long, text string, bit int"))
    wanted = docs.where("doc_id % 5 = 2").select("doc_id")
    found = likely_texts(docs, wanted.unionByName(wanted))
    assert found.columns == ["doc_id", "text"]
    assert found.join(wanted.distinct(), "doc_id", "left_semi").count() == wanted.count()
    assert found.count() < 1.5 * wanted.count()
    assert likely_texts(docs, wanted.where("false")).count() == 0
