"""Spelling variants, ranked search and secrets, held against plain versions on small made-up documents."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest

from partsline.llm import credentials, search, spelling

ITEMS = "item_id long, text string"


def near(a, b):
    """Whether two words differ by exactly one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def plain_variants(texts):
    counts = Counter()
    for doc_id, text in enumerate(texts):
        for word, n in spelling.words_with_slips(doc_id, text):
            counts[word] += n
    counts = {w: n for w, n in counts.items() if n >= 2}
    neighbours = {w: [v for v in counts if near(w, v)] for w in counts}
    forms = {}
    for w, vs in neighbours.items():
        best = min(vs, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 10 * counts[w]:
            forms[w] = best
    rows = set()
    for w, n in counts.items():
        root = w
        while root in forms:
            root = forms[root]
        rows.add((w, forms.get(w), root, n, len(neighbours[w]), counts.get(forms.get(w))))
    return rows


def test_spelling_variants_equal_brute_force(make_docs):
    random = np.random.default_rng(3)
    stems = ["contents", "contented", "aaaaaaaa", "aaaaaaa", "überfälle", "ÜBERFALL", "banananana"]
    words = []
    for _ in range(400):
        word = stems[random.integers(len(stems))]
        at = int(random.integers(len(word)))
        words += [word[:at] + "abnst"[random.integers(5)] * int(random.integers(3)) + word[at + int(random.integers(2)):]] * 2
    texts = [" ".join(words), None, "", "Contents " * 300, "contents " * 40, "contints " * 20, "contintz contintz", "x" * 5000, "x" * 5000,
             "x" * 2500 + "y" + "x" * 2499, "x" * 2500 + "y" + "x" * 2499, "1234567 short words"]
    rows = [tuple(r) for r in spelling.spelling_variants(make_docs(texts)).collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == plain_variants(texts)
    assert any(form and root != form for _, form, root, *_ in rows)


def test_spelling_variants_of_no_documents(make_docs):
    assert spelling.spelling_variants(make_docs([])).collect() == []


def test_slips_lose_the_letter_that_the_checksum_names():
    kept = [w for d in range(300) for w, _ in spelling.words_with_slips(d, "Wonderful")]
    assert {len(w) for w in kept} == {8, 9}
    assert set(kept) <= {"wonderful"} | {"wonderful"[:k] + "wonderful"[k + 1:] for k in range(9)}


def plain_search(texts, items, best):
    terms = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def lowered(text):
        return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")

    docs = {i: Counter(terms.findall(lowered(t))) for i, t in enumerate(texts)}
    n_docs, size = sum(1 for d in docs.values() if d), sum(sum(d.values()) for d in docs.values())
    rows = set()
    for item, text in items:
        scores = {}
        for i, doc in docs.items():
            length = 50 + 50 * sum(doc.values()) * n_docs // size
            for term in set(terms.findall(lowered(text))) & set(doc):
                frequency = sum(1 for d in docs.values() if term in d)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency + 1)))
                scores[i] = scores.get(i, 0) + weight * (10**9 * doc[term] // (1000 * doc[term] + 20 * length))
        ranked = sorted((-s, i) for i, s in scores.items() if s > 0)[:best]
        rows |= {(item, k + 1, i, -s) for k, (s, i) in enumerate(ranked)}
    return rows


@pytest.mark.parametrize("item_bytes", [1 << 20, 40])
def test_search_equals_brute_force(spark, make_docs, item_bytes, monkeypatch):
    monkeypatch.setattr(search, "TEXT_BYTES", 200)
    random = np.random.default_rng(4)
    words = ["Tree", "tree", "trees", "Ölbaum", "ölbaum", "x9", "the", "a-b", "snake_case", "日本", "\t\n", "né,né"]
    texts = [" ".join(words[i] for i in random.integers(len(words), size=random.integers(1, 40))) for _ in range(60)]
    texts += [None, "", "...", *texts[:5], "tree " * 20_000]
    items = [(1, "a tree, THE tree"), (2, "Ölbaum 日本 snake"), (7, None), (8, ""), (9, "unheard")]
    found = search.search(make_docs(texts), spark.createDataFrame(items, ITEMS), best=7, item_bytes=item_bytes)
    assert {tuple(r) for r in found.collect()} == plain_search(texts, items, 7)


def test_search_without_items_or_documents(spark, make_docs):
    some = spark.createDataFrame([(1, "tree"), (None, "tree")], ITEMS)
    assert search.search(make_docs(["tree"]), spark.createDataFrame([], ITEMS)).collect() == []
    assert search.search(make_docs([]), some).collect() == []
    twice = spark.createDataFrame([(1, "tree"), (1, "house")], ITEMS)
    assert {r["doc_id"] for r in search.search(make_docs(["tree", "house", "rock", "rock"]), twice).collect()} == {0, 1}


# All keys and passwords below are made up for these tests.
def made_up_secrets(n, seed):
    random = np.random.default_rng(seed)

    def draw(letters, size):
        return "".join(letters[i] for i in random.integers(len(letters), size=size))

    texts = []
    for k in range(n):
        secret = [f'token = "{draw("0123456789abcdef", 40)}"', "AKIA" + draw("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 16),
                  draw("0123456789abcdef", 32)][k % 3]
        plain = [draw("abcdefghijklmnopqrstuvwxyz", 14), draw("0123456789", 16), f"www.{draw('abcdefghij', 9)}.example.com/page"]
        texts.append(f"some words and {plain[k % 3]} before {secret} and after {plain[(k + 1) % 3]}")
    return texts


def test_patterns_find_whole_matches():
    text = "PassWord: 'hunter22' token=abc secret = x AKIA" + "A1" * 8 + " " + "0af" * 8 + " api_key:\"k=/+.-_9\" paſſword=longenough"
    found = credentials.pattern_findings(text, credentials.candidates_of(text))
    assert [(credentials.KINDS[k], text[a:b]) for a, k, b in found] == [
        ("assign", "PassWord: 'hunter22"), ("access", "AKIA" + "A1" * 8), ("hex", "0af" * 8), ("assign", 'api_key:"k=/+.-_9')]


def test_network_recalls_held_out_secrets_and_leaves_words_alone(make_docs):
    network = credentials.train(credentials.labelled_candidates(make_docs(made_up_secrets(900, 1))))
    secrets, words = [], []
    for text in made_up_secrets(300, 2):
        candidates = credentials.candidates_of(text)
        for span, kinds in zip(candidates, credentials.kinds_at(credentials.pattern_findings(text, candidates), candidates), strict=True):
            (secrets if kinds else words).append((text[max(0, span[0] - 24):span[0]], text[span[0]:span[1]], text[span[1]:span[1] + 8]))
    assert (network.probabilities(secrets) >= network.thresholds).any(axis=1).mean() > 0.9
    assert (network.probabilities(words) >= network.thresholds).any(axis=1).mean() < 0.01


def test_network_is_trained_on_all_candidates(make_docs):
    texts = made_up_secrets(3000, 3)
    wanted = {text[a:b] for text in texts for a, b in credentials.candidates_of(text)}
    examples = credentials.labelled_candidates(make_docs(texts))
    assert {r["value"] for r in examples.select("value").collect()} == wanted
    assert examples.where(f"kinds = {1 << 2}").count() == 1000


def test_findings_of_odd_texts_and_without_training(make_docs):
    network = credentials.train([])
    texts = [None, "", "日本 token=abcdefg", "z" * 300_000, "token=abcdefg token=abcdefg"]
    rows = {r["doc_id"]: [(f["start"], f["kind"], f["end"]) for f in r["findings"]]
            for r in credentials.find_secrets(make_docs(texts), network).collect()}
    assert rows == {0: [], 1: [], 2: [(3, 0, 16)], 3: [], 4: [(0, 0, 13), (14, 0, 27)]}
    assert credentials.find_secrets(make_docs([]), network).collect() == []


def test_secret_digests_of_documents(spark, tmp_path, make_docs):
    make_docs(["x token = abcdef12 y", None, "AKIA" + "B" * 16]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in credentials.document_secrets(spark, str(tmp_path)).collect()}
    assert [(rows[i]["n_assign"], rows[i]["n_access"], rows[i]["n_hex"], rows[i]["spans"]) for i in range(3)] == [
        (1, 0, 0, "assign:2:18"), (0, 0, 0, ""), (0, 1, 0, "access:0:20")]
    assert rows[0]["base_sha256"] == hashlib.sha256(b"assign:2:18").hexdigest()
