"""Relational operators against brute-force Python on small inputs with odd rows."""
import collections
import random

from pyspark.sql import functions as F

from partsline.operators.approx import heavy_hitters
from partsline.operators.counts import distinct_counts, insights_report
from partsline.operators.dedup import duplicate_flag, first_by_order
from partsline.operators.graph import connected_components, follow_chains, reachable
from partsline.operators.reshape import pivot_values
from partsline.operators.sampling import fixed_sample, stratified_sample
from partsline.plans.products import pending


def test_duplicate_flag_null_keys(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None), (5, None), (6, "c")], "id long, d string")
    got = {r.id: r.is_duplicate for r in duplicate_flag(df, "d").collect()}
    assert got == {1: True, 2: True, 3: False, 4: True, 5: True, 6: False}


def test_samples_exact_sizes(spark):
    rows = [(i, "big" if i % 3 else "small" if i < 10 else None) for i in range(300)]
    df = spark.createDataFrame(rows, "row_id long, brand string").repartition(7)
    s = stratified_sample(df, "brand", 5, "row_id", 1)
    sizes = collections.Counter(r.brand for r in s.collect())
    assert sizes == {"big": 5, "small": 4}
    again = {r.row_id for r in stratified_sample(df.repartition(3), "brand", 5, "row_id", 1).collect()}
    assert again == {r.row_id for r in s.collect()}
    assert fixed_sample(df, 50, "row_id", 7).count() == 50
    assert fixed_sample(df, 1000, "row_id", 7).count() == 300


def test_insights_report(spark):
    df = spark.createDataFrame([("a", "x"), ("a", None), (None, "y"), ("a", "x")], "category string, sub_category string")
    got = sorted((tuple(r) for r in insights_report(df).collect()), key=str)
    assert got == sorted([("a", "x", 2, False), (None, None, 4, True)], key=str)


def test_pending_anti_join(spark):
    todo = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "url string")
    prior = spark.createDataFrame([("a", None), (None, "z")], "request_url string, url string")
    got = sorted([r.url for r in pending(todo, prior).collect()], key=str)
    assert got == sorted(["b", "b", None], key=str)


def test_first_by_order_and_pivot(spark):
    df = spark.createDataFrame([("u", "c2", 2), ("u", "c1", 1), ("v", "c3", 5)], "url string, ctx string, o int")
    got = sorted(tuple(r) for r in first_by_order(df, "url", ["ctx"], ["o"]).collect())
    assert got == [("u", "c1"), ("v", "c3")]
    long = spark.createDataFrame([(1, "A", 1.0), (1, "B", 2.0), (2, "A", 3.0)], "k long, site string, p double")
    wide = pivot_values(long, "k", "site", "p", ["A", "B", "C"], "_Price")
    assert wide.columns == ["k", "A_Price", "B_Price", "C_Price"]
    assert sorted(tuple(r) for r in wide.collect()) == [(1, 1.0, 2.0, None), (2, 3.0, None, None)]


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_connected_components_brute_force(spark):
    rng = random.Random(3)
    edges = [(f"n{rng.randrange(60)}", f"n{rng.randrange(60)}") for _ in range(70)]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: (r.component, r.size) for r in connected_components(df).collect()}
    assert got == _union_find(edges)


def test_connected_components_long_path(spark):
    # a path of 300 nodes, numbered so that labels must travel far
    names = [f"p{i:04d}" for i in range(300)]
    order = names[::2] + names[1::2][::-1]
    edges = list(zip(order, order[1:]))
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {(r.component, r.size) for r in connected_components(df).collect()}
    assert got == {("p0000", 300)}


def test_consecutive_pairs_split_hot_key(spark):
    from partsline.operators.ordered import consecutive_pairs

    rng = random.Random(9)
    rows = [("hot", t, rng.choice("ab")) for t in range(400)] + [(f"k{i}", t, "a") for i in range(20) for t in range(3)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, t long, v string")
    got = sorted(tuple(r) for r in consecutive_pairs(df, "k", ["t"], ["v"], slices=8)
                 .select("k", "previous_t", "t", "previous_v", "v").collect())
    by_key = collections.defaultdict(list)
    for k, t, v in rows:
        by_key[k].append((t, v))
    want = sorted((k, a[0], b[0], a[1], b[1]) for k, seq in by_key.items()
                  for a, b in zip(sorted(seq), sorted(seq)[1:]))
    assert got == want


def test_follow_long_chain(spark):
    # one 500-hop chain ending at an unfetched url, plus a loop entered from a tail
    rows = [(f"u{i}", f"u{i + 1}") for i in range(500)] + [("t", "l1"), ("l1", "l2"), ("l2", "l3"), ("l3", "l1")]
    df = spark.createDataFrame(rows, "url string, next string")
    got = {r.url: (r.terminal_url, r.hops) for r in follow_chains(df).collect()}
    assert got["u0"] == ("u500", 500) and got["u499"] == ("u500", 1)
    assert got["t"] == (None, 4) and got["l2"] == (None, 3)


def test_follow_chains_and_reachable(spark):
    hops = spark.createDataFrame(
        [("a", "b"), ("b", "c"), ("c", None), ("x", "y"), ("y", "x"), ("p", "q"), ("s", None)],
        "url string, next string")
    got = {r.url: (r.terminal_url, r.hops) for r in follow_chains(hops).collect()}
    assert got == {"a": ("c", 2), "b": ("c", 1), "c": ("c", 0), "x": (None, 2), "y": (None, 2),
                   "p": ("q", 1), "s": ("s", 0)}
    edges = spark.createDataFrame([("h", "a"), ("a", "b"), ("b", "a"), ("c", "d")], "src string, dst string")
    sources = spark.createDataFrame([("h",)], "node string")
    assert sorted(r.node for r in reachable(edges, sources).collect()) == ["a", "b", "h"]


def test_heavy_hitters_bound(spark):
    rng = random.Random(5)
    values = ["hot"] * 3000 + [f"w{rng.randrange(50)}" for _ in range(4000)] + [f"u{i}" for i in range(3000)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "d string").repartition(6)
    exact = collections.Counter(values)
    n = len(values)
    got = {r.d: r.approx_rows for r in heavy_hitters(df, "d", 10, 1000).collect()}
    assert "hot" in got and len(got) == 10
    for d, c in got.items():
        assert abs(exact[d] - c) <= n * 4 / 1000


def test_distinct_counts(spark):
    rows = [("small", f"s{i % 40}") for i in range(400)] + [("big", f"b{i}") for i in range(5000)]
    df = spark.createDataFrame([*rows, (None, "x"), ("small", None), ("blank", None)], "g string, v string")
    got = {r.g: (r.n_rows, r.n_distinct) for r in distinct_counts(df, "g", "v").collect()}
    assert got == {"small": (401, 40), "big": (5000, 5000), "blank": (1, 0)}
