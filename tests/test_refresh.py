"""Tables that grow batch by batch, the store refresh and its shell command, and price rules, on made-up rows."""

import datetime
import os
from collections import Counter

import duckdb
import pytest

from partsline import __main__ as shell
from partsline.plans import competitors, page_sql, prices, products, refresh
from partsline.sources import pages as fetched
from partsline.sources import tables
from partsline.sources.batches import BatchTable
from partsline.sources.tables import PAGES_SCHEMA, PRODUCTS_SCHEMA

STORE = "https://parts.example.com/shop/"
NIGHT = datetime.datetime(2026, 3, 1)


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_only_complete_batches_count(spark, tmp_path, monkeypatch, fmt):
    rows = spark.createDataFrame([("1", "a,\n\"b\""), ("2", None)], "id string, text string")
    table = BatchTable(spark, str(tmp_path / "table"), rows.schema, fmt)
    assert table.read().collect() == []
    table.append(rows, "first")
    table.append(rows, "first")
    assert sorted(table.read().collect()) == sorted(rows.collect())

    with monkeypatch.context() as stopped:
        # The run ends when all data files are written, but before the batch is committed.
        stopped.setattr(BatchTable, "_commit", lambda self, name: (_ for _ in ()).throw(KeyboardInterrupt))
        for write in (table.append, table.replace):
            with pytest.raises(KeyboardInterrupt):
                write(rows, "second")
    assert table.read().count() == 2
    table.append(rows, "second")
    assert table.read().count() == 4
    table.replace(table.read().where("id = '1'"), "third")
    assert [r["id"] for r in table.read().collect()] == ["1", "1"]
    assert table.has("third") and not table.has("second")
    if fmt == "csv":
        lines = [line for folder, _, names in os.walk(tmp_path) for name in names if name.endswith(".csv")
                 for line in open(os.path.join(folder, name), encoding="utf-8")]
        assert lines.count("id,text\n") == 1


def test_refresh_from_the_shell_adds_nothing_twice(spark, sf001, tmp_path):
    earlier, out = str(tmp_path / "earlier.csv"), str(tmp_path / "out")
    prior = spark.read.parquet(f"{sf001}/prior_products.parquet")
    prior.toPandas().to_csv(earlier, index=False)
    words = ["run_store_refresh", f"store_pages={sf001}/store_pages.parquet", f"products={tmp_path}/products", f"output={out}",
             f"earlier={earlier}"]
    shell.main(words)
    table = refresh.product_table(spark, f"{tmp_path}/products")
    once = Counter(map(tuple, table.read().collect()))
    shell.main(words)
    assert Counter(map(tuple, table.read().collect())) == once
    con = duckdb.connect()
    for name in ("store_pages", "prior_products"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{sf001}/{name}.parquet'")
    wanted = dict(con.execute(refresh.store_refresh_sql(page_sql.CATALOG_DISCOVERY_SQL)).fetchall())
    found = Counter()
    for row, n in once.items():
        found[row[-1]] += n
    assert found == wanted
    assert not Counter(tuple(v or None for v in r) for r in prior.select(*PRODUCTS_SCHEMA.fieldNames()).collect()) - once
    assert {"catalog", "errors", "catalog_insights", "product_insights"} <= set(os.listdir(out))


def test_offers_found_again_are_stored_once(spark, sf001, tmp_path):
    counts = []
    for _ in range(2):
        competitors.run_competitor_search_match(spark, sf001, str(tmp_path))
        counts.append([spark.read.parquet(f"{tmp_path}/{name}/data/*").count() for name in ("matched_offers", "unmatched_offers")])
    assert counts[0] == counts[1] and min(counts[0]) > 0


def test_unreadable_pages_are_errors_and_scraped_once_mended(spark):
    url = STORE + "product?pn=1"
    cell = "<table><tr><td>Our Price:</td><td><span>$5</span></td></tr><tr><td>Stock<br>In Stock</td></tr></table>"
    broken = "<p " + " ".join(f"a{i}=1" for i in range(10_000)) + ">" + cell
    listed = spark.createDataFrame([("c", "s", "n", url)], tables.CATALOG_SCHEMA)
    none = spark.createDataFrame([], PRODUCTS_SCHEMA)
    pages = spark.createDataFrame([(url, broken, 200, None, NIGHT)], PAGES_SCHEMA)
    scrape = products.ProductScrape(listed, pages, none)
    assert scrape.products().collect() == []
    assert [tuple(r) for r in scrape.errors().collect()] == [("product", url, "unreadable page")]
    mended = spark.createDataFrame([(url, cell, 200, None, NIGHT + datetime.timedelta(1))], PAGES_SCHEMA)
    scrape = products.ProductScrape(listed, pages.unionByName(mended), none)
    assert [(r["our_price"], r["in_stock_status"]) for r in scrape.products().collect()] == [("$5", "In Stock")]
    assert scrape.errors().collect() == []


def test_login_failure_split_by_markup_is_one_everywhere(spark):
    bad = ["<span>Login<!-- > --> failed</span>", "<span>Lo</i>gin failed</span>", "<span>Login&#32;failed</span>"]
    pages = spark.createDataFrame([(str(i), html, 200, None, NIGHT) for i, html in enumerate([*bad, "<span>Login</span> failed"])], PAGES_SCHEMA)
    for outcome in (fetched.latest_counting_pages, fetched.latest_fetch_outcome):
        assert {r["url"] for r in outcome(pages).where("login_failed").collect()} == {"0", "1", "2"}


def test_pages_read_late_are_the_same(spark, sf001, monkeypatch):
    def details():
        return sorted(map(tuple, products.product_details(spark, sf001).collect()), key=str)

    early = details()
    monkeypatch.setattr(fetched, "LATE_READING_BYTES", 0)
    assert details() == early
    monkeypatch.setattr(fetched, "BROADCAST_BYTES", 0)
    assert details() == early
    plan = fetched.latest_fetch(tables.store_pages(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan and "Aggregate" not in plan


def test_price_history_ignores_file_order_and_repeats(spark):
    def page(price):
        return f'<span class="price">{price}</span>'

    nights = [NIGHT + datetime.timedelta(k) for k in range(4)]
    rows = [("u", page("$5"), 200, None, nights[2]), ("u", page("$7"), 200, None, nights[0]), ("u", page("$6"), 200, None, nights[0]),
            ("u", page("Call"), 200, None, nights[1]), ("u", page("$1"), 404, None, nights[3]), ("v", page("$9"), 200, None, nights[0])]
    followed = spark.createDataFrame([("A-1", "s", "u", False), ("A1", "s", "u", False), ("B", "s", "w", False)],
                                     "sku string, site string, url string, offer boolean")
    for fetches in (rows, rows[::-1] + rows):
        history = prices.price_history(followed, spark.createDataFrame(fetches, PAGES_SCHEMA)).collect()
        assert sorted(tuple(r)[:1] + tuple(r)[3:] for r in history) == [
            (sku, *rest) for sku in ("A-1", "A1") for rest in ((nights[0], 6.0, None), (nights[2], 5.0, 6.0))]


def test_prices_end_in_99(spark):
    cases = {12.99: 12.99, 13.0: 13.99, 12.995: 13.99, 0.0: 0.99, 0.99: 0.99, 1e15: 1e15 + 0.99, 1e25: 1e25, None: None}
    df = spark.createDataFrame([(p,) for p in cases], "p double").select("p", prices.end_in_99(prices.F.col("p")).alias("q"))
    assert {r["p"]: r["q"] for r in df.collect()} == cases


def test_copies_of_a_line_change_only_its_row_ids(spark):
    columns = "row_id long, brand string, sku string, description string, list_price string, upc string, discontinued string"
    lines = [(1, "b", "s", "x", "$129.50", None, "N"), (2, "b", "s", "y", "129.50", "1", None), (3, "b", "s", None, "Call", "1", "N"),
             (4, None, "s", "z", "1", "2", "Y")]
    for copies, ids in (([], [1, 2]), ([(9, *lines[0][1:])], [1, 2, 9])):
        found = prices.conflicting_fields(spark.createDataFrame(lines + copies, columns)).collect()
        assert [tuple(r) for r in found] == [("b", "s", "description", 2, ids)]
