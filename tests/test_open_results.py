"""Jobs whose exact rows are open (seeded samples, streams): checked by their laws and brute force."""
import collections
import re

import duckdb
from pyspark.sql import functions as F

from partsline.plans import competitors
from partsline.streaming import jobs as streaming


def _latest_pages(folder, prefix):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT url, html, status FROM '{folder}/competitor_pages.parquet' WHERE starts_with(url, '{prefix}') "
        "QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, status DESC, "
        "final_url DESC NULLS LAST, html DESC NULLS LAST) = 1").fetchall()
    return {u: (h, s) for u, h, s in rows}


def _direct_site(folder):
    return duckdb.connect().execute(
        f"SELECT direct_base_url, direct_price_id FROM '{folder}/competitor_sites.parquet' "
        "WHERE direct_base_url IS NOT NULL").fetchall()[0]


def _shown_price(html, element_id):
    m = re.search(r'<div id="' + re.escape(element_id) + r'"><span>([^<]*)', html or "")
    return m.group(1).replace("&nbsp;", "\xa0").replace("&amp;", "&") if m else None


def test_direct_prices_sample_law(spark, sf001):
    base, element_id = _direct_site(sf001)
    df = competitors.competitor_direct_prices(spark, sf001, n=50, seed=3)
    rows = df.collect()
    pages = _latest_pages(sf001, base + "products/")
    for r in rows:
        html, status = pages[r.url]
        assert status == 200 and r.url == base + "products/" + r.product_number
        assert r.price == _shown_price(html, element_id) and r.price != ""
    assert len({r.product_number for r in rows}) == len(rows)
    again = {r.product_number for r in competitors.competitor_direct_prices(spark, sf001, n=50, seed=3).collect()}
    assert again == {r.product_number for r in rows}
    earlier = spark.createDataFrame([(r.product_number,) for r in rows], "product_number string")
    later = competitors.competitor_direct_prices(spark, sf001, n=50, seed=3, earlier=earlier).collect()
    assert not ({r.product_number for r in later} & {r.product_number for r in rows})


def test_price_matrix_sample_law(spark, sf001):
    sample = competitors.competitor_price_matrix(spark, sf001, k=5, seed=1)
    full = competitors.competitor_price_matrix_full(spark, sf001)
    price_list = spark.read.parquet(f"{sf001}/price_list.parquet")
    sizes = {r.brand: r.n for r in sample.groupBy("brand").agg(F.count("*").alias("n")).collect()}
    expected = {r.brand: min(5, r.n) for r in price_list.where("brand IS NOT NULL").groupBy("brand")
                .agg(F.count("*").alias("n")).collect()}
    assert sizes == expected
    assert sample.count() == sample.select("row_id").distinct().count()
    assert sample.exceptAll(full.join(sample.select("row_id"), "row_id", "left_semi")).count() == 0


def test_direct_offer_stream_brute_force(spark, sf001):
    base, element_id = _direct_site(sf001)
    got = {r.url: r for r in streaming.direct_offer_stream(spark, sf001).collect()}
    con = duckdb.connect()
    fetches = con.execute(f"SELECT url, html FROM '{sf001}/competitor_pages.parquet' "
                          f"WHERE starts_with(url, '{base}products/') AND status = 200").fetchall()
    prices = collections.defaultdict(set)
    for url, html in fetches:
        p = _shown_price(html, element_id)
        if p:
            prices[url].add(p)
    assert set(got) == set(prices)
    for url, r in got.items():
        assert r.price in prices[url] and r.product_number == url[len(base + "products/"):]


def test_product_stream_brute_force(spark, sf001):
    got = {r.request_url: r for r in streaming.product_scrape_stream(spark, sf001).collect()}
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT url, html FROM '{sf001}/store_pages.parquet' WHERE starts_with(url, "
        "'https://parts.example.com/shop/product?') AND status = 200").fetchall()
    qualifying = collections.defaultdict(set)
    for url, html in rows:
        if not re.search(r"<span[^>]*>[^<]*Login failed", html or ""):
            m = re.search(r"<td>Our Price:</td><td><span>([^<]+)", html or "")
            qualifying[url].add(m.group(1).strip() if m else None)
    assert set(got) == set(qualifying)
    for url, r in got.items():
        assert r.our_price in qualifying[url]


def test_quantiles_within_rank_error(spark, sf001):
    import math

    from partsline.plans.page_sql import QUOTE_PAGE_PRICES_SQL

    con = duckdb.connect()
    for t in ["competitor_pages", "competitor_sites"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    prices = collections.defaultdict(list)
    for site, price in con.execute(f"SELECT site, price FROM ({QUOTE_PAGE_PRICES_SQL}) WHERE price IS NOT NULL").fetchall():
        prices[site].append(price)
    got = {r.site: r for r in competitors.approx_quote_price_quantiles(spark, sf001).collect()}
    assert set(got) == set(prices)
    for site, values in prices.items():
        values.sort()
        n = len(values)
        assert got[site].n_prices == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, got[site].p50), (0.9, got[site].p90)):
            target = math.ceil(q * n)
            window = values[max(0, target - 1 - slack): target + slack]
            assert v in window


def test_price_position_against_brute_force(spark, sf001):
    import math

    from partsline.plans.page_sql import BEST_COMPETITOR_PRICE_PER_SKU_SQL

    con = duckdb.connect()
    for t in ["price_list", "competitor_pages", "competitor_sites"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    best = dict(con.execute(f"SELECT sku, best_price FROM ({BEST_COMPETITOR_PRICE_PER_SKU_SQL})").fetchall())
    ours = collections.defaultdict(dict)
    for brand, sku, text in con.execute("SELECT brand, sku, list_price FROM price_list "
                                        "WHERE brand IS NOT NULL AND sku IS NOT NULL").fetchall():
        cleaned = re.sub(r"[^0-9.]", "", text or "")
        try:
            p = float(cleaned)
        except ValueError:
            continue
        if p > 0:
            ours[brand][sku] = min(p, ours[brand].get(sku, p))
    want = {}
    for brand, skus in ours.items():
        pairs = [(p, best[s]) for s, p in skus.items() if best.get(s, 0) > 0]
        if pairs:
            want[brand] = (len(pairs), sum(a < b for a, b in pairs), sum(a > b for a, b in pairs),
                           sum(a == b for a, b in pairs), sorted(a / b for a, b in pairs))
    got = {r.brand: r for r in competitors.price_position_per_brand(spark, sf001).collect()}
    assert set(got) == set(want)
    for brand, (n, cheaper, dearer, equal, ratios) in want.items():
        r = got[brand]
        assert (r.n_skus, r.n_cheaper, r.n_dearer, r.n_equal) == (n, cheaper, dearer, equal)
        k = math.ceil(0.5 * n)
        slack = max(1, math.ceil(0.01 * n))
        assert any(abs(r.median_price_ratio - x) < 1e-9 for x in ratios[max(0, k - 1 - slack): k + slack])
