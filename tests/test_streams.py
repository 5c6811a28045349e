"""Streams over tables that are folders of files.  All rows are made up for the tests."""

import datetime

from partsline.sources.tables import CATALOG_SCHEMA, PAGES_SCHEMA
from partsline.streaming import jobs as streaming

AT = datetime.datetime(2026, 3, 1)


def test_direct_offers_of_a_table_in_many_files(spark, tmp_path):
    base = "https://direct.example/"
    sites = [("direct", None, base, "price-box", None)]
    spark.createDataFrame(sites, "site string, search_base_url string, direct_base_url string, direct_price_id string, quote_url_template string") \
        .write.parquet(f"{tmp_path}/competitor_sites.parquet")
    pages = [(f"{base}products/{k}", f"<div id=price-box><span>${k}</span></div>", 200, None, AT) for k in range(5)]
    table = f"{tmp_path}/competitor_pages.parquet"
    spark.createDataFrame(pages, PAGES_SCHEMA).repartition(3).write.parquet(table)
    # A later load beside the table, and a table of another name.
    for name, k in (("competitor_pages-2", 7), ("competitor_pagesets", 8)):
        page = (f"{base}products/{k}", f"<div id=price-box><span>${k}</span></div>", 200, None, AT)
        spark.createDataFrame([page], PAGES_SCHEMA).write.parquet(f"{tmp_path}/{name}.parquet")
    got = streaming.direct_offer_stream(spark, str(tmp_path)).collect()
    assert sorted((r["product_number"], r["price"]) for r in got) == [(str(k), f"${k}") for k in (0, 1, 2, 3, 4, 7)]


def test_products_of_a_table_in_many_files(spark, tmp_path):
    urls = [f"https://parts.example.com/shop/product?part={k}" for k in range(5)]
    rows = [(url, "<table><tr><td>Our Price:</td><td><span>$5</span></td></tr></table>", 200, None, AT) for url in urls]
    spark.createDataFrame(rows, PAGES_SCHEMA).repartition(3).write.parquet(f"{tmp_path}/full/store_pages.parquet")
    got = streaming.product_scrape_stream(spark, f"{tmp_path}/full").collect()
    assert sorted((r["request_url"], r["our_price"]) for r in got) == [(url, "$5") for url in urls]
    # No page has arrived yet.
    (tmp_path / "empty" / "store_pages.parquet").mkdir(parents=True)
    got = streaming.product_scrape_stream(spark, f"{tmp_path}/empty")
    assert got.columns == streaming.PRODUCT_STREAM_COLUMNS and got.collect() == []


def test_category_counts_of_a_table_in_many_files(spark, tmp_path):
    rows = [("Brakes", f"Kind {k % 2}", f"Part {k}", f"https://parts.example.com/shop/product?part={k}") for k in range(5)]
    spark.createDataFrame(rows, CATALOG_SCHEMA).repartition(3).write.parquet(f"{tmp_path}/crawled_urls.parquet")
    got = streaming.running_category_counts(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == [("Brakes", "Kind 0", 3), ("Brakes", "Kind 1", 2)]
