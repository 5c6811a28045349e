"""Pages and hits that jobs must not lose, and consecutive pairs over many slices.  All pages are made up."""

import datetime

from pyspark.sql import functions as F

from partsline.functions.html import first_text, is_login_failure, normalize_html
from partsline.operators.ordered import consecutive_pairs
from partsline.plans.competitors import SearchMatch, SiteConfig
from partsline.sources.tables import PAGES_SCHEMA

PRICE = '//tr[td[text()[contains(., "Price")]]]/td[2]/text()'


def test_badly_broken_pages(spark):
    cell = "<table><tr><td>Price<td>$5</table>"
    pages = {
        "deep": "<font>" * 5_000 + cell,
        "stray end tags": "<div><b><table><tr><td>Price</div></b><td>$5</table>",
        "long names": f"<{'x' * 1500}></a {'y' * 1500}=1>" + f"<p {'z' * 1500}=1>" + cell,
        "many attributes": "<p " + " ".join(f"a{i}=1" for i in range(10_500)) + ">" + cell,
        "entity": "<span>Login&#32;failed</span>" + cell,
    }
    df = spark.createDataFrame(list(pages.items()), "name string, html string").withColumn("n", normalize_html("html"))
    rows = {r["name"]: r for r in df.select("name", first_text("n.xml", PRICE).alias("price"), "n.error",
                                            is_login_failure("n.xml").alias("failed")).collect()}
    assert {k for k, r in rows.items() if r["price"] == "$5"} == set(pages) - {"many attributes"}
    assert [k for k, r in rows.items() if r["error"]] == ["many attributes"]
    assert [k for k, r in rows.items() if r["failed"]] == ["entity"]


def test_hits_outside_the_usual_folder_are_opened(spark):
    base, at = "https://search.example/", datetime.datetime(2026, 3, 1)
    hit = '<div id="productholder"><ul><li><div><a href="parts/2">x</a></div></li></ul></div>'
    offer = "<h1>Part</h1>"
    pages = spark.createDataFrame([(f"{base}isearch3?searchterm=S1", hit, 200, None, at), (f"{base}parts/2", offer, 200, None, at)],
                                  PAGES_SCHEMA)
    skus = spark.createDataFrame([("S1",)], "sku string")
    sites = spark.range(12_000).select(
        F.concat(F.lit("site"), "id").alias("site"), F.when(F.col("id") == 11_000, base).alias("search_base_url"),
        F.lit(None).cast("string").alias("direct_base_url"), F.lit(None).cast("string").alias("direct_price_id"))
    for materialize_hits in (False, True):
        match = SearchMatch(skus, pages, SiteConfig.of(sites), skus=skus, materialize_hits=materialize_hits)
        assert [(r["sku"], r["url"]) for r in match.rows().collect()] == [("S1", f"{base}parts/2")]
        assert match.errors().collect() == []


def test_every_consecutive_pair_once(spark):
    n = 120_000
    rows = spark.range(n, numPartitions=7).select(F.lit("k").alias("key"), (F.col("id") * 7919 % n).alias("at"),
                                                  F.lit("unused").alias("value"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        pairs = consecutive_pairs(rows, "key", ["at"], ["value"], slices=8).select("at", "previous_at")
        found = pairs.agg(F.count("*"), F.countDistinct("at"), F.min(F.col("at") - F.col("previous_at")),
                          F.max(F.col("at") - F.col("previous_at"))).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(found) == (n - 1, n - 1, 1, 1)
