"""Page jobs find the fetched pages of their SKUs, and parse them once."""

from pyspark.sql import functions as F

from partsline.functions.html import anchor_links, anchors, string_value
from partsline.plans import competitors, crawl, models, prices
from partsline.plans.price_list import quote_urls
from partsline.sources import tables


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_fetched_quote_pages_are_those_of_all_quote_urls(spark):
    sites = spark.createDataFrame([("a", "http://a/?q={}"), ("b", "http://a/{}/x/{}.html"), ("c", "http://c/all"), ("d", "{}"),
                                   (None, "http://a/?q={}&n=1"), ("e", None)], "site string, quote_url_template string")
    skus = spark.createDataFrame([("A-1",), ("A 1",), ("A1&n=1",), ("--",), ("é😀",), ("1/x/1",)], "sku string")
    urls = ["http://a/?q=A1", "http://a/?q=A1&n=1", "http://a/?q=", "http://a//x/.html", "http://a/A1/x/A1.html", "http://a/A1/x/A2.html",
            "http://c/all", "A1", "", "http://a/?q=é😀", "http://a/1/x/1/x/1/x/1.html", "http://a/?q=A-1", "http://a/", None]
    pages = spark.createDataFrame([(u,) for u in urls + urls[:3]], "url string")
    found = competitors.fetched_quote_pages(skus, pages, sites)
    wanted = quote_urls(skus, sites).select("sku", "site", F.col("quote_url").alias("url")).join(pages.distinct(), "url")
    assert sorted(map(str, found.collect())) == sorted(map(str, wanted.select("sku", "site", "url").collect()))
    assert wanted.count() > 15


def test_quote_prices_are_parsed_once(spark, sf001):
    skus = tables.price_list(spark, sf001).select("sku").distinct()
    quoted = competitors.sku_site_prices(skus, tables.competitor_pages(spark, sf001), tables.competitor_sites(spark, sf001))
    assert plan_of(quoted).count("XPathStringEvaluator") == 1


def test_string_value_tells_empty_from_missing(spark):
    pages = spark.createDataFrame([(0, "<p><b>x<i>y</i></b></p>"), (1, "<p><b/></p>"), (2, "<p/>"), (3, None)], "id int, xml string")
    found = pages.select("id", string_value("xml", "//b").alias("v"))
    assert {r["id"]: r["v"] for r in found.collect()} == {0: "xy", 1: "", 2: None, 3: None}
    assert plan_of(found).count("XPathStringEvaluator") == 1


def test_anchor_links_are_those_of_the_anchors(spark):
    page = spark.createDataFrame([('<ul><a href="1" data-text="x"/><a/><a href=""/></ul>',), ("<ul/>",), (None,)], "xml string")
    rows = page.select(anchor_links("xml", "//a").alias("links"), F.transform(anchors("xml", "//a"), lambda a: a["href"]).alias("hrefs")).collect()
    assert [r["links"] for r in rows] == [r["hrefs"] for r in rows] == [["1", ""], [], None]


def test_search_hits_leave_the_text_of_links_alone(spark, sf001):
    hits = competitors.search_match(spark, sf001).hits
    assert plan_of(hits).count("XPathListEvaluator") == 1


def test_match_model_reads_its_rows_once(spark, sf001):
    assert "_normalize_series" not in plan_of(models.offer_match_model(spark, sf001))


def test_fetch_plan_meets_the_wanted_urls_once(spark, sf001):
    assert "Join LeftSemi" not in plan_of(crawl.fetch_plan(spark, sf001)).split("Aggregate [url")[1]


def test_only_fetched_pages_are_followed(spark, sf001):
    fetches = tables.competitor_pages(spark, sf001)
    followed = prices.followed_urls(spark, sf001, fetches)
    assert followed.join(fetches, "url", "left_anti").isEmpty()
    assert not followed.where("offer").isEmpty() and not followed.where("not offer").isEmpty()
