"""End-to-end jobs on a small store built by the test, with odd rows."""
import datetime as dt

import pytest
from partsline.plans.competitors import SearchMatch, SiteConfig
from partsline.plans.products import ProductScrape
from partsline.sources.tables import PAGES_SCHEMA, PRODUCTS_SCHEMA
from partsline.streaming.jobs import run_product_scrape_stream

B = "https://parts.example.com/shop/"
T0 = dt.datetime(2026, 3, 1)


def page(url, html, status=200, final=None, minutes=0):
    return (url, html, status, final, T0 + dt.timedelta(minutes=minutes))


# A small shop made up for the tests: home, category, listing and product pages.
HOME = ('<div id=ProductCategories><table><tr><td>All</td></tr><tr><td><ul>'
        '<li><div><a href="browse?c=1"> Brakes </a></div><li><div><a href="browse?s=other">Other</a></div>'
        '<li><div><a href="browse?c=2">other</a></div><li><div><a>Broken</a></div></ul></td></tr></table></div>')
CAT1 = ('<table class=BrowseContent><tr><td><img src=x></td><td><a href="browse?s=7">Pads</a></td></tr>'
        '<tr><td></td><td><a href="browse?s=8">Rotors</a></td></tr></table>')
LISTING_7 = ('<div class=Border><a href="browse?s=7&amp;page=2">Last</a></div>'
             '<div class=ProductHeader><a href="product?pn=A-1"> Red <b>pad</b></a></div>')
PAGE_7_2 = '<div class=ProductHeader><a href="product?pn=A-2">Blue pad</a></div><div class=ProductHeader><a>x</a></div>'
OTHER = '<div class=ProductHeader><a href="product?pn=O%252F1">Odd </a></div>'
PRODUCT = ('<table><tr><td>MSRP Price:</td><td><span>$12.00</span></td></tr><tr><td>Our Price:</td><td><span>$11.00'
           '</span></td></tr><tr><td>Your Price:</td><td> $10.00 </td></tr><tr><td>Not In Stock</td></tr></table>')


@pytest.fixture(scope="module")
def store(spark):
    rows = [
        page(B, HOME), page(B + "browse?c=1", CAT1), page(B + "browse?c=2", "<span>Login failed</span>"),
        page(B + "browse?s=7", LISTING_7), page(B + "browse?s=7&page=1", LISTING_7, minutes=5),
        page(B + "browse?s=7&page=2", PAGE_7_2), page(B + "browse?s=other", OTHER),
        page(B + "browse?s=8", "gone", status=404),
        page(B + "product?pn=A-1", PRODUCT, minutes=1), page(B + "product?pn=A-1", "old", minutes=0),
        page(B + "product?pn=A-2", PRODUCT, final=B + "product?pn=A-3"),
    ]
    return spark.createDataFrame(rows, PAGES_SCHEMA)


def test_product_scrape_resumes(spark, store):
    listed = spark.createDataFrame(
        [("Category Name", "Product Category", "Product Name", "URL"), ("Brakes", "Pads", "Red pad", B + "product?pn=A-1"),
         ("Brakes", "Pads", "Blue pad", B + "product?pn=A-2"), ("Brakes", "Pads", "Gone", B + "product?pn=Z"),
         ("Brakes", "Pads", "Blue pad", B + "product?pn=A-2")],
        "category string, sub_category string, product_name string, url string")
    empty = spark.createDataFrame([], PRODUCTS_SCHEMA)
    first = ProductScrape(listed, store, empty)
    rows = {r.request_url: r for r in first.products().collect()}
    assert set(rows) == {B + "product?pn=A-1", B + "product?pn=A-2"}
    a1 = rows[B + "product?pn=A-1"]
    assert (a1.msrp_price, a1.our_price, a1.your_price, a1.in_stock_status) == ("$12.00", "$11.00", "$10.00", "Not In Stock")
    assert rows[B + "product?pn=A-2"].url == B + "product?pn=A-3"
    assert rows[B + "product?pn=A-2"].product_number == "A-3"
    assert [r.key for r in first.errors().collect()] == [B + "product?pn=Z"]
    second = ProductScrape(listed, store, first.all_products())
    assert second.products().count() == 0


def test_product_stream_restart_adds_nothing(spark, store, tmp_path):
    src = tmp_path / "pages"
    store.write.parquet(str(src / "store_pages.parquet"))
    schema = PAGES_SCHEMA
    out, ckpt = str(tmp_path / "products"), str(tmp_path / "ckpt")
    for _ in range(2):
        stream = spark.readStream.schema(schema).parquet(str(src / "store_pages.parquet"))
        run_product_scrape_stream(stream, out, str(tmp_path / "errors"), ckpt)
    got = spark.read.parquet(out)
    assert got.count() == got.select("request_url").distinct().count() == 2


def test_search_match_law(spark):
    S = "https://search.example.net/"
    sites = spark.createDataFrame([("Srch", "https://q/{}", S, None, None)],
                                  "site string, quote_url_template string, search_base_url string, "
                                  "direct_base_url string, direct_price_id string")
    pl = spark.createDataFrame([(1, "AB-1"), (2, "AB-1"), (3, None), (4, "CD")], "row_id long, sku string")

    def offer(part, sku):
        return (f"<div id=maincontent><main><div><h1>T</h1></div></main></div><div id=variant-info-wrap><div><h5>"
                f"<span>P</span><span>{part}</span><span>S</span><span>{sku}</span></h5><div><div></div><div><div>$9"
                f"</div></div></div></div></div>")
    hits = '<div id=productholder><ul><li><div><a href="item/1">a</a></div><li><div><a href="item/2">b</a></div></ul></div>'
    pages = spark.createDataFrame([
        page(S + "isearch3?searchterm=AB-1", hits), page(S + "isearch3?searchterm=CD", hits),
        page(S + "item/1", offer("ab-1", "AB-1 ")), page(S + "item/2", offer("AB-1", "Z")),
    ], PAGES_SCHEMA)
    rows = {(r.sku, r.url): r.matched for r in SearchMatch(pl, pages, SiteConfig.of(sites)).rows().collect()}
    assert rows == {("AB-1", S + "item/1"): False, ("AB-1", S + "item/2"): True,
                    ("CD", S + "item/1"): False, ("CD", S + "item/2"): False}


def test_search_match_stream_handles_late_and_out_of_order_pages(spark, tmp_path):
    from partsline.streaming.jobs import read_offer_rows, run_search_match_stream

    S = "https://search.example.net/"
    sites = spark.createDataFrame([("Srch", "https://q/{}", S, None, None)],
                                  "site string, quote_url_template string, search_base_url string, "
                                  "direct_base_url string, direct_price_id string")
    pl = spark.createDataFrame([(1, "AB-1"), (2, "CD")], "row_id long, sku string")

    def offer(sku):
        return (f"<div id=variant-info-wrap><div><h5><span>P</span><span>x</span><span>S</span><span>{sku}</span>"
                f"</h5></div></div>")
    hits = '<div id=productholder><ul><li><div><a href="item/1">a</a></div></ul></div>'
    arrivals = [
        [page(S + "item/1", offer("AB-1"), minutes=5)],                      # offer before any search
        [page(S + "isearch3?searchterm=AB-1", hits, minutes=1)],            # search arrives later
        [page(S + "item/1", offer("CD"), minutes=9)],                        # newer offer page changes the match
        [page(S + "item/1", offer("AB-1"), minutes=7),                       # late, older fetch: must not win
         page(S + "isearch3?searchterm=CD", hits, minutes=2)],
    ]
    src, out = tmp_path / "src", str(tmp_path / "out")
    cfg = SiteConfig.of(sites)
    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(1).write.parquet(str(src / f"b{i}"))
        stream = spark.readStream.schema(PAGES_SCHEMA).parquet(str(src / "b*"))
        run_search_match_stream(spark, stream, pl, cfg, out, str(tmp_path / "ckpt"))
    got = {(r.sku, r.url): r.matched for r in read_offer_rows(spark, out).collect()}
    assert got == {("AB-1", S + "item/1"): False, ("CD", S + "item/1"): True}


def test_direct_offers_keep_a_single_space(spark):
    from partsline.plans.competitors import direct_offers

    D = "https://direct.example.org/"
    sites = spark.createDataFrame([("Dir", "https://q/{}", None, D, "pm")],
                                  "site string, quote_url_template string, search_base_url string, "
                                  "direct_base_url string, direct_price_id string")
    pages = spark.createDataFrame([
        page(D + "products/A", '<div id="pm"><span>$9.75</span></div>'),
        page(D + "products/B", '<div id="pm"><span> </span></div>'),
        page(D + "products/C", '<div id="pm"><span></span></div>'),
        page(D + "products/D", '<div id="other"><span>$1</span></div>'),
        page(D + "products/E", '<div id="pm"><span>$2</span></div>', status=404),
    ], PAGES_SCHEMA)
    numbers = spark.createDataFrame([(n,) for n in "ABCDEF"], "product_number string")
    got = {r.product_number: r.price for r in direct_offers(numbers, pages, SiteConfig.of(sites)).collect()}
    assert got == {"A": "$9.75", "B": " "}
