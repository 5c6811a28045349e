"""Product pages: details, the resumable scrape, and reports on the URL list.

The scrape reads the crawled product-URL list, skips URLs an earlier run
already did (an anti join on the URL as requested), and extracts details from
the latest counting fetch of each remaining URL.  URLs without a counting page
go to an errors table; the job carries on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsline.functions.html import first_text, is_login_failure
from partsline.functions.text import product_number_from_url, repair_latin1_mojibake
from partsline.operators.counts import group_counts, insights_report
from partsline.operators.dedup import drop_header_rows, first_by_order
from partsline.plans.catalog import CatalogWalk
from partsline.plans.selectors import STORE, StoreProfile
from partsline.sources import tables
from partsline.sources.pages import (effective_url, latest_counting_pages, latest_fetch_outcome,
                                     no_page_reason, pages_with_prefix, with_xml)
from partsline.sources.tables import CRAWLED_URLS_HEADER, PRODUCT_COLUMNS

DETAIL_COLUMNS = ["request_url", "url", "product_number", "msrp_price", "our_price",
                  "your_price", "in_stock_status"]


def product_fields(pages: DataFrame, profile: StoreProfile = STORE) -> DataFrame:
    """Add product details extracted from ``xml`` (needs url, final_url, xml).

    request_url is the URL as requested, url the URL after redirects; the
    product number comes from the latter.  Values are stripped; no match is NULL.
    """
    return pages.select(
        "*",
        F.col("url").alias("request_url"),
        effective_url().alias("_url"),
    ).select(
        *[c for c in pages.columns if c != "url"], "request_url",
        F.col("_url").alias("url"),
        product_number_from_url("_url").alias("product_number"),
        first_text("xml", profile.msrp_price).alias("msrp_price"),
        first_text("xml", profile.our_price).alias("our_price"),
        first_text("xml", profile.your_price).alias("your_price"),
        first_text("xml", profile.in_stock).alias("in_stock_status"),
    )


def details_of(store_pages: DataFrame, profile: StoreProfile = STORE) -> DataFrame:
    """Details of the latest counting fetch of every product URL."""
    pages = latest_counting_pages(pages_with_prefix(store_pages, profile.product_prefix)).where("counts")
    return product_fields(pages, profile).select(*DETAIL_COLUMNS)


def product_details(spark: SparkSession, folder: str) -> DataFrame:
    """Product number, three prices and stock text of every store product page."""
    return details_of(tables.store_pages(spark, folder))


# ------------------------------------------------------------ the URL list --
def listed_urls(crawled: DataFrame) -> DataFrame:
    """The crawled URL list without header lines repeated as data."""
    return drop_header_rows(crawled, CRAWLED_URLS_HEADER)


def done_urls(prior: DataFrame) -> DataFrame:
    """URLs an earlier scrape finished: the requested URL, else the stored URL."""
    return prior.select(F.coalesce("request_url", "url").alias("url")).where(F.col("url").isNotNull())


def pending(crawled: DataFrame, prior: DataFrame) -> DataFrame:
    """List rows whose URL the earlier scrape did not do; repeats and NULL URLs stay."""
    done = done_urls(prior).distinct()
    return crawled.join(done, crawled["url"].eqNullSafe(done["url"]), "left_anti")


def scrape_todo(crawled: DataFrame, prior: DataFrame) -> DataFrame:
    """One request per URL still to scrape, with the context of one of its list rows."""
    rows = pending(crawled.where(F.col("url") != "URL"), prior).where(F.col("url").isNotNull())
    return first_by_order(rows, "url", ["category", "sub_category", "product_name"],
                          ["category", "sub_category", "product_name"])


class ProductScrape:
    """The resumable scrape of listed product URLs."""

    def __init__(self, crawled: DataFrame, store_pages: DataFrame, prior: DataFrame,
                 profile: StoreProfile = STORE):
        self.todo = scrape_todo(crawled, prior)
        self.pages = latest_counting_pages(store_pages, self.todo)
        self.outcomes = latest_fetch_outcome(store_pages, self.todo)
        self.prior = prior
        self.profile = profile

    def products(self) -> DataFrame:
        good = self.pages.where("counts")
        extracted = product_fields(good, self.profile).select(*DETAIL_COLUMNS)
        return (self.todo.withColumnRenamed("url", "request_url")
                .join(extracted, "request_url")
                .select(*PRODUCT_COLUMNS))

    def errors(self) -> DataFrame:
        joined = self.todo.select("url").join(self.outcomes.select("url", "status", "login_failed", "counts"), "url", "left")
        message = F.when(F.col("status").isNull(), F.lit("no fetched page")).otherwise(no_page_reason())
        return (joined.select(F.lit("product").alias("stage"), F.col("url").alias("key"), message.alias("message"))
                .where("message is not null"))

    def all_products(self) -> DataFrame:
        """The products table after this run: earlier rows plus the appended ones."""
        return self.prior.select(*PRODUCT_COLUMNS).unionByName(self.products())

    def all_categories(self) -> DataFrame:
        """Category and sub-category of every row of ``all_products``, found without reading page content."""
        new = self.todo.join(self.outcomes.where("counts").select("url"), "url", "left_semi")
        return self.prior.select("category", "sub_category").unionByName(new.select("category", "sub_category"))


def _scrape(spark: SparkSession, folder: str) -> ProductScrape:
    return ProductScrape(tables.crawled_urls(spark, folder), tables.store_pages(spark, folder),
                         tables.prior_products(spark, folder))


def product_scrape(spark: SparkSession, folder: str) -> DataFrame:
    """Details of listed product URLs not done by an earlier run."""
    return _scrape(spark, folder).products()


def product_scrape_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Listed URLs still to do that have no counting page, with the reason."""
    return _scrape(spark, folder).errors()


def insights_over_products(spark: SparkSession, folder: str) -> DataFrame:
    """Total and per-category row counts of the products table after a scrape run."""
    return insights_report(_scrape(spark, folder).all_categories())


def run_product_scrape(spark: SparkSession, folder: str, products_path: str, output: str) -> None:
    """Append new product rows to ``products_path``; write insights and errors under ``output``.

    Resuming is the anti join against what ``products_path`` already holds, so
    a rerun after a stop repeats no finished URL.
    """
    from partsline.sources.csv_io import scan_or_empty
    from partsline.sources.tables import PRODUCTS_SCHEMA

    done = scan_or_empty(spark, products_path, PRODUCTS_SCHEMA, fmt="parquet")
    scrape = ProductScrape(tables.crawled_urls(spark, folder), tables.store_pages(spark, folder), done)
    new_rows = scrape.products()
    new_rows.write.mode("append").parquet(products_path)
    scrape.errors().write.mode("overwrite").parquet(f"{output}/errors")
    insights_report(spark.read.parquet(products_path)).write.mode("overwrite").parquet(f"{output}/insights")


# ------------------------------------------------------------- URL reports --
def pending_product_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the URL list that an interrupted scrape still has to do."""
    crawled = listed_urls(tables.crawled_urls(spark, folder))
    return pending(crawled, tables.prior_products(spark, folder))


def distinct_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One request per listed URL, with how often it is listed and one row's context."""
    crawled = listed_urls(tables.crawled_urls(spark, folder)).where(F.col("url").isNotNull())
    ctx = F.min(F.struct("category", "sub_category", "product_name")).alias("c")
    return (crawled.groupBy("url").agg(F.count(F.lit(1)).alias("n_listed"), ctx)
            .select("url", "n_listed", "c.category", "c.sub_category", "c.product_name"))


def product_number_from_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The decoded product number of every distinct listed URL."""
    urls = listed_urls(tables.crawled_urls(spark, folder)).select("url").where(F.col("url").isNotNull())
    return urls.distinct().select("url", product_number_from_url("url").alias("product_number"))


def missing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Listed URLs with no usable page (not fetched, bad status, login failure), for a re-crawl."""
    urls = (listed_urls(tables.crawled_urls(spark, folder)).select("url")
            .where(F.col("url").isNotNull()).distinct())
    outcome = latest_fetch_outcome(tables.store_pages(spark, folder), urls).select("url", "status", "login_failed", "counts")
    return urls.join(outcome, "url", "left").select("url", no_page_reason("_").alias("reason")).where("reason is not null")


def crawl_insights_report(spark: SparkSession, folder: str) -> DataFrame:
    """Total and per-category row counts of the crawled product-URL list."""
    return insights_report(listed_urls(tables.crawled_urls(spark, folder)))


def product_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Scraped products per category and sub-category (NULL keys not counted)."""
    return group_counts(tables.prior_products(spark, folder), ["category", "sub_category"])


def product_name_encoding_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct product name of the URL list with its Latin-1 mojibake undone."""
    names = (tables.crawled_urls(spark, folder).select("product_name")
             .where(F.col("product_name").isNotNull()).distinct())
    fixed = repair_latin1_mojibake("product_name")
    return names.select("product_name", fixed["repaired"].alias("repaired"),
                        fixed["changed"].alias("changed"))


def redirected_product_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Product pages served from another URL, and whether the product number changed."""
    details = details_of(tables.store_pages(spark, folder)).where(F.col("url") != F.col("request_url"))
    requested = product_number_from_url("request_url")
    return details.select("request_url", "url", requested.alias("requested_number"), "product_number",
                          (requested == F.col("product_number")).alias("same_product"))


def price_change_log(spark: SparkSession, folder: str, profile: StoreProfile = STORE) -> DataFrame:
    """Consecutive fetches of a product page whose displayed 'Our Price' differs.

    Identical fetches count once, told by a hash of the page.  Extraction runs per fetch; the ordering
    by fetch time is done by ``consecutive_pairs``, which splits a URL with
    very many fetches over several tasks.
    """
    from partsline.operators.ordered import consecutive_pairs

    fetches = (pages_with_prefix(tables.store_pages(spark, folder), profile.product_prefix)
               .where(F.col("status") == 200))
    parsed = with_xml(fetches)
    priced = (parsed.where(~is_login_failure("xml"))
              .select("url", "fetched_at", first_text("xml", profile.our_price).alias("our_price"),
                      F.xxhash64("html", "final_url").alias("_tie")).distinct())
    pairs = consecutive_pairs(priced, "url", ["fetched_at", "_tie"], ["our_price"])
    return (pairs.where(~F.col("our_price").eqNullSafe(F.col("previous_our_price")))
            .select("url", "previous_fetched_at", "fetched_at", "previous_our_price", "our_price"))


# ------------------------------------------------- catalog against the list --
def stock_status_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog products per category, sub-category and stock text of their current page."""
    store = tables.store_pages(spark, folder)
    catalog = CatalogWalk(store).catalog()
    details = details_of(store).select(F.col("request_url").alias("url"), "in_stock_status")
    return (catalog.join(details, "url")
            .groupBy("category", "sub_category", "in_stock_status")
            .agg(F.count(F.lit(1)).alias("n")))


def stale_catalog_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Listed URLs the current catalog no longer links to, with how often each is listed."""
    crawled = tables.crawled_urls(spark, folder).where((F.col("url") != "URL") & F.col("url").isNotNull())
    catalog_urls = CatalogWalk(tables.store_pages(spark, folder)).catalog().select("url")
    return (crawled.join(catalog_urls, "url", "left_anti")
            .groupBy("url").agg(F.count(F.lit(1)).alias("n_listed")))


def new_catalog_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog product URLs missing from the earlier crawled list, with their link counts."""
    crawled = tables.crawled_urls(spark, folder).select("url").where(F.col("url").isNotNull())
    catalog = CatalogWalk(tables.store_pages(spark, folder)).catalog().select("url")
    return (catalog.join(crawled, "url", "left_anti")
            .groupBy("url").agg(F.count(F.lit(1)).alias("n_links")))


# ------------------------------------------------------------ reference SQL --
# Plain SQL statements of what the jobs above return (DuckDB dialect), over
# tables registered under their own names.  Tests compare the jobs with them.
_NOT_HEADER = """NOT (category IS NOT DISTINCT FROM 'Category Name'
      AND sub_category IS NOT DISTINCT FROM 'Product Category'
      AND product_name IS NOT DISTINCT FROM 'Product Name'
      AND url IS NOT DISTINCT FROM 'URL')"""

CRAWL_INSIGHTS_REPORT_SQL = f"""
WITH l AS (SELECT * FROM crawled_urls WHERE {_NOT_HEADER})
SELECT NULL::VARCHAR AS category, NULL::VARCHAR AS sub_category, count(*) AS n, true AS is_total FROM l
UNION ALL
SELECT category, sub_category, count(*) AS n, false AS is_total FROM l
WHERE category IS NOT NULL AND sub_category IS NOT NULL GROUP BY category, sub_category
"""

PENDING_PRODUCT_URLS_SQL = f"""
SELECT category, sub_category, product_name, url FROM crawled_urls c
WHERE {_NOT_HEADER}
  AND NOT EXISTS (SELECT 1 FROM prior_products p
                  WHERE coalesce(p.request_url, p.url) IS NOT DISTINCT FROM c.url)
"""

PRODUCT_CATEGORY_COUNTS_SQL = """
SELECT category, sub_category, count(*) AS n FROM prior_products
WHERE category IS NOT NULL AND sub_category IS NOT NULL GROUP BY category, sub_category
"""

MISSING_PAGES_SQL = f"""
WITH u AS (SELECT DISTINCT url FROM crawled_urls WHERE {_NOT_HEADER} AND url IS NOT NULL),
l AS (SELECT url, arg_max(status, fetched_at) AS status,
             bool_or(regexp_matches(html, '<span[^>]*>[^<]*Login failed')) FILTER (WHERE fetched_at = mx) AS lf
      FROM (SELECT *, max(fetched_at) OVER (PARTITION BY url) AS mx FROM store_pages) GROUP BY url)
SELECT u.url,
       CASE WHEN l.url IS NULL THEN 'not_fetched'
            WHEN l.status <> 200 THEN 'status_' || l.status
            ELSE 'login_failed' END AS reason
FROM u LEFT JOIN l ON u.url = l.url
WHERE l.url IS NULL OR l.status <> 200 OR coalesce(l.lf, false)
"""

_LATIN1_BYTES = ("from_hex(array_to_string(list_transform(string_split(product_name, ''), "
                 "lambda ch: printf('%02x', ord(ch))), ''))")
PRODUCT_NAME_ENCODING_REPAIR_SQL = rf"""
WITH d AS (SELECT DISTINCT product_name FROM crawled_urls WHERE product_name IS NOT NULL),
x AS (SELECT product_name,
             coalesce(list_bool_and(list_transform(string_split(product_name, ''), lambda ch: ord(ch) <= 255)), true)
             AND regexp_matches(product_name, '[\x{{80}}-\x{{ff}}]') AS candidate FROM d),
y AS (SELECT product_name, CASE WHEN candidate THEN TRY(decode({_LATIN1_BYTES})) END AS fixed FROM x)
SELECT product_name, coalesce(fixed, product_name) AS repaired, fixed IS NOT NULL AS changed FROM y
"""
