"""The next crawl: every page that the catalog and the price list call for and that is still missing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsline.plans import page_sql
from partsline.plans.catalog import CatalogWalk
from partsline.plans.competitors import SiteConfig, direct_candidates, search_pages
from partsline.plans.price_list import QUOTE_URL_LIST_SQL, distinct_skus, quote_urls
from partsline.plans.selectors import COMPETITORS
from partsline.sources import tables
from partsline.sources.pages import latest_fetch_outcome, no_page_reason


def wanted_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (kind, url) of all pages that the store walk, the price list and earlier products lead to."""
    sites, pages = tables.competitor_sites(spark, folder), tables.competitor_pages(spark, folder)
    skus, cfg = distinct_skus(tables.price_list(spark, folder)), SiteConfig.of(sites)
    walk = CatalogWalk(tables.store_pages(spark, folder))

    def of(kind: str, rows: DataFrame, url: Column | str = "url") -> DataFrame:
        return rows.select(F.lit(kind).alias("kind"), (F.col(url) if isinstance(url, str) else url).alias("url"))

    parts = [of("catalog", spark.range(1), F.lit(walk.profile.base_url)), of("catalog", walk.categories), of("catalog", walk.subcategories),
             of("catalog", walk.listing_requests, "page_url"), of("product", walk.catalog()),
             of("quote", quote_urls(skus, sites), "quote_url")]
    if cfg.search_base_url is not None:
        parts += [of("search", skus, F.concat(F.lit(cfg.search_base_url + COMPETITORS.search_path), "sku")),
                  of("offer", search_pages(pages, cfg), F.explode("hit_urls"))]
    if cfg.direct_base_url is not None:
        numbers = direct_candidates(tables.prior_products(spark, folder))
        parts.append(of("direct", numbers, F.concat(F.lit(cfg.direct_base_url + COMPETITORS.direct_path), "product_number")))
    return reduce(DataFrame.unionByName, parts).where("url is not null").distinct()


def fetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Requests for the next crawl: (kind, url, reason) of every wanted URL without a usable page.

    Kinds are the store's ``catalog`` pages and ``product`` pages, and competitors' ``quote``, ``search``, ``offer`` and ``direct``
    pages.  All of them are held against one table of outcomes, the latest fetch of each URL wherever it was fetched.
    """
    wanted = wanted_urls(spark, folder)
    pages = tables.store_pages(spark, folder).unionByName(tables.competitor_pages(spark, folder))
    # The pages are fewer than the wanted URLs, so they are not held against these before their outcome is known.
    outcomes = latest_fetch_outcome(pages).select("url", "status", "login_failed", "counts")
    return wanted.join(outcomes, "url", "left").select("kind", "url", no_page_reason("_").alias("reason")).where("reason is not null")


def run_fetch_plan(spark: SparkSession, folder: str, output: str) -> None:
    """Write the request list to ``output``, replacing an earlier one."""
    fetch_plan(spark, folder).write.mode("overwrite").parquet(output)


# Reference SQL (DuckDB dialect), from the statements of the lists that it combines.
FETCH_PLAN_SQL = f"""
WITH w AS (
  SELECT 'catalog' AS kind, '{page_sql.STORE}' AS url
  UNION SELECT 'catalog', url FROM ({page_sql.CATEGORY_LINKS_SQL})
  UNION SELECT 'catalog', url FROM ({page_sql.SUBCATEGORY_LINKS_SQL})
  UNION SELECT 'catalog', page_url FROM ({page_sql.EXPAND_LISTING_PAGES_SQL})
  UNION SELECT 'product', url FROM ({page_sql.CATALOG_DISCOVERY_SQL})
  UNION SELECT 'quote', quote_url FROM ({QUOTE_URL_LIST_SQL})
  UNION SELECT 'search', search_base_url || 'isearch3?searchterm=' || sku FROM price_list, competitor_sites
  UNION SELECT 'offer', unnest(hit_urls) FROM ({page_sql.SEARCH_RESULTS_SQL})
  UNION SELECT 'direct', direct_base_url || 'products/' || product_number FROM prior_products, competitor_sites
        WHERE product_number <> ''),
pages AS (SELECT url, html, status, final_url, fetched_at FROM store_pages
          UNION ALL SELECT url, html, status, final_url, fetched_at FROM competitor_pages),
p AS ({page_sql.latest("pages")})
SELECT w.kind, w.url, CASE WHEN p.url IS NULL THEN 'not_fetched' WHEN p.status <> 200 THEN 'status_' || p.status ELSE 'login_failed' END AS reason
FROM w LEFT JOIN p ON w.url = p.url
WHERE w.url IS NOT NULL AND (p.url IS NULL OR p.status <> 200 OR {page_sql.login_failed("p.html")})
"""
