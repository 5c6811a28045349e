"""The store refresh: from CSV to CSV, discover the catalog and scrape the products that are still missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partsline.operators.counts import insights_report
from partsline.plans.catalog import CatalogWalk
from partsline.plans.products import ProductScrape
from partsline.session import materialize, work_dir
from partsline.sources import tables
from partsline.sources.batches import BatchTable
from partsline.sources.csv_io import read_csv, write_csv
from partsline.sources.tables import CATALOG_COLUMNS, PRODUCT_COLUMNS, PRODUCTS_SCHEMA


def product_table(spark: SparkSession, path: str) -> BatchTable:
    """The products that all runs so far have scraped, as CSV."""
    return BatchTable(spark, path, PRODUCTS_SCHEMA, fmt="csv")


def refresh_store(spark: SparkSession, store_pages: DataFrame, products_path: str, output: str,
                  earlier: DataFrame | None = None) -> DataFrame:
    """Bring the store's CSV files up to date with its fetched pages; returns the whole products table.

    ``output`` gets ``catalog`` (every product link of the store), ``errors`` (pages and links that could not be followed or
    read) and the reports ``catalog_insights`` and ``product_insights``, all replaced.  Products of the catalog that the table at
    ``products_path`` lacks are appended to it; a first run starts it with the rows of ``earlier``, if given.  A run that was
    stopped, or is repeated over the same pages, adds nothing twice.
    """
    products = product_table(spark, products_path)
    if earlier is not None and not products.commits():
        products.append(earlier, "earlier")
    walk = CatalogWalk(store_pages)
    write_csv(walk.catalog(), f"{output}/catalog")
    catalog = read_csv(spark, f"{output}/catalog", names=CATALOG_COLUMNS)
    scrape = ProductScrape(catalog, store_pages, products.read())
    # The scraped rows are fixed first: the errors and the table itself are read afterwards.
    found, errors = materialize(scrape.products()), materialize(scrape.errors())
    write_csv(walk.errors().unionByName(errors).dropDuplicates(["stage", "key"]), f"{output}/errors")
    if not found.isEmpty():
        products.append(found)
    write_csv(insights_report(catalog), f"{output}/catalog_insights")
    write_csv(insights_report(products.read()), f"{output}/product_insights")
    return products.read()


def run_store_refresh(spark: SparkSession, store_pages: str, products: str, output: str, earlier: str | None = None) -> None:
    """``refresh_store`` with paths: fetched pages (Parquet), the products table, the output folder and an earlier CSV."""
    first = None if earlier is None else read_csv(spark, earlier, names=PRODUCT_COLUMNS)
    refresh_store(spark, tables.page_file(spark, store_pages), products, output, first)


def store_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The products table after a refresh that starts from the products of an earlier run, kept as CSV."""
    out = work_dir(spark, "store-refresh")
    write_csv(tables.prior_products(spark, folder), f"{out}/earlier")
    earlier = read_csv(spark, f"{out}/earlier", names=PRODUCT_COLUMNS)
    return refresh_store(spark, tables.store_pages(spark, folder), f"{out}/products", out, earlier)


# Reference SQL (DuckDB dialect): how many rows the products table has for each requested URL.  The earlier rows stay; every
# other catalog URL with a counting page has one more.
def store_refresh_sql(catalog_sql: str) -> str:
    """Requested URL, number of rows, from the SQL of the catalog."""
    return f"""
WITH catalog AS ({catalog_sql}),
page AS (SELECT url, arg_max(status, fetched_at) AS status, arg_max(html, fetched_at) AS html FROM store_pages GROUP BY url),
done AS (SELECT DISTINCT coalesce(request_url, url) AS url FROM prior_products)
SELECT nullif(request_url, '') AS request_url, count(*) AS n FROM (
  SELECT request_url FROM prior_products
  UNION ALL
  SELECT DISTINCT c.url FROM catalog c JOIN page p ON c.url = p.url
  WHERE p.status = 200 AND NOT coalesce(regexp_matches(p.html, '<span[^>]*>[^<]*Login failed'), false)
    AND c.url NOT IN (SELECT url FROM done WHERE url IS NOT NULL))
GROUP BY 1
"""
