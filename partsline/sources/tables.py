"""Input tables and their schemas.

A data folder holds one Parquet table per name.  Each reader selects only the
columns a job needs, so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRICE_LIST_COLUMNS = ["row_id", "brand", "sku", "description", "list_price", "upc",
                      "discontinued", "source_file", "loaded_at"]
PAGE_COLUMNS = ["url", "html", "status", "final_url", "fetched_at"]
CATALOG_COLUMNS = ["category", "sub_category", "product_name", "url"]
PRODUCT_COLUMNS = ["category", "sub_category", "product_name", "product_number", "msrp_price",
                   "our_price", "your_price", "in_stock_status", "url", "request_url"]

PAGES_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("final_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])
CATALOG_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CATALOG_COLUMNS])
PRODUCTS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in PRODUCT_COLUMNS])
ERRORS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("stage", "key", "message")])

# The header line of the crawled URL list, as the crawler wrote it.  A list read
# back without header handling carries this line as a data row.
CRAWLED_URLS_HEADER = ("Category Name", "Product Category", "Product Name", "URL")

TABLE_NAMES = ["price_list", "store_pages", "competitor_pages", "competitor_sites",
               "crawled_urls", "prior_products"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from the Parquet data folder ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def price_list(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_list")


def page_file(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of fetches, each with a ``fetch_id``: its place in the files, by which its page is found later."""
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("fetch_id")
    return spark.read.parquet(path).select(*PAGE_COLUMNS, place)


def page_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return page_file(spark, f"{folder.rstrip('/')}/{name}.parquet")


def store_pages(spark: SparkSession, folder: str) -> DataFrame:
    return page_table(spark, folder, "store_pages")


def competitor_pages(spark: SparkSession, folder: str) -> DataFrame:
    return page_table(spark, folder, "competitor_pages")


def competitor_sites(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "competitor_sites")


def crawled_urls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "crawled_urls").select(*CATALOG_COLUMNS)


def prior_products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "prior_products").select(*PRODUCT_COLUMNS)
