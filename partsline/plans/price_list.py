"""Jobs over the distributor price list: names, duplicates, ingest, prices, SKUs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsline.functions.text import disambiguate_name, fill_url_template, normalize_sku, parse_price, strip_text
from partsline.operators.dedup import duplicate_counts, duplicate_flag, duplicate_rows
from partsline.sources import tables
from partsline.sources.tables import PRICE_LIST_COLUMNS

CONTENT_COLUMNS = ["brand", "sku", "description", "list_price", "upc", "discontinued"]
# A competitor table longer than this is not a site list: it is neither
# broadcast nor read on the driver.
MAX_SITES = 10_000


# ------------------------------------------------------------ product names --
def rename_duplicates(price_list: DataFrame) -> DataFrame:
    """Add ``modified_name``: a shared description gets ' - <sku>' appended.

    A description is shared when more than one row has exactly that text (NULL
    equal to NULL).  A shared description or SKU that is NULL gives NULL.  Names
    can still collide when description and SKU both repeat; the audit lists them.
    """
    flagged = duplicate_flag(price_list, "description", "_dup")
    return (flagged.withColumn("modified_name", disambiguate_name("description", "sku", F.col("_dup")))
            .drop("_dup"))


def unique_product_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every price-list row with a product name that tells duplicates apart."""
    return rename_duplicates(tables.price_list(spark, folder).select(*PRICE_LIST_COLUMNS))


def run_unique_product_names(spark: SparkSession, folder: str, output: str) -> None:
    """Write the renamed price list to ``output``, replacing earlier output."""
    unique_product_names(spark, folder).write.mode("overwrite").parquet(output)


def name_collision_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Product names that still occur on two or more rows after renaming."""
    renamed = rename_duplicates(tables.price_list(spark, folder).select("row_id", "sku", "description"))
    return duplicate_counts(renamed.select("modified_name"), "modified_name")


def duplicate_description_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptions on more than one price-list line, with counts."""
    return duplicate_counts(tables.price_list(spark, folder).select("description"), "description")


def duplicate_description_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every price-list row whose description another row shares (NULLs shared too)."""
    return duplicate_rows(tables.price_list(spark, folder).select(*PRICE_LIST_COLUMNS), "description")


# ------------------------------------------------------------------- ingest --
def searchable(price_list: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into (rows with a searchable SKU, quarantine of NULL or blank SKUs)."""
    ok = F.coalesce(strip_text("sku") != "", F.lit(False))
    return price_list.where(ok), price_list.where(~ok)


def price_list_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The price list with identifiers as text, minus lines that cannot be searched."""
    loaded, _ = searchable(tables.price_list(spark, folder).select(*PRICE_LIST_COLUMNS))
    return loaded


def run_price_list_ingest(spark: SparkSession, folder: str, output: str) -> None:
    """Write ``loaded`` and ``quarantine`` tables under ``output``."""
    loaded, quarantine = searchable(tables.price_list(spark, folder).select(*PRICE_LIST_COLUMNS))
    loaded.write.mode("overwrite").parquet(f"{output}/loaded")
    quarantine.write.mode("overwrite").parquet(f"{output}/quarantine")


def dedup_price_list(price_list: DataFrame) -> DataFrame:
    """One row per distinct content tuple (NULL equal to NULL).

    Keeps the smallest row_id, the number of copies and the sorted distinct
    source files.  Grouping treats NULLs as equal, and every aggregate combines
    partially, so a tuple repeated across millions of lines stays cheap.
    """
    return (price_list.groupBy(*CONTENT_COLUMNS)
            .agg(F.min("row_id").alias("row_id"), F.count(F.lit(1)).alias("n_copies"),
                 F.array_sort(F.collect_set("source_file")).alias("source_files"))
            .select("row_id", *CONTENT_COLUMNS, "n_copies", "source_files"))


def price_list_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The price list with lines repeated across source files collapsed."""
    return dedup_price_list(tables.price_list(spark, folder))


def run_price_list_dedup(spark: SparkSession, folder: str, output: str) -> None:
    price_list_dedup(spark, folder).write.mode("overwrite").parquet(output)


def parse_list_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's price text as a number (NULL when it does not parse)."""
    pl = tables.price_list(spark, folder)
    return pl.select("row_id", "list_price", parse_price("list_price").alias("price"))


# --------------------------------------------------------------------- SKUs --
def distinct_skus(price_list: DataFrame) -> DataFrame:
    return price_list.select("sku").where(F.col("sku").isNotNull()).distinct()


def quote_urls(skus: DataFrame, sites: DataFrame) -> DataFrame:
    """Quote-page URL of every SKU at every site: (sku, site, normalized_sku, quote_url).

    Every SKU pairs with every site, which is the output asked for; it grows as
    SKUs times sites.  The site list is a handful of rows, so after a size
    check it is broadcast and the SKUs are never shuffled.
    """
    from partsline.operators.broadcast import broadcast_if_small

    site_cols = broadcast_if_small(sites.select("site", "quote_url_template"), MAX_SITES)
    return (skus.crossJoin(site_cols)
            .select("sku", "site", normalize_sku("sku").alias("normalized_sku"),
                    fill_url_template("quote_url_template", normalize_sku("sku")).alias("quote_url")))


def quote_url_list(spark: SparkSession, folder: str) -> DataFrame:
    """The quote-page URL of every price-list SKU at every competitor site."""
    skus = distinct_skus(tables.price_list(spark, folder))
    return quote_urls(skus, tables.competitor_sites(spark, folder))


def sku_variant_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs written differently that normalize to one SKU (and so share quote URLs)."""
    pl = tables.price_list(spark, folder).where(F.col("sku").isNotNull()).select("sku")
    per_sku = pl.groupBy("sku").agg(F.count(F.lit(1)).alias("k"))
    return (per_sku.groupBy(normalize_sku("sku").alias("normalized_sku"))
            .agg(F.array_sort(F.collect_list("sku")).alias("variants"),
                 F.sum("k").cast("long").alias("n_rows"))
            .where(F.size("variants") > 1))


# ------------------------------------------------------------ reference SQL --
# Plain SQL statements of what the jobs above return, over tables registered
# under their own names.  Tests run them in DuckDB and compare results.
UNIQUE_PRODUCT_NAMES_SQL = """
SELECT p.row_id, p.brand, p.sku, p.description, p.list_price, p.upc, p.discontinued,
       p.source_file, p.loaded_at,
       CASE WHEN d.n > 1 THEN p.description || ' - ' || p.sku ELSE p.description END AS modified_name
FROM price_list p
JOIN (SELECT description, count(*) AS n FROM price_list GROUP BY description) d
  ON p.description IS NOT DISTINCT FROM d.description
"""

NAME_COLLISION_AUDIT_SQL = """
WITH d AS (SELECT description, count(*) AS n FROM price_list GROUP BY description),
r AS (SELECT CASE WHEN d.n > 1 THEN p.description || ' - ' || p.sku ELSE p.description END AS modified_name
      FROM price_list p JOIN d ON p.description IS NOT DISTINCT FROM d.description)
SELECT modified_name, count(*) AS n FROM r WHERE modified_name IS NOT NULL
GROUP BY modified_name HAVING count(*) > 1
"""

DUPLICATE_DESCRIPTION_COUNTS_SQL = """
SELECT description, count(*) AS n FROM price_list WHERE description IS NOT NULL
GROUP BY description HAVING count(*) > 1
"""

DUPLICATE_DESCRIPTION_ROWS_SQL = """
SELECT p.row_id, p.brand, p.sku, p.description, p.list_price, p.upc, p.discontinued,
       p.source_file, p.loaded_at
FROM price_list p
JOIN (SELECT description, count(*) AS n FROM price_list GROUP BY description) d
  ON p.description IS NOT DISTINCT FROM d.description
WHERE d.n > 1
"""

PRICE_LIST_INGEST_SQL = """
SELECT row_id, brand, sku, description, list_price, upc, discontinued, source_file, loaded_at
FROM price_list
WHERE sku IS NOT NULL
  AND regexp_replace(sku, '^[\\s\\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+|[\\s\\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+$', '', 'g') <> ''
"""

PRICE_LIST_DEDUP_SQL = """
SELECT min(row_id) AS row_id, brand, sku, description, list_price, upc, discontinued,
       count(*) AS n_copies, list_sort(list_distinct(list(source_file))) AS source_files
FROM price_list
GROUP BY brand, sku, description, list_price, upc, discontinued
"""

PARSE_LIST_PRICES_SQL = """
SELECT row_id, list_price,
       TRY_CAST(nullif(regexp_replace(list_price, '[^0-9.]', '', 'g'), '') AS DOUBLE) AS price
FROM price_list
"""

QUOTE_URL_LIST_SQL = """
SELECT s.sku, c.site, replace(replace(s.sku, '-', ''), ' ', '') AS normalized_sku,
       replace(c.quote_url_template, '{}', replace(replace(s.sku, '-', ''), ' ', '')) AS quote_url
FROM (SELECT DISTINCT sku FROM price_list WHERE sku IS NOT NULL) s CROSS JOIN competitor_sites c
"""

SKU_VARIANT_COLLISIONS_SQL = """
WITH s AS (SELECT sku, count(*) AS k FROM price_list WHERE sku IS NOT NULL GROUP BY sku)
SELECT replace(replace(sku, '-', ''), ' ', '') AS normalized_sku,
       list_sort(list(sku)) AS variants, CAST(sum(k) AS BIGINT) AS n_rows
FROM s GROUP BY 1 HAVING count(*) > 1
"""


# -------------------------------------------------------------- estimates --
def approx_distinct_skus_per_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct SKUs per brand, counted exactly, with row counts."""
    from partsline.operators.counts import distinct_counts

    counts = distinct_counts(tables.price_list(spark, folder), "brand", "sku")
    return counts.withColumnRenamed("n_distinct", "approx_distinct_skus")


def approx_top_descriptions(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` most repeated descriptions with approximate counts: the hot keys of the price list."""
    from partsline.operators.approx import heavy_hitters

    return heavy_hitters(tables.price_list(spark, folder).select("description"), "description", k)
