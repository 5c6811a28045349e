"""Prices side by side: competitor prices over time, store against price list, conflicting lines, and our sales prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsline.functions.html import first_text, is_login_failure, string_value
from partsline.functions.text import parse_price
from partsline.operators.ordered import consecutive_pairs
from partsline.plans import page_sql
from partsline.plans.competitors import SearchMatch, SiteConfig, best_competitor_price_per_sku, fetched_quote_pages
from partsline.plans.price_list import PARSE_LIST_PRICES_SQL, QUOTE_URL_LIST_SQL, distinct_skus, rename_duplicates
from partsline.plans.products import product_details
from partsline.plans.selectors import COMPETITORS
from partsline.session import materialize
from partsline.sources import tables
from partsline.sources.csv_io import write_csv
from partsline.sources.pages import with_xml


# ------------------------------------------------------------------ history --
def followed_urls(spark: SparkSession, folder: str, fetches: DataFrame) -> DataFrame:
    """(sku, site, url, offer): the quote pages of every SKU among ``fetches``, and the offer pages that were verified to show it."""
    sites, price_list = tables.competitor_sites(spark, folder), tables.price_list(spark, folder)
    quotes = fetched_quote_pages(distinct_skus(price_list), fetches, sites).withColumn("offer", F.lit(False))
    cfg = SiteConfig.of(sites)
    if cfg.search_base_url is None:
        return quotes
    matched = SearchMatch(price_list, tables.competitor_pages(spark, folder), cfg).rows().where("matched")
    return quotes.unionByName(matched.select("sku", F.lit(cfg.search_site).alias("site"), "url", F.lit(True).alias("offer")))


def price_history(followed: DataFrame, fetches: DataFrame) -> DataFrame:
    """Every price that the followed pages showed, with the one before it.

    Prices are read and ordered once per page, whatever number of SKUs follows it.  Of several prices at one moment the lowest
    counts, so neither repeated deliveries nor the order of files matter.  ``consecutive_pairs`` spreads a page with very many
    fetches over several tasks.
    """
    urls = followed.select("url", "offer").distinct()
    shown = with_xml(fetches.where("status = 200").select("url", "html", "fetched_at").join(urls, "url")).where(~is_login_failure("xml"))
    text = F.when(F.col("offer"), first_text("xml", COMPETITORS.offer_price, strip=False)).otherwise(
        string_value("xml", COMPETITORS.quote_price))
    # Missing prices go after the minimum, which ignores them; a condition before it would parse every page again.
    prices = materialize(shown.select(F.struct("url", "offer").alias("page"), "fetched_at", parse_price(text).alias("price"))
                         .groupBy("page", "fetched_at").agg(F.min("price").alias("price")).where("price is not null"))
    before = consecutive_pairs(prices, "page", ["fetched_at"], ["price"]).select("page", "fetched_at", "previous_price")
    history = prices.join(before, ["page", "fetched_at"], "left").select("page.*", "fetched_at", "price", "previous_price")
    return followed.join(history, ["url", "offer"]).select("sku", "site", "url", "fetched_at", "price", "previous_price")


def offer_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Competitor prices over time per SKU, site and page, from the first fetches and the nightly ones."""
    fetches = tables.competitor_pages(spark, folder).unionByName(tables.page_table(spark, folder, "competitor_refetches"))
    return price_history(materialize(followed_urls(spark, folder, fetches)), fetches)


# ----------------------------------------------------------- reconciliation --
def reconcile(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Part numbers of price-list ``lines`` (sku, list_price) and store ``products`` (product_number, our_price), side by side.

    Both sides are reduced to a row per part number before they meet, so a number on very many lines stays one row.
    """
    def side(rows: DataFrame, number: str, price: str, count: str, name: str) -> DataFrame:
        return (rows.where(F.col(number) != "").groupBy(F.col(number).alias("part_number"))
                .agg(F.count("*").alias(count), F.min(parse_price(price)).alias(name)))

    listed = side(lines, "sku", "list_price", "n_lines", "list_price")
    stored = side(products, "product_number", "our_price", "n_store_pages", "store_price")
    status = F.when(F.col("n_store_pages").isNull(), "list_only").when(F.col("n_lines").isNull(), "store_only").otherwise("both")
    return listed.join(stored, "part_number", "full").select(
        "part_number", status.alias("status"), F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce("n_store_pages", F.lit(0)).alias("n_store_pages"), "list_price", "store_price",
        (F.col("store_price") - F.col("list_price")).alias("difference"))


def store_list_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Parts that only the store or only the price list has, and how far their lowest prices lie apart on the rest."""
    return reconcile(tables.price_list(spark, folder), product_details(spark, folder))


# ---------------------------------------------------------------- conflicts --
def conflicting_fields(price_list: DataFrame) -> DataFrame:
    """Parts (brand, sku) whose lines disagree on a field: how many values it has, and the lines that have one.

    Prices are compared as numbers, everything else as exact text; a missing value disagrees with nothing.
    """
    fields = {"list_price": parse_price("list_price").cast("string")} | {c: F.col(c) for c in ("description", "upc", "discontinued")}
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("field"), value.alias("value")) for name, value in fields.items()]))
    part = ["brand", "sku", "field"]
    return (price_list.where("brand is not null and sku is not null").select("brand", "sku", "row_id", values.alias("v"))
            .select("brand", "sku", "row_id", "v.*").where("value is not null")
            .groupBy(*part).agg(F.count_distinct("value").alias("n_values"), F.array_sort(F.collect_list("row_id")).alias("row_ids"))
            .where("n_values > 1"))


def price_list_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Parts whose lines in the merged price list disagree on price, description, UPC or discontinued state."""
    return conflicting_fields(tables.price_list(spark, folder))


# -------------------------------------------------------------- sales prices --
def end_in_99(price: Column) -> Column:
    """The smallest amount ending in .99 that is not below ``price``, judged in decimals.

    Amounts of 10^20 and more, which have no cents as doubles, stay as they are.
    """
    exact = price.try_cast("decimal(38,17)")
    return F.coalesce((F.ceil(exact - F.lit("0.99").cast("decimal(2,2)")) + F.lit("0.99").cast("decimal(2,2)")).cast("double"), price)


def sales_prices(price_list: DataFrame, best: DataFrame) -> DataFrame:
    """Price-list lines still sold, priced at the lower of list price and best competitor price (``sku``, ``best_price``)."""
    sold = price_list.where("discontinued is null or discontinued != 'Y'").select(
        "row_id", "brand", "sku", "description", parse_price("list_price").alias("list_price"))
    priced = rename_duplicates(sold).join(best.select("sku", F.col("best_price").alias("competitor_price")), "sku", "left")
    return priced.select("row_id", "brand", "sku", "description", "list_price", "competitor_price",
                         end_in_99(F.least("list_price", "competitor_price")).alias("sale_price"), "modified_name")


def sales_price_list(spark: SparkSession, folder: str) -> DataFrame:
    """The sales price list: lines still sold, with prices ending in .99 and distinct names."""
    return sales_prices(tables.price_list(spark, folder), best_competitor_price_per_sku(spark, folder))


def run_sales_price_list(spark: SparkSession, folder: str, output: str) -> None:
    """Write the sales price list to ``output`` as CSV with a header, replacing an earlier one."""
    write_csv(sales_price_list(spark, folder), output)


# ------------------------------------------------------------ reference SQL --
# What the jobs above return (DuckDB dialect), from the statements of the jobs that they build on.
def _number(text: str) -> str:
    return f"TRY_CAST(nullif(regexp_replace({text}, '[^0-9.]', '', 'g'), '') AS DOUBLE)"


STORE_LIST_RECONCILIATION_SQL = f"""
WITH l AS (SELECT sku AS part_number, count(*) AS n, min({_number("list_price")}) AS price FROM price_list WHERE sku <> '' GROUP BY sku),
s AS (SELECT product_number AS part_number, count(*) AS n, min({_number("our_price")}) AS price
      FROM ({page_sql.PRODUCT_DETAILS_SQL}) WHERE product_number <> '' GROUP BY product_number)
SELECT part_number, CASE WHEN s.n IS NULL THEN 'list_only' WHEN l.n IS NULL THEN 'store_only' ELSE 'both' END AS status,
       coalesce(l.n, 0) AS n_lines, coalesce(s.n, 0) AS n_store_pages, l.price AS list_price, s.price AS store_price,
       s.price - l.price AS difference
FROM l FULL JOIN s USING (part_number)
"""

PRICE_LIST_CONFLICTS_SQL = f"""
WITH v AS (SELECT brand, sku, row_id, 'list_price' AS field, {_number("list_price")}::VARCHAR AS value FROM price_list
           UNION ALL SELECT brand, sku, row_id, 'description', description FROM price_list
           UNION ALL SELECT brand, sku, row_id, 'upc', upc FROM price_list
           UNION ALL SELECT brand, sku, row_id, 'discontinued', discontinued FROM price_list)
SELECT brand, sku, field, count(DISTINCT value) AS n_values, list(row_id ORDER BY row_id) AS row_ids
FROM v WHERE brand IS NOT NULL AND sku IS NOT NULL AND value IS NOT NULL
GROUP BY brand, sku, field HAVING count(DISTINCT value) > 1
"""

SALES_PRICE_LIST_SQL = f"""
WITH p AS (SELECT * FROM price_list WHERE discontinued IS DISTINCT FROM 'Y'),
d AS (SELECT description, count(*) AS n FROM p GROUP BY description),
r AS (SELECT p.row_id, p.brand, p.sku, p.description, n.price AS list_price, b.best_price AS competitor_price,
             least(n.price, b.best_price)::DECIMAL(28, 9) AS price,
             CASE WHEN d.n > 1 THEN p.description || ' - ' || p.sku ELSE p.description END AS modified_name
      FROM p JOIN ({PARSE_LIST_PRICES_SQL}) n USING (row_id) JOIN d ON p.description IS NOT DISTINCT FROM d.description
      LEFT JOIN ({page_sql.BEST_COMPETITOR_PRICE_PER_SKU_SQL}) b ON p.sku = b.sku)
SELECT row_id, brand, sku, description, list_price, competitor_price, (ceil(price - 0.99) + 0.99)::DOUBLE AS sale_price, modified_name
FROM r
"""

_SHOWN = f"""
SELECT url, fetched_at, {_number(page_sql.unent(page_sql.QUOTE_TEXT))} AS quote, {_number(page_sql.unent(page_sql.OFFER_PRICE))} AS offer
FROM f WHERE status = 200 AND NOT {page_sql.login_failed("html")}
"""

OFFER_PRICE_HISTORY_SQL = f"""
WITH f AS (SELECT url, html, status, fetched_at FROM competitor_pages
           UNION ALL SELECT url, html, status, fetched_at FROM competitor_refetches),
p AS ({_SHOWN}),
h AS (SELECT q.sku, q.site, p.url, p.fetched_at, min(p.quote) AS price FROM p JOIN ({QUOTE_URL_LIST_SQL}) q ON p.url = q.quote_url
      WHERE p.quote IS NOT NULL GROUP BY ALL
      UNION ALL
      SELECT m.sku, s.site, p.url, p.fetched_at, min(p.offer) FROM p JOIN ({page_sql.COMPETITOR_SEARCH_MATCH_SQL}) m ON p.url = m.url
      JOIN competitor_sites s ON s.search_base_url IS NOT NULL WHERE m.matched AND p.offer IS NOT NULL GROUP BY ALL)
SELECT sku, site, url, fetched_at, price, lag(price) OVER (PARTITION BY sku, site, url ORDER BY fetched_at) AS previous_price FROM h
"""
