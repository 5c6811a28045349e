"""Streaming versions of the product scrape, category counts and competitor jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partsline.functions.html import first_text, is_login_failure
from partsline.operators.dedup import drop_header_rows
from partsline.plans.competitors import SearchMatch, SiteConfig
from partsline.plans.price_list import distinct_skus
from partsline.plans.products import product_fields
from partsline.plans.reports import MOST_BATCHES, snapshot_table, upsert_latest
from partsline.plans.selectors import COMPETITORS, STORE, StoreProfile, direct_price_path
from partsline.sources import tables
from partsline.sources.batches import BatchTable
from partsline.sources.csv_io import scan_or_empty
from partsline.sources.pages import with_xml
from partsline.sources.tables import CRAWLED_URLS_HEADER, PAGES_SCHEMA
from partsline.session import materialize, work_dir

PRODUCT_STREAM_COLUMNS = ["request_url", "url", "product_number", "msrp_price", "our_price",
                          "your_price", "in_stock_status"]


def table_stream(spark: SparkSession, folder: str, name: str, schema,
                 files_per_batch: int | None = None) -> DataFrame:
    """A file stream of table ``name`` in ``folder``.

    The table is ``<name>.parquet``, a file or a folder of files with any names, and
    what later loads append beside it as ``<name>.parquet*`` / ``<name>-*.parquet``;
    each new file is picked up by the next micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}.parquet*,{name}-*.parquet}}")


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder, replacing it if the batch is replayed.

    A batch that is re-run after a failure overwrites its own earlier attempt,
    so the output holds each batch exactly once.
    """
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


# ----------------------------------------------------------- product scrape --
def product_scrape_stream_plan(fetches: DataFrame, profile: StoreProfile = STORE) -> DataFrame:
    """Per product-page fetch: details and whether the fetch qualifies.

    One row per (request_url, qualifies) survives de-duplication: the first
    qualifying fetch of a URL gives its product row, and its first
    non-qualifying fetch an error row.  The de-duplication state is one entry
    per URL, bounded by the number of products.
    """
    pages = fetches.where(F.col("url").startswith(profile.product_prefix))
    repaired = with_xml(pages, F.col("status") == 200)
    flagged = repaired.withColumn(
        "qualifies", (F.col("status") == 200) & ~is_login_failure("xml") & F.col("parse_error").isNull())
    extracted = product_fields(flagged, profile).select(*PRODUCT_STREAM_COLUMNS, "qualifies", "status", "parse_error")
    return extracted.dropDuplicates(["request_url", "qualifies"])


def run_product_scrape_stream(fetches: DataFrame, products_path: str, errors_path: str,
                              checkpoint: str) -> None:
    """Append each batch's new products and errors; the checkpoint makes restarts repeat nothing."""
    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        _write_batch(df.where("qualifies").select(*PRODUCT_STREAM_COLUMNS), products_path, batch_id)
        reason = F.when(F.col("status") != 200, F.concat(F.lit("status "), F.col("status").cast("string"))) \
            .when(F.col("parse_error").isNotNull(), F.lit("unreadable page")).otherwise(F.lit("login failed"))
        _write_batch(df.where(~F.col("qualifies")).select(
            F.lit("product").alias("stage"), F.col("request_url").alias("key"), reason.alias("message")),
            errors_path, batch_id)
        df.unpersist()

    _run(product_scrape_stream_plan(fetches).writeStream.foreachBatch(batch), checkpoint)


def product_scrape_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the store pages through the product scrape; return the products table."""
    out = work_dir(spark, "product-scrape-stream")
    fetches = table_stream(spark, folder, "store_pages", PAGES_SCHEMA)
    run_product_scrape_stream(fetches, f"{out}/products", f"{out}/errors", f"{out}/_checkpoint")
    schema = T.StructType([T.StructField(name, T.StringType()) for name in PRODUCT_STREAM_COLUMNS])
    return scan_or_empty(spark, f"{out}/products", schema, fmt="parquet")


# ------------------------------------------------------- running counts --
def run_running_category_counts(listed: DataFrame, counts_path: str, checkpoint: str) -> None:
    """Keep per-category counts of a streaming URL list; the whole table is rewritten per batch."""
    clean = drop_header_rows(listed, CRAWLED_URLS_HEADER).where(
        F.col("category").isNotNull() & F.col("sub_category").isNotNull())
    counts = clean.groupBy("category", "sub_category").agg(F.count(F.lit(1)).alias("n"))

    def batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(counts_path)

    _run(counts.writeStream.outputMode("complete").foreachBatch(batch), checkpoint)


def running_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the crawled URL list and return the final per-category counts."""
    out = work_dir(spark, "running-category-counts")
    schema = tables.crawled_urls(spark, folder).schema
    listed = table_stream(spark, folder, "crawled_urls", schema)
    run_running_category_counts(listed, f"{out}/counts", f"{out}/_checkpoint")
    return scan_or_empty(spark, f"{out}/counts", T.StructType.fromDDL("category string, sub_category string, n long"), fmt="parquet")


# ------------------------------------------------------ direct-site offers --
def direct_offer_stream_plan(fetches: DataFrame, cfg: SiteConfig) -> DataFrame:
    """Direct-site product pages with price text, one row per URL (the first such fetch)."""
    base = cfg.direct_base_url + COMPETITORS.direct_path
    pages = fetches.where(F.col("url").startswith(base) & (F.col("status") == 200))
    priced = with_xml(pages).select(
        F.substring(F.col("url"), len(base) + 1, 1 << 30).alias("product_number"),
        first_text("xml", direct_price_path(cfg.direct_price_id), strip=False).alias("price"),
        "url")
    return priced.where(F.col("price") != "").dropDuplicates(["url"])


def direct_offer_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream competitor pages into the direct-offers table; return it."""
    out = work_dir(spark, "direct-offer-stream")
    cfg = SiteConfig.of(tables.competitor_sites(spark, folder))
    fetches = table_stream(spark, folder, "competitor_pages", PAGES_SCHEMA)
    writer = direct_offer_stream_plan(fetches, cfg).writeStream.format("parquet").option("path", f"{out}/offers")
    _run(writer.outputMode("append"), f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/offers")


# ------------------------------------------------------ search and verify --
_OFFERS = "array<struct<url:string,product_name:string,price:string,page_part_number:string,page_sku:string>>"
_KINDS = {"matched_offers": True, "unmatched_offers": False}


def _sku_table(spark: SparkSession, out: str, name: str, value: str) -> BatchTable:
    """A table with a row for each SKU and batch that changed it; the row of the last batch holds."""
    return BatchTable(spark, f"{out}/{name}", T.StructType.fromDDL(f"sku string, batch long, found {value}"))


def _current(table: DataFrame) -> DataFrame:
    return table.groupBy("sku").agg(F.max_by("found", "batch").alias("found"), F.max("batch").alias("batch"))


def run_search_match_stream(spark: SparkSession, fetches: DataFrame, price_list: DataFrame, cfg: SiteConfig,
                            out: str, checkpoint: str) -> None:
    """Keep matched and unmatched offers current as search and offer pages arrive.

    Under ``out`` lie the fetched pages, the hits of every search, and the tables ``matched_offers`` and ``unmatched_offers``.  Each
    micro-batch adds its own pages, finds the SKUs that they can change (those whose search page arrived, and those with a
    hit among the arrived offer pages), and adds the new state of these SKUs only.  An older fetch never counts against a newer
    one.  After any batch the offers equal the batch job over every page seen so far.  A batch that is replayed after a stop
    adds nothing twice, and tables of many batches are rewritten as one.
    """
    base = cfg.search_base_url
    search_prefix = base + COMPETITORS.search_path
    relevant = fetches.where(F.col("url").startswith(base))
    hits = _sku_table(spark, out, "hits", "array<string>")
    offers = {name: _sku_table(spark, out, name, _OFFERS) for name in _KINDS}

    def keep(table: BatchTable, touched: DataFrame, found: DataFrame, batch_id: int) -> None:
        # SKUs without any row get an empty array, which replaces what they had.
        kind = table.schema["found"].dataType
        rows = touched.join(found, "sku", "left").select("sku", F.lit(batch_id).cast("long").alias("batch"),
                                                         F.coalesce("found", F.array().cast(kind)).alias("found"))
        table.append(rows, str(batch_id))
        if len(table.commits()) > MOST_BATCHES:
            table.replace(_current(table.read()), str(batch_id))

    def batch(df: DataFrame, batch_id: int) -> None:
        arrived = materialize(df.select(*df.columns))
        upsert_latest(spark, arrived, f"{out}/pages", str(batch_id))
        searched = arrived.where(F.col("url").startswith(search_prefix)).select(
            F.substring(F.col("url"), len(search_prefix) + 1, 1 << 30).alias("sku"))
        via_offers = (hits.read().select("sku", F.explode("found").alias("url"))
                      .join(arrived.select("url").distinct(), "url", "left_semi").select("sku"))
        touched = materialize(distinct_skus(price_list).join(searched.unionByName(via_offers), "sku", "left_semi"))
        pages = snapshot_table(spark, f"{out}/pages").read()
        match = SearchMatch(price_list, pages, cfg, skus=touched, materialize_hits=True)
        rows = materialize(match.rows())
        for name, matched in _KINDS.items():
            own = F.struct("url", "product_name", "price", "page_part_number", "page_sku")
            found = rows.where(F.col("matched") == matched).groupBy("sku").agg(F.collect_list(own).alias("found"))
            keep(offers[name], touched, found, batch_id)
        keep(hits, touched, match.hits.groupBy("sku").agg(F.collect_list("url").alias("found")), batch_id)

    _run(relevant.writeStream.foreachBatch(batch), checkpoint)


def read_offer_rows(spark: SparkSession, out: str) -> DataFrame:
    """The current offer rows kept by ``run_search_match_stream`` under ``out``."""
    parts = [_current(_sku_table(spark, out, name, _OFFERS).read()).select("sku", F.lit(matched).alias("matched"), F.inline("found"))
             for name, matched in _KINDS.items()]
    return parts[0].unionByName(parts[1]).select("sku", "url", "matched", "product_name", "price", "page_part_number", "page_sku")


def matched_offers(rows: DataFrame) -> DataFrame:
    return rows.where("matched").select("product_name", "sku", "price", "url")


def unmatched_offers(rows: DataFrame) -> DataFrame:
    return rows.where(~F.col("matched")).select("sku", "page_part_number", "page_sku", "url")


def competitor_search_match_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream competitor pages through search-and-verify; return the current offer rows."""
    out = work_dir(spark, "search-match-stream")
    cfg = SiteConfig.of(tables.competitor_sites(spark, folder))
    fetches = table_stream(spark, folder, "competitor_pages", PAGES_SCHEMA)
    run_search_match_stream(spark, fetches, tables.price_list(spark, folder), cfg, out, f"{out}/_checkpoint")
    return read_offer_rows(spark, out)
