"""Graph jobs over pages and offers: redirect chains, part-number groups, orphan pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsline.functions.html import select_texts
from partsline.operators.graph import connected_components, follow_chains, reachable
from partsline.plans.competitors import search_match
from partsline.plans.selectors import STORE, StoreProfile
from partsline.sources import tables
from partsline.sources.pages import latest_counting_pages


def redirect_chain_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Where each fetched URL's redirects end, following further fetched pages.

    The latest fetch of a URL, over store and competitor pages together, says
    where it redirects (its final URL, when that differs).  Only URL, time and
    final URL are read; page bodies never enter the job.
    """
    cols = ["url", "fetched_at", "final_url"]
    fetches = (tables.read_table(spark, folder, "store_pages").select(*cols)
               .unionByName(tables.read_table(spark, folder, "competitor_pages").select(*cols)))
    latest = (fetches.groupBy("url").agg(F.max(F.struct("fetched_at", "final_url")).alias("f"))
              .select("url", F.col("f.final_url").alias("final_url")))
    hop = F.when(F.col("final_url").isNotNull() & (F.col("final_url") != F.col("url")), F.col("final_url"))
    return follow_chains(latest.select("url", hop.alias("next")))


def part_number_equivalence_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs and competitor part numbers tied together by verified offers, as groups.

    Edges join the SKU searched to the page's SKU and part number of each
    matched offer; groups are connected components named by their smallest
    identifier.
    """
    matched = search_match(spark, folder).rows().where("matched")

    def edges_to(col: str) -> DataFrame:
        return matched.select(F.col("sku").alias("src"), F.col(col).alias("dst"))
    edges = edges_to("page_part_number").unionByName(edges_to("page_sku"))
    edges = edges.where(F.col("src").isNotNull() & (F.col("src") != "")
                        & F.col("dst").isNotNull() & (F.col("dst") != ""))
    groups = connected_components(edges)
    return groups.select(F.col("node").alias("identifier"), F.col("component").alias("group_id"),
                         F.col("size").alias("group_size"))


def orphan_product_pages(spark: SparkSession, folder: str, profile: StoreProfile = STORE) -> DataFrame:
    """Counting store product pages that no chain of links from the home page reaches."""
    base = profile.base_url
    pages = latest_counting_pages(tables.store_pages(spark, folder)).where("counts")
    hrefs = select_texts("xml", "//a[@href]/@href")
    absolute = F.col("href").startswith("http://") | F.col("href").startswith("https://")
    links = (pages.select(F.col("url").alias("src"), F.explode(hrefs).alias("href"))
             .select("src", F.when(absolute, F.col("href"))
                     .otherwise(F.concat(F.lit(base), F.col("href"))).alias("dst")))
    home = spark.range(1).select(F.lit(base).alias("node"))
    reached = reachable(links, home)
    products = pages.where(F.col("url").startswith(profile.product_prefix)).select("url")
    return products.join(reached.withColumnRenamed("node", "url"), "url", "left_anti")
