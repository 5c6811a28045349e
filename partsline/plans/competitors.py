"""Competitor prices: quote pages, site search with verification, direct product URLs.

Three ways to find a competitor's price for our parts:

* quote pages: every site has a search URL template; the first ``price``
  span on the page is the quote;
* search and verify: the search site lists hits; an offer page counts as the
  same part only when its SKU or part number equals the SKU searched;
* direct URLs: one site serves products under our own product numbers.

Every lookup is an equi-join of wanted URLs to the page table; the pages are
restricted to wanted URLs before the latest fetch is taken and before any HTML
is repaired.  The competitor site table is a short, fixed list of sites; its
few values that must become XPath literals or URL prefixes are read once on
the driver (``SiteConfig``, which refuses a table too long to be a site
list), and it is broadcast after a size check where it is joined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from partsline.functions.html import anchor_links, anchors, anchors_without_href, first_text, string_value
from partsline.functions.text import build_url, fill_url_template, normalize_sku, parse_price, strip_text
from partsline.operators.broadcast import broadcast_if_small
from partsline.operators.reshape import pivot_values
from partsline.operators.sampling import fixed_sample, stratified_sample
from partsline.plans.price_list import MAX_SITES, distinct_skus
from partsline.plans.selectors import COMPETITORS, CompetitorProfile, direct_price_path
from partsline.session import materialize
from partsline.sources import tables
from partsline.sources.batches import BatchTable
from partsline.sources.pages import latest_counting_pages, latest_fetch, pages_with_prefix, with_xml
from partsline.sources.tables import PRICE_LIST_COLUMNS

@dataclass(frozen=True)
class SiteConfig:
    """Values of the search site and the direct site that are needed as literals."""

    search_site: str | None
    search_base_url: str | None
    direct_site: str | None
    direct_base_url: str | None
    direct_price_id: str | None

    @staticmethod
    def of(sites: DataFrame) -> "SiteConfig":
        def first_with(column: str) -> Row | None:
            found = sites.where(F.col(column) != "").orderBy("site").limit(1).collect()
            return found[0] if found else None

        search, direct = first_with("search_base_url"), first_with("direct_base_url")
        return SiteConfig(
            search_site=search["site"] if search else None,
            search_base_url=search["search_base_url"] if search else None,
            direct_site=direct["site"] if direct else None,
            direct_base_url=direct["direct_base_url"] if direct else None,
            direct_price_id=direct["direct_price_id"] if direct else None,
        )


def site_names(sites: DataFrame) -> list[str]:
    """All site names in table order; each becomes a column of a price matrix, which bounds their number."""
    names = [r["site"] for r in sites.select("site").limit(MAX_SITES + 1).collect()]
    if len(names) > MAX_SITES:
        raise ValueError("too many competitor sites for a matrix with a column each")
    return names


def _latest_of(pages: DataFrame, urls: DataFrame) -> DataFrame:
    """Latest fetch, repaired and checked, of each URL in ``urls.url`` that was fetched."""
    return latest_counting_pages(pages, urls)


# ------------------------------------------------------------- quote pages --
def url_prices(pages: DataFrame, urls: DataFrame | None = None, profile: CompetitorProfile = COMPETITORS) -> DataFrame:
    """(url, status, price_text, price) of the latest fetch of every quote page, or of those in ``urls``."""
    parsed = with_xml(latest_fetch(pages, urls), F.col("status") == 200)
    text = F.when(F.col("status") == 200, string_value("xml", profile.quote_price))
    return parsed.select("url", "status", text.alias("price_text")).withColumn("price", parse_price("price_text"))


def quote_prices(pages: DataFrame, sites: DataFrame) -> DataFrame:
    """(site, url, status, price_text, price) for every fetched quote page, latest fetch.

    A page belongs to a site when its URL starts with the template's text before '{}', which joins it to the broadcast site list.
    """
    prefixes = broadcast_if_small(sites.select("site", F.substring_index("quote_url_template", "{}", 1).alias("prefix")), MAX_SITES)
    of_site = F.col("url").startswith(F.col("prefix"))
    prices = url_prices(pages.join(prefixes, of_site, "left_semi"))
    return prices.join(prefixes, of_site).select("site", "url", "status", "price_text", "price")


def quote_page_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The first price shown on every competitor quote page, raw and parsed, per site."""
    return quote_prices(tables.competitor_pages(spark, folder), tables.competitor_sites(spark, folder))


def fetched_quote_pages(skus: DataFrame, pages: DataFrame, sites: DataFrame) -> DataFrame:
    """(sku, site, url) of the quote pages of ``skus`` that were fetched.

    The same rows as ``quote_urls`` joined to the pages, without a row for every SKU and site: the part of a page's URL that
    fills its site's template is the normalized SKU, and joins it to the SKUs.
    """
    template, bare = F.col("quote_url_template"), F.replace("quote_url_template", F.lit("{}"), F.lit(""))
    places = (F.length(template) - F.length(bare)) / 2
    listed = broadcast_if_small(sites.where(F.contains(template, F.lit("{}"))).select("site", "quote_url_template"), MAX_SITES)
    prefix = F.substring_index(template, "{}", 1)
    filled = F.substring(F.col("url"), F.length(prefix) + 1, ((F.length("url") - F.length(bare)) / places).cast("int"))
    urls = pages.select("url").distinct()
    asked = (urls.join(listed, F.col("url").startswith(prefix) & (F.col("url") == fill_url_template("quote_url_template", filled)))
             .select("url", "site", filled.alias("normalized_sku")))
    found = skus.select("sku", normalize_sku("sku").alias("normalized_sku")).join(asked, "normalized_sku").select("sku", "site", "url")
    # A template without a place for the SKU names one page for all of them.
    shared = sites.where(~F.contains(template, F.lit("{}"))).select("site", template.alias("url"))
    if shared.isEmpty():
        return found
    return found.unionByName(skus.select("sku").crossJoin(F.broadcast(shared.join(urls, "url"))).select("sku", "site", "url"))


def sku_site_prices(skus: DataFrame, pages: DataFrame, sites: DataFrame) -> DataFrame:
    """(sku, site, price) for each SKU and site whose quote page shows a price.

    Built per distinct SKU: rows sharing a SKU share its prices, so the page
    lookup never grows with repeated lines.
    """
    asked = materialize(fetched_quote_pages(skus, pages, sites))
    # Missing prices make no row here; a condition on the price would parse every page again.
    shown = url_prices(pages, asked).select("url", F.explode(F.array_compact(F.array("price"))).alias("price"))
    return asked.join(shown, "url").select("sku", "site", "price")


def price_matrix(rows: DataFrame, pages: DataFrame, sites: DataFrame, site_names: list[str]) -> DataFrame:
    """``rows`` plus one ``<site>_Price`` column per site (NULL when not priced).

    Prices are pivoted per distinct SKU and joined back on the SKU, so every
    input row is kept and rows with one SKU get the same prices.  The join
    back is where a very common SKU lands; adaptive execution splits that
    partition.
    """
    prices = sku_site_prices(distinct_skus(rows), pages, sites)
    wide = pivot_values(prices, "sku", "site", "price", site_names, suffix="_Price")
    cols = [F.col(f"`{s}_Price`").cast("double").alias(f"{s}_Price") for s in site_names]
    return rows.join(wide, "sku", "left").select(*rows.columns, *cols)


def competitor_price_matrix_full(spark: SparkSession, folder: str) -> DataFrame:
    """Every price-list line priced at every competitor site from its quote pages."""
    sites = tables.competitor_sites(spark, folder)
    names = site_names(sites)
    rows = tables.price_list(spark, folder).select(*PRICE_LIST_COLUMNS)
    return price_matrix(rows, tables.competitor_pages(spark, folder), sites, names)


def run_competitor_price_matrix_full(spark: SparkSession, folder: str, output: str) -> None:
    """Write the full price matrix to ``output``, replacing earlier output."""
    competitor_price_matrix_full(spark, folder).write.mode("overwrite").parquet(output)


def competitor_price_matrix(spark: SparkSession, folder: str, k: int = 5, seed: int = 1) -> DataFrame:
    """Up to ``k`` seeded sample lines per brand, priced at every competitor site."""
    sites = tables.competitor_sites(spark, folder)
    names = site_names(sites)
    rows = stratified_sample(tables.price_list(spark, folder).select(*PRICE_LIST_COLUMNS),
                             "brand", k, "row_id", seed)
    return price_matrix(rows, tables.competitor_pages(spark, folder), sites, names)


def run_competitor_price_matrix(spark: SparkSession, folder: str, output: str, k: int = 5,
                                seed: int = 1) -> None:
    """Write the sampled price matrix to ``output``, replacing earlier output."""
    competitor_price_matrix(spark, folder, k, seed).write.mode("overwrite").parquet(output)


def competitor_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per site: distinct SKUs, those with a fetched quote page, those showing a price; zeros without a price list."""
    sites = tables.competitor_sites(spark, folder)
    skus = distinct_skus(tables.price_list(spark, folder))
    pages = tables.competitor_pages(spark, folder)
    asked = materialize(fetched_quote_pages(skus, pages, sites))
    per_sku = asked.join(url_prices(pages, asked), "url").groupBy("site", "sku").agg(F.max(F.col("price").isNotNull()).alias("priced"))
    counts = per_sku.groupBy("site").agg(F.count("sku").alias("n_fetched"), F.count_if("priced").alias("n_priced"))
    # Every SKU has a quote page at every site.
    return (sites.select("site").where("site IS NOT NULL").distinct().crossJoin(skus.agg(F.count("sku").alias("n_skus")))
            .join(counts, "site", "left").select("site", "n_skus", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_fetched", "n_priced"))))


def approx_quote_price_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of quoted prices per site (exact counts).

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy), merged across tasks; no group is ever sorted whole.
    """
    prices = quote_page_prices(spark, folder).where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (prices.groupBy("site").agg(F.count(F.lit(1)).alias("n_prices"), q.alias("q"))
            .select("site", "n_prices", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


# -------------------------------------------------------- search and verify --
def search_pages(pages: DataFrame, cfg: SiteConfig, profile: CompetitorProfile = COMPETITORS) -> DataFrame:
    """Every counting search page: url, sku, counts, hit URLs and anchors lacking href."""
    base = cfg.search_base_url
    prefix = base + profile.search_path
    found = latest_counting_pages(pages_with_prefix(pages, prefix)).where("counts")
    def count(path: str):
        return strip_text(string_value("xml", path)).try_cast("int")

    hits = anchors("xml", profile.search_hits)
    return found.select(
        "url",
        F.substring(F.col("url"), len(prefix) + 1, 1 << 30).alias("sku"),
        count(profile.total_results).alias("total_results"),
        count(profile.shown_results).alias("shown"),
        F.transform(hits, lambda a: F.concat(F.lit(base), a["href"])).alias("hit_urls"),
        F.size(anchors_without_href("xml", profile.search_hits)).cast("int").alias("hits_without_href"),
    )


def _search_cfg(spark: SparkSession, folder: str) -> SiteConfig:
    cfg = SiteConfig.of(tables.competitor_sites(spark, folder))
    if cfg.search_base_url is None:
        raise ValueError("no competitor site has a search base URL")
    return cfg


def search_results(spark: SparkSession, folder: str) -> DataFrame:
    """Every competitor search page: SKU searched, result counts and hit URLs in order."""
    return search_pages(tables.competitor_pages(spark, folder), _search_cfg(spark, folder))


def search_truncation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Searches that showed fewer hits than the site reported."""
    r = search_results(spark, folder)
    return (r.where(F.col("total_results") > F.col("shown"))
            .select("url", "sku", "total_results", "shown",
                    (F.col("total_results") - F.col("shown")).alias("missing")))


def offer_fields(pages: DataFrame, profile: CompetitorProfile = COMPETITORS) -> DataFrame:
    """Add unstripped part number, SKU, title and price text of an offer page."""
    return pages.select(
        "*",
        first_text("xml", profile.offer_part_number, strip=False).alias("page_part_number"),
        first_text("xml", profile.offer_sku, strip=False).alias("page_sku"),
        first_text("xml", profile.offer_title, strip=False).alias("title"),
        first_text("xml", profile.offer_price, strip=False).alias("price"),
    )


def offer_details(spark: SparkSession, folder: str) -> DataFrame:
    """Part number, SKU, title and price text of every counting competitor offer page."""
    cfg = _search_cfg(spark, folder)
    prefix = cfg.search_base_url + COMPETITORS.offer_path
    pages = latest_counting_pages(pages_with_prefix(tables.competitor_pages(spark, folder), prefix))
    return offer_fields(pages.where("counts")).select("url", "page_part_number", "page_sku", "title", "price")


class SearchMatch:
    """Search every SKU, open each hit, and verify it against the SKU searched."""

    def __init__(self, price_list: DataFrame, pages: DataFrame, cfg: SiteConfig,
                 profile: CompetitorProfile = COMPETITORS, skus: DataFrame | None = None,
                 materialize_hits: bool = False):
        """``skus`` limits the work to those SKUs (default: every SKU of ``price_list``).

        With ``materialize_hits`` the hits are checkpointed and only the offer
        pages they point at are read; otherwise every page of the site but
        the searches is read, which keeps the search pages from being repaired twice.
        """
        base = cfg.search_base_url
        skus = distinct_skus(price_list) if skus is None else skus.select("sku")
        self.searches = skus.select("sku", F.concat(F.lit(base + profile.search_path), "sku").alias("url"))
        search = _latest_of(pages_with_prefix(pages, base + profile.search_path), self.searches)
        self.search_pages = search
        self.hits = (self.searches.join(search.where("counts").select("url", "xml"), "url")
                     .select("sku", F.explode(anchor_links("xml", profile.search_hits)).alias("link"))
                     .select("sku", build_url(base, "link").alias("url"))
                     .distinct())
        # A hit may lead to any page of the site but another search.
        offer_pages = pages_with_prefix(pages, base).where(~F.col("url").startswith(base + profile.search_path))
        if materialize_hits:
            self.hits = materialize(self.hits)
            offers = _latest_of(offer_pages, self.hits)
        else:
            offers = latest_counting_pages(offer_pages)
        self.offer_pages = offers
        self.offers = offer_fields(offers.where("counts")).select(
            "url", "page_part_number", "page_sku", "title", "price")
        self.profile = profile

    def rows(self) -> DataFrame:
        """One row per (sku, offer URL) with a counting offer page; matched or not."""
        j = self.hits.join(self.offers, "url")
        matched = F.coalesce((F.col("sku") == F.col("page_sku")) | (F.col("sku") == F.col("page_part_number")),
                             F.lit(False))
        return j.select("sku", "url", matched.alias("matched"),
                        F.when(matched, F.col("title")).alias("product_name"),
                        F.when(matched, F.col("price")).alias("price"),
                        "page_part_number", "page_sku")

    def matched_offers(self) -> DataFrame:
        return self.rows().where("matched").select("product_name", "sku", "price", "url")

    def unmatched_offers(self) -> DataFrame:
        return self.rows().where(~F.col("matched")).select("sku", "page_part_number", "page_sku", "url")

    def errors(self) -> DataFrame:
        def no_page(wanted: DataFrame, pages: DataFrame, stage: str) -> DataFrame:
            j = wanted.select("url").distinct().join(pages.select("url", "counts"), "url", "left")
            return (j.where(~F.coalesce("counts", F.lit(False)))
                    .select(F.lit(stage).alias("stage"), F.col("url").alias("key"),
                            F.lit("no counting page").alias("message")))
        return no_page(self.searches, self.search_pages, "search").unionByName(
            no_page(self.hits, self.offer_pages, "offer"))


def search_match(spark: SparkSession, folder: str) -> SearchMatch:
    """Search-and-verify over the tables of ``folder``."""
    return SearchMatch(tables.price_list(spark, folder), tables.competitor_pages(spark, folder),
                       _search_cfg(spark, folder))


def competitor_search_match(spark: SparkSession, folder: str) -> DataFrame:
    """Search hits of every SKU, split into matched and unmatched by SKU or part number."""
    return search_match(spark, folder).rows()


def run_competitor_search_match(spark: SparkSession, folder: str, output: str) -> None:
    """Append the matched and unmatched offers that ``output`` lacks to its tables; write the errors table.

    The tables ``matched_offers`` and ``unmatched_offers`` are ``BatchTable``s: a run that stops half-way adds nothing.
    """
    m = search_match(spark, folder)
    for name, offers in (("matched_offers", m.matched_offers()), ("unmatched_offers", m.unmatched_offers())):
        table = BatchTable(spark, f"{output}/{name}", offers.schema)
        table.append(materialize(offers.join(table.read().select("sku", "url"), ["sku", "url"], "left_anti")))
    m.errors().write.mode("overwrite").parquet(f"{output}/errors")


def unmatched_offer_review(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs whose search hits were all rejected, with what the offer pages showed."""
    rows = competitor_search_match(spark, folder)
    return (rows.groupBy("sku")
            .agg(F.count(F.lit(1)).alias("n_hits"),
                 F.max(F.col("matched").cast("int")).alias("_any"),
                 F.array_sort(F.collect_set("page_sku")).alias("page_skus"),
                 F.array_sort(F.collect_set("page_part_number")).alias("page_part_numbers"))
            .where(F.col("_any") == 0).drop("_any"))


def best_competitor_price_per_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest competitor price per SKU over quote pages and verified offers, and its site."""
    sites = tables.competitor_sites(spark, folder)
    pages = tables.competitor_pages(spark, folder)
    pl = tables.price_list(spark, folder)
    quoted = sku_site_prices(distinct_skus(pl), pages, sites)
    cfg = SiteConfig.of(sites)
    candidates = quoted
    if cfg.search_base_url is not None:
        offers = (SearchMatch(pl, pages, cfg).rows().where("matched")
                  .select("sku", F.lit(cfg.search_site).alias("site"), parse_price("price").alias("price"))
                  .where(F.col("price").isNotNull()))
        candidates = quoted.unionByName(offers)
    best = F.min(F.struct("price", "site")).alias("b")
    return (candidates.groupBy("sku").agg(best, F.count(F.lit(1)).alias("n_candidates"))
            .select("sku", F.col("b.price").alias("best_price"), F.col("b.site").alias("best_site"),
                    "n_candidates"))


# ------------------------------------------------------------- direct URLs --
def direct_offers(numbers: DataFrame, pages: DataFrame, cfg: SiteConfig,
                  profile: CompetitorProfile = COMPETITORS) -> DataFrame:
    """(product_number, price, url) at the direct site, for pages with price text.

    The price is the first text of the span child of the configured element,
    unstripped; NULL and '' are dropped, a single space is kept.
    """
    base = cfg.direct_base_url + profile.direct_path
    urls = numbers.select("product_number", F.concat(F.lit(base), "product_number").alias("url"))
    found = _latest_of(pages_with_prefix(pages, base), urls).where("counts")
    priced = found.select("url", first_text("xml", direct_price_path(cfg.direct_price_id),
                                            strip=False).alias("price"))
    return (urls.join(priced, "url").where(F.col("price") != "")
            .select("product_number", "price", "url"))


def direct_candidates(prior: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Distinct non-empty product numbers not already in earlier direct-offer output."""
    numbers = (prior.select("product_number")
               .where(F.col("product_number").isNotNull() & (F.col("product_number") != "")).distinct())
    if earlier is not None:
        numbers = numbers.join(earlier.select("product_number"), "product_number", "left_anti")
    return numbers


def competitor_direct_prices(spark: SparkSession, folder: str, n: int = 2000, seed: int = 0,
                             earlier: DataFrame | None = None) -> DataFrame:
    """A seeded sample of ``n`` store product numbers priced at the direct-URL site."""
    cfg = SiteConfig.of(tables.competitor_sites(spark, folder))
    if cfg.direct_base_url is None:
        raise ValueError("no competitor site has a direct base URL")
    candidates = direct_candidates(tables.prior_products(spark, folder), earlier)
    drawn = fixed_sample(candidates, n, "product_number", seed)
    return direct_offers(drawn, tables.competitor_pages(spark, folder), cfg)


def run_competitor_direct_prices(spark: SparkSession, folder: str, output: str, n: int = 2000,
                                 seed: int = 0) -> None:
    """Append a new sample's offers to ``output``, skipping numbers already there."""
    from partsline.sources.csv_io import scan_or_empty
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("product_number", "price", "url")])
    earlier = scan_or_empty(spark, output, schema, fmt="parquet")
    competitor_direct_prices(spark, folder, n, seed, earlier).write.mode("append").parquet(output)


def store_vs_competitor_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Our store price of each product against the direct site's price for the same number."""
    from partsline.plans.products import details_of

    cfg = SiteConfig.of(tables.competitor_sites(spark, folder))
    ours = (details_of(tables.store_pages(spark, folder))
            .where(F.col("product_number") != "")
            .select("request_url", "product_number", parse_price("our_price").alias("our_price"))
            .where(F.col("our_price").isNotNull()))
    base = cfg.direct_base_url + COMPETITORS.direct_path
    urls = ours.select("product_number").distinct().select(
        "product_number", F.concat(F.lit(base), "product_number").alias("url"))
    pages = pages_with_prefix(tables.competitor_pages(spark, folder), base)
    latest = with_xml(latest_fetch(pages, urls).where(F.col("status") == 200))
    theirs = latest.select("url", parse_price(first_text("xml", direct_price_path(cfg.direct_price_id),
                                                         strip=False)).alias("competitor_price"))
    joined = ours.join(urls, "product_number").join(theirs, "url").where(F.col("competitor_price").isNotNull())
    return joined.select("request_url", "product_number", "our_price", "competitor_price",
                         (F.col("competitor_price") - F.col("our_price")).alias("difference"))



def price_spread_per_sku(spark: SparkSession, folder: str) -> DataFrame:
    """How far competitor quotes for one SKU lie apart: sites quoting, lowest, highest, spread.

    A wide spread flags either a pricing opportunity or a quote page that
    shows another part; both are worth a look before repricing.
    """
    sites = tables.competitor_sites(spark, folder)
    quoted = sku_site_prices(distinct_skus(tables.price_list(spark, folder)), tables.competitor_pages(spark, folder),
                             sites)
    return (quoted.groupBy("sku")
            .agg(F.count(F.lit(1)).alias("n_sites"), F.min("price").alias("min_price"),
                 F.max("price").alias("max_price"),
                 F.min(F.struct("price", "site"))["site"].alias("lowest_site"),
                 F.max(F.struct("price", "site"))["site"].alias("highest_site"))
            .withColumn("spread", F.col("max_price") - F.col("min_price")))


def price_position_per_brand(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per brand: how our list prices compare with the best competitor price of the same SKU.

    Our price of a (brand, SKU) is its lowest parsed list price; the competitor
    price is ``best_competitor_price_per_sku``'s.  Counts of SKUs where we are
    cheaper, dearer or equal, and the approximate median of our price divided
    by theirs (a sketch per brand, so a brand with millions of SKUs is fine).
    """
    ours = (tables.price_list(spark, folder).where(F.col("brand").isNotNull() & F.col("sku").isNotNull())
            .select("brand", "sku", parse_price("list_price").alias("p"))
            .where(F.col("p").isNotNull() & (F.col("p") > 0))
            .groupBy("brand", "sku").agg(F.min("p").alias("our_price")))
    best = best_competitor_price_per_sku(spark, folder).where(F.col("best_price") > 0)
    j = ours.join(best.select("sku", "best_price"), "sku")
    return (j.groupBy("brand")
            .agg(F.count(F.lit(1)).alias("n_skus"),
                 F.count_if(F.col("our_price") < F.col("best_price")).alias("n_cheaper"),
                 F.count_if(F.col("our_price") > F.col("best_price")).alias("n_dearer"),
                 F.count_if(F.col("our_price") == F.col("best_price")).alias("n_equal"),
                 F.percentile_approx(F.col("our_price") / F.col("best_price"), 0.5, accuracy)
                 .alias("median_price_ratio")))
