"""Fetched pages: the latest fetch of each URL, repaired and checked.

A page table holds one row per fetch (``url, html, status, final_url,
fetched_at``); a URL may be fetched many times and rows arrive out of order.
Every job that reads page content works on the *latest* fetch of a URL, and a
page *counts* only if that fetch has status 200 and is not a login-failure
page.

Jobs restrict the page table to the URLs they need (by prefix or by a join)
before the latest fetch is taken and before any HTML is repaired: the
prefix filter reaches the Parquet scan, and the Python repair step only sees
the pages that are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partsline.functions.html import is_login_failure, may_be_login_failure, may_be_unreadable, normalize_html
from partsline.session import work_dir
from partsline.sources.tables import PAGE_COLUMNS


# Page tables with more bytes of files than this are read late, see ``latest_fetch``.
LATE_READING_BYTES = 1 << 30
# Chosen fetches up to this size are sent to every task, so that no page has to move.
BROADCAST_BYTES = 64 << 20


def _file_bytes(df: DataFrame) -> int:
    """The size of the files behind ``df`` as Spark's optimizer knows it."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def latest_fetch(pages: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """One row per exact ``url``: its fetch with the greatest ``fetched_at``; only of the URLs in ``urls`` if given.

    In large tables the fetches are chosen on narrow columns first, and only the chosen pages are read then.  No page is in
    a sort or an aggregation; the pages of one URL spread over all tasks.  In small tables, and without ``fetch_id``, a second
    reading costs more than it saves: the page travels in a maximum over a struct, which combines before the shuffle.
    Fetches at the same moment are told apart by the other columns; which of them stays is left open.
    """
    wanted = pages if urls is None else pages.join(urls.select("url").distinct(), "url", "left_semi")
    if "fetch_id" not in pages.columns or _file_bytes(pages) <= LATE_READING_BYTES:
        latest = F.max(F.struct("fetched_at", "status", "final_url", "html")).alias("f")
        return wanted.groupBy("url").agg(latest).select("url", "f.html", "f.status", "f.final_url", "f.fetched_at")
    latest = F.max(F.struct("fetched_at", "status", "final_url", "fetch_id")).alias("f")
    path = work_dir(pages.sparkSession, "latest-fetches")
    wanted.groupBy("url").agg(latest).select("url", "f.fetch_id").write.parquet(path)
    chosen = pages.sparkSession.read.schema("url string, fetch_id long").parquet(path)
    chosen = F.broadcast(chosen) if _file_bytes(chosen) <= BROADCAST_BYTES else chosen.hint("shuffle_hash")
    return pages.join(chosen, ["url", "fetch_id"], "left_semi").select(*PAGE_COLUMNS)


def with_xml(pages: DataFrame, only_when: Column | None = None) -> DataFrame:
    """Add ``xml`` (repaired page) and ``parse_error``.

    ``only_when`` limits repair to rows where it holds; other rows get NULL
    without paying for the parse.
    """
    html = F.col("html") if only_when is None else F.when(only_when, F.col("html"))
    return (pages.withColumn("_n", normalize_html(html))
            .withColumn("xml", F.col("_n.xml"))
            .withColumn("parse_error", F.col("_n.error"))
            .drop("_n"))


def flag_login_failure(pages: DataFrame) -> DataFrame:
    """Add boolean ``login_failed`` (needs ``xml``)."""
    return pages.withColumn("login_failed", is_login_failure("xml"))


# Columns of a page table that is already one repaired latest fetch per URL.
REPAIRED_COLUMNS = {"url", "xml", "counts", "login_failed"}


def _with_verdict(repaired: DataFrame) -> DataFrame:
    """Add ``login_failed`` and ``counts`` to pages with ``xml`` and ``parse_error``."""
    readable = F.col("parse_error").isNull()
    return flag_login_failure(repaired).withColumn("counts", (F.col("status") == 200) & ~F.col("login_failed") & readable)


def latest_counting_pages(pages: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """The latest fetch of each URL (of ``urls``, if given) with ``xml``, ``counts`` and ``login_failed``.

    ``counts`` is true when the latest fetch has status 200, could be repaired and is not a login-failure page.
    Only status-200 pages are repaired.  A repaired snapshot (see ``write_repaired_snapshot``) is returned as it is.
    """
    if REPAIRED_COLUMNS <= set(pages.columns):
        return pages if urls is None else pages.join(urls.select("url").distinct(), "url", "left_semi")
    return _with_verdict(with_xml(latest_fetch(pages, urls), F.col("status") == 200))


def latest_fetch_outcome(pages: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """``latest_counting_pages`` without their content, for jobs that only ask whether a page counts.

    Only pages whose raw text may hold the login failure, or may defeat the repair, are repaired.
    """
    if REPAIRED_COLUMNS <= set(pages.columns):
        return latest_counting_pages(pages, urls)
    doubtful = (F.col("status") == 200) & (may_be_login_failure("html") | may_be_unreadable("html"))
    return _with_verdict(with_xml(latest_fetch(pages, urls), doubtful)).drop("xml")


def no_page_reason(sep: str = " ") -> Column:
    """Why a URL has no counting page, from its outcome after a left join; NULL when it has one."""
    words = [F.lit(text.replace(" ", sep)) for text in ("not fetched", "status ", "login failed", "unreadable page")]
    return (F.when(F.col("status").isNull(), words[0])
            .when(F.col("status") != 200, F.concat(words[1], F.col("status").cast("string")))
            .when(F.col("login_failed"), words[2])
            .when(~F.col("counts"), words[3]))


def counting_pages(pages: DataFrame) -> DataFrame:
    """Only the latest fetches that count, with their ``xml``."""
    return latest_counting_pages(pages).where("counts")


def write_repaired_snapshot(pages: DataFrame, path: str, partitions: int | None = None) -> None:
    """Store the latest fetch of every URL, repaired and checked, for many jobs to read.

    Jobs given this table skip both the latest-fetch aggregation and the HTML
    repair.  It is range-partitioned and sorted by URL, so each Parquet row
    group covers a narrow URL range and the jobs' URL-prefix filters skip the
    row groups of other page kinds.
    """
    n = partitions or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (latest_counting_pages(pages).repartitionByRange(n, "url").sortWithinPartitions("url")
     .write.mode("overwrite").parquet(path))


def pages_with_prefix(pages: DataFrame, prefix: str) -> DataFrame:
    """Fetches whose URL starts with ``prefix`` (pushed down to the scan)."""
    return pages.where(F.col("url").startswith(prefix))


def effective_url(final_url: str = "final_url", url: str = "url") -> Column:
    """The URL after redirects: ``final_url``, else the requested URL."""
    return F.coalesce(F.col(final_url), F.col(url))


__all__ = ["latest_fetch", "latest_fetch_outcome", "with_xml", "write_repaired_snapshot", "flag_login_failure", "latest_counting_pages",
           "counting_pages", "pages_with_prefix", "effective_url", "PAGE_COLUMNS"]
