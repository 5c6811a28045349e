"""Estimates from Spark's own bounded summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, value: str, k: int, tracked: int = 20_000) -> DataFrame:
    """Up to ``k`` most frequent non-NULL values of ``value`` with estimated counts.

    Every task keeps a summary of at most ``tracked`` values, and the summaries are merged.  A count is off
    by no more than about ``4 / tracked`` of all rows.
    """
    top = df.where(F.col(value).isNotNull()).agg(F.call_function("approx_top_k", F.col(value), F.lit(k), F.lit(tracked)).alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias(value), F.col("count").alias("approx_rows"))
