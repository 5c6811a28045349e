"""Row counts and the per-category insights report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_counts(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key tuple; groups with a NULL key are dropped."""
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def insights_report(df: DataFrame, keys: Sequence[str] = ("category", "sub_category")) -> DataFrame:
    """A total row plus one row per key tuple with no NULL key.

    Columns: the keys, ``n`` and ``is_total``.  One aggregation with grouping
    sets computes both, and the total keeps rows whose keys are NULL.
    """
    keys = list(keys)
    grouped = (df.groupingSets([keys, []], *keys)
               .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_g")))
    is_total = F.col("_g") != 0
    not_null = None
    for k in keys:
        not_null = F.col(k).isNotNull() if not_null is None else not_null & F.col(k).isNotNull()
    return (grouped.where(is_total | not_null)
            .select(*keys, F.col("n").cast("long"), is_total.alias("is_total")))


def distinct_counts(df: DataFrame, group: str, value: str) -> DataFrame:
    """(group, n_rows, n_distinct) per non-NULL group; NULL values are rows but not counted as distinct.

    Repeats are combined before the shuffle, and a group with very many values is spread over all tasks.
    """
    pairs = df.where(F.col(group).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy(group).agg(F.sum("n").alias("n_rows"), F.count(value).alias("n_distinct"))
