"""Duplicates and one-row-per-key reductions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_by_order(df: DataFrame, key: str, carry: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per non-NULL ``key``: the ``carry`` columns of its row that is first by ``order``.

    A grouped min over a struct, so it combines partially before the shuffle
    and a hot key never gathers its rows in one task.
    """
    ordering = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    best = F.min(F.struct(*ordering, *[F.col(c) for c in carry])).alias("_b")
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(best)
            .select(key, *[F.col(f"_b.{c}").alias(c) for c in carry]))


def key_counts(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key value; NULL is a key value of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def duplicate_flag(df: DataFrame, key: str, name: str = "is_duplicate") -> DataFrame:
    """Add ``name``: true on every row whose ``key`` occurs on more than one row.

    NULL keys equal each other.  Written as a join to per-key counts rather than
    a window: the counts combine map-side, and the join is null-safe so the NULL
    group is kept; a hot key is then one large join partition that adaptive
    execution can split, instead of one window partition it cannot.
    """
    counts = key_counts(df, [key], "_n").withColumnRenamed(key, "_k")
    joined = df.join(counts, df[key].eqNullSafe(counts["_k"]), "left")
    return joined.withColumn(name, F.col("_n") > 1).drop("_k", "_n")


def duplicate_counts(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Non-NULL key values on two or more rows, with their row counts."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))
            .where(F.col(name) > 1))


def duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Every row whose key (NULL equal to NULL) is shared with another row."""
    return duplicate_flag(df, key, "_dup").where("_dup").drop("_dup")


def drop_header_rows(df: DataFrame, header: Sequence[str]) -> DataFrame:
    """Drop rows that repeat the CSV header line as data (all columns equal, in order)."""
    cond: Column | None = None
    for name, text in zip(df.columns, header):
        term = F.col(name).eqNullSafe(F.lit(text))
        cond = term if cond is None else (cond & term)
    return df if cond is None else df.where(~cond)
