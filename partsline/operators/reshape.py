"""Pivots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_values(long: DataFrame, row_key: str, name_col: str, value_col: str,
                 names: Sequence[str], suffix: str = "") -> DataFrame:
    """One column per name in ``names`` (``<name><suffix>``), NULL where absent.

    The names are given, so every column exists even when no row has that
    name, and Spark needs no extra pass to find them.  One row per row key that
    has any value.
    """
    wide = long.groupBy(row_key).pivot(name_col, list(names)).agg(F.first(value_col))
    return wide.select(row_key, *[F.col(f"`{n}`").alias(f"{n}{suffix}") for n in names])
