"""Consecutive pairs within a key, without sorting any key's rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_pairs(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str],
                      slices: int | None = None) -> DataFrame:
    """Every row of ``df`` that has a predecessor within its ``key``, with the predecessor's columns.

    Rows of a key are ordered by ``order`` (which must be unique within a key).
    Output: ``key``, the ``order`` and ``values`` columns, and ``previous_<c>``
    for each of them.

    The rows are range-partitioned on (key, order), so a key with very many
    rows spans several slices (the slices are checkpointed); pairs are taken inside each slice with a window
    over (key, slice), and the first row of each slice is paired with the last
    row of the key's previous slice through a table of one row per slice.
    """
    from partsline.session import materialize

    cols = list(order) + list(values)
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Checkpointed after the partitioning, with the slice numbers: range partitioning cuts where a
    # sample tells it to, so planned twice it could cut the two branches below at different places.
    ranged = materialize(df.select(key, *cols).repartitionByRange(n, key, *order)
                         .withColumn("_slice", F.spark_partition_id()))
    within = Window.partitionBy(key, "_slice").orderBy(*order)
    inner = ranged
    for c in cols:
        inner = inner.withColumn(f"previous_{c}", F.lag(c).over(within))
    inner = inner.withColumn("_rn", F.row_number().over(within))
    inside = inner.where(F.col("_rn") > 1).drop("_rn", "_slice")

    edges = (ranged.groupBy(key, "_slice")
             .agg(F.min(F.struct(*cols)).alias("_first"), F.max(F.struct(*cols)).alias("_last")))
    by_slice = Window.partitionBy(key).orderBy("_slice")
    stitched = (edges.withColumn("_prev", F.lag("_last").over(by_slice))
                .where(F.col("_prev").isNotNull())
                .select(key, *[F.col(f"_first.{c}").alias(c) for c in cols],
                        *[F.col(f"_prev.{c}").alias(f"previous_{c}") for c in cols]))
    return inside.unionByName(stitched)
