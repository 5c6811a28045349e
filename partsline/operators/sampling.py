"""Seeded samples of exact size.

Spark's ``sample``/``sampleBy`` draw each row independently, so their sizes
vary.  Here each row gets a seeded hash of its stable row key, and a sample is
the rows with the smallest hashes: exact sizes, no replacement, the same rows
for the same seed however the data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def seeded_order(row_key: Column | str, seed: int | str) -> Column:
    """A seeded pseudo-random sort key for a row key."""
    key = F.col(row_key) if isinstance(row_key, str) else row_key
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def fixed_sample(df: DataFrame, n: int, row_key: str, seed: int | str) -> DataFrame:
    """Exactly min(n, rows) rows without replacement.

    Planned as a top-n (each task keeps its own n smallest keys), so only n
    rows per task reach the final merge.
    """
    return df.orderBy(seeded_order(row_key, seed), F.col(row_key)).limit(n)


def stratified_sample(df: DataFrame, stratum: str, k: int, row_key: str, seed: int | str) -> DataFrame:
    """Exactly min(k, rows) rows per non-NULL ``stratum`` value; NULL strata give none.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so even a stratum holding a third of all rows sends at most k
    rows per map task.
    """
    w = Window.partitionBy(stratum).orderBy(seeded_order(row_key, seed), F.col(row_key))
    return (df.where(F.col(stratum).isNotNull())
            .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn"))
