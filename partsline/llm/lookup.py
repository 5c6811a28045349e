"""Fetching the rows of a few documents from a large table without moving the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_ID = 16
BLOCK_BITS = 1 << 15
# All blocks together are broadcast; they take 32 MB at most.
MOST_BLOCKS = 1 << 13


def likely_texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents whose id is in ``ids``, and of some others; a join with ``ids`` removes those.

    Every id sets one bit of a map that all tasks get, so texts without a set bit never reach the join's shuffle.
    About one other row in 16 comes along, more of them beyond 16 million ids.  ``ids`` is read twice, so it
    should be a written table.  Repeated ids multiply nothing.  Rows without an id may be among the others.
    """
    blocks = min(MOST_BLOCKS, 1 + ids.count() * BITS_PER_ID // BLOCK_BITS)
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(blocks * BLOCK_BITS))
    block, bit = F.floor(place / BLOCK_BITS).alias("block"), F.pmod(place, F.lit(BLOCK_BITS)).alias("bit")
    maps = ids.groupBy(block).agg(F.bitmap_construct_agg(bit).alias("map"))
    byte = F.conv(F.hex(F.substring(F.col("map"), F.expr("int(bit div 8) + 1"), F.lit(1))), 16, 10).cast("int")
    return (docs.select("doc_id", "text", block, bit).join(F.broadcast(maps), "block")
            .where(F.getbit(byte, F.expr("int(bit % 8)")) == 1).select("doc_id", "text"))
