"""Documents with identical texts, found by composable polynomial fingerprints and confirmed byte by byte.

A text is read as chunks of bytes.  The fingerprint of a chunk is a polynomial in a fixed base modulo two
31-bit primes; shifted by the number of bytes behind it, it is the chunk's share of the whole text's
fingerprint.  So chunks can be hashed anywhere and their shares added in any order, and no step needs a
huge text in one piece.  Documents with equal fingerprints are then compared chunk by chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsline.llm.lookup import likely_texts
from partsline.llm.storage import stored
from partsline.llm.words import string_buffers
from partsline.sources.tables import read_table

CHUNK_BYTES = 1 << 16
PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_000_003_169, 1_640_531_527)


def chunk_rows(docs: DataFrame, *keys: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The bytes of every text in chunks: the key columns, ``size`` of the text, ``at`` and ``chunk``.

    A null or empty text has one empty chunk.
    """
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length("raw") - 1, F.lit(0)), F.lit(chunk_bytes))
    return (docs.select(*keys, raw.alias("raw")).select(*keys, "raw", F.explode(starts).alias("at"))
            .select(*keys, F.octet_length("raw").cast("long").alias("size"), F.col("at").cast("long"),
                    F.substring(F.col("raw"), F.col("at") + 1, F.lit(chunk_bytes)).alias("chunk")))


def share(chunk: Column, behind: Column, prime: int, base: int) -> Column:
    """A chunk's share of its text's fingerprint, given the number of bytes behind the chunk."""

    @F.arrow_udf("long")
    def shares(chunks: pa.Array, behind: pa.Array) -> pa.Array:
        offsets, data = string_buffers(chunks)
        sizes = np.diff(offsets)
        powers = np.ones(int(sizes.max(initial=0)) + 1, dtype=np.int64)
        known = 1
        while known < len(powers):
            more = min(known, len(powers) - known)
            powers[known:known + more] = powers[:more] * pow(base, known, prime) % prime
            known += more
        out = np.empty(len(sizes), dtype=np.int64)
        for i, (start, size, shift) in enumerate(zip(offsets.tolist(), sizes.tolist(), behind.to_pylist(),
                                                     strict=False)):
            # Bytes count from 1, so leading zero bytes matter; the sum stays far below 2**63.
            inner = int(np.dot(data[start:start + size] + np.int64(1), powers[:size][::-1]))
            out[i] = inner % prime * pow(base, shift, prime) % prime
        return pa.array(out)

    return shares(chunk, behind)


def fingerprints(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, primes: tuple[int, int] = PRIMES) -> DataFrame:
    """``doc_id``, ``size`` in bytes and the fingerprint ``a``, ``b`` of every text; null counts as empty."""
    behind = F.greatest(F.col("size") - F.col("at") - F.lit(chunk_bytes), F.lit(0))
    parts = chunk_rows(docs, "doc_id", chunk_bytes=chunk_bytes).select(
        "doc_id", "size", "at", *(share(F.col("chunk"), behind, p, base).alias(name)
                            for name, p, base in zip("ab", primes, BASES, strict=True)))
    # A row that is there twice adds every share twice.
    return parts.groupBy("doc_id", "size").agg(
        *(F.pmod(F.expr(f"sum({name}) div count_if(at = 0)"), F.lit(p)).alias(name) for name, p in zip("ab", primes, strict=True)))


def exact_duplicates(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, primes: tuple[int, int] = PRIMES) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size`` and ``kept``.

    Of documents with identical texts the one with the largest ``doc_id`` stays.  Null counts as an empty
    text.  Repeated rows of a document count once.  Other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    open_prints = stored(fingerprints(texts, chunk_bytes, primes), "fingerprints")
    same_as = []
    while True:
        groups = open_prints.groupBy("size", "a", "b").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
        rivals = open_prints.join(groups.where("n > 1"), ["size", "a", "b"]).select("doc_id", "keep_id", "size", "a", "b")
        same_as.append(open_prints.join(groups.where("n = 1"), ["size", "a", "b"]).select("doc_id", "keep_id"))
        rivals = stored(rivals, "rivals")
        chunks = stored(chunk_rows(likely_texts(texts, rivals).join(rivals.select("doc_id", "keep_id"), "doc_id"),
                                   "doc_id", "keep_id", chunk_bytes=chunk_bytes), "rival-chunks")
        kept = chunks.where("doc_id = keep_id").select("keep_id", "at", F.col("chunk").alias("kept_chunk"))
        differing = (chunks.where("doc_id != keep_id").join(kept, ["keep_id", "at"])
                     .where("chunk != kept_chunk").select("doc_id").distinct())
        # Texts that share a fingerprint and yet differ go round again without the text they were held against.
        differing = stored(differing, "differing")
        same_as.append(rivals.join(differing, "doc_id", "left_anti").select("doc_id", "keep_id"))
        if differing.isEmpty():
            break
        open_prints = stored(rivals.join(differing, "doc_id", "left_semi").select("doc_id", "size", "a", "b"),
                             "fingerprints")
    members = same_as[0]
    for more in same_as[1:]:
        members = members.unionByName(more)
    sizes = members.groupBy("keep_id").agg(F.count("*").alias("group_size"))
    return members.join(sizes, "keep_id").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"))


def with_own_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``doc_id`` for every text that no other text has; repeated rows keep theirs in common.

    Rows without an id, and all but one of the texts that share an id, get a negative one made from the
    hash of id and text.
    """
    text = F.xxhash64(F.coalesce("text", F.lit("")))
    shared = stored(docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(text).alias("_owner"), F.max(text).alias("_last"))
                    .where("_owner != _last").select("doc_id", "_owner"), "shared-ids")
    made = F.xxhash64(F.col("doc_id"), F.coalesce("text", F.lit(""))).bitwiseOR(F.lit(-1 << 63))
    own = F.when(F.col("doc_id").isNull() | (F.col("_owner") != text), made).otherwise(F.col("doc_id"))
    return docs.join(shared, "doc_id", "left").withColumn("doc_id", own).select(*docs.columns)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each text, that of the largest ``doc_id``; afterwards ids are unique and never null.

    Texts without an id of their own get one by ``with_own_ids``.
    """
    docs = with_own_ids(docs)
    kept = exact_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stands for its text, with a digest of the text."""
    docs = read_table(spark, folder, "documents")
    digests = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return exact_duplicates(docs).join(digests, "doc_id")
