"""Token ids of every document, and back to text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsline.llm.bpe import default_tokenizer, encode_texts, encoder, ship_tokenizer
from partsline.sources.tables import read_table


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every text: ``doc_id`` and ``ids`` (binary, little-endian 32-bit numbers).

    One row per row of ``docs``, repeated rows included.  Null and empty texts have empty ``ids``.
    Other columns are ignored.
    """
    vocabulary = ship_tokenizer(docs.sparkSession, tokenizer_file)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.binary())]
        for _, ids, before in encode_texts(texts, vocabulary.value):
            parts.append(pa.Array.from_buffers(
                pa.binary(), len(before) - 1,
                [None, pa.py_buffer((before * 4).astype(np.int32)), pa.py_buffer(ids.astype("<i4"))]))
        return pa.concat_arrays(parts)

    return docs.select("doc_id", encode(F.col("text")).alias("ids"))


def decoded(ids: Column, spark: SparkSession, tokenizer_file: str) -> Column:
    """The text of token ids as ``encode_documents`` gives them, special tokens included; null ids give ''."""
    vocabulary = ship_tokenizer(spark, tokenizer_file)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        words = encoder(vocabulary.value)
        return pa.array((words.text_of(np.frombuffer(i.as_buffer() or b"", dtype="<i4").tolist()) for i in ids),
                        pa.string())

    return decode(ids)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to, to compare tokenizer runs.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian 32-bit numbers) and
    ``decoded_sha256`` (of the decoded text in UTF-8).  A null text counts as empty.
    """
    tokenizer = default_tokenizer()
    encoded = encode_documents(read_table(spark, folder, "documents"), tokenizer)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), spark, tokenizer), 256).alias("decoded_sha256"))
