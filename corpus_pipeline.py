"""From raw documents to packed training sequences, one stage after another.

Each stage reads what the one before kept.  Its result is written to the shared checkpoint folder as
Parquet and read again, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsline.llm.bpe import default_tokenizer
from partsline.llm.exact_dedup import drop_exact_duplicates
from partsline.llm.language import drop_unknown_language
from partsline.llm.near_dedup import drop_near_duplicates
from partsline.llm.packing import packed_documents
from partsline.llm.repeats import cut_repeats
from partsline.llm.storage import stored
from partsline.sources.tables import read_table


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any language: no text, or no letter in it."""
    return drop_unknown_language(docs)


def exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates (runs of five words, similarity 0.8)."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 20 and more words that start earlier; documents with nothing else go."""
    kind = docs.schema["n_chars"].dataType
    return cut_repeats(docs).withColumn("n_chars", F.char_length("text").cast(kind))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of every document in sequences of 4096."""
    return packed_documents(docs, default_tokenizer())


STAGES = [
    ("language", language),
    ("exact_duplicates", exact_duplicates),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``; returns where each piece of a document lies."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
