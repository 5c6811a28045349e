"""Language identification: whole words first, shorter and shorter character sequences for unknown words.

Training counts words and the 1- to 5-character sequences inside them per language.  A text's score for a
language is the sum over its words: a known word adds its log frequency there; an unknown word adds the
mean log frequency of its longest known sequences.  Words are runs of letters, without regard to case.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.types import BooleanType

from partsline.llm.words import blocks, words_of
from partsline.sources.tables import read_table

UNKNOWN = "und"
LONGEST_SEQUENCE = 5
TRAINING_ROWS = 20_000
ENTRIES = 30_000
LARGEST_HASH = (1 << 63) - 1

_LETTERS = regex.compile(r"\p{L}+")
_SCHEMA = "doc_id long, lang_pred string, score double"


@dataclass
class LanguageModel:
    """Languages and, per word and character sequence, a row of log frequencies relative to their mean."""

    languages: list[str]
    words: dict[str, int]
    sequences: dict[str, int]
    scores: np.ndarray

    def word_scores(self, word: str) -> np.ndarray:
        """Evidence of one lower-case word for each language."""
        row = self.words.get(word)
        if row is not None:
            return self.scores[row]
        marked = f" {word} "
        for size in range(LONGEST_SEQUENCE, 0, -1):
            rows = [self.sequences[s] for i in range(len(marked) - size + 1)
                    if (s := marked[i:i + size]) in self.sequences]
            if rows:
                return self.scores[rows].mean(axis=0)
        return np.zeros(len(self.languages))


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, or all if there are fewer, chosen by a hash of ``key``."""
    share = min(1.0, rows / max(1, df.count()))
    return df.where(F.shiftrightunsigned(F.xxhash64(key), 1) <= min(LARGEST_HASH, int(share * LARGEST_HASH)))


def _frequencies(counts: DataFrame, item: str, entries: int) -> list[tuple[str, str, int]]:
    """The most frequent items of each language, with their counts."""
    order = Window.partitionBy("lang").orderBy(F.desc("count"), item)
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= entries)
    return [(r["lang"], r[item], r["count"]) for r in top.collect()]


def train_languages(labelled: DataFrame, rows: int = TRAINING_ROWS, entries: int = ENTRIES) -> LanguageModel:
    """Fit a model to ``text`` and ``lang`` of about ``rows`` rows of ``labelled``; null in either is left out.

    At most ``entries`` words and as many sequences are kept per language, so the model's size is bounded.
    """
    known = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    words = (bounded_sample(known, "doc_id", rows)
             .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
             .groupBy("lang", "word").count())
    pieces = [F.transform(F.sequence(F.lit(1), F.length("marked") - size + 1),
                          lambda i, size=size: F.substring("marked", i, F.lit(size)))
              for size in range(1, LONGEST_SEQUENCE + 1)]
    sequences = (words.where(F.length("word") <= 100).withColumn("marked", F.concat(F.lit(" "), "word", F.lit(" ")))
                 .where(F.length("marked") >= 3)
                 .select("lang", "count", F.explode(F.flatten(F.array(
                     *(F.when(F.length("marked") >= size, piece).otherwise(F.array())
                       for size, piece in enumerate(pieces, 1))))).alias("sequence"))
                 .groupBy("lang", "sequence").agg(F.sum("count").alias("count")))
    found = [_frequencies(words, "word", entries), _frequencies(sequences, "sequence", entries)]
    languages = sorted({lang for rows in found for lang, _, _ in rows})
    column = {lang: i for i, lang in enumerate(languages)}
    numbers, tables = [], []
    for rows in found:
        number = {item: i for i, item in enumerate(sorted({item for _, item, _ in rows}))}
        counts = np.full((len(number), len(languages)), 0.5)
        for lang, item, count in rows:
            counts[number[item], column[lang]] += count
        logs = np.log(counts / counts.sum(axis=0)) if len(number) else counts
        tables.append(logs - logs.mean(axis=1, keepdims=True) if len(languages) else logs)
        numbers.append({item: i + sum(map(len, numbers)) for item, i in number.items()})
    return LanguageModel(languages, numbers[0], numbers[1], np.concatenate(tables))


def predict_block(texts: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """Language and score of each text, scoring every distinct word once."""
    found = words_of(texts)
    _, sample, word = np.unique(found.hashes, return_index=True, return_inverse=True)
    scores = np.zeros((len(sample) + 1, len(model.languages)))
    letters = np.zeros(len(sample) + 1, dtype=bool)
    for i, text in enumerate(found.strings(sample)):
        for part in _LETTERS.findall(text.lower()):
            letters[i] = True
            scores[i] += model.word_scores(part)
    before = np.zeros((len(word) + 1, len(model.languages) + 1))
    np.cumsum(np.column_stack([scores[word], letters[word]]), axis=0, out=before[1:])
    total = before[found.first[1:]] - before[found.first[:-1]]
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    sums, has_letters = total[:, :-1], total[:, -1] > 0
    best = sums.argmax(axis=1)
    chance = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
    names = [model.languages[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), has_letters.tolist(), strict=True)]
    return names, np.where(has_letters, chance, 0.0)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1, the chance of that language among the learned ones).

    Only ``text`` is looked at.  A text that is null or has no letter is ``und`` with score 0, as is every
    text when nothing was learned.  Equal scores go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in blocks(batch.column("text")):
                names, scores = predict_block(texts, shared.value)
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(row, len(texts)),
                                       "lang_pred": pa.array(names, pa.string()), "score": pa.array(scores)})

    return docs.select("doc_id", "text").mapInArrow(predict, _SCHEMA)


def held_out(doc_id: Column) -> Column:
    """A fixed third of all documents that no model of this package is trained on."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def drop_unknown_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` written in some language, learned from the rows that name theirs.

    Only rows whose text is null or has no letter go, also when no row names its language.
    """
    model = train_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(BooleanType())
    def known(texts: pa.Array) -> pa.Array:
        return pa.array([name != UNKNOWN for _, block in blocks(texts)
                         for name in predict_block(block, shared.value)[0]], pa.bool_())

    return docs.where(known(F.col("text")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of them, marked ``held_out``, is not trained on."""
    docs = read_table(spark, folder, "documents")
    apart = held_out(F.col("doc_id"))
    predicted = identify_languages(docs, train_languages(docs.where(~apart)))
    return predicted.select("doc_id", apart.alias("held_out"), "lang_pred", "score")
