"""Severity of toxic language by cumulative-link ordinal regression on sparse text features.

Words are runs of letters.  Features are the first 4, 5, 6 and 8 bytes of each word, which also catch
inflected forms, or the whole word where it is shorter.  One weight per feature is shared by all grades;
ordered thresholds turn a text's weighted sum into the chance of each grade:
P(grade <= k) = 1 / (1 + exp(sum - threshold_k)).  The labels only tell toxic from clean, so the grades of
toxic training texts come from how many words they hold that are typical of toxic texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsline.llm.language import bounded_sample, held_out
from partsline.llm.words import blocks, hash_spans, words_of
from partsline.sources.tables import read_table

PREFIXES = (4, 5, 6, 8)
BUCKETS = 1 << 20
TRAINING_ROWS = 20_000
FEATURES = 4_000
# A feature must occur in so many toxic texts, and be so much commoner there than in clean ones.
LEAST_TEXTS = 3
LEAST_LOG_RATIO = 3.0
TOXIC_FROM = 0.25
# Typical words from which on a toxic text has grade 2 and grade 3.
GRADE_STEPS = (5, 12)


@dataclass
class SeverityModel:
    """Chosen feature buckets with their shared weights, and the ordered thresholds between grades."""

    buckets: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, sums: np.ndarray) -> np.ndarray:
        """Chance of each grade for each weighted sum."""
        up_to = 1 / (1 + np.exp(np.clip(sums[:, None] - self.thresholds, -50, 50)))
        return np.diff(up_to, prepend=0.0, append=1.0, axis=1)


def feature_counts(texts: pa.Array, chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, feature and count of every feature in every text.

    Features are bucket numbers, or with ``chosen`` (sorted bucket numbers) places in it.
    """
    found = words_of(pc.replace_substring_regex(texts, r"[^\p{L}\p{M} ]+", " "), any_case=True)
    text, size = found.text_of_word(), found.end - found.start
    keys = []
    lookup = None
    if chosen is not None:
        lookup = np.full(BUCKETS, -1, dtype=np.int32)
        lookup[chosen] = np.arange(len(chosen))
    for prefix in PREFIXES:
        bucket = (hash_spans(found.data, found.start, np.minimum(size, prefix)) % np.uint64(BUCKETS)).astype(np.int64)
        owner = text
        if lookup is not None:
            bucket = lookup[bucket]
            owner, bucket = owner[bucket >= 0], bucket[bucket >= 0]
        keys.append(owner * BUCKETS + bucket)
    key, count = np.unique(np.concatenate(keys), return_counts=True)
    return key // BUCKETS, key % BUCKETS, count


def typical_features(labelled: DataFrame, features: int = FEATURES) -> np.ndarray:
    """The buckets that tell toxic texts from clean ones best, sorted; at most ``features`` of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
            for row, texts in blocks(batch.column("text")):
                text, bucket, _ = feature_counts(texts)
                which, place = np.unique(bucket, return_inverse=True)
                yield pa.record_batch({"bucket": pa.array(which), "texts": pa.array(np.bincount(place)),
                                       "toxic": pa.array(np.bincount(place, toxic[row + text]).astype(np.int64))})

    totals = labelled.agg(F.count("*").alias("n"), F.sum("toxic").alias("t")).first()
    clean, toxic = totals["n"] - (totals["t"] or 0), totals["t"] or 0
    if not clean or not toxic:
        return np.zeros(0, dtype=np.int64)
    ratio = F.log((F.col("toxic") + 0.5) / (toxic + 1.0)) - F.log((F.col("texts") - F.col("toxic") + 0.5) / (clean + 1.0))
    best = (labelled.select("text", "toxic").mapInArrow(count, "bucket long, texts long, toxic long")
            .groupBy("bucket").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
            .where(F.col("toxic") >= LEAST_TEXTS).where(ratio > LEAST_LOG_RATIO)
            .withColumn("gain", ratio * F.sqrt("toxic"))
            .orderBy(F.desc("gain"), "bucket").limit(features))
    return np.array(sorted(r["bucket"] for r in best.collect()), dtype=np.int64)


def fit_thresholds_and_weights(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray,
                               features: int, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the negative log likelihood of the grades, with a small ridge, by Adam on all rows."""
    levels = int(grades.max(initial=0))
    thresholds = np.arange(levels) + 1.0
    weights = np.zeros(features)
    state = np.concatenate([thresholds[:1], np.log(np.diff(thresholds)), weights])
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        thresholds = np.cumsum(np.concatenate([state[:1], np.exp(state[1:levels])]))
        weights = state[levels:]
        sums = np.bincount(rows, values * weights[columns], minlength=len(grades))
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper = 1 / (1 + np.exp(np.clip(sums - edges[grades + 1], -50, 50)))
        lower = 1 / (1 + np.exp(np.clip(sums - edges[grades], -50, 50)))
        chance = np.maximum(upper - lower, 1e-12)
        by_upper, by_lower = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        slope = (by_upper - by_lower) / len(grades)          # of the loss, by the weighted sum
        by_edge = (np.bincount(grades, -by_upper, minlength=levels + 1)[:levels]
                   + np.bincount(grades, by_lower, minlength=levels + 1)[1:]) / len(grades)
        later = np.cumsum(by_edge[::-1])[::-1]
        gradient = np.concatenate([later[:1], later[1:] * np.exp(state[1:levels]),
                                   np.bincount(columns, values * slope[rows], minlength=features) + 1e-5 * weights])
        mean += 0.1 * (gradient - mean)
        square += 0.001 * (gradient**2 - square)
        state -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    thresholds = np.cumsum(np.concatenate([state[:1], np.exp(state[1:levels])]))
    return thresholds, state[levels:]


def train_severity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> SeverityModel:
    """Fit a model to the texts of about ``rows`` labelled documents; null texts and labels are left out."""
    chosen = bounded_sample(labels.where("toxic is not null").select("doc_id", "toxic"), "doc_id", rows)
    labelled = (docs.where("text is not null").select("doc_id", "text")
                .join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("long").alias("toxic")))
    buckets = typical_features(labelled)
    if not len(buckets):
        return SeverityModel(buckets, np.zeros(0), np.array([np.inf]))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in blocks(batch.column("text")):
                text, place, count = feature_counts(texts, buckets)
                bounds = np.searchsorted(text, np.arange(len(texts) + 1))
                yield pa.record_batch({
                    "toxic": batch.column("toxic").slice(row, len(texts)),
                    "places": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(place)),
                    "counts": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(count))})

    table = labelled.mapInArrow(collect, "toxic long, places array<long>, counts array<long>").toArrow()
    places, counts = table["places"].combine_chunks(), table["counts"].combine_chunks()
    row = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy())
    column, count = places.flatten().to_numpy(), counts.flatten().to_numpy()
    toxic = table["toxic"].to_numpy()
    typical = np.bincount(row, count, minlength=len(toxic)) / len(PREFIXES)
    grades = np.where(toxic > 0, 1 + np.searchsorted(GRADE_STEPS, typical, side="right"), 0)
    thresholds, weights = fit_thresholds_and_weights(row, column, 1 + np.log(count), grades, len(buckets))
    return SeverityModel(buckets, weights, thresholds)


def grade_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``doc_id``, ``severity`` (expected grade, 0 for clean up to 3), ``grade`` (likeliest) and ``toxic``.

    ``toxic`` is true when the chance of any grade above 0 reaches ``TOXIC_FROM``.  A null or empty text is scored as
    one without features.  One row per row of ``docs``; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        severity = shared.value
        for batch in batches:
            for row, texts in blocks(batch.column("text")):
                text, place, count = feature_counts(texts, severity.buckets)
                weights = severity.weights[place] if len(place) else np.zeros(0)
                chances = severity.chances(np.bincount(text, (1 + np.log(count)) * weights, minlength=len(texts)))
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(row, len(texts)),
                    "severity": pa.array(chances @ np.arange(chances.shape[1], dtype=float)),
                    "grade": pa.array(chances.argmax(axis=1).astype(np.int32)),
                    "toxic": pa.array(1 - chances[:, 0] >= TOXIC_FROM)})

    return docs.select("doc_id", "text").mapInArrow(
        grade, "doc_id long, severity double, grade int, toxic boolean")


def document_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity grade of every document; a third of them, marked ``held_out``, is not trained on."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = train_severity(docs, labels.where(~held_out(F.col("doc_id"))))
    return grade_severity(docs, model).withColumn("held_out", held_out(F.col("doc_id")))
