"""Groups of near-duplicate documents, found with SetSketch registers and confirmed on the full sets.

A document is the set of its runs of consecutive words.  Register i of its sketch is the smallest of the
set's exponentially distributed hash values, on a logarithmic scale and truncated to a fixed range; the
sketch of a union is the maximum of the registers.  Documents that agree on all registers of a band meet in
a bucket.  The registers of two documents give a joint likelihood for their similarity, which dismisses
chance meetings; all other pairs are compared on their full sets.

Equal sets share one representative.  In a bucket, documents are first compared with its centre only.
Pairs that this leaves open, those whose documents are still in different groups, are compared afterwards,
so large groups cost no pair for every two members and no link between groups is missed.
Bit marks of the full sets dismiss most of these pairs inside the join, and never a similar one.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from partsline.llm.lookup import likely_texts
from partsline.llm.storage import stored
from partsline.llm.words import blocks, mix, random_words, shingles_of, words_of
from partsline.operators.graph import connected_components
from partsline.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BANDS = 32
BAND_REGISTERS = 4
REGISTERS = BANDS * BAND_REGISTERS
# Registers grow by one when a hash value shrinks by this factor; RATE is that of the exponential values.
BASE = 1.02
RATE = 20.0
LARGEST_REGISTER = (1 << 16) - 1
# Pairs are dismissed when their estimated similarity is this far below the threshold: seven standard errors.
MARGIN = 0.25
# Comparisons of marks a round may make per document before it takes only some members of each bucket as centres.
ROUND_ROWS = 1000
# Every run of words sets one of these bits of its document.
MARK_BITS = 1024

_A = random_words(REGISTERS, 21) | np.uint64(1)
_B = random_words(REGISTERS, 22)
_GRID = np.linspace(0.0, 1.0, 101)
_SKETCH = "struct<n_shingles:long,set_a:long,set_b:long,registers:binary,marks:array<long>>"


def sketch(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of 64-bit hashes."""
    smallest = np.full(REGISTERS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 512):
        np.minimum(smallest, (shingles[start:start + 512, None] * _A + _B).min(axis=0), out=smallest)
    exponential = -np.log1p(-(smallest.astype(np.float64) + 0.5) / 2.0**64 * (1 - 1e-12)) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / math.log(BASE)), 0, LARGEST_REGISTER).astype("<u2")


def marks(shingles: np.ndarray) -> np.ndarray:
    """A bit for every value of the set's hashes modulo ``MARK_BITS``, 64 to a number."""
    bits = np.zeros(MARK_BITS, dtype=bool)
    bits[shingles % np.uint64(MARK_BITS)] = True
    return np.packbits(bits).view("<i8")


def hopeful(left: str, right: str, percent: int) -> Column:
    """Whether two documents can reach the similarity, by their set sizes and marks; never wrong about a similar pair.

    A mark that only one of them has stands for one run of words, or more, that the other lacks.
    """
    sizes = f"({left}.n_shingles + {right}.n_shingles)"
    differing = " + ".join(f"bit_count({left}.marks[{k}] ^ {right}.marks[{k}])" for k in range(MARK_BITS // 64))
    return F.expr(f"{100 + percent} * ({differing}) <= {100 - percent} * {sizes}")


def estimate_similarity(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Likeliest Jaccard similarity of pairs, from registers (a row each) and set sizes."""
    greater, smaller = (left > right).sum(axis=1)[:, None], (left < right).sum(axis=1)[:, None]
    share = (n_left / (n_left + n_right))[:, None]
    possible = _GRID <= np.minimum(share / (1 - share), (1 - share) / share) + 0.01

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / math.log(BASE)

    above, below = chance(share - (1 - share) * _GRID), chance(1 - share - share * _GRID)
    equal = np.maximum(1 - above - below, 1e-9)
    likelihood = greater * np.log(above) + smaller * np.log(below) + (REGISTERS - greater - smaller) * np.log(equal)
    return _GRID[np.where(possible, likelihood, -np.inf).argmax(axis=1)]


@dataclass(frozen=True)
class Method:
    """How a set of runs of words is sketched, and how the similarity of two sets is estimated from that."""

    sketch: Callable[[np.ndarray], np.ndarray]     # ``REGISTERS`` 16-bit values, equal ones likelier for similar sets
    estimate: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    any_case: bool                                 # whether A to Z count as lower case


SET_SKETCH = Method(sketch, estimate_similarity, any_case=True)


def sketches(docs: DataFrame, shingle_words: int, method: Method) -> DataFrame:
    """``doc_id``, size and two hashes of the document's set, and its registers."""

    @F.arrow_udf(_SKETCH)
    def sketch_texts(texts: pa.Array) -> pa.Array:
        rows = []
        for _, block in blocks(texts, 1 << 18):
            for s in shingles_of(words_of(block, method.any_case), shingle_words):
                a, b = (int(mix(s + np.uint64(k)).sum(dtype=np.uint64).view(np.int64)) for k in (1, 2))
                registers = method.sketch(s)
                rows.append((len(s), a, b, registers.tobytes(), marks(s).tolist()))
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                          ["n_shingles", "set_a", "set_b", "registers", "marks"])

    return docs.select("doc_id", sketch_texts(F.col("text")).alias("s")).select("doc_id", "s.*")


def similar_pairs(pairs: DataFrame, reps: DataFrame, docs: DataFrame, shingle_words: int, percent: int,
                  method: Method) -> DataFrame:
    """The pairs ``src``, ``dst`` whose full sets have at least ``percent`` hundredths of their union in common."""

    @F.arrow_udf(BooleanType())
    def may_be_similar(left: pa.Array, right: pa.Array, n_left: pa.Array, n_right: pa.Array) -> pa.Array:
        def registers(column: pa.Array) -> np.ndarray:
            return np.frombuffer(b"".join(column.to_pylist()), dtype="<u2").reshape(-1, REGISTERS)
        sizes = [n.to_numpy(zero_copy_only=False).astype(float) for n in (n_left, n_right)]
        return pa.array(method.estimate(registers(left), registers(right), *sizes) >= percent / 100 - MARGIN)

    @F.arrow_udf(BooleanType())
    def confirmed(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for row, block in blocks(left, 1 << 18):
            others = right.slice(row, len(block))
            ours = shingles_of(words_of(block, method.any_case), shingle_words)
            theirs = shingles_of(words_of(others, method.any_case), shingle_words)
            for a, b in zip(ours, theirs, strict=True):
                common = len(np.intersect1d(a, b, assume_unique=True))
                found.append(100 * common >= percent * (len(a) + len(b) - common))
        return pa.array(found, pa.bool_())

    def side(df: DataFrame, key: str, *columns: str) -> DataFrame:
        return df.select(F.col("doc_id").alias(key), *(F.col(c).alias(f"{key}_{c}") for c in columns))

    # Sets whose sizes lie too far apart can't be similar.
    sizes = (100 * F.least("src_n_shingles", "dst_n_shingles") >= percent * F.greatest("src_n_shingles", "dst_n_shingles"))
    likely = (pairs.join(side(reps, "src", "n_shingles", "registers"), "src")
              .join(side(reps, "dst", "n_shingles", "registers"), "dst").where(sizes)
              .where(may_be_similar("src_registers", "dst_registers", "src_n_shingles", "dst_n_shingles"))
              .select("src", "dst"))
    likely = stored(likely, "likely-pairs")
    texts = likely_texts(docs, likely.select(F.explode(F.array("src", "dst")).alias("doc_id"))).dropDuplicates(["doc_id"])
    return (likely.join(side(texts, "src", "text"), "src").join(side(texts, "dst", "text"), "dst")
            .where(confirmed("src_text", "dst_text")).select("src", "dst"))


def _groups(links: DataFrame) -> DataFrame:
    """Each linked document with the smallest id its links lead to."""
    return stored(connected_components(links).select(F.col("node").alias("doc_id"), "component"), "groups")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT,
                    method: Method = SET_SKETCH) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of distinct runs of ``shingle_words`` words, A to Z in lower case if the method says so,
    have at least ``percent`` hundredths of their union in common.  ``component_id`` is the smallest
    ``doc_id`` that links lead to; that document is kept.  A document with fewer words is one run of all of
    them; one without words, or null, is linked with nothing.  Repeated rows of a document count once.  Two
    documents of similarity 0.8 miss each other in all bands less than once in ten million times.
    """
    docs = docs.select("doc_id", "text")
    found = stored(sketches(docs, shingle_words, method), "sketches")
    same_set = ["n_shingles", "set_a", "set_b"]
    owners = found.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("rep"))
    members = stored(found.select("doc_id", *same_set).distinct().join(owners, same_set, "left")
                     .select("doc_id", "n_shingles", F.coalesce("rep", "doc_id").alias("rep")), "members")
    reps = stored(found.where("n_shingles > 0").join(members.where("doc_id = rep").select("doc_id"), "doc_id", "left_semi")
                  .select("doc_id", "n_shingles", "registers", "marks").dropDuplicates(["doc_id"]), "representatives")
    brief = reps.select("doc_id", F.struct("n_shingles", "marks").alias("brief"))
    keys = reps.select("doc_id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda band: F.substring(F.col("registers"), band * (2 * BAND_REGISTERS) + 1, F.lit(2 * BAND_REGISTERS))))
        .alias("band", "part")).select("doc_id", F.xxhash64("band", "part").alias("bucket"))
    sizes = keys.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(keys.join(sizes, "bucket"), "shared-buckets")
    # The document that meets most others is likeliest to be what they are copies of.
    rank = shared.groupBy("doc_id").agg(F.struct(F.sum("n").alias("met"), (-F.col("doc_id")).alias("first")).alias("rank"))
    centres = shared.join(rank, "doc_id").groupBy("bucket").agg(F.max("rank").alias("rank"), F.max_by("doc_id", "rank").alias("centre"))
    buckets = stored(shared.join(centres, "bucket").select("bucket", "doc_id", "centre", "rank"), "buckets")
    # First every document with the highest-ranking centre it meets.
    pairs = (buckets.where("doc_id != centre").groupBy(F.col("doc_id").alias("dst")).agg(F.max_by("centre", "rank").alias("src"))
             .select("src", "dst"))
    links = stored(similar_pairs(pairs, reps, docs, shingle_words, percent, method), "links")
    step = None
    while True:
        groups = _groups(links)
        if step == 1:
            break
        placed = stored(buckets.join(groups, "doc_id", "left")
                        .select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")), "placed")
        shares = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
        divided = shares.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("squares"),
                                               F.count("*").alias("parts")).where("parts > 1")
        rows = divided.agg(F.sum(F.col("n") * F.col("n") - F.col("squares"))).first()[0]
        if not rows:
            break
        # One member in ``step`` is a centre; the last round has all of them.
        wanted = max(1, math.ceil(rows / (ROUND_ROWS * max(1, reps.count()))))
        step = wanted if step is None else min(wanted, max(1, step // 4))
        members_left = stored(placed.join(divided.select("bucket"), "bucket", "left_semi").join(brief, "doc_id"), "divided")
        centre = members_left.where(F.pmod(F.xxhash64("doc_id"), F.lit(step)) == 0).select(
            "bucket", F.col("doc_id").alias("other"), F.col("component").alias("other_component"),
            F.col("brief").alias("other_brief"))
        apart = (F.col("component") != F.col("other_component")) & (
            (F.col("doc_id") < F.col("other")) if step == 1 else F.lit(True))
        pairs = (members_left.join(centre, "bucket").where(apart & hopeful("brief", "other_brief", percent))
                 .select(F.least("doc_id", "other").alias("src"), F.greatest("doc_id", "other").alias("dst")).distinct())
        links = stored(links.unionByName(similar_pairs(pairs, reps, docs, shingle_words, percent, method)), "links")
    return (members.join(groups.withColumnRenamed("doc_id", "rep"), "rep", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "rep").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stand for their group of near duplicates; every row needs a ``doc_id``."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by runs of four words."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=4)
