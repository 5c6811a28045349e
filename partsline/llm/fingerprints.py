"""MinHash fingerprints of documents, and near-duplicate pairs found through their bands.

A text is the set of its five-word sequences (a shorter text is one sequence).  Each of many universal
hash functions keeps its smallest value over the set; the share of functions on which two fingerprints
agree estimates the Jaccard similarity of the sets.  Case matters, and equal texts have equal fingerprints.
Texts that agree on all functions of a band are candidates, and their full sets decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructType

from partsline.llm.near_dedup import REGISTERS, Method, near_duplicates
from partsline.llm.words import blocks, random_words, shingles_of, words_of

SHINGLE_WORDS = 5
PERMUTATIONS = REGISTERS
SIMILARITY_PERCENT = 80

# h(x) = (a * x + b) mod 2**64, of which the upper half is used: universal for odd a.
_A = random_words(PERMUTATIONS, 11) | np.uint64(1)
_B = random_words(PERMUTATIONS, 12)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of 64-bit shingle hashes, cut to 16 bits."""
    smallest = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 512):
        hashed = shingles[start:start + 512, None] * _A + _B
        np.minimum(smallest, hashed.min(axis=0), out=smallest)
    # The lowest bits of the winning value differ between sets; its highest are nearly always zero.
    return (smallest >> np.uint64(16)).astype("<u2")


def _signatures(texts: pa.Array) -> list[bytes]:
    return [signature(s).tobytes() for _, block in blocks(texts, 1 << 18) for s in shingles_of(words_of(block), SHINGLE_WORDS)]


_EMPTY = signature(np.zeros(0, dtype=np.uint64)).tobytes()


def _agreeing(left: list[bytes | None], right: list[bytes | None]) -> np.ndarray:
    """Share of hash functions on which the fingerprints of each pair agree; null counts as that of an empty text."""
    matrices = (np.frombuffer(b"".join(x or _EMPTY for x in column), dtype="<u2").reshape(-1, PERMUTATIONS)
                for column in (left, right))
    return np.equal(*matrices).mean(axis=1)


@F.arrow_udf(BinaryType())
def _fingerprint(texts: pa.Array) -> pa.Array:
    return pa.array(_signatures(texts), pa.binary())


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text column (256 bytes); null counts as empty, and all texts without words agree."""
    return _fingerprint(text)


@F.arrow_udf(DoubleType())
def _likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array(_agreeing(left.to_pylist(), right.to_pylist()))


def likeness(left: Column, right: Column) -> Column:
    """Estimated Jaccard similarity of two texts, from their fingerprints."""
    return _likeness(left, right)


@F.arrow_udf(StructType().add("fingerprint", BinaryType()).add("likeness", DoubleType()))
def _fingerprint_beside(texts: pa.Array, others: pa.Array) -> pa.Array:
    """Fingerprints of texts, and their likeness to other fingerprints."""
    found = _signatures(texts)
    return pa.StructArray.from_arrays([pa.array(found, pa.binary()), pa.array(_agreeing(found, others.to_pylist()))],
                                      ["fingerprint", "likeness"])


def agreement(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of pairs of signatures, a row each; the sizes of the sets don't matter."""
    return (left == right).mean(axis=1)


def near_duplicates_by_fingerprint(docs: DataFrame) -> DataFrame:
    """``near_duplicates`` of ``docs`` by case-sensitive five-word sequences, met in the bands of their fingerprints."""
    return near_duplicates(docs, SHINGLE_WORDS, SIMILARITY_PERCENT, Method(signature, agreement, any_case=False))


def compare_fingerprints(texts: DataFrame) -> DataFrame:
    """Fingerprint each ``text`` and its ``edited`` form, and hold it against that and against ``other``.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint`` and ``edited_fingerprint`` (hex),
    ``near_edited`` and ``near_next`` (likeness to ``edited`` and ``other``).  Null texts count as empty.
    Where ``texts`` has the columns ``text_print`` and ``other_print``, these are the fingerprints of ``text``
    and ``other``, made before; then Python gets no text but ``edited``, and ``other`` isn't needed.
    """
    if not {"text_print", "other_print"} <= set(texts.columns):
        texts = texts.withColumns({"text_print": fingerprint(F.col("text")), "other_print": fingerprint(F.col("other"))})
    # One step in Python for both likenesses: each further one has a process of its own and holds the rows again.
    prints = texts.select("doc_id", F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                          F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"), "text_print",
                          _fingerprint_beside(F.col("edited"), F.col("text_print")).alias("changed"),
                          likeness(F.col("text_print"), F.col("other_print")).alias("near_next"))
    return prints.select("doc_id", "n_chars", "edited_sha256", F.lower(F.hex("text_print")).alias("fingerprint"),
                         F.lower(F.hex("changed.fingerprint")).alias("edited_fingerprint"),
                         F.col("changed.likeness").alias("near_edited"), "near_next")
