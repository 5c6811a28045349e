"""Packing documents into token sequences of a fixed length with hardly any padding.

A document's tokens are its ids and one end id.  Only a document longer than a sequence is cut, into
full sequences and a rest.  Pieces are dealt into lots of bounded size; within a lot they are placed,
longest first, by the sum-of-squares rule: of all open sequences with room, take one whose filling
makes the sum of squared counts of open sequences per remaining gap smallest, so that no gap becomes
common.  A new sequence is opened only when the piece fits nowhere.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsline.llm.bpe import default_tokenizer, encode_texts, ship_tokenizer
from partsline.llm.storage import stored
from partsline.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 1
LOT_PIECES = 50_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut every document's token ids, with the end id last, into pieces that fit a sequence.

    Per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length`` and ``ids_crc32``
    (of the ids as little-endian 32-bit numbers).  A null or empty text is a piece of the end id alone.
    """
    vocabulary = ship_tokenizer(docs.sparkSession, tokenizer_file)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for row, ids, before in encode_texts(batch.column("text"), vocabulary.value):
                pieces = []
                for doc_id, a, b in zip(doc_ids[row:], before[:-1].tolist(), before[1:].tolist(), strict=False):
                    own = np.append(ids[a:b], END_ID).astype("<i4")
                    for piece, start in enumerate(range(0, len(own), capacity)):
                        part = own[start:start + capacity]
                        pieces.append((doc_id, piece, start, len(part), zlib.crc32(part)))
                columns = zip(*pieces, strict=True) if pieces else [[]] * 5
                yield pa.record_batch([pa.array(c, t) for c, t in zip(
                    columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def place_pieces(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece, by the sum-of-squares rule, longest piece first."""
    sequence = np.empty(len(lengths), dtype=np.int64)
    offset = np.empty(len(lengths), dtype=np.int64)
    count = np.zeros(capacity + 1, dtype=np.int64)      # open sequences per remaining gap
    open_ones: list[list[int]] = [[] for _ in range(capacity + 1)]
    used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        room = np.flatnonzero(count[size:])
        if len(room):
            # Taking gap g and leaving gap g - size changes the sum by 2 * (count[g - size] - count[g] + 1);
            # a sequence that becomes full leaves no gap behind.
            change = count[room] - count[size + room] + 1.0
            change[room == 0] -= count[0] + 0.5
            gap = size + int(room[change.argmin()])
            number = open_ones[gap].pop()
            count[gap] -= 1
        else:
            gap, number, used = capacity, used, used + 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > size:
            open_ones[gap - size].append(number)
            count[gap - size] += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, lot_pieces: int = LOT_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (gapless from 0) to the rows of ``token_pieces``.

    Lots hold about ``lot_pieces`` pieces each, however many there are, so no task gathers more.  Each
    lot may leave its last few sequences partly empty.
    """
    lots = max(1, -(-pieces.count() // lot_pieces))

    def place(lot: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = place_pieces(lot["length"].to_numpy(), capacity)
        return lot.assign(sequence_id=(lot["lot"].to_numpy() << 32) + sequence, offset=offset).drop(columns="lot")

    lot = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(lots))
    return (pieces.withColumn("lot", lot).groupBy("lot")
            .applyInPandas(place, f"{PIECES}, sequence_id long, offset long"))


def packed_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Pack all documents; one row per piece.  An empty table gives no rows, a repeated row its own pieces."""
    return pack(stored(token_pieces(docs, tokenizer_file), "token-pieces"))


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4096 tokens."""
    return packed_documents(read_table(spark, folder, "documents"), default_tokenizer())
