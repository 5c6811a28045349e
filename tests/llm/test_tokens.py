"""Token ids against the tokenizers library, and packing on small made-up texts."""

import os
import random
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from partsline.llm.bpe import default_tokenizer
from partsline.llm.packing import pack, token_pieces
from partsline.llm.tokens import decoded, encode_documents


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def made_up_texts():
    """Random mixtures of letters, marks, white space of all kinds, contractions and special tokens."""
    rng = random.Random(4)
    parts = [*"abcdefghij '\n\t ́\x1c\x85　éßΣςİ漢1٣½🎉.,!<|>-", "'s", "'LL", "<|endoftext|>", "<|startoftext|>", "the", "tion"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(400)]
    return [*texts, None, "", "a" * 129, "thetion" * 200, "é" * 500, "word " * 20_000]


def test_ids_and_text_equal_the_library(spark, make_docs, library):
    texts = made_up_texts()
    encoded = encode_documents(make_docs(texts), default_tokenizer())
    rows = encoded.select("doc_id", "ids", decoded(encoded["ids"], spark, default_tokenizer()).alias("text")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert [i for i, in struct.iter_unpack("<I", row["ids"])] == expected
        assert row["text"] == library.decode(expected, skip_special_tokens=False)


def best_fit_decreasing(lengths, capacity):
    """How many sequences it takes to put each piece, longest first, where it leaves the smallest gap."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= length]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append(min(fitting, default=capacity) - length)
    return len(gaps)


def test_packing_keeps_every_token_once(make_docs, library):
    texts = made_up_texts()
    pieces = token_pieces(make_docs(texts), default_tokenizer(), capacity=64)
    rows = pack(pieces, capacity=64, lot_pieces=300).collect()
    of_doc, of_sequence = {}, {}
    for r in rows:
        of_doc.setdefault(r["doc_id"], []).append(r)
        of_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted(of_doc.pop(i), key=lambda r: r["piece"])
        cuts = [ids[k:k + 64] for k in range(0, len(ids), 64)]
        assert [(r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in own] == [
            (k, 64 * k, len(c), zlib.crc32(struct.pack(f"<{len(c)}I", *c))) for k, c in enumerate(cuts)]
    assert not of_doc
    for parts in of_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    lots = {}
    for r in rows:
        lots.setdefault(r["sequence_id"] >> 32, []).append(r)
    assert len(lots) == 3
    for lot in lots.values():
        assert len({r["sequence_id"] for r in lot}) <= best_fit_decreasing([r["length"] for r in lot], 64)


def test_empty_table(make_docs):
    docs = make_docs(["a"]).where("false")
    assert encode_documents(docs, default_tokenizer()).collect() == []
    assert pack(token_pieces(docs, default_tokenizer())).collect() == []
