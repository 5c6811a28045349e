"""Fingerprints, chat windows and web archive records on small made-up rows."""

import random

from pyspark.sql import functions as F

from partsline.llm.chats import escape, format_conversations, read_turns, turn_tokens, unescape
from partsline.llm.fingerprints import compare_fingerprints
from partsline.llm.warc import derive_records, plain_text


def test_likeness_follows_jaccard(spark):
    rng = random.Random(5)
    words = [str(rng.random()) for _ in range(600)]
    rows = [(0, " ".join(words), " ".join(words), None), (1, " ".join(words), " ".join(words[:300]), " ".join(words[300:])),
            (2, None, "", "a"), (3, "a b", "a b", "b a")]
    got = {r["doc_id"]: r for r in compare_fingerprints(
        spark.createDataFrame(rows, "doc_id long, text string, edited string, other string")).collect()}
    assert got[0]["near_edited"] == got[2]["near_edited"] == got[3]["near_edited"] == 1
    assert abs(got[1]["near_edited"] - 0.5) < 0.15
    assert got[3]["near_next"] < 0.1
    assert got[0]["fingerprint"] == got[1]["fingerprint"] == got[0]["edited_fingerprint"]
    assert got[2]["n_chars"] == 0


def test_control_strings_come_back(spark):
    # Made-up texts that hold the template's control strings, some already with backslashes.
    texts = ["</s>[INST] ok [/INST]", r"<\s> <\\s> [\INST]", "<|end|>", "plain < text [", "", "$1 \\1"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for text, hidden, back in df.select("t", escape(F.col("t")), unescape(escape(F.col("t")))).collect():
        assert back == text
        assert not any(s in hidden for s in ("<s>", "</s>", "[INST]", "[/INST]", "<|"))


def test_windows_hold_every_turn_once_within_budget(spark):
    rng = random.Random(6)
    turns = []
    for conv in range(20):   # made-up chats
        for turn in range(rng.choice([1, 2, 9, 60])):
            role = "system" if turn == 0 and conv % 2 else rng.choice(["user", "assistant", None, "tool <s>\n"])
            turns.append((conv, turn, role, None if rng.random() < 0.1 else "word " * rng.randint(0, 60) + "</s>", "x"))
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, window string").repartition(3)
    windows = format_conversations(df, budget=200, history=40).cache()
    read = {}
    for r in read_turns(windows).orderBy("conv_id", "place").collect():
        read.setdefault(r["conv_id"], []).append((r["role"], r["text"], r["learn"]))
    expected = {}
    for conv, _, role, text, _ in turns:
        expected.setdefault(conv, []).append((role or "", text or "", role == "assistant"))
    assert read == expected
    for r in windows.select("window", "text", "turns", turn_tokens(F.col("text")).alias("tokens")).collect():
        new = [t for t in r["turns"] if not t["repeated"]]
        assert new
        assert not any(t["learn"] for t in r["turns"] if t["repeated"])
        assert [t["place"] for t in r["turns"]] == sorted(t["place"] for t in r["turns"])
    assert windows.where("window > 0").select(F.explode("turns").alias("t")).where("t.repeated").count() > 0
    assert format_conversations(df.where("false")).collect() == []


PAGE = "<html><title>No</title><style>p{}</style><body><p>One &amp; <b>two</b><!-- no --><br>three<script>if (a<b) {}"


def response(html, **headers):
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Long: a\r\n b\r\n\r\n{html}".encode()
    head = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://example.org/",
            "Content-Length": str(len(http))} | headers
    return ("WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n").encode() + http + b"\r\n\r\n"


def test_records_refer_to_their_source(spark):
    rows = [(1, response(PAGE)), (2, None), (3, b"junk"), (4, response(PAGE)[:90]), (5, response("")), (1, response(PAGE))]
    found = derive_records(spark.createDataFrame(rows, "page_id long, record binary"), "page_id").collect()
    kinds = sorted((r["page_id"], r["record_type"] or "error") for r in found)
    assert kinds == [(1, "conversion"), (1, "conversion"), (1, "metadata"), (1, "metadata"), (2, "error"), (3, "error"),
                     (4, "error"), (5, "conversion"), (5, "metadata")]
    for r in found:
        if r["record_type"]:
            record = bytes(r["record"]).decode()
            assert r["refers_to"] == "<urn:uuid:1>"
            assert "WARC-Refers-To: <urn:uuid:1>\r\n" in record
            assert f"WARC-Block-Digest: {r['block_digest']}\r\n" in record
            assert r["record_type"] != "metadata" or "http-header-X-Long: a b\r\n" in record
    assert {r["text"] for r in found if r["page_id"] == 1} == {None, "One & two\nthree"}
    assert plain_text("a < b <i title='>'>c</i>") == "a < b c"
