"""Language and toxicity models: held-out accuracy on the corpus, and odd rows."""

import pytest
from pyspark.sql import functions as F

from partsline.llm.language import bounded_sample, document_languages, drop_unknown_language, identify_languages, train_languages
from partsline.llm.toxicity import document_severity, grade_severity, train_severity
from partsline.sources.tables import read_table


def test_held_out_languages(spark, sf001):
    found = document_languages(spark, sf001).join(read_table(spark, sf001, "documents").select("doc_id", "lang"), "doc_id")
    right, rows = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 200
    assert right > 0.97


def test_languages_of_odd_texts(make_docs):
    docs = make_docs(["the cat and the dog", "le chat et le chien", None, "", "12 !?", "THE unseen doggy", "x" * 200_000],
                     ["en", "fr", "en", None, None, None, None])
    model = train_languages(docs)
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_languages(docs, model).collect()}
    assert [got[i][0] for i in (0, 1, 5)] == ["en", "fr", "en"]
    assert [got[i] for i in (2, 3, 4)] == [("und", 0.0)] * 3
    assert {r["doc_id"] for r in drop_unknown_language(docs).collect()} == {0, 1, 5, 6}
    nothing = train_languages(docs.where("false"))
    assert {r["lang_pred"] for r in identify_languages(docs, nothing).collect()} == {"und"}


@pytest.mark.parametrize("langs", [None, ["en", "fr", "en", None, None]])
def test_only_texts_without_letters_have_no_language(make_docs, langs):
    docs = make_docs(["the cat", "le chien", None, "12 !?", "слово"], langs)
    assert {r["doc_id"] for r in drop_unknown_language(docs).collect()} == {0, 1, 4}
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert sorted(r["text"] for r in drop_unknown_language(nameless).collect()) == ["le chien", "the cat", "слово"]


def test_held_out_toxicity(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    rows = document_severity(spark, folder).where("held_out").join(labels, "doc_id").groupBy("label").agg(
        F.avg(F.col("toxic").cast("int")), F.avg("severity")).collect()
    share = {r[0]: r[1] for r in rows}
    severity = {r[0]: r[2] for r in rows}
    assert share[1] > 0.85
    assert share[0] < 0.02
    assert severity[1] > 1 > 0.1 > severity[0]


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 1), (1, 0), (2, None), (9, 1)]])
def test_severity_of_odd_texts(spark, make_docs, labels):
    docs = make_docs(["bad words here", "good words", None, ""])
    model = train_severity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert {r["doc_id"]: r["toxic"] for r in grade_severity(docs, model).collect()} == dict.fromkeys(range(4), False)


def test_short_marked_and_rare_insults_are_found(spark, make_docs):
    # Made-up texts: one insult is short, one stands behind a mark, one is in 4 of 404 toxic texts.
    plain = ["the road is long", "we had tea at noon", "rain fell on the hill", "a new day began"]
    toxic = [f"{plain[i % 4]} {('you git', 'you idiot')[i // 4 % 2]}" for i in range(400)] + [f"{p} dunderhead" for p in plain]
    clean = [f"{plain[i % 4]} for you" for i in range(1200)]
    labels = spark.createDataFrame([(i, int(i < len(toxic))) for i in range(len(toxic) + len(clean))], "doc_id long, toxic int")
    model = train_severity(make_docs(toxic + clean), labels)
    new = make_docs(["(git) had tea", "well \u201cidiot\u201d", "what a dunderhead", "tea for you", "(noon)"])
    assert {r["doc_id"]: r["toxic"] for r in grade_severity(new, model).collect()} == {0: True, 1: True, 2: True, 3: False, 4: False}


class ManyRows:
    """Rows that say they are 100 billion, of which these are some."""

    def __init__(self, rows):
        self.where = rows.where

    def count(self):
        return 10**11


def test_training_sample_has_its_size_and_never_ends_up_empty(spark):
    rows = spark.range(3_000_000).withColumnRenamed("id", "doc_id")
    assert abs(bounded_sample(rows, "doc_id", 1_000).count() - 1_000) < 200
    assert bounded_sample(rows, "doc_id", 4_000_000).count() == 3_000_000
    # A hundred-thousandth of the rows that there seem to be, so about 30 of these.
    assert 10 < bounded_sample(ManyRows(rows), "doc_id", 1_000_000).count() < 60
    # Less than a millionth of them.
    assert 0 < bounded_sample(ManyRows(rows), "doc_id", 90_000).count() < 12
