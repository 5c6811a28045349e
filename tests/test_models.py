"""Learned jobs: exact-evidence paths, and held-out quality of the models."""
import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from partsline.plans import models as M
from partsline.plans.competitors import SearchMatch, SiteConfig
from partsline.sources import tables

WORDS = {"Brakes": ["pad", "rotor", "caliper"], "Cooling": ["radiator", "hose", "thermostat"],
         "Lighting": ["bulb", "headlight", "lamp"]}


def _entries(spark, rng, n):
    rows = []
    for i in range(n):
        cat = rng.choice(sorted(WORDS))
        words = [rng.choice(WORDS[cat]), rng.choice(["front", "rear", "left", "right"]), f"x{rng.randrange(50)}"]
        rows.append((" ".join(words), cat, f"PN{i}"))
    return spark.createDataFrame(rows, "text string, category string, product_number string")


def test_categorize_uses_exact_evidence_first(spark):
    entries = _entries(spark, random.Random(1), 300).unionByName(
        spark.createDataFrame([("Acme rotor kit", "Lighting", "SKU-1")], "text string, category string, product_number string"))
    lines = spark.createDataFrame(
        [(1, "SKU-1", "Other", "whatever"), (2, "nope", "Acme", "rotor kit"), (3, "nope", "Zed", "radiator hose kit"),
         (4, None, None, None)],
        "row_id long, sku string, brand string, description string")
    got = {r.row_id: (r.predicted_category, r.source) for r in M.categorize(lines, entries).collect()}
    assert got[1] == ("Lighting", "sku")
    assert got[2] == ("Lighting", "name")
    assert got[3] == ("Cooling", "model")
    assert got[4][1] == "model" and got[4][0] in WORDS


def test_category_model_held_out_accuracy(spark):
    rows = _entries(spark, random.Random(2), 1200)
    held = F.abs(F.xxhash64("text", "product_number")) % 5 == 0
    model = M.fit_category_model(rows.where(~held))
    scored = model.transform(rows.where(held))
    acc = scored.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.9


def test_offer_model_held_out_auc(spark, sf001):
    cfg = SiteConfig.of(tables.competitor_sites(spark, sf001))
    rows = SearchMatch(tables.price_list(spark, sf001), tables.competitor_pages(spark, sf001), cfg).rows()
    data = M.offer_features(rows).withColumn("label", F.col("matched").cast("double"))
    held = F.abs(F.xxhash64("sku", "url")) % 4 == 0
    model = M.offer_match_pipeline().fit(data.where(~held))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(data.where(held)))
    assert auc > 0.8
