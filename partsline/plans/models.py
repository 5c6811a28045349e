"""Learned jobs: a category for every price-list line, and a score for unverified offers.

Both are Spark ML pipelines, trained and applied as distributed jobs: feature
hashing needs no vocabulary pass, Naive Bayes trains in one aggregation, and
logistic regression runs its iterations over partitioned data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsline.functions.text import product_number_from_url, repair_latin1_mojibake, strip_text
from partsline.operators.dedup import drop_header_rows
from partsline.plans.competitors import search_match
from partsline.session import materialize
from partsline.sources import tables
from partsline.sources.tables import CRAWLED_URLS_HEADER

TEXT_FEATURES = 1 << 16


def catalog_entries(crawled: DataFrame, prior: DataFrame) -> DataFrame:
    """(text, category, product_number) of every store catalog entry.

    Names from the URL list are repaired first (they were read as Latin-1);
    the product number is decoded from the product URL.
    """
    listed = drop_header_rows(crawled, CRAWLED_URLS_HEADER)
    names = listed.select(repair_latin1_mojibake("product_name")["repaired"].alias("text"), "category",
                          product_number_from_url("url").alias("product_number"))
    scraped = prior.select(F.col("product_name").alias("text"), "category",
                           F.coalesce("product_number", product_number_from_url("url")).alias("product_number"))
    rows = names.unionByName(scraped)
    return rows.where(F.col("text").isNotNull() & F.col("category").isNotNull())


def category_training_rows(crawled: DataFrame, prior: DataFrame) -> DataFrame:
    """(text, category) from the store catalog, one row per distinct pair."""
    return catalog_entries(crawled, prior).select("text", "category").distinct()


def category_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="category", outputCol="label", handleInvalid="keep"),
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=TEXT_FEATURES),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0),
    ])


def fit_category_model(training: DataFrame):
    return category_pipeline().fit(training)


def predict_categories(model, price_list: DataFrame, text=None) -> DataFrame:
    """row_id, description, predicted_category, confidence from the text model alone."""
    labels = model.stages[0].labelsArray[0]
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    text = F.coalesce("description", F.lit("")) if text is None else text
    scored = model.transform(price_list.select("row_id", text.alias("text"), "description",
                                               F.lit(None).cast("string").alias("category")))
    named = to_name.transform(scored)
    return named.select("row_id", "description", "predicted_category",
                        F.array_max(vector_to_array("probability")).alias("confidence"))


def _majority(entries: DataFrame, key: str) -> DataFrame:
    """Per key: its most common category and that category's share of the key's entries."""
    per = entries.where(F.col(key).isNotNull() & (F.col(key) != "")).groupBy(key, "category").agg(
        F.count(F.lit(1)).alias("k"))
    best = F.max(F.struct("k", F.col("category"))).alias("b")
    return (per.groupBy(key).agg(best, F.sum("k").alias("total"))
            .select(key, F.col("b.category").alias(f"{key}_category"),
                    (F.col("b.k") / F.col("total")).alias(f"{key}_share")))


def categorize(price_list: DataFrame, entries: DataFrame) -> DataFrame:
    """A category for every price-list line, from the closest evidence available.

    1. the line's SKU is a catalog product number: that product's category;
    2. brand and description together are a catalog product name: its category;
    3. otherwise a Naive Bayes model over the words of catalog names.
    Columns: row_id, description, predicted_category, source, confidence.
    """
    by_sku = _majority(entries.select("product_number", "category"), "product_number")
    by_name = _majority(entries.select("text", "category"), "text")
    full_name = F.concat_ws(" ", "brand", "description")
    lines = (price_list.select("row_id", "sku", "brand", "description", full_name.alias("_name"))
             .join(by_sku, F.col("sku") == F.col("product_number"), "left")
             .join(by_name, F.col("_name") == F.col("text"), "left"))
    model = fit_category_model(entries.select("text", "category").distinct())
    learned = predict_categories(model, lines, F.col("_name")).select(
        "row_id", F.col("predicted_category").alias("_m_category"), F.col("confidence").alias("_m_share"))
    joined = lines.join(learned, "row_id")
    source = (F.when(F.col("product_number_category").isNotNull(), F.lit("sku"))
              .when(F.col("text_category").isNotNull(), F.lit("name")).otherwise(F.lit("model")))
    return joined.select(
        "row_id", "description",
        F.coalesce("product_number_category", "text_category", "_m_category").alias("predicted_category"),
        source.alias("source"),
        F.coalesce("product_number_share", "text_share", "_m_share").alias("confidence"))


def category_from_description(spark: SparkSession, folder: str) -> DataFrame:
    """A predicted store category for every price-list line, learned from the store catalog."""
    entries = catalog_entries(tables.crawled_urls(spark, folder), tables.prior_products(spark, folder))
    return categorize(tables.price_list(spark, folder), entries)


# ------------------------------------------------------------- offer match --
def _canonical(c):
    return F.upper(F.regexp_replace(strip_text(c), r"[\s\-.]", ""))


def offer_features(rows: DataFrame) -> DataFrame:
    """Numeric features of a (sku, page_sku, page_part_number) hit for the match model."""
    sku, psku, ppn = F.col("sku"), F.col("page_sku"), F.col("page_part_number")

    def closeness(a, b):
        dist = F.levenshtein(F.upper(strip_text(a)), F.upper(strip_text(b)))
        longest = F.greatest(F.length(a), F.length(b), F.lit(1))
        return F.coalesce(1 - dist / longest, F.lit(0.0))

    def same(a, b):
        return F.coalesce((_canonical(a) == _canonical(b)).cast("double"), F.lit(0.0))

    return rows.select(
        "*",
        same(sku, psku).alias("f_sku_same"),
        same(sku, ppn).alias("f_part_same"),
        closeness(sku, psku).alias("f_sku_close"),
        closeness(sku, ppn).alias("f_part_close"),
        psku.isNull().cast("double").alias("f_sku_missing"),
        ppn.isNull().cast("double").alias("f_part_missing"),
    )


FEATURES = ["f_sku_same", "f_part_same", "f_sku_close", "f_part_close", "f_sku_missing", "f_part_missing"]


def offer_match_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def offer_match_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score each rejected search hit by how likely it is the searched part anyway.

    Trained on verified (matched) and rejected hits; the rejected ones then get
    the model's match probability, so near misses (case, padding, punctuation)
    rise to the top of the manual review list.
    """
    # Written once: the training and the scoring both read the rows.
    rows = materialize(offer_features(search_match(spark, folder).rows()))
    labelled = rows.withColumn("label", F.col("matched").cast("double"))
    model = offer_match_pipeline().fit(labelled)
    scored = model.transform(labelled.where(~F.col("matched")))
    return scored.select("sku", "url", "page_sku", "page_part_number",
                         vector_to_array("probability")[1].alias("match_score"))
