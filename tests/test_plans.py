"""Physical-plan properties that keep the jobs scalable."""
import pytest

from partsline.operators.sampling import fixed_sample, stratified_sample
from partsline.plans import competitors, price_list, products


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df):
    jvm = df.sparkSession._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("job,repairs", [
    (products.product_details, 1),
    (products.product_scrape, 1),
    (competitors.quote_page_prices, 1),
    (competitors.competitor_search_match, 2),  # search pages, offer pages
    (competitors.best_competitor_price_per_sku, 3),
])
def test_each_page_is_repaired_once(spark, sf001, job, repairs):
    plan = _plan(job(spark, sf001))
    assert plan.count("ArrowEvalPython") == repairs
    assert "CartesianProduct" not in plan


def test_prefix_filters_reach_the_scan(spark, sf001):
    text = _formatted(products.product_details(spark, sf001))
    assert "StringStartsWith(url,https://parts.example.com/shop/product?)" in text
    text = _formatted(price_list.parse_list_prices(spark, sf001))
    assert "ReadSchema: struct<row_id:bigint,list_price:string>" in text


def test_samples_limit_before_the_shuffle(spark, sf001):
    pl = spark.read.parquet(f"{sf001}/price_list.parquet")
    plan = _plan(stratified_sample(pl, "brand", 5, "row_id", 1))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "TakeOrderedAndProject" in _plan(fixed_sample(pl, 10, "row_id", 1))


def test_duplicate_flag_is_a_join_not_a_window(spark, sf001):
    plan = _plan(price_list.unique_product_names(spark, sf001))
    assert "Window" not in plan
    assert "Join" in plan


def test_price_changes_window_by_url_slice(spark, sf001):
    plan = _plan(products.price_change_log(spark, sf001))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("_slice" in line or "url" not in line.split("windowspecdefinition(")[-1].split(",")[0]
                           for line in windows)
    # Both branches read the slices that one range partitioning has checkpointed.
    scans = [line for line in plan.splitlines() if "Scan ExistingRDD" in line]
    assert scans and all("_slice" in line for line in scans)


def test_hot_description_join_is_split(spark):
    # one made-up description on a third of all rows; thresholds scaled down to this size
    from pyspark.sql import functions as F

    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4KB",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df = spark.range(30000).select(
            F.col("id").alias("row_id"), F.concat(F.lit("S"), F.col("id")).alias("sku"),
            F.when(F.col("id") % 3 == 0, F.lit("hot description"))
            .otherwise(F.concat(F.lit("d"), (F.col("id") % 5000).cast("string"))).alias("description"))
        out = price_list.rename_duplicates(df)
        rows = out.collect()
        assert sum(r.modified_name == f"hot description - {r.sku}" for r in rows) == 10000
        assert "SortMergeJoin(skew=true)" in _plan(out)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
