"""Joins of sales lines to lookups when one key, or no key, has most of the lines."""

import pytest
from pyspark.sql import functions as F

from strata.operators.joins import SPREAD, lookup_left, spread_keys
from strata.plans import gold


@pytest.fixture
def without_adaptive_execution(spark):
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def lines(spark, key):
    """20,000 lines, 80 % of them with one key (or none); all others are dealt over 500 keys."""
    hot = F.lit(None).cast("long") if key is None else F.lit(key)
    return spark.range(20_000).select(F.col("id").alias("line"), F.when(F.col("id") % 5 > 0, hot).otherwise(F.col("id") % 500).alias("key"))


@pytest.mark.parametrize("hot", [7, None])
def test_a_hot_key_is_shared_by_many_tasks(spark, without_adaptive_execution, hot):
    names = spark.range(600).select(F.col("id").alias("k"), F.concat(F.lit("n"), "id").alias("name")).groupBy("k").agg(F.min("name").alias("name"))
    left, right, condition = spread_keys(lines(spark, hot), names, "key", "k")
    per_task = left.join(right, condition, "left").groupBy(F.spark_partition_id().alias("task")).count()
    sizes = [r["count"] for r in per_task.collect()]
    assert sum(sizes) == 20_000 and len(sizes) == 16 and max(sizes) < 3000
    plain = lines(spark, hot).join(names, F.col("key") == F.col("k"), "left")
    found = lookup_left(lines(spark, hot), names, "key", "k")
    assert SPREAD not in found.columns and found.exceptAll(plain).isEmpty() and found.count() == 20_000


def test_enriched_sales_of_one_product_without_customers_are_spread(spark, without_adaptive_execution):
    n = 8000
    fact = spark.range(n).select(
        F.concat(F.lit("SO"), "id").alias("sls_ord_num"), F.when(F.col("id") % 5 > 0, "P1").otherwise(F.concat(F.lit("P"), F.col("id") % 90)).alias("sls_prd_key"),
        F.when(F.col("id") % 10 > 8, F.col("id")).alias("sls_cust_id"), *(F.lit(None).cast("date").alias(f"sls_{d}_dt_new") for d in ("order", "ship", "due")),
        F.lit(1).cast("decimal(18,2)").alias("sls_sales"), F.lit(1).alias("sls_quantity"), F.lit(1).alias("sls_price"))
    text = dict.fromkeys(gold.DIM_PRODUCT_COLUMNS, "string") | {"prd_id": "long"}
    products = spark.range(90).select(*(F.col("id").alias(c) if c == "prd_id" else F.concat(F.lit("P"), "id").alias(c) for c in text))
    customers = spark.range(n).select(F.col("id").alias("customer_id"), *(F.lit("x").alias(c) for c in gold.DIM_CUSTOMER_COLUMNS[1:]))
    rows = gold.build_sales_enriched(fact, products, customers)
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(sizes) == n and max(sizes) < n / 5
    assert rows.filter("product_name <> sls_prd_key or product_name is null or (sls_cust_id is null) <> (country is null)").isEmpty()
