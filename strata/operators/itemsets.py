"""Market-basket mining: co-purchased pairs and frequent itemsets."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def baskets_as_rows(df: DataFrame, basket: str, item: str) -> DataFrame:
    """Distinct (basket, item) pairs with a non-NULL item; repeated lines add nothing."""
    return df.filter(F.col(item).isNotNull()).select(basket, item).distinct()


def pair_counts(df: DataFrame, basket: str, item: str, min_baskets: int) -> DataFrame:
    """Unordered pairs of different items (``item_a < item_b``) found together in at least ``min_baskets`` baskets.

    Items in fewer than ``min_baskets`` baskets cannot be part of such a pair
    and are removed before the pairs are formed. Pairs are then built by a
    self-join on the basket, one shuffle on the basket id; adaptive execution
    splits a basket partition that turns out skewed.
    """
    rows = baskets_as_rows(df, basket, item)
    frequent = (rows.groupBy(item).agg(F.count(F.lit(1)).alias("__baskets"))
                .filter(F.col("__baskets") >= min_baskets).select(item))
    kept = rows.join(frequent, item, "left_semi")
    a = kept.select(F.col(basket), F.col(item).alias("item_a"))
    b = kept.select(F.col(basket).alias("__basket_b"), F.col(item).alias("item_b"))
    pairs = a.join(b, (a[basket] == b["__basket_b"]) & (a["item_a"] < b["item_b"]))
    return (pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets"))
            .filter(F.col("baskets") >= min_baskets))


def frequent_itemsets(df: DataFrame, basket: str, item: str, min_share: float,
                      partitions: int | None = None) -> DataFrame:
    """All itemsets contained in at least ``ceil(min_share * N)`` baskets, N the number of baskets.

    Uses Spark's parallel FP-growth: the baskets are distributed by item
    group and each group grows its own conditional FP-tree, so no basket list
    or tree is built in one place. Items come back sorted in binary string order.
    """
    baskets = (df.groupBy(basket).agg(F.array_distinct(F.collect_set(item)).alias("items")))
    model_args = {"itemsCol": "items", "minSupport": float(min_share), "minConfidence": 1.0}
    if partitions:
        model_args["numPartitions"] = int(partitions)
    model = FPGrowth(**model_args).fit(baskets)
    sets = model.freqItemsets
    return sets.select(F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
                       F.col("freq").cast("bigint").alias("orders"))
