"""Joins to a lookup table whose keys are used very unevenly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys that are spread, at most. Any other key has less than one part in so many of the rows.
HOT_KEYS = 200
#: Parts of a spread key for each task, so that every task gets about as many of them.
PARTS_PER_TASK = 4
SPREAD = "__spread"


def spread_keys(facts: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str,
                hot_keys: int = HOT_KEYS, counted: DataFrame | None = None) -> tuple[DataFrame, DataFrame, Column]:
    """Prepare a left join so that no key gathers its rows in one task.

    Returns both sides and the join condition. The rows of the ``hot_keys``
    most frequent keys get a number by a hash of their values, and the lookup
    rows of these keys are repeated for each number. Rows without a key get a
    number too: they find nothing, but would otherwise all meet in one task.
    The numbers follow from the rows alone, so a repeated task gives the same ones.
    Keys are counted in ``counted`` if given: a table with the same keys that costs
    less to read, such as ``facts`` before an earlier join.
    """
    parts = PARTS_PER_TASK * int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # At most ``hot_keys`` rows.
    hot = F.broadcast((counted or facts).select(F.col(fact_key).alias("__hot")).dropna().groupBy("__hot").agg(F.count("*").alias("__n"))
                      .orderBy(F.desc("__n"), "__hot").limit(hot_keys).select("__hot"))
    number = F.pmod(F.xxhash64(*(facts[c] for c in facts.columns)), F.lit(parts)).cast("int")
    left = facts.join(hot, facts[fact_key] == hot["__hot"], "left").withColumn(
        SPREAD, F.when(F.col("__hot").isNotNull() | F.col(fact_key).isNull(), number).otherwise(0)).drop("__hot")
    numbers = F.when(F.col("__hot").isNotNull(), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    right = lookup.join(hot, lookup[lookup_key] == hot["__hot"], "left").withColumn(f"{SPREAD}_of", F.explode(numbers)).drop("__hot")
    return left, right, (left[fact_key] == right[lookup_key]) & (left[SPREAD] == right[f"{SPREAD}_of"])


def lookup_left(facts: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str,
                counted: DataFrame | None = None) -> DataFrame:
    """Every fact row with the lookup row of its key; the lookup has one row per key at most."""
    left, right, condition = spread_keys(facts, lookup, fact_key, lookup_key, counted=counted)
    return left.join(right, condition, "left").drop(SPREAD, f"{SPREAD}_of")
