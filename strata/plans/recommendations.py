"""Recommending products that customers have not bought yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.joins import lookup_left
from strata.operators.ranking import global_positions, top_k_per_group
from strata.plans import gold
from strata.session import work_root

RECOMMENDATION_DAY = "2024-07-01"
RECOMMENDED = 10
#: Standard deviations by which a successor has to be more frequent than chance explains.
CERTAINTY = 3.0


def popular_products(owned: DataFrame) -> DataFrame:
    """Each product with its ``place`` by number of buyers (ties by key) and its ``share`` of all purchases."""
    buyers = owned.groupBy("sls_prd_key").agg(F.count("*").alias("buyers"))
    total = buyers.agg(F.sum("buyers")).first()[0] or 1
    placed = global_positions(buyers, [F.desc("buyers"), F.asc("sls_prd_key")], "place")
    return placed.select("sls_prd_key", F.col("place").cast("int").alias("place"), (F.col("buyers") / total).alias("share"))


def successors(customers: DataFrame, products: DataFrame) -> DataFrame:
    """For each product (``after``), those that its buyers choose next more often than others do, best first.

    The list ``next`` holds each product's ``place`` and how often it surely
    follows: the observed share less some standard deviations. Rare steps are never sure.
    """
    places = F.col("owned.place")
    steps = customers.select(F.explode(F.arrays_zip(
        F.slice(places, F.lit(1), F.size(places) - 1).alias("after"), F.slice(places, F.lit(2), F.size(places)).alias("place"))).alias("s")) \
        .select("s.*").filter("after is not null and place is not null").groupBy("after", "place").agg(F.count("*").alias("n"))
    totals = steps.groupBy("after").agg(F.sum("n").alias("all"))
    sure = (F.col("n") - CERTAINTY * F.sqrt("n")) / F.col("all")
    return steps.join(totals, "after").join(products.select("place", "share"), "place").filter(sure > F.col("share")) \
        .groupBy("after").agg(F.sort_array(F.collect_list(F.struct((-sure).alias("minus"), "place"))).alias("next"))


def recommend_products(fact: DataFrame, cutoff: str, k: int) -> DataFrame:
    """The ``k`` best products for every customer who bought before ``cutoff``, none of which they own.

    Products are judged by how likely they are to be bought next: by their
    share of all purchases, or by how often they follow the customer's latest new product
    where that is surely higher. Only lines before ``cutoff`` count; later ones
    show in ``bought_later`` alone. Customers who own all but a few products get those few.

    What a customer owns is held as places in the list of popular products, so
    the best ones that are missing follow from the places alone, without
    pairing customers with products. A list is never longer than the number of products.
    """
    work_root(fact.sparkSession)
    day = F.to_date(F.lit(cutoff))
    bought = fact.select("sls_cust_id", "sls_prd_key", F.col("sls_order_dt_new").alias("on")).dropna()
    owned = bought.filter(F.col("on") < day).groupBy("sls_cust_id", "sls_prd_key").agg(F.min("on").alias("since")).checkpoint()
    products = popular_products(owned).checkpoint()
    known = products.withColumnRenamed("sls_prd_key", "known_key")
    customers = lookup_left(owned, known, "sls_prd_key", "known_key").groupBy("sls_cust_id") \
        .agg(F.sort_array(F.collect_list(F.struct("since", "sls_prd_key", "place"))).alias("owned")).checkpoint()

    own = F.col("owned.place")
    latest = customers.select("sls_cust_id", own.alias("own"), F.element_at(own, -1).alias("latest"))
    following = F.slice(F.filter(F.coalesce("next", F.array()), lambda x: ~F.array_contains("own", x["place"])), 1, k)
    popular = F.slice(F.array_except(F.sequence(F.lit(1), F.least(F.lit(products.count()), F.size("own") + k).cast("int")), "own"), 1, k)
    offers = lookup_left(latest, successors(customers, products), "latest", "after") \
        .select("sls_cust_id", following.alias("following"), popular.alias("popular")) \
        .select("sls_cust_id", F.explode(F.concat(
            F.transform("following", lambda x: F.struct(x["place"].alias("offer"), (-x["minus"]).alias("sure"))),
            F.transform(F.array_except("popular", F.col("following.place")),
                        lambda x: F.struct(x.alias("offer"), F.lit(None).cast("double").alias("sure"))))).alias("o")).select("sls_cust_id", "o.*")
    chosen = top_k_per_group(lookup_left(offers, products, "offer", "place"), ["sls_cust_id"],
                             [F.greatest("sure", "share").desc(), F.col("offer")], k)
    later = bought.filter(F.col("on") >= day).select("sls_cust_id", "sls_prd_key").distinct().withColumn("bought_later", F.lit(True))
    return chosen.join(later, ["sls_cust_id", "sls_prd_key"], "left") \
        .select("sls_cust_id", "rank", "sls_prd_key", F.coalesce("bought_later", F.lit(False)).alias("bought_later"))


def product_recommendations(spark: SparkSession, root: str, cutoff: str = RECOMMENDATION_DAY, k: int = RECOMMENDED) -> DataFrame:
    """Ten new products for each customer, and whether they bought them afterwards."""
    return recommend_products(gold.gold_fact_sales(spark, root), cutoff, k)
