"""Finding people who are registered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.components import connected_components
from strata.operators.joins import lookup_left
from strata.plans import silver


def customers_with_birthdate(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned customers with the earliest birth date that the ERP holds for their key."""
    births = silver.silver_cust_dim(spark, root).groupBy("cid").agg(F.min("bdate").alias("birthdate"))
    customers = silver.silver_cust_info(spark, root)
    return customers.join(births, customers["cst_key"] == births["cid"], "left").drop("cid")


def name_patterns(name: Column) -> Column:
    """The name with a blank put into each place, and with a blank instead of each character, as hashes.

    Two names without blanks share one of these exactly if they differ by at
    most one inserted, deleted or replaced character.
    """
    def around(skipped: int):
        return lambda i: F.md5(F.concat(F.substr(name, F.lit(1), i), F.lit(" "), F.substr(name, i + 1 + skipped)))
    places = F.sequence(F.lit(0), F.length(name))
    return F.array_distinct(F.concat(F.transform(places, around(0)), F.transform(places, around(1))))


def duplicate_people(people: DataFrame, ids: list[str]) -> DataFrame:
    """Groups of registrations that seem to be of one person: the ``ids`` columns and ``group_id``.

    Two registrations match if their birth dates are equal and their names
    (``cst_firstname`` and ``cst_lastname`` together, in lower case, without blanks
    and tabs) differ by one character at most. Matches of matches join the group. ``group_id``
    is the smallest first id of a group. People without birth date or name
    match nobody, and those without any match are left out.

    Names are looked up by pattern, never compared in pairs, so many people with
    one birth date, such as a default one, cost no more than others. A pattern
    fits only as many different names as there are characters.
    """
    text = F.concat(*[F.coalesce(c, F.lit("")) for c in ("cst_firstname", "cst_lastname")])
    rows = people.select(F.struct(*ids).alias("id"), F.struct("birthdate", F.translate(F.lower(text), " \t", "").alias("name")).alias("who")) \
        .filter("who.birthdate is not null and who.name <> ''")
    # One node for each different name and birth date: its smallest id.
    nodes = rows.groupBy("who").agg(F.min("id").alias("node"), F.count("*").alias("n"))
    fitting = Window.partitionBy("birthdate", "pattern")
    links = nodes.select("node", "who.birthdate", F.explode(name_patterns(F.col("who.name"))).alias("pattern")) \
        .select("node", F.min("node").over(fitting).alias("first")).filter("node <> first")
    found = connected_components(links, "node", "first").withColumnRenamed("node", "linked")
    group = F.coalesce("component", "node")
    grouped = nodes.join(found, F.col("node") == F.col("linked"), "left").select("who", group.alias("group"), "n") \
        .withColumn("size", F.sum("n").over(Window.partitionBy("group"))).filter("size > 1") \
        .select(F.col("who").alias("same"), F.col("group")[ids[0]].alias("group_id"))
    return lookup_left(rows, grouped, "who", "same").filter("group_id is not null").select("id.*", "group_id")
