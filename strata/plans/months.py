"""The sales fact stored by month, so that one month can be read or replaced alone."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import month_start
from strata.sources import storage
from strata.sources.snapshots import Snapshot, content_digest, latest_snapshot, publish, read_folders
from strata.sources.tables import cluster_rows, write_layer

ORDER_DATE = "sls_order_dt_new"
MONEY_TOTAL = "decimal(38,2)"
#: Where Spark puts rows without a month.
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


def _write_months(fact: DataFrame, folder: str) -> dict[str, list[str]]:
    """Write lines to one folder per month, in order of their date, and return the folders.

    The rows are dealt by ranges of month, date and order number: a file holds
    neighbouring days, and a large month is written by several tasks.
    """
    ordered = cluster_rows(fact.withColumn("month", month_start(ORDER_DATE)), "month", ORDER_DATE, "sls_ord_num")
    write_layer(ordered, folder, partition_by=["month"], overwrite=False)
    names = [n for n in storage.list_children(fact.sparkSession, folder) if n.startswith("month=")]
    return {n.removeprefix("month="): [f"{folder}/{n}"] for n in names}


def store_fact(spark: SparkSession, fact: DataFrame, store: str) -> Snapshot:
    """Store a sales fact by month as the first version of ``store``, or return the newest one if there is any."""
    return latest_snapshot(spark, f"{store}/snapshots") or publish(
        spark, f"{store}/snapshots", Snapshot(0, _write_months(fact, f"{store}/{uuid.uuid4().hex}")))


def read_months(spark: SparkSession, snapshot: Snapshot, months: list[str] | None = None) -> DataFrame:
    """The lines of all months, or of those given by their first day; no file of another month is opened."""
    wanted = snapshot.tables if months is None else {m: snapshot.tables.get(m, []) for m in months}
    folders = [f for m in wanted.values() for f in m]
    return read_folders(spark, folders or [f for m in snapshot.tables.values() for f in m]).filter(F.lit(bool(folders)))


def replace_month(spark: SparkSession, store: str, month: str, lines: DataFrame) -> Snapshot:
    """Replace the lines of one month (its first day, as text) and publish the new version.

    The files of all other months stay as they are. The same lines again change nothing.
    """
    before = latest_snapshot(spark, f"{store}/snapshots")
    if before is None:
        raise ValueError(f"{store} holds no sales yet")
    if not lines.filter(~month_start(ORDER_DATE).eqNullSafe(F.to_date(F.lit(month)))).isEmpty():
        raise ValueError(f"lines of another month than {month}")
    delivery = f"{month} {content_digest({month: lines})}"
    if delivery in before.deliveries:
        return before
    tables = before.tables | {month: []} | _write_months(lines, f"{store}/{uuid.uuid4().hex}")
    others = [d for d in before.deliveries if not d.startswith(f"{month} ")]
    return publish(spark, f"{store}/snapshots", Snapshot(before.number + 1, tables, [*others, delivery]))


def compare_months(spark: SparkSession, before: Snapshot, after: Snapshot) -> DataFrame:
    """Lines and revenue of every month in two versions of the store."""
    sides = [read_months(spark, s).select(month_start(ORDER_DATE).alias("month"), "sls_sales", F.lit(new).alias("new"))
             for s, new in ((before, False), (after, True))]
    new = F.col("new")

    def revenue(side):
        return F.coalesce(F.sum(F.when(side, F.col("sls_sales"))), F.lit(0)).cast(MONEY_TOTAL)

    return sides[0].union(sides[1]).groupBy("month").agg(
        F.count_if(~new).alias("lines_before"), revenue(~new).alias("revenue_before"),
        F.count_if(new).alias("lines_after"), revenue(new).alias("revenue_after"))


def reload_month(spark: SparkSession, first: DataFrame, corrected: DataFrame, month: str, store: str) -> DataFrame:
    """Store a first delivery of the fact, replace one month by its ``corrected`` lines, and compare all months."""
    before = store_fact(spark, first, store)
    return compare_months(spark, before, replace_month(spark, store, month, corrected))
