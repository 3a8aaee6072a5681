"""Adding deliveries to an existing warehouse.

A delivery is a folder with new rows of any of the raw extracts. Only what it
touches is worked out again: rows that are cleaned one by one are cleaned and
appended, and tables with one row or one history per key are rebuilt for the
keys that the delivery names. All tables change to the new version together.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import gold
from strata.plans.warehouse import FACT_ORDER, SILVER_JOBS, build_warehouse, layer_path
from strata.session import scratch_path
from strata.sources import storage
from strata.sources.schemas import RAW_TABLES
from strata.sources.snapshots import Snapshot, content_digest, count_changes, latest_snapshot, publish, read_folders
from strata.sources.tables import cluster_rows, create_view, read_layer, read_raw, write_layer

GOLD_TABLES = ("dim_customer", "dim_product", "fact_sales")
#: Silver tables whose rows depend on other rows with the same key. All others are cleaned row by row.
KEYED = {"cust_info": "cst_id", "prd_info": "prd_key"}


def rows_of_keys(df: DataFrame, column: str, keys: DataFrame, inside: bool = True) -> DataFrame:
    """Rows whose ``column`` is among the ``keys`` (a column ``key``), or those where it is not; NULL is a key."""
    return df.join(keys.distinct(), df[column].eqNullSafe(keys["key"]), "left_semi" if inside else "left_anti")


def snapshot_log(spark: SparkSession, out: str) -> str:
    """Where the snapshots of the warehouse at ``out`` are; a new build of it starts a new log."""
    built = "".join(storage.read_text(spark, f"{layer_path(out, 'gold', t)}/_inputs") or "" for t in GOLD_TABLES)
    return f"{out.rstrip('/')}/snapshots/{hashlib.sha256(built.encode()).hexdigest()[:16]}"


def current_snapshot(spark: SparkSession, out: str) -> Snapshot:
    """The newest version of a warehouse; before any delivery, that is the one that was built."""
    found = latest_snapshot(spark, snapshot_log(spark, out))
    if found:
        return found
    layers = {"bronze": RAW_TABLES, "silver": tuple(SILVER_JOBS), "gold": GOLD_TABLES}
    return Snapshot(0, {f"{layer}/{t}": [layer_path(out, layer, t)] for layer, names in layers.items() for t in names})


def read_table(spark: SparkSession, snapshot: Snapshot, layer: str, table: str) -> DataFrame:
    """A table of one layer as a snapshot holds it."""
    return read_folders(spark, snapshot.tables[f"{layer}/{table}"])


def add_delivery(spark: SparkSession, out: str, delivery: str) -> Snapshot:
    """Add the rows of a delivery to the warehouse at ``out`` and publish the new version.

    ``delivery`` holds ``{table}.parquet`` for each extract with new rows. A
    delivery that was added before changes nothing, wherever it lies now.
    Nothing is published before all tables are written, so a job that was
    stopped is simply run again.
    """
    before = current_snapshot(spark, out)
    new = {t: read_raw(spark, delivery, t) for t in RAW_TABLES if storage.exists(spark, f"{delivery}/{t}.parquet")}
    digest = content_digest(new)
    if digest in before.deliveries:
        return before
    number, tables = before.number + 1, dict(before.tables)
    folder = f"{out.rstrip('/')}/deliveries/{number:08d}-{uuid.uuid4().hex[:12]}"  # new for every attempt

    def write(layer: str, table: str, df: DataFrame, replace: bool) -> DataFrame:
        """Write rows to a folder of their own, instead of the table's folders or beside them."""
        name = f"{layer}/{table}"
        path = write_layer(df, f"{folder}/{name}", overwrite=False)
        tables[name] = [path] if replace else [*tables[name], path]
        return read_layer(spark, path)

    def now(layer: str, table: str) -> DataFrame:
        return read_folders(spark, tables[f"{layer}/{table}"])

    def rebuild(layer: str, table: str, key: str, keys: DataFrame, build: Callable[[], DataFrame]) -> None:
        """Replace the rows of the touched keys, and copy all others."""
        kept = rows_of_keys(now(layer, table), key, keys, inside=False)
        write(layer, table, kept.unionByName(build()), replace=True)

    landed = {t: write("bronze", t, df, replace=False) for t, df in new.items()}
    touched = {t: landed[t].select(F.col(key).alias("key")).distinct() for t, key in KEYED.items() if t in landed}
    cleaned = {t: write("silver", t, cluster_rows(SILVER_JOBS[t](df), *FACT_ORDER) if t == "sales_details" else SILVER_JOBS[t](df),
                        replace=False) for t, df in landed.items() if t not in KEYED}
    for t, keys in touched.items():
        rebuild("silver", t, KEYED[t], keys, lambda t=t, keys=keys: SILVER_JOBS[t](rows_of_keys(now("bronze", t), KEYED[t], keys)))

    if "sales_details" in cleaned:  # the fact table is the cleaned lines, so it lists the same folder
        tables["gold/fact_sales"] = [*tables["gold/fact_sales"], tables["silver/sales_details"][-1]]
    customers, products = touched_customers(now("silver", "cust_info"), touched, cleaned), \
        touched_products(now("silver", "prd_info"), touched, cleaned)
    if customers is not None:
        rebuild("gold", "dim_customer", "customer_id", customers, lambda: gold.build_dim_customer(
            rows_of_keys(now("silver", "cust_info"), "cst_id", customers), now("silver", "cust_dim"), now("silver", "loc_dim")))
    if products is not None:
        rebuild("gold", "dim_product", "prd_key", products, lambda: gold.build_dim_product(
            rows_of_keys(now("silver", "prd_info"), "prd_key", products), now("silver", "parts_category")))
    return publish(spark, snapshot_log(spark, out), Snapshot(number, tables, [*before.deliveries, digest]))


def _union(keys: Sequence[DataFrame]) -> DataFrame | None:
    return reduce(DataFrame.union, keys).distinct() if keys else None


def touched_customers(customers: DataFrame, touched: dict[str, DataFrame], cleaned: dict[str, DataFrame]) -> DataFrame | None:
    """Ids of customers with a new registration, or with a new row in the birth or location data."""
    cids = _union([cleaned[t].select("cid").dropna() for t in ("cust_dim", "loc_dim") if t in cleaned])
    keys = [touched["cust_info"]] if "cust_info" in touched else []
    if cids is not None:
        keys.append(customers.join(cids, customers["cst_key"] == cids["cid"], "left_semi").select(F.col("cst_id").alias("key")))
    return _union(keys)


def touched_products(products: DataFrame, touched: dict[str, DataFrame], cleaned: dict[str, DataFrame]) -> DataFrame | None:
    """Keys of products with a new version or with a new row of their category."""
    keys = [touched["prd_info"]] if "prd_info" in touched else []
    if "parts_category" in cleaned:
        ids = cleaned["parts_category"].select("id").distinct()
        keys.append(products.join(ids, products["cat_id"] == ids["id"], "left_semi").select(F.col("prd_key").alias("key")))
    return _union(keys)


def register_snapshot_views(spark: SparkSession, snapshot: Snapshot) -> None:
    """Make the gold tables of a snapshot available by name: dim_customer, dim_product and fact_sales."""
    for table in GOLD_TABLES:
        create_view(read_table(spark, snapshot, "gold", table), table)


def gold_changes(spark: SparkSession, before: Snapshot, after: Snapshot) -> DataFrame:
    """Rows before, added, removed and after for each gold table; a changed row was removed and added."""
    return reduce(DataFrame.unionByName, [
        count_changes(spark, before.tables[f"gold/{t}"], after.tables[f"gold/{t}"]).select(F.lit(t).alias("table_name"), "*")
        for t in GOLD_TABLES])


def build_and_refresh(spark: SparkSession, first: str, second: str, out: str | None = None) -> DataFrame:
    """Build a warehouse from one folder of extracts, add a delivery to it, and report what that changed in gold."""
    target = out or scratch_path(spark, "refreshed-warehouse")
    build_warehouse(spark, first, target)
    before = current_snapshot(spark, target)
    after = add_delivery(spark, target, second)
    register_snapshot_views(spark, after)
    return gold_changes(spark, before, after)
