"""The whole warehouse as one restartable job: raw extracts to bronze, bronze
to silver, silver to gold.

Every table is written to its own folder under ``{out}/{layer}/{table}``;
nothing is changed in place. Silver is computed only from the written bronze
tables and gold only from the written silver tables, so each layer's lineage
is cut at the previous layer's files. Every written table notes which input
files it comes from. A resumed job keeps the tables of the same inputs and
writes all others anew, so no rows are duplicated or out of date.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.money import is_inconsistent
from strata.operators.quality import check_primary_key
from strata.plans import gold, silver
from strata.plans.checks import write_quality_report
from strata.session import scratch_path
from strata.sources import storage
from strata.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from strata.sources.tables import cluster_rows, create_view, read_csv, read_layer, read_raw, write_layer

SILVER_JOBS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "cust_info": silver.clean_cust_info,
    "prd_info": silver.clean_prd_info,
    "sales_details": silver.clean_sales_details,
    "cust_dim": silver.clean_cust_dim,
    "loc_dim": silver.clean_loc_dim,
    "parts_category": lambda df: df,
}

#: How stored sales lines are ordered: most readers ask for a period.
FACT_ORDER = ("sls_order_dt_new", "sls_ord_num")

# Tables of one layer written at the same time.
LAYER_WRITE_THREADS = 6

SILVER_KEYS = {"cust_info": "cst_id", "cust_dim": "cid", "loc_dim": "cid", "prd_info": "prd_id"}
GOLD_KEYS = [("dim_customer", "customer_id"), ("dim_product", "prd_id"), ("dim_product", "prd_key")]


def layer_path(out: str, layer: str, table: str) -> str:
    return f"{out.rstrip('/')}/{layer}/{table}"


def read_extract(spark: SparkSession, root: str, name: str, source_format: str = "parquet") -> DataFrame:
    """One raw extract with its declared schema; CSV extracts are read as ``{root}/{name}.csv``."""
    if source_format == "csv":
        return read_csv(spark, f"{root.rstrip('/')}/{name}.csv", RAW_SCHEMAS[name])
    return read_raw(spark, root, name)


def input_state(spark: SparkSession, root: str, source_format: str = "parquet") -> str:
    """A digest of the paths, sizes and times of change of all raw extracts under ``root``."""
    ending = "csv" if source_format == "csv" else "parquet"
    states = [s for name in RAW_TABLES for s in storage.file_states(spark, f"{root.rstrip('/')}/{name}.{ending}")]
    return hashlib.sha256("\n".join(states).encode()).hexdigest()


def _materialize(spark: SparkSession, df_fn: Callable[[], DataFrame], path: str, inputs: str | None) -> DataFrame:
    """Write a table unless ``path`` already holds it, made from the same ``inputs`` (None: always write)."""
    note = f"{path}/_inputs"
    if inputs is None or not storage.is_complete(spark, path) or storage.read_text(spark, note) != inputs:
        write_layer(df_fn(), path)
        if inputs is not None:
            storage.write_text(spark, note, inputs)
    return read_layer(spark, path)


def _materialize_all(spark: SparkSession, jobs: dict[str, tuple[Callable[[], DataFrame], str]],
                     inputs: str | None) -> dict[str, DataFrame]:
    """Write the tables of one layer concurrently; they do not depend on each other.

    Each write is its own Spark job submitted from its own thread, so the
    scheduler can run the tasks of small and large tables side by side.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(len(jobs), LAYER_WRITE_THREADS))) as pool:
        futures = {name: pool.submit(_materialize, spark, fn, path, inputs) for name, (fn, path) in jobs.items()}
        return {name: futures[name].result() for name in jobs}


def land_bronze(spark: SparkSession, root: str, out: str, source_format: str = "parquet",
                inputs: str | None = None) -> dict[str, DataFrame]:
    """Write each raw extract unchanged to ``{out}/bronze/{table}`` and return the written tables.

    With ``inputs`` (see :func:`input_state`), tables already written from the same ones are kept.
    """
    jobs = {name: (lambda n=name: read_extract(spark, root, n, source_format), layer_path(out, "bronze", name))
            for name in RAW_TABLES}
    return _materialize_all(spark, jobs, inputs)


def _table_counts(tables: dict[str, DataFrame], layer: str | None = None, with_columns: bool = False) -> DataFrame:
    parts = []
    for name, df in tables.items():
        cols = [F.lit(name).alias("table_name")]
        if layer is not None:
            cols.insert(0, F.lit(layer).alias("layer"))
        agg = df.agg(F.count(F.lit(1)).alias("rows"))
        extra = [F.lit(len(df.columns)).cast("int").alias("columns")] if with_columns else []
        parts.append(agg.select(*cols, F.col("rows").cast("bigint"), *extra))
    return reduce(DataFrame.unionByName, parts)


def bronze_load(spark: SparkSession, root: str, out: str | None = None, source_format: str = "parquet") -> DataFrame:
    """Land the six raw extracts as the bronze layer and report rows and columns of each written table.

    Reading uses the declared schemas and fails on a value that does not fit;
    writing overwrites, so a rerun after a stop gives the same layer. The
    counts are read back from the written files.
    """
    target = out or scratch_path(spark, "bronze-load")
    written = land_bronze(spark, root, target, source_format)
    return _table_counts(written, with_columns=True)


def build_warehouse(spark: SparkSession, root: str, out: str, source_format: str = "parquet",
                    resume: bool = True) -> dict[str, dict[str, DataFrame]]:
    """Run bronze, silver and gold into ``out``; returns the written tables by layer."""
    state = input_state(spark, root, source_format)
    # Without resume, a note of its own makes every table count as out of date.
    inputs = state if resume else f"{state} {uuid.uuid4().hex}"
    bronze = land_bronze(spark, root, out, source_format, inputs)
    silver_tables = _materialize_all(
        spark, {name: (lambda n=name: SILVER_JOBS[n](bronze[n]), layer_path(out, "silver", name))
                for name in SILVER_JOBS}, inputs)
    gold_builders = {
        "dim_customer": lambda: gold.build_dim_customer(silver_tables["cust_info"], silver_tables["cust_dim"],
                                                        silver_tables["loc_dim"]),
        "dim_product": lambda: gold.build_dim_product(silver_tables["prd_info"], silver_tables["parts_category"]),
        "fact_sales": lambda: cluster_rows(silver_tables["sales_details"], *FACT_ORDER),
    }
    gold_tables = _materialize_all(
        spark, {name: (fn, layer_path(out, "gold", name)) for name, fn in gold_builders.items()}, inputs)
    return {"bronze": bronze, "silver": silver_tables, "gold": gold_tables}


def layer_key_violations(layers: dict[str, dict[str, DataFrame]]) -> DataFrame:
    """Key violations of the written silver and gold tables: (layer, table_name, column_name, key_value, n)."""
    parts = []
    for table, key in SILVER_KEYS.items():
        parts.append(("silver", table, key, layers["silver"][table]))
    for table, key in GOLD_KEYS:
        parts.append(("gold", table, key, layers["gold"][table]))
    frames = [check_primary_key(df, key).select(
        F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), F.lit(key).alias("column_name"),
        F.col(key).cast("string").alias("key_value"), F.col("n").cast("bigint"))
        for layer, table, key, df in parts]
    return reduce(DataFrame.unionByName, frames)


def open_version_violations(prd_info: DataFrame) -> DataFrame:
    """Product keys of the silver product table without exactly one open (NULL end) version."""
    return (prd_info.groupBy("prd_key").agg(F.count_if(F.col("prd_end_dt").isNull()).alias("open_versions"))
            .filter(F.col("open_versions") != 1))


def fact_reconciliation(silver_sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Lines and repaired sales totals of silver sales and the fact side by side, with ``matches``."""
    def totals(df: DataFrame, prefix: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias(f"{prefix}_lines"), F.sum("sls_sales").alias(f"{prefix}_sales"))
    silver_totals = totals(silver_sales, "silver").withColumn("__k", F.lit(1))
    fact_totals = totals(fact, "fact").withColumn("__k", F.lit(1))
    # Each side is a single aggregated row.
    both = silver_totals.join(F.broadcast(fact_totals), "__k").drop("__k")
    return both.withColumn("matches", (F.col("silver_lines") == F.col("fact_lines"))
                           & F.col("silver_sales").eqNullSafe(F.col("fact_sales")))


def write_checks(layers: dict[str, dict[str, DataFrame]], out: str) -> None:
    """Checks of the written layers, each written under ``{out}/checks``; they never change a layer."""
    silver_tables, gold_tables = layers["silver"], layers["gold"]
    sales = silver_tables["sales_details"]
    checks = {
        "key_violations": layer_key_violations(layers),
        "open_version_violations": open_version_violations(silver_tables["prd_info"]),
        "residual_inconsistent_sales": sales.filter(
            is_inconsistent("sls_sales", "sls_quantity", "sls_price")),
        "fact_reconciliation": fact_reconciliation(sales, gold_tables["fact_sales"]),
    }
    with ThreadPoolExecutor(max_workers=len(checks)) as pool:
        for done in [pool.submit(write_layer, df, layer_path(out, "checks", name)) for name, df in checks.items()]:
            done.result()


def register_gold_views(spark: SparkSession, out: str) -> list[str]:
    """Register the written gold tables as temporary views named dim_customer, dim_product and fact_sales."""
    names = ["dim_customer", "dim_product", "fact_sales"]
    for name in names:
        create_view(read_layer(spark, layer_path(out, "gold", name)), name)
    return names


def write_sales_enriched(spark: SparkSession, out: str, path: str, overwrite: bool = False) -> str:
    """Write the reporting table built from the gold tables of the warehouse at ``out``.

    An existing ``path`` is kept (the write fails) unless ``overwrite``.
    """
    fact = read_layer(spark, layer_path(out, "gold", "fact_sales"))
    products = read_layer(spark, layer_path(out, "gold", "dim_product"))
    customers = read_layer(spark, layer_path(out, "gold", "dim_customer"))
    return write_layer(gold.build_sales_enriched(fact, products, customers), path, overwrite=overwrite)


def warehouse_build(spark: SparkSession, root: str, out: str | None = None, source_format: str = "parquet",
                    resume: bool = True) -> DataFrame:
    """Build the whole warehouse and report (layer, table_name, rows) of every written table.

    Checks of the written silver and gold tables (key violations, open product
    versions, sales lines still inconsistent after repair, fact totals against
    silver, the quality report) are written beside the layers under
    ``{out}/checks``, and the reporting table under ``{out}/reporting``. The gold
    tables can then be queried by name in the session: ``select * from dim_customer``.
    """
    target = out or scratch_path(spark, "warehouse")
    layers = build_warehouse(spark, root, target, source_format, resume)
    write_checks(layers, target)
    if source_format == "parquet":
        write_quality_report(spark, root, layer_path(target, "checks", "quality_report"), overwrite=True)
    write_sales_enriched(spark, target, layer_path(target, "reporting", "sales_enriched"), overwrite=True)
    register_gold_views(spark, target)
    return reduce(DataFrame.unionByName, [_table_counts(tables, layer) for layer, tables in layers.items()])


BRONZE_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows, {len(schema.fields)} AS columns FROM {name}"
    for name, schema in RAW_SCHEMAS.items())

WAREHOUSE_BUILD_SQL = "WITH " + gold.GOLD_CTES_SQL + "\n" + "\nUNION ALL\n".join(
    [f"SELECT 'bronze' AS layer, '{name}' AS table_name, count(*) AS rows FROM {name}" for name in RAW_TABLES]
    + [f"SELECT 'silver', '{name}', count(*) FROM silver_{name}" for name in SILVER_JOBS if name != "parts_category"]
    + ["SELECT 'silver', 'parts_category', count(*) FROM parts_category"]
    + [f"SELECT 'gold', '{name}', count(*) FROM {name}" for name in ("dim_customer", "dim_product", "fact_sales")])
