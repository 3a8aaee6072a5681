"""Data handed to others: the star schema for BI tools, and everything held about each customer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.dedup import keep_first
from strata.operators.joins import lookup_left
from strata.plans import gold, silver
from strata.plans.customers import LOC_LOADS_SCHEMA
from strata.session import scratch_path
from strata.sources.tables import read_csv, read_layer, read_raw, write_csv, write_layer

#: The reference of the row that stands for a missing or unmatched value. All other references are numbers or dates.
UNKNOWN = "unknown"
REFERENCES = {"dim_customer": "customer_ref", "dim_product": "product_ref", "dim_date": "date_ref"}


def with_unknown(dimension: DataFrame, name: str, reference: Column) -> DataFrame:
    """The dimension with its reference as first column, and one more row for 'unknown'."""
    column = REFERENCES[name]
    extra = dimension.sparkSession.range(1).select(F.lit(UNKNOWN).alias(column))
    return dimension.select(reference.cast("string").alias(column), "*").unionByName(extra, allowMissingColumns=True)


def star_customers(dim_customer: DataFrame) -> DataFrame:
    """One row per customer id, the same that the reporting table takes, and 'unknown'."""
    order = [F.col(c).asc_nulls_last() for c in ("birthdate", "country", "gender", "customer_key", "marital_status")]
    one = keep_first(dim_customer.filter(F.col("customer_id").isNotNull()), ["customer_id"], order)
    return with_unknown(one, "dim_customer", F.col("customer_id"))


def star_products(dim_product: DataFrame) -> DataFrame:
    """One row per sales key, the same that the reporting table takes, and 'unknown'."""
    one = keep_first(dim_product.filter(F.col("prd_sls_key").isNotNull()), ["prd_sls_key"], [F.col("prd_id").asc()])
    return with_unknown(one, "dim_product", F.col("prd_id"))


def star_dates(fact: DataFrame) -> DataFrame:
    """Every day from the first to the last order date, with or without sales, and 'unknown'."""
    day = F.col("date")
    days = fact.agg(F.min("sls_order_dt_new").alias("first"), F.max("sls_order_dt_new").alias("last")) \
        .select(F.explode(F.sequence("first", "last")).alias("date"))
    return with_unknown(days.select(
        "date", F.year(day).alias("year"), F.quarter(day).alias("quarter"), F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"), F.weekofyear(day).alias("iso_week"), (F.weekday(day) + 1).alias("iso_weekday")), "dim_date", day)


def star_fact(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every sales line once, with a reference to one row of each dimension.

    A customer's reference is the id that the line already has. So only the ids
    that no customer has are looked up: they are few, and stored first, so that
    Spark knows their size and need not move the lines for them.
    """
    spark = fact.sparkSession
    strangers = fact.select(F.col("sls_cust_id").alias("__stranger")).dropna().distinct() \
        .join(customers, F.col("__stranger") == F.col("customer_id"), "left_anti")
    strangers = read_layer(spark, write_layer(strangers, scratch_path(spark, "unknown-customers"), overwrite=False))
    found = fact.join(strangers, fact["sls_cust_id"] == strangers["__stranger"], "left") \
        .withColumn("customer_ref", F.when(F.col("__stranger").isNull(), F.col("sls_cust_id").cast("string"))).drop("__stranger")
    found = lookup_left(found, products.filter(F.col("prd_sls_key").isNotNull()).select("prd_sls_key", "product_ref"),
                        "sls_prd_key", "prd_sls_key", counted=fact)
    unknown = F.lit(UNKNOWN)
    return found.select(*fact.columns, F.coalesce("customer_ref", unknown).alias("customer_ref"),
                        F.coalesce("product_ref", unknown).alias("product_ref"),
                        F.coalesce(F.col("sls_order_dt_new").cast("string"), unknown).alias("date_ref"))


def content(table: DataFrame) -> tuple:
    """Number of rows and a sum of row hashes: equal for equal tables, whatever the order of their rows."""
    values = [v for c in table.columns for v in (F.col(c), F.col(c).isNull())]
    return tuple(table.agg(F.count("*"), F.sum(F.xxhash64(*values).cast("decimal(38,0)"))).first())


def check_star(star: dict[str, DataFrame]) -> None:
    """Fail unless every sales line refers to exactly one row of each dimension."""
    for name, reference in REFERENCES.items():
        # Both sides are counted per reference first, so a frequent product costs no more than a rare one.
        used = star["fact_sales"].groupBy(reference).agg(F.count("*").alias("lines"))
        rows = star[name].groupBy(F.col(reference).alias("__ref")).agg(F.count("*").alias("rows"))
        wrong = used.join(rows, F.col(reference) == F.col("__ref"), "left").filter("rows is null or rows <> 1")
        if not wrong.isEmpty():
            raise RuntimeError(f"sales lines do not find exactly one row in {name}: {wrong.first().asDict()}")


def export_star(fact: DataFrame, dim_product: DataFrame, dim_customer: DataFrame, folder: str) -> DataFrame:
    """Write the star schema as CSV with headers under ``folder``/csv and report the rows of each table.

    The tables are stored as Parquet first (``folder``/parquet), the dimensions
    before the fact that refers to them. The job fails if the CSV files, read back,
    differ from the stored tables, or if a sales line would be lost or repeated
    by a join to a dimension.
    """
    spark = fact.sparkSession

    def stored(name: str, table: DataFrame) -> DataFrame:
        return read_layer(spark, write_layer(table, f"{folder}/parquet/{name}", overwrite=False))

    star = {"dim_customer": stored("dim_customer", star_customers(dim_customer)),
            "dim_product": stored("dim_product", star_products(dim_product)), "dim_date": stored("dim_date", star_dates(fact))}
    star["fact_sales"] = stored("fact_sales", star_fact(fact, star["dim_customer"], star["dim_product"]))
    for name, table in star.items():
        path = write_csv(table, f"{folder}/csv/{name}")
        if content(read_csv(spark, path, table.schema, line_breaks=True)) != content(table):
            raise RuntimeError(f"{path} does not hold what was exported")
    check_star(star)
    counts = [F.count_if(F.col(reference) == UNKNOWN).alias(name) for name, reference in REFERENCES.items()]
    unknown = star["fact_sales"].agg(*counts, F.lit(0).cast("bigint").alias("fact_sales")) \
        .unpivot([], list(star), "table_name", "unknown_lines")
    rows = reduce(DataFrame.union, [t.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows")) for name, t in star.items()])
    return rows.join(F.broadcast(unknown), "table_name")  # four rows


def bi_star(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the star schema of the extracts for a BI tool."""
    return export_star(gold.gold_fact_sales(spark, root), gold.gold_dim_product(spark, root), gold.gold_dim_customer(spark, root),
                       out or scratch_path(spark, "bi-star"))


REGISTRATION = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date"]
CUSTOMERS_PER_FILE = 50_000
LINE = ["sls_prd_key", "sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_quantity", "sls_price"]


def sorted_list(*columns: str) -> Column:
    """All rows of a group as structs, in ascending order of their fields, NULLs first."""
    return F.sort_array(F.collect_list(F.struct(*columns)))


def build_customer_files(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per customer id with every raw row that belongs to it, unchanged.

    Birth and location rows belong to a customer if their standardized key is
    that of any of the customer's registrations. A file is one row, so what is
    held about a single customer has to fit into a task's memory.
    """
    info = tables["cust_info"].filter(F.col("cst_id").isNotNull())
    keys = info.select("cst_id", "cst_key").distinct()
    births = tables["cust_dim"].withColumn("cst_key", silver.strip_prefix_once("cid", silver.ERP_KEY_PREFIX))
    places = tables["loc_dim"].withColumn("load_date", F.lit(None).cast("date")).unionByName(tables["loc_loads"]) \
        .withColumn("cst_key", silver.remove_all("cid", silver.LOCATION_KEY_SEPARATOR))
    # Lines are placed by customer once; both groupings then need no further shuffle.
    lines = tables["sales_details"].filter(F.col("sls_cust_id").isNotNull()).withColumnRenamed("sls_cust_id", "cst_id").repartition("cst_id")
    parts = {
        "births": keys.join(births, "cst_key").groupBy("cst_id").agg(sorted_list("cid", "bdate", "gen").alias("births")),
        "locations": keys.join(places, "cst_key").groupBy("cst_id").agg(sorted_list("cid", "cntry", "load_date").alias("locations")),
        "orders": lines.groupBy("cst_id", "sls_ord_num").agg(sorted_list(*LINE).alias("lines"))
                       .groupBy("cst_id").agg(sorted_list("sls_ord_num", "lines").alias("orders"))}
    files = info.groupBy("cst_id").agg(sorted_list(*REGISTRATION).alias("registrations"))
    for part in parts.values():
        files = files.join(part, "cst_id", "left")
    return files.select("cst_id", "registrations", *[F.coalesce(name, F.array()).alias(name) for name in parts])


def customer_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one JSON document per customer, one to a line, and return them as a table.

    The files are compressed (gzip): most of their text is names of fields. As one
    task reads a compressed file, none holds more than ``CUSTOMERS_PER_FILE``.
    """
    tables = {t: read_raw(spark, root, t) for t in ("cust_info", "cust_dim", "loc_dim", "sales_details")}
    tables["loc_loads"] = spark.read.schema(LOC_LOADS_SCHEMA).parquet(f"{root}/loc_loads.parquet")
    files = build_customer_files(tables)
    path = out or scratch_path(spark, "customer-files")
    files.write.option("ignoreNullFields", False).option("compression", "gzip").option("maxRecordsPerFile", CUSTOMERS_PER_FILE).json(path)
    return spark.read.schema(files.schema).option("mode", "FAILFAST").json(path)


# Expected-result SQL (DuckDB dialect) over the raw tables.

BI_STAR_SQL = "WITH " + gold.GOLD_CTES_SQL + """
SELECT 'fact_sales' AS table_name, count(*) AS rows, CAST(0 AS BIGINT) AS unknown_lines FROM fact_sales
UNION ALL
SELECT 'dim_customer', (SELECT count(DISTINCT customer_id) + 1 FROM dim_customer),
       count(*) FILTER (WHERE sls_cust_id IS NULL OR sls_cust_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL))
FROM fact_sales
UNION ALL
SELECT 'dim_product', (SELECT count(DISTINCT prd_sls_key) + 1 FROM dim_product),
       count(*) FILTER (WHERE sls_prd_key IS NULL OR sls_prd_key NOT IN (SELECT prd_sls_key FROM dim_product WHERE prd_sls_key IS NOT NULL))
FROM fact_sales
UNION ALL
SELECT 'dim_date', coalesce(date_diff('day', min(sls_order_dt_new), max(sls_order_dt_new)) + 1, 0) + 1,
       count(*) FILTER (WHERE sls_order_dt_new IS NULL)
FROM fact_sales
"""


def _list_sql(*columns: str) -> str:
    fields = ", ".join(f"{c} := {c}" for c in columns)
    return f"list(struct_pack({fields}) ORDER BY {', '.join(f'{c} ASC NULLS FIRST' for c in columns)})"


CUSTOMER_FILES_SQL = f"""
WITH keys AS (SELECT DISTINCT cst_id, cst_key FROM cust_info WHERE cst_id IS NOT NULL),
places AS (SELECT cid, cntry, CAST(NULL AS DATE) AS load_date FROM loc_dim UNION ALL SELECT cid, cntry, load_date FROM loc_loads),
registered AS (SELECT cst_id, {_list_sql(*REGISTRATION)} AS registrations FROM cust_info WHERE cst_id IS NOT NULL GROUP BY cst_id),
born AS (SELECT cst_id, {_list_sql("cid", "bdate", "gen")} AS births FROM keys JOIN cust_dim
         ON cst_key = CASE WHEN starts_with(cid, 'NAS') THEN substr(cid, 4) ELSE cid END GROUP BY cst_id),
located AS (SELECT cst_id, {_list_sql("cid", "cntry", "load_date")} AS locations FROM keys JOIN places
            ON cst_key = replace(cid, '-', '') GROUP BY cst_id),
by_order AS (SELECT sls_cust_id, sls_ord_num, {_list_sql(*LINE)} AS lines FROM sales_details GROUP BY sls_cust_id, sls_ord_num),
ordered AS (SELECT sls_cust_id AS cst_id, {_list_sql("sls_ord_num", "lines")} AS orders FROM by_order GROUP BY sls_cust_id)
SELECT cst_id, registrations, coalesce(births, []) AS births, coalesce(locations, []) AS locations, coalesce(orders, []) AS orders
FROM registered LEFT JOIN born USING (cst_id) LEFT JOIN located USING (cst_id) LEFT JOIN ordered USING (cst_id)
"""
