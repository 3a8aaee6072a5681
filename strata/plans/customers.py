"""Jobs about customers over time: their history, the erasure of inactive ones, and who will buy again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import int_to_date_guarded
from strata.operators.dedup import keep_first
from strata.operators.joins import lookup_left
from strata.plans import gold, silver
from strata.session import scratch_path
from strata.sources.tables import read_layer, read_raw, write_layer

STATE = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]

LOC_LOADS_SCHEMA = "cid string, cntry string, load_date date"
INACTIVE_SINCE = "2022-01-01"

PREDICTION_DAY = "2024-07-01"
HORIZON_DAYS = 180


def build_customer_history(cust_info: DataFrame) -> DataFrame:
    """Every state of each customer with the period in which it was valid.

    Of several registrations on one day, the one that the customer table would
    keep counts. After cleaning, neighbouring registrations with equal values
    form one version. Undated registrations come before all others, so the
    version that they begin has no ``valid_from``. A customer has at most one row per
    day here, which bounds what one task has to sort.
    """
    raw = cust_info.filter(F.col("cst_id").isNotNull())
    rest = [F.col(c).asc_nulls_last() for c in raw.columns if c not in ("cst_id", "cst_create_date")]
    states = silver.standardize_customers(keep_first(raw, ["cst_id", "cst_create_date"], rest))
    by_date = Window.partitionBy("cst_id").orderBy(F.col("cst_create_date").asc_nulls_first())
    state = F.struct(*STATE)
    first_days = states.withColumn("before", F.lag(state).over(by_date)).filter(~state.eqNullSafe(F.col("before")))
    return first_days.select(
        "cst_id", F.row_number().over(by_date).alias("version"), *STATE, F.col("cst_create_date").alias("valid_from"),
        F.date_sub(F.lead("cst_create_date").over(by_date), 1).alias("valid_to"))


def customer_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the customer history as a table of its own and return it."""
    path = write_layer(build_customer_history(read_raw(spark, root, "cust_info")), out or scratch_path(spark, "customer-history"),
                       overwrite=False)
    return read_layer(spark, path)


def inactive_customers(cust_info: DataFrame, sales: DataFrame, cutoff: str) -> DataFrame:
    """Ids of customers without a registration or a shipped sales line on or after ``cutoff``."""
    day = F.to_date(F.lit(cutoff))
    registered = cust_info.filter(F.col("cst_id").isNotNull()).groupBy("cst_id").agg(F.max("cst_create_date").alias("last"))
    # Reduced to distinct customers before the join, so a customer with very many lines costs no more.
    buying = sales.filter(int_to_date_guarded("sls_ship_dt") >= day).select(F.col("sls_cust_id").alias("cst_id")).distinct()
    return registered.filter(F.col("last").isNull() | (F.col("last") < day)).join(buying, "cst_id", "left_anti").select("cst_id")


def erase_customers(tables: dict[str, DataFrame], inactive: DataFrame) -> dict[str, DataFrame]:
    """The raw tables without the personal data of the ``inactive`` customers (``cst_id``).

    Their registrations go, and so do birth and location rows whose
    standardized key belongs to them and to no other customer. Their sales
    lines stay without the customer id. Nothing else changes.
    """
    cust_info = tables["cust_info"]
    kept = cust_info.join(inactive, "cst_id", "left_anti").select(cust_info.columns)
    gone = cust_info.join(inactive, "cst_id", "left_semi").select("cst_key").distinct() \
        .join(kept.select("cst_key").distinct(), "cst_key", "left_anti").select(F.col("cst_key").alias("gone_key"))
    standardized = {"cust_dim": silver.strip_prefix_once("cid", silver.ERP_KEY_PREFIX),
                    "loc_dim": silver.remove_all("cid", silver.LOCATION_KEY_SEPARATOR),
                    "loc_loads": silver.remove_all("cid", silver.LOCATION_KEY_SEPARATOR)}
    out = {"cust_info": kept}
    for name, key in standardized.items():
        df = tables[name]
        out[name] = df.withColumn("__key", key).join(gone, F.col("__key") == F.col("gone_key"), "left_anti").select(df.columns)
    sales = tables["sales_details"]
    flagged = lookup_left(sales, inactive.select(F.col("cst_id").alias("gone_id")), "sls_cust_id", "gone_id")
    out["sales_details"] = flagged.withColumn(
        "sls_cust_id", F.when(F.col("gone_id").isNull(), F.col("sls_cust_id"))).select(sales.columns)
    return out


def customer_erasure(spark: SparkSession, root: str, cutoff: str = INACTIVE_SINCE, out: str | None = None) -> DataFrame:
    """Write all tables without the personal data of customers who were inactive since ``cutoff``, and report the rows.

    The list of inactive customers is settled first and used for all tables.
    The written tables are then searched for it; the job fails if any id is left.
    """
    folder = out or scratch_path(spark, "erasure")
    tables = {t: read_raw(spark, root, t) for t in ("cust_info", "cust_dim", "loc_dim", "sales_details")}
    tables["loc_loads"] = spark.read.schema(LOC_LOADS_SCHEMA).parquet(f"{root}/loc_loads.parquet")
    inactive = read_layer(spark, write_layer(inactive_customers(tables["cust_info"], tables["sales_details"], cutoff),
                                             f"{folder}/_inactive", overwrite=False))
    written = {t: read_layer(spark, write_layer(df, f"{folder}/{t}", overwrite=False))
               for t, df in erase_customers(tables, inactive).items()}
    for table, column in (("cust_info", "cst_id"), ("sales_details", "sls_cust_id")):
        left = written[table].select(F.col(column).alias("cst_id")).distinct().join(inactive, "cst_id", "left_semi")
        if not left.isEmpty():
            raise RuntimeError(f"{table} still holds erased customers")

    def count(df: DataFrame, name: str, value=F.lit(1)) -> DataFrame:
        return df.agg(F.count(value).alias(name), F.count("*").alias(f"{name}_rows"))

    parts = []
    for name, df in tables.items():
        ids = F.col("sls_cust_id") if name == "sales_details" else F.lit(1)
        # Both sides are single rows. A sales line that lost its id no longer counts among those with one.
        one = F.lit(name).alias("table_name")
        before, after = count(df, "before", ids).select("*", one), count(written[name], "after", ids).select("*", one)
        lost = F.col("before") - F.col("after") if name == "sales_details" else F.lit(0)
        parts.append(before.join(F.broadcast(after), "table_name").select(
            "table_name", F.col("before_rows").alias("rows_before"), F.col("after_rows").alias("rows_after"),
            lost.cast("bigint").alias("anonymized")))
    return reduce(DataFrame.unionByName, parts)


def purchase_pattern(fact: DataFrame, day: F.Column, horizon: int) -> DataFrame:
    """What each customer did before ``day``: ``recency`` and ``frequency``, in steps.

    ``recency`` counts the half horizons since the last order, up to 5;
    ``frequency`` the orders within the last two horizons, up to 4.
    """
    past = fact.filter(F.col("sls_order_dt_new") < day).groupBy("sls_cust_id", "sls_ord_num").agg(F.max("sls_order_dt_new").alias("on"))
    days = F.datediff(day, F.max("on")) - 1
    return past.groupBy("sls_cust_id").agg(
        F.least(F.floor(2 * days / horizon), F.lit(5)).cast("int").alias("recency"),
        F.least(F.count_if(F.datediff(day, "on") <= 2 * horizon), F.lit(4)).cast("int").alias("frequency"))


def with_outcome(patterns: DataFrame, fact: DataFrame, day: F.Column, horizon: int) -> DataFrame:
    """Add ``bought_again``: whether the customer has a line in the ``horizon`` days from ``day`` on."""
    date = F.col("sls_order_dt_new")
    buyers = fact.filter((date >= day) & (date < F.date_add(day, horizon))).select("sls_cust_id").distinct() \
        .withColumn("bought_again", F.lit(True))
    return patterns.join(buyers, "sls_cust_id", "left").fillna(False, ["bought_again"])


def predict_repurchase(fact: DataFrame, cutoff: str, horizon: int, weight: int = 50) -> DataFrame:
    """How likely each customer is to buy in the ``horizon`` days from ``cutoff`` on, and whether they did.

    The share of buyers is learned for each purchase pattern in the horizon
    before ``cutoff``, from what customers had done up to its start; nothing
    from ``cutoff`` on is used. Each pattern leans on the overall share as if
    ``weight`` more customers had it, so rare patterns say little. Shares are
    made of whole numbers, and so do not depend on how Spark adds them up.
    """
    known = fact.filter(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt_new").isNotNull()) \
        .select("sls_cust_id", "sls_ord_num", "sls_order_dt_new")
    day = F.to_date(F.lit(cutoff))
    start = F.date_sub(day, horizon)
    learned = with_outcome(purchase_pattern(known, start, horizon), known.filter(F.col("sls_order_dt_new") < day), start, horizon)
    counts = learned.groupBy("recency", "frequency").agg(F.count_if("bought_again").alias("buyers"), F.count("*").alias("n"))
    total = counts.agg(F.sum("buyers"), F.sum("n")).first()  # one row
    share = ((total[0] or 0) + 1) / ((total[1] or 0) + 2)
    # At most 30 patterns.
    rates = counts.select("recency", "frequency", ((F.col("buyers") + weight * share) / (F.col("n") + weight)).alias("rate"))
    return with_outcome(purchase_pattern(known, day, horizon), known, day, horizon) \
        .join(F.broadcast(rates), ["recency", "frequency"], "left") \
        .select("sls_cust_id", F.coalesce("rate", F.lit(share)).alias("probability"), "bought_again")


def repurchase_prediction(spark: SparkSession, root: str, cutoff: str = PREDICTION_DAY, horizon: int = HORIZON_DAYS) -> DataFrame:
    """The probability of another purchase within half a year, for every customer who bought before."""
    return predict_repurchase(gold.gold_fact_sales(spark, root), cutoff, horizon)


# Expected-result SQL (DuckDB dialect) over the raw tables.

CUSTOMER_HISTORY_SQL = """
WITH daily AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY cst_id, cst_create_date
      ORDER BY cst_key ASC NULLS LAST, cst_firstname ASC NULLS LAST, cst_lastname ASC NULLS LAST,
               cst_marital_status ASC NULLS LAST, cst_gndr ASC NULLS LAST) AS rn
    FROM cust_info WHERE cst_id IS NOT NULL) WHERE rn = 1),
clean AS (
  SELECT cst_id, cst_key, NULLIF(trim(cst_firstname, ' '), '') AS cst_firstname, NULLIF(trim(cst_lastname, ' '), '') AS cst_lastname,
         CASE cst_marital_status WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'n/a' END AS cst_marital_status,
         CASE cst_gndr WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END AS cst_gndr, cst_create_date AS day
  FROM daily),
compared AS (
  SELECT *, row_number() OVER w AS nth, lag(row(cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr)) OVER w AS before
  FROM clean WINDOW w AS (PARTITION BY cst_id ORDER BY day ASC NULLS FIRST)),
starts AS (
  SELECT * FROM compared WHERE nth = 1
     OR row(cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr) IS DISTINCT FROM before)
SELECT cst_id, CAST(row_number() OVER w AS INTEGER) AS version, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
       day AS valid_from, CAST(lead(day) OVER w - 1 AS DATE) AS valid_to
FROM starts WINDOW w AS (PARTITION BY cst_id ORDER BY day ASC NULLS FIRST)
"""

CUSTOMER_ERASURE_SQL = """
WITH inactive AS (
  SELECT cst_id FROM cust_info WHERE cst_id IS NOT NULL GROUP BY cst_id
  HAVING coalesce(max(cst_create_date), DATE '1000-01-01') < DATE '2022-01-01'
     AND cst_id NOT IN (SELECT sls_cust_id FROM sales_details WHERE sls_cust_id IS NOT NULL AND sls_ship_dt >= 20220101)),
gone AS (
  SELECT cst_key FROM cust_info WHERE cst_id IN (SELECT * FROM inactive)
  EXCEPT SELECT cst_key FROM cust_info WHERE cst_id IS NULL OR cst_id NOT IN (SELECT * FROM inactive))
SELECT 'cust_info' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE cst_id IS NULL OR cst_id NOT IN (SELECT * FROM inactive)) AS rows_after, CAST(0 AS BIGINT) AS anonymized
FROM cust_info
UNION ALL
SELECT 'cust_dim', count(*), count(*) FILTER (WHERE cid IS NULL OR
       CASE WHEN starts_with(cid, 'NAS') THEN substr(cid, 4) ELSE cid END NOT IN (SELECT * FROM gone)), 0 FROM cust_dim
UNION ALL
SELECT 'loc_dim', count(*), count(*) FILTER (WHERE cid IS NULL OR replace(cid, '-', '') NOT IN (SELECT * FROM gone)), 0 FROM loc_dim
UNION ALL
SELECT 'loc_loads', count(*), count(*) FILTER (WHERE cid IS NULL OR replace(cid, '-', '') NOT IN (SELECT * FROM gone)), 0 FROM loc_loads
UNION ALL
SELECT 'sales_details', count(*), count(*), count(*) FILTER (WHERE sls_cust_id IN (SELECT * FROM inactive)) FROM sales_details
"""
