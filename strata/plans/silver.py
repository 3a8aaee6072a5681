"""Silver layer: cleaned, standardized copies of the raw extracts.

Each ``clean_*`` function is a pure ``DataFrame -> DataFrame`` transformation
of the raw table; silver is always computed from unchanged raw input, because
the rules are not idempotent (decoding ``Male`` again would give ``n/a``).
All rules are row-local projections except customer deduplication (one
shuffle on the customer id) and the product validity rebuild (one shuffle on
the product key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

from strata.functions.codes import (
    CRM_GENDER_CODES,
    CRM_MARITAL_CODES,
    decode_exact,
    normalize_country,
    normalize_gender,
)
from strata.functions.dates import int_to_date_guarded, int_to_date_strict
from strata.functions.money import MONEY_TYPE, repaired_price, repaired_sales
from strata.functions.text import blank_to_null, remove_all, strip_prefix_once, strip_spaces
from strata.operators.dedup import keep_first, keep_latest
from strata.operators.history import last_known_value, rebuild_validity
from strata.operators.mutations import add_column, merge_update, update_set
from strata.session import scratch_path
from strata.sources.tables import read_layer, read_raw, write_layer

# ERP birth-data keys sometimes carry this prefix in front of the CRM key.
ERP_KEY_PREFIX = "NAS"
# Separator that ERP location keys carry and CRM keys do not.
LOCATION_KEY_SEPARATOR = "-"

SILVER_PRD_SCHEMA = StructType([
    StructField("prd_id", LongType(), True),
    StructField("prd_key", StringType(), True),
    StructField("cat_id", StringType(), True),
    StructField("sls_prd_key", StringType(), True),
    StructField("prd_nm", StringType(), True),
    StructField("prd_cost", DecimalType(18, 2), True),
    StructField("prd_line", StringType(), True),
    StructField("prd_start_dt", DateType(), True),
    StructField("prd_end_dt", DateType(), True),
])
SILVER_PRD_COLUMNS = SILVER_PRD_SCHEMA.names


def clean_cust_info(raw: DataFrame) -> DataFrame:
    """CRM customers: one row per non-NULL id, names trimmed, codes decoded."""
    return standardize_customers(latest_customer_rows(raw))


def latest_customer_rows(raw: DataFrame) -> DataFrame:
    """The raw row kept per customer id: latest create date, then the remaining columns ascending."""
    return keep_latest(raw, "cst_id", "cst_create_date")


def standardize_customers(latest: DataFrame) -> DataFrame:
    """Trim names (an emptied name is NULL) and decode gender and marital codes, row by row."""
    return latest.select(
        "cst_id",
        "cst_key",
        blank_to_null(strip_spaces("cst_firstname")).alias("cst_firstname"),
        blank_to_null(strip_spaces("cst_lastname")).alias("cst_lastname"),
        decode_exact("cst_marital_status", CRM_MARITAL_CODES).alias("cst_marital_status"),
        decode_exact("cst_gndr", CRM_GENDER_CODES).alias("cst_gndr"),
        "cst_create_date",
    )


def with_product_keys(raw: DataFrame) -> DataFrame:
    """Derive the category id and the sales key from the product key; default a missing cost to 0."""
    key = F.col("prd_key")
    return raw.withColumns({
        "cat_id": F.replace(F.substring(key, 1, 5), F.lit("-"), F.lit("_")),
        "sls_prd_key": F.when(F.length(key) >= 7, F.substring(key, 7, 1 << 30)),
        "prd_cost": F.coalesce(F.col("prd_cost"), F.lit(0)).cast(MONEY_TYPE),
    })


def clean_prd_info(raw: DataFrame) -> DataFrame:
    """Product versions with derived keys and gap-free validity periods per product key."""
    keyed = with_product_keys(raw)
    rebuilt = rebuild_validity(keyed, "prd_key", "prd_start_dt", "prd_end_dt", tie_breakers=["prd_id"])
    return rebuilt.select(*SILVER_PRD_COLUMNS)


def current_products(raw: DataFrame) -> DataFrame:
    """The last version of every product key, as :func:`clean_prd_info` leaves it: with an open end.

    Only the best row per key of each task is shuffled, so products with very many versions cost no more.
    """
    last = keep_first(with_product_keys(raw), ["prd_key"],
                      [F.col("prd_start_dt").desc_nulls_last(), F.col("prd_id").desc_nulls_last()])
    return last.withColumn("prd_end_dt", F.lit(None).cast("date")).select(*SILVER_PRD_COLUMNS)


def backfill_costs(raw: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Silver product versions whose missing costs are the last known ones of the same product.

    A cost is known if it is neither missing nor negative. ``cost_from`` is the
    version that it came from. The found costs are merged in by ``prd_id``.
    """
    known = F.when(F.col("prd_cost") >= 0, F.struct("prd_cost", F.col("prd_id").alias("cost_from")))
    found = last_known_value(raw.select("prd_id", "prd_key", "prd_start_dt", "prd_cost", known.alias("known")),
                             "prd_key", ["prd_start_dt", "prd_id"], "known", "last") \
        .filter("prd_cost is null and last is not null").select("prd_id", "last.prd_cost", "last.cost_from")
    return merge_update(add_column(silver_products, "cost_from", "bigint"), found, ["prd_id"],
                        {"prd_cost": "prd_cost", "cost_from": "cost_from"})


def clean_sales_details(raw: DataFrame) -> DataFrame:
    """Sales lines with parsed dates and repaired amounts; no line is dropped and no shuffle is needed."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    dated = raw.withColumns({
        "sls_order_dt_new": int_to_date_guarded("sls_order_dt"),
        "sls_ship_dt_new": int_to_date_strict("sls_ship_dt", "sls_ship_dt"),
        "sls_due_dt_new": int_to_date_strict("sls_due_dt", "sls_due_dt"),
    })
    # One update: both repairs read the original values of the line.
    return update_set(dated, {"sls_sales": repaired_sales(s, q, p), "sls_price": repaired_price(s, q, p)})


def clean_cust_dim(raw: DataFrame) -> DataFrame:
    """ERP birth data: CRM-compatible keys and standardized gender; birth dates pass through."""
    return raw.select(
        strip_prefix_once("cid", ERP_KEY_PREFIX).alias("cid"),
        "bdate",
        normalize_gender("gen").alias("gen"),
    )


def clean_loc_dim(raw: DataFrame) -> DataFrame:
    """ERP locations: CRM-compatible keys and country names."""
    return raw.select(
        remove_all("cid", LOCATION_KEY_SEPARATOR).alias("cid"),
        normalize_country("cntry").alias("cntry"),
    )


def silver_cust_info(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned CRM customers, one row per customer id."""
    return clean_cust_info(read_raw(spark, root, "cust_info"))


def silver_prd_info(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned product versions with rebuilt validity end dates."""
    return clean_prd_info(read_raw(spark, root, "prd_info"))


def product_cost_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Product versions with missing costs taken from the version before, written as a table of their own."""
    raw = read_raw(spark, root, "prd_info")
    path = write_layer(backfill_costs(raw, clean_prd_info(raw)), scratch_path(spark, "product-costs"))
    return read_layer(spark, path)


def silver_sales_details(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned sales lines, one per raw line."""
    return clean_sales_details(read_raw(spark, root, "sales_details"))


def silver_cust_dim(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned ERP birth data, one row per raw row."""
    return clean_cust_dim(read_raw(spark, root, "cust_dim"))


def silver_loc_dim(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned ERP locations, one row per raw row."""
    return clean_loc_dim(read_raw(spark, root, "loc_dim"))


# Expected-result SQL (DuckDB dialect) over the raw tables, used to test the jobs above.

SILVER_CUST_INFO_SQL = """
SELECT cst_id, cst_key,
       NULLIF(trim(cst_firstname, ' '), '') AS cst_firstname,
       NULLIF(trim(cst_lastname, ' '), '') AS cst_lastname,
       CASE cst_marital_status WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'n/a' END AS cst_marital_status,
       CASE cst_gndr WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END AS cst_gndr,
       cst_create_date
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY cst_id
           ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS LAST, cst_firstname ASC NULLS LAST,
                    cst_lastname ASC NULLS LAST, cst_marital_status ASC NULLS LAST, cst_gndr ASC NULLS LAST) AS rn
  FROM cust_info WHERE cst_id IS NOT NULL) ranked
WHERE rn = 1
"""

SILVER_PRD_INFO_SQL = """
SELECT prd_id, prd_key,
       replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
       CASE WHEN length(prd_key) >= 7 THEN substr(prd_key, 7) END AS sls_prd_key,
       prd_nm,
       CAST(COALESCE(prd_cost, 0) AS DECIMAL(18,2)) AS prd_cost,
       prd_line, prd_start_dt,
       CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt, prd_id) - 1 AS DATE) AS prd_end_dt
FROM prd_info
"""

PRODUCT_COST_BACKFILL_SQL = "WITH products AS (" + SILVER_PRD_INFO_SQL + """),
known AS (
  SELECT prd_id, prd_cost IS NULL AS missing,
         last_value(CASE WHEN prd_cost >= 0 THEN {'cost': prd_cost, 'prd_id': prd_id} END IGNORE NULLS) OVER (
           PARTITION BY prd_key ORDER BY prd_start_dt, prd_id ROWS UNBOUNDED PRECEDING) AS source
  FROM prd_info)
SELECT prd_id, prd_key, cat_id, sls_prd_key, prd_nm,
       CASE WHEN missing AND source IS NOT NULL THEN source.cost ELSE prd_cost END AS prd_cost,
       prd_line, prd_start_dt, prd_end_dt, CASE WHEN missing THEN source.prd_id END AS cost_from
FROM products JOIN known USING (prd_id)
"""

SALES_FIX_SQL = """CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales != sls_quantity * abs(sls_price)
                 THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS DECIMAL(18,2))"""

# Half-away-from-zero rounding of sales / quantity to cents, in exact integer arithmetic.
PRICE_FIX_SQL = """CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0 THEN
                   CASE WHEN sls_quantity != 0 THEN
                     CAST(sign(sls_sales) * sign(sls_quantity)
                          * ((2 * abs(CAST(sls_sales * 100 AS BIGINT)) + abs(sls_quantity)) // (2 * abs(sls_quantity)))
                          AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(3,2))
                   END
                 ELSE sls_price END AS DECIMAL(18,2))"""

SILVER_SALES_DETAILS_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
       """ + SALES_FIX_SQL + """ AS sls_sales,
       sls_quantity,
       """ + PRICE_FIX_SQL + """ AS sls_price,
       CASE WHEN sls_order_dt > 0 AND length(CAST(sls_order_dt AS VARCHAR)) = 8
            THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt_new,
       CAST(strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) AS sls_ship_dt_new,
       CAST(strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) AS sls_due_dt_new
FROM sales_details
"""

SILVER_CUST_DIM_SQL = """
SELECT NULLIF(CASE WHEN starts_with(cid, 'NAS') THEN substr(cid, 4) ELSE cid END, '') AS cid,
       bdate,
       CASE WHEN upper(trim(gen, ' ')) = 'M' OR trim(gen, ' ') = 'Male' THEN 'Male'
            WHEN upper(trim(gen, ' ')) = 'F' OR trim(gen, ' ') = 'Female' THEN 'Female'
            ELSE 'n/a' END AS gen
FROM cust_dim
"""

SILVER_LOC_DIM_SQL = """
SELECT NULLIF(replace(cid, '-', ''), '') AS cid,
       CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
            WHEN trim(cntry, ' ') = 'DE' THEN 'Germany'
            WHEN trim(cntry, ' ') IN ('US', 'USA') THEN 'United States'
            ELSE trim(cntry, ' ') END AS cntry
FROM loc_dim
"""
