"""Data-quality checks over the raw, silver and gold tables, and the summary report.

Every check reads data and returns the offending rows (or a profile); none
changes anything. Checks on raw tables read the extracts directly; checks on
silver and gold recompute those layers from the raw extracts, so the result
never depends on a stale layer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.codes import resolve_gender
from strata.functions.dates import day_month_year, iso_text_to_date
from strata.functions.money import is_inconsistent, repaired_price, repaired_sales
from strata.operators import quality as q
from strata.plans import gold, silver
from strata.sources.schemas import RAW_KEYS, RAW_TABLES
from strata.sources.tables import read_raw

CRM_KEY_PREFIX = "AW000"
TEXT_COLUMNS_CHECKED = ["cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
SALES_DATE_COLUMNS = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]
# Low-cardinality columns whose raw values are profiled before standardization.
DOMAIN_COLUMNS = {
    "cust_info": ["cst_gndr"],
    "cust_dim": ["gen"],
    "loc_dim": ["cntry"],
    "parts_category": ["cat", "subcat", "maintenance"],
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _key_report(df: DataFrame, table_name: str, key: str, with_column: bool = False) -> DataFrame:
    found = q.check_primary_key(df, key)
    cols = [F.lit(table_name).alias("table_name")]
    if with_column:
        cols.append(F.lit(key).alias("column_name"))
    return found.select(*cols, F.col(key).cast("string").alias("key_value"), F.col("n").cast("bigint"))


# Raw-table checks.

def key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Raw key values that are NULL or repeated, per table (sales lines have no key)."""
    return _union([_key_report(read_raw(spark, root, t), t, k) for t, k in RAW_KEYS.items()])


def cust_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """All CRM rows whose non-NULL customer id occurs more than once."""
    return q.rows_with_repeated_key(read_raw(spark, root, "cust_info"), "cst_id")


def cust_superseded_rows(spark: SparkSession, root: str) -> DataFrame:
    """CRM rows the source's newest-first deduplication would delete."""
    return q.superseded_rows(read_raw(spark, root, "cust_info"), "cst_id", "cst_create_date")


def cust_literal_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The source's own CRM deduplication applied literally: the input minus the superseded rows."""
    return q.literal_dedup(read_raw(spark, root, "cust_info"), "cst_id", "cst_create_date")


def whitespace_values(spark: SparkSession, root: str) -> DataFrame:
    """CRM text values with leading or trailing spaces, found in one pass over four columns."""
    return q.check_whitespace(read_raw(spark, root, "cust_info"), "cst_id", TEXT_COLUMNS_CHECKED)


def domain_profile(spark: SparkSession, root: str) -> DataFrame:
    """Value counts of the low-cardinality raw columns, NULL and blanks as their own values."""
    return _union([q.value_counts(read_raw(spark, root, t), t, cols) for t, cols in DOMAIN_COLUMNS.items()])


def bad_cost_products(spark: SparkSession, root: str) -> DataFrame:
    """Product versions whose cost is negative or missing."""
    return q.check_negative_or_null(read_raw(spark, root, "prd_info"), "prd_cost")


def versioned_product_keys(spark: SparkSession, root: str) -> DataFrame:
    """Product keys with more than one version."""
    return q.repeated_values(read_raw(spark, root, "prd_info"), "prd_key")


def bad_int_dates(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines and date columns whose integer date is NULL, zero or negative."""
    return q.check_non_positive_or_null(read_raw(spark, root, "sales_details"), SALES_DATE_COLUMNS,
                                        ["sls_ord_num", "sls_prd_key"])


def inconsistent_sales(spark: SparkSession, root: str) -> DataFrame:
    """Raw sales lines whose amount, quantity and price disagree or are missing or non-positive."""
    raw = read_raw(spark, root, "sales_details")
    return raw.filter(is_inconsistent("sls_sales", "sls_quantity", "sls_price"))


def residual_inconsistent_sales(spark: SparkSession, root: str) -> DataFrame:
    """Silver sales lines that still fail the consistency rule after the repair; kept, only reported."""
    clean = silver.silver_sales_details(spark, root)
    return clean.filter(is_inconsistent("sls_sales", "sls_quantity", "sls_price"))


def sales_repair_preview(spark: SparkSession, root: str) -> DataFrame:
    """Each inconsistent raw line beside the sales and price the repair gives it."""
    raw = read_raw(spark, root, "sales_details")
    s, qty, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return (raw.filter(is_inconsistent(s, qty, p))
            .select("sls_ord_num", "sls_prd_key", "sls_sales", "sls_quantity", "sls_price",
                    repaired_sales(s, qty, p).alias("sales_fixed"), repaired_price(s, qty, p).alias("price_fixed")))


def future_birthdates(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """ERP birth rows dated after ``as_of`` (default: today); flagged, never changed."""
    return q.check_future_dates(read_raw(spark, root, "cust_dim"), "bdate", as_of)


def inverted_product_dates(spark: SparkSession, root: str) -> DataFrame:
    """Product versions whose ISO end date in the source precedes their start date."""
    raw = read_raw(spark, root, "prd_info")
    parsed = raw.select("prd_id", "prd_key", "prd_start_dt", iso_text_to_date("prd_end_dt").alias("prd_end_dt"))
    return parsed.filter(F.col("prd_end_dt") < F.col("prd_start_dt"))


def customer_key_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """CRM rows whose business key is not the fixed prefix followed by the customer id."""
    raw = read_raw(spark, root, "cust_info")
    return q.check_derived_key(raw, "cst_key", CRM_KEY_PREFIX, "cst_id").select("cst_id", "cst_key", "expected_key")


def birthdate_range(spark: SparkSession, root: str) -> DataFrame:
    """Latest and earliest ERP birth date, as dates and as dd-MM-yyyy text."""
    raw = read_raw(spark, root, "cust_dim")
    r = raw.agg(F.max("bdate").alias("max_bdate"), F.min("bdate").alias("min_bdate"))
    return r.select("max_bdate", "min_bdate", day_month_year("max_bdate").alias("max_text"),
                    day_month_year("min_bdate").alias("min_text"))


def duplicate_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines occurring more than once with identical values in every column."""
    return q.exact_duplicates(read_raw(spark, root, "sales_details"))


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every column of every raw table with its position, type, row count and NULL count."""
    return _union([q.column_profile(read_raw(spark, root, t), t) for t in RAW_TABLES])


# Checks on silver and gold.

def silver_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Key check repeated after cleansing, catching keys that collide only once normalized."""
    tables = [
        (silver.silver_cust_info(spark, root), "cust_info", "cst_id"),
        (silver.silver_cust_dim(spark, root), "cust_dim", "cid"),
        (silver.silver_loc_dim(spark, root), "loc_dim", "cid"),
        (read_raw(spark, root, "prd_info"), "prd_info", "prd_id"),
    ]
    return _union([_key_report(df, t, k) for df, t, k in tables])


def gold_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids and product keys of the gold dimensions that repeat or are NULL."""
    customers = gold.gold_dim_customer(spark, root)
    products = gold.gold_dim_product(spark, root)
    return _union([
        _key_report(customers, "dim_customer", "customer_id", with_column=True),
        _key_report(products, "dim_product", "prd_id", with_column=True),
        _key_report(products, "dim_product", "prd_key", with_column=True),
    ])


def gender_source_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (CRM gender, ERP gender) pairs with the gender the dimension uses, sorted."""
    ci = silver.silver_cust_info(spark, root)
    cd = silver.silver_cust_dim(spark, root)
    pairs = (ci.join(cd, ci["cst_key"] == cd["cid"], "left")
             .select(F.col("cst_gndr").alias("gender"), F.col("gen")).distinct())
    return (pairs.withColumn("new_gen", resolve_gender("gender", "gen"))
            .orderBy(F.col("gender").asc_nulls_last(), F.col("gen").asc_nulls_last()))


def gender_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose CRM and ERP sources state opposite genders."""
    ci = silver.silver_cust_info(spark, root)
    cd = silver.silver_cust_dim(spark, root)
    definite = ["Male", "Female"]
    return (ci.filter(F.col("cst_gndr").isin(definite))
            .join(cd.filter(F.col("gen").isin(definite)), ci["cst_key"] == cd["cid"])
            .filter(F.col("cst_gndr") != F.col("gen"))
            .select(F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_key"),
                    F.col("cst_gndr").alias("crm_gender"), F.col("gen").alias("erp_gender"),
                    F.col("cid").alias("erp_cid")))


def country_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per standardized country."""
    return silver.silver_loc_dim(spark, root).groupBy("cntry").agg(F.count(F.lit(1)).alias("n"))


def _sales_volume(sales: DataFrame, key: str) -> DataFrame:
    """Lines and repaired sales per key, aggregated map-side before any join."""
    return sales.groupBy(key).agg(F.count(F.lit(1)).alias("lines"), F.sum("sls_sales").cast("decimal(38,2)").alias("sales"))


def sales_without_product(spark: SparkSession, root: str) -> DataFrame:
    """Product sales keys on sales lines that no product version carries, with their volume.

    Sales are aggregated per key first, so the anti-join sees one row per key
    instead of every line.
    """
    volume = _sales_volume(silver.silver_sales_details(spark, root), "sls_prd_key")
    known = silver.with_product_keys(read_raw(spark, root, "prd_info")).select("sls_prd_key").filter(F.col("sls_prd_key").isNotNull())
    return volume.join(known, "sls_prd_key", "left_anti")


def sales_without_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids on sales lines that are NULL or match no cleaned customer, with their volume."""
    volume = _sales_volume(silver.silver_sales_details(spark, root), "sls_cust_id")
    known = silver.silver_cust_info(spark, root).select(F.col("cst_id").alias("sls_cust_id"))
    return volume.join(known, "sls_cust_id", "left_anti")


def products_without_category(spark: SparkSession, root: str) -> DataFrame:
    """Category ids of current products that have no category row, with the number of products."""
    products = gold.gold_dim_product(spark, root)
    categories = read_raw(spark, root, "parts_category").select(F.col("id").alias("cat_id"))
    return (products.join(categories, "cat_id", "left_anti")
            .groupBy("cat_id").agg(F.count(F.lit(1)).alias("products")))


def customers_without_profile(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned customers without a birth row or a location row in the ERP."""
    ci = silver.silver_cust_info(spark, root)
    births = silver.silver_cust_dim(spark, root).select(F.col("cid").alias("bk")).distinct() \
        .withColumn("has_birth", F.lit(True))
    places = silver.silver_loc_dim(spark, root).select(F.col("cid").alias("lk")).distinct() \
        .withColumn("has_location", F.lit(True))
    joined = (ci.join(births, ci["cst_key"] == births["bk"], "left")
              .join(places, ci["cst_key"] == places["lk"], "left"))
    flagged = joined.select(F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_key"),
                            F.col("has_birth").isNull().alias("no_birth_row"),
                            F.col("has_location").isNull().alias("no_location_row"))
    return flagged.filter(F.col("no_birth_row") | F.col("no_location_row"))


# The summary of all checks.

QUALITY_CHECKS = {
    "key_violations": key_violations,
    "cust_duplicate_rows": cust_duplicate_rows,
    "cust_superseded_rows": cust_superseded_rows,
    "whitespace_values": whitespace_values,
    "bad_cost_products": bad_cost_products,
    "versioned_product_keys": versioned_product_keys,
    "bad_int_dates": bad_int_dates,
    "inconsistent_sales": inconsistent_sales,
    "residual_inconsistent_sales": residual_inconsistent_sales,
    "future_birthdates": future_birthdates,
    "inverted_product_dates": inverted_product_dates,
    "customer_key_mismatch": customer_key_mismatch,
    "silver_key_violations": silver_key_violations,
    "gold_key_violations": gold_key_violations,
}


def _row_check_counts(spark: SparkSession, root: str) -> list[DataFrame]:
    """Counts of the checks that test each row on its own, one scan per table.

    Every check here counts the rows its own query returns: one conditional
    count per check, all checks on a table in a single aggregate, so the
    largest table is read once however many checks apply to it.
    """
    sales = read_raw(spark, root, "sales_details")
    s, qty, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    bad_date_terms = [F.count_if(F.col(c).isNull() | (F.col(c) <= 0)) for c in SALES_DATE_COLUMNS]
    sales_counts = sales.agg(
        reduce(lambda a, b: a + b, bad_date_terms).alias("bad_int_dates"),
        F.count_if(is_inconsistent(s, qty, p)).alias("inconsistent_sales"),
        F.count_if(is_inconsistent(repaired_sales(s, qty, p), qty, repaired_price(s, qty, p)))
        .alias("residual_inconsistent_sales"))

    customers = read_raw(spark, root, "cust_info")
    expected_key = F.concat(F.lit(CRM_KEY_PREFIX), F.col("cst_id").cast("string"))
    customer_counts = customers.agg(
        reduce(lambda a, b: a + b, [F.count_if(F.col(c) != F.trim(F.col(c))) for c in TEXT_COLUMNS_CHECKED])
        .alias("whitespace_values"),
        F.count_if(~F.col("cst_key").eqNullSafe(expected_key)).alias("customer_key_mismatch"))

    products = read_raw(spark, root, "prd_info")
    product_counts = products.agg(
        F.count_if(F.col("prd_cost").isNull() | (F.col("prd_cost") < 0)).alias("bad_cost_products"),
        F.count_if(iso_text_to_date("prd_end_dt") < F.col("prd_start_dt")).alias("inverted_product_dates"))

    births = read_raw(spark, root, "cust_dim")
    birth_counts = births.agg(F.count_if(F.col("bdate") > F.current_date()).alias("future_birthdates"))

    frames = []
    for counts in (sales_counts, customer_counts, product_counts, birth_counts):
        for name in counts.columns:
            frames.append(counts.select(F.lit(name).alias("check_name"), F.col(name).cast("bigint").alias("violations")))
    return frames


ROW_CHECKS = {"bad_int_dates", "inconsistent_sales", "residual_inconsistent_sales", "whitespace_values",
              "customer_key_mismatch", "bad_cost_products", "inverted_product_dates", "future_birthdates"}


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per check with the number of offending rows; ``passed`` when there are none.

    Row-level checks are counted together, one scan per table; checks that
    need a grouping (keys, duplicates, versions) count their own results.
    """
    grouped = [QUALITY_CHECKS[name](spark, root).agg(F.count(F.lit(1)).alias("violations"))
               .select(F.lit(name).alias("check_name"), F.col("violations").cast("bigint"))
               for name in QUALITY_CHECKS if name not in ROW_CHECKS]
    return _union(grouped + _row_check_counts(spark, root)).withColumn("passed", F.col("violations") == 0)


def write_quality_report(spark: SparkSession, root: str, path: str, overwrite: bool = False) -> str:
    """Compute the quality report and write it as a table; an existing ``path`` is kept unless ``overwrite``."""
    quality_report(spark, root).write.mode("overwrite" if overwrite else "errorifexists").parquet(path)
    return path


# Expected-result SQL (DuckDB dialect) over the raw tables, used to test the checks above.

KEY_VIOLATIONS_SQL = """
SELECT 'cust_info' AS table_name, CAST(cst_id AS VARCHAR) AS key_value, count(*) AS n
FROM cust_info GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
UNION ALL
SELECT 'cust_dim', cid, count(*) FROM cust_dim GROUP BY cid HAVING count(*) > 1 OR cid IS NULL
UNION ALL
SELECT 'loc_dim', cid, count(*) FROM loc_dim GROUP BY cid HAVING count(*) > 1 OR cid IS NULL
UNION ALL
SELECT 'prd_info', CAST(prd_id AS VARCHAR), count(*) FROM prd_info GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
UNION ALL
SELECT 'parts_category', id, count(*) FROM parts_category GROUP BY id HAVING count(*) > 1 OR id IS NULL
"""

CUST_DUPLICATE_ROWS_SQL = """
SELECT * FROM cust_info
WHERE cst_id IN (SELECT cst_id FROM cust_info WHERE cst_id IS NOT NULL GROUP BY cst_id HAVING count(*) > 1)
"""

_RANKED_CUSTOMERS_SQL = """
ranked AS (
  SELECT cst_id, cst_create_date,
         row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS FIRST) AS rn
  FROM cust_info)
"""

CUST_SUPERSEDED_ROWS_SQL = "WITH " + _RANKED_CUSTOMERS_SQL + """
SELECT c.* FROM cust_info c
WHERE EXISTS (SELECT 1 FROM ranked r
              WHERE r.rn >= 2 AND r.cst_id = c.cst_id AND r.cst_create_date = c.cst_create_date)
"""

CUST_LITERAL_DEDUP_SQL = "WITH " + _RANKED_CUSTOMERS_SQL + """
SELECT c.* FROM cust_info c
WHERE NOT EXISTS (SELECT 1 FROM ranked r
                  WHERE r.rn >= 2 AND r.cst_id = c.cst_id AND r.cst_create_date = c.cst_create_date)
"""

WHITESPACE_VALUES_SQL = """
SELECT cst_id, column_name, value FROM (
  SELECT cst_id, 'cst_firstname' AS column_name, cst_firstname AS value FROM cust_info
  UNION ALL SELECT cst_id, 'cst_lastname', cst_lastname FROM cust_info
  UNION ALL SELECT cst_id, 'cst_marital_status', cst_marital_status FROM cust_info
  UNION ALL SELECT cst_id, 'cst_gndr', cst_gndr FROM cust_info)
WHERE value != trim(value, ' ')
"""

DOMAIN_PROFILE_SQL = """
SELECT 'cust_info' AS table_name, 'cst_gndr' AS column_name, cst_gndr AS value, count(*) AS n FROM cust_info GROUP BY cst_gndr
UNION ALL SELECT 'cust_dim', 'gen', gen, count(*) FROM cust_dim GROUP BY gen
UNION ALL SELECT 'loc_dim', 'cntry', cntry, count(*) FROM loc_dim GROUP BY cntry
UNION ALL SELECT 'parts_category', 'cat', cat, count(*) FROM parts_category GROUP BY cat
UNION ALL SELECT 'parts_category', 'subcat', subcat, count(*) FROM parts_category GROUP BY subcat
UNION ALL SELECT 'parts_category', 'maintenance', maintenance, count(*) FROM parts_category GROUP BY maintenance
"""

BAD_COST_PRODUCTS_SQL = "SELECT * FROM prd_info WHERE prd_cost IS NULL OR prd_cost < 0"

VERSIONED_PRODUCT_KEYS_SQL = """
SELECT prd_key, count(*) AS versions FROM prd_info GROUP BY prd_key HAVING count(*) > 1
"""

BAD_INT_DATES_SQL = """
SELECT sls_ord_num, sls_prd_key, column_name, value FROM (
  SELECT sls_ord_num, sls_prd_key, 'sls_order_dt' AS column_name, sls_order_dt AS value FROM sales_details
  UNION ALL SELECT sls_ord_num, sls_prd_key, 'sls_ship_dt', sls_ship_dt FROM sales_details
  UNION ALL SELECT sls_ord_num, sls_prd_key, 'sls_due_dt', sls_due_dt FROM sales_details)
WHERE value IS NULL OR value <= 0
"""

_INCONSISTENT_PREDICATE_SQL = """
COALESCE(sls_sales != sls_quantity * sls_price
         OR (sls_quantity != 0 AND sls_price * sls_quantity != sls_sales)
         OR sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
         OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0, TRUE)
"""

INCONSISTENT_SALES_SQL = "SELECT * FROM sales_details WHERE " + _INCONSISTENT_PREDICATE_SQL

RESIDUAL_INCONSISTENT_SALES_SQL = ("WITH silver_sales_details AS (" + silver.SILVER_SALES_DETAILS_SQL + ")\n"
                                   "SELECT * FROM silver_sales_details WHERE " + _INCONSISTENT_PREDICATE_SQL)

SALES_REPAIR_PREVIEW_SQL = ("SELECT sls_ord_num, sls_prd_key, sls_sales, sls_quantity, sls_price, "
                            + silver.SALES_FIX_SQL + " AS sales_fixed, " + silver.PRICE_FIX_SQL + " AS price_fixed"
                            + " FROM sales_details WHERE " + _INCONSISTENT_PREDICATE_SQL)

FUTURE_BIRTHDATES_SQL = "SELECT * FROM cust_dim WHERE bdate > current_date"

INVERTED_PRODUCT_DATES_SQL = """
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt FROM (
  SELECT prd_id, prd_key, prd_start_dt,
         CASE WHEN regexp_full_match(trim(prd_end_dt, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(trim(prd_end_dt, ' '), '%Y-%m-%d') AS DATE) END AS prd_end_dt
  FROM prd_info)
WHERE prd_end_dt < prd_start_dt
"""

CUSTOMER_KEY_MISMATCH_SQL = """
SELECT cst_id, cst_key, 'AW000' || CAST(cst_id AS VARCHAR) AS expected_key
FROM cust_info
WHERE cst_key IS DISTINCT FROM ('AW000' || CAST(cst_id AS VARCHAR))
"""

BIRTHDATE_RANGE_SQL = """
SELECT max(bdate) AS max_bdate, min(bdate) AS min_bdate,
       strftime(max(bdate), '%d-%m-%Y') AS max_text, strftime(min(bdate), '%d-%m-%Y') AS min_text
FROM cust_dim
"""

DUPLICATE_SALES_LINES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales,
       sls_quantity, sls_price, count(*) AS copies
FROM sales_details
GROUP BY ALL
HAVING count(*) > 1
"""

SILVER_KEY_VIOLATIONS_SQL = "WITH " + gold.SILVER_CTES_SQL + """
SELECT 'cust_info' AS table_name, CAST(cst_id AS VARCHAR) AS key_value, count(*) AS n
FROM silver_cust_info GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
UNION ALL
SELECT 'cust_dim', cid, count(*) FROM silver_cust_dim GROUP BY cid HAVING count(*) > 1 OR cid IS NULL
UNION ALL
SELECT 'loc_dim', cid, count(*) FROM silver_loc_dim GROUP BY cid HAVING count(*) > 1 OR cid IS NULL
UNION ALL
SELECT 'prd_info', CAST(prd_id AS VARCHAR), count(*) FROM silver_prd_info GROUP BY prd_id
HAVING count(*) > 1 OR prd_id IS NULL
"""

GOLD_KEY_VIOLATIONS_SQL = "WITH " + gold.GOLD_CTES_SQL + """
SELECT 'dim_customer' AS table_name, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS key_value,
       count(*) AS n
FROM dim_customer GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL
UNION ALL
SELECT 'dim_product', 'prd_id', CAST(prd_id AS VARCHAR), count(*) FROM dim_product GROUP BY prd_id
HAVING count(*) > 1 OR prd_id IS NULL
UNION ALL
SELECT 'dim_product', 'prd_key', prd_key, count(*) FROM dim_product GROUP BY prd_key
HAVING count(*) > 1 OR prd_key IS NULL
"""

GENDER_SOURCE_PAIRS_SQL = "WITH " + gold.SILVER_CTES_SQL + """
SELECT gender, gen, CASE WHEN gender != 'n/a' THEN gender ELSE COALESCE(gen, 'n/a') END AS new_gen
FROM (SELECT DISTINCT ci.cst_gndr AS gender, cd.gen AS gen
      FROM silver_cust_info ci LEFT JOIN silver_cust_dim cd ON ci.cst_key = cd.cid)
ORDER BY gender ASC NULLS LAST, gen ASC NULLS LAST
"""

GENDER_CONFLICTS_SQL = "WITH " + gold.SILVER_CTES_SQL + """
SELECT ci.cst_id AS customer_id, ci.cst_key AS customer_key, ci.cst_gndr AS crm_gender, cd.gen AS erp_gender,
       cd.cid AS erp_cid
FROM silver_cust_info ci JOIN silver_cust_dim cd ON ci.cst_key = cd.cid
WHERE ci.cst_gndr IN ('Male', 'Female') AND cd.gen IN ('Male', 'Female') AND ci.cst_gndr != cd.gen
"""

COUNTRY_DISTRIBUTION_SQL = ("WITH silver_loc_dim AS (" + silver.SILVER_LOC_DIM_SQL + ")\n"
                            "SELECT cntry, count(*) AS n FROM silver_loc_dim GROUP BY cntry")

SALES_WITHOUT_PRODUCT_SQL = "WITH " + gold.SILVER_CTES_SQL + """
SELECT sls_prd_key, count(*) AS lines, sum(sls_sales) AS sales
FROM silver_sales_details s
WHERE NOT EXISTS (SELECT 1 FROM silver_prd_info p WHERE p.sls_prd_key = s.sls_prd_key)
GROUP BY sls_prd_key
"""

SALES_WITHOUT_CUSTOMER_SQL = "WITH " + gold.SILVER_CTES_SQL + """
SELECT sls_cust_id, count(*) AS lines, sum(sls_sales) AS sales
FROM silver_sales_details s
WHERE NOT EXISTS (SELECT 1 FROM silver_cust_info c WHERE c.cst_id = s.sls_cust_id)
GROUP BY sls_cust_id
"""

PRODUCTS_WITHOUT_CATEGORY_SQL = "WITH " + gold.GOLD_CTES_SQL + """
SELECT cat_id, count(*) AS products FROM dim_product d
WHERE NOT EXISTS (SELECT 1 FROM parts_category c WHERE c.id = d.cat_id)
GROUP BY cat_id
"""

CUSTOMERS_WITHOUT_PROFILE_SQL = "WITH " + gold.SILVER_CTES_SQL + """
SELECT customer_id, customer_key, no_birth_row, no_location_row FROM (
  SELECT cst_id AS customer_id, cst_key AS customer_key,
         NOT EXISTS (SELECT 1 FROM silver_cust_dim d WHERE d.cid = c.cst_key) AS no_birth_row,
         NOT EXISTS (SELECT 1 FROM silver_loc_dim l WHERE l.cid = c.cst_key) AS no_location_row
  FROM silver_cust_info c)
WHERE no_birth_row OR no_location_row
"""


def _table_profile_sql() -> str:
    from strata.sources.schemas import RAW_SCHEMAS
    parts = []
    for table, schema in RAW_SCHEMAS.items():
        for pos, field in enumerate(schema.fields, start=1):
            parts.append(
                f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, {pos} AS position, "
                f"'{field.dataType.simpleString()}' AS data_type, count(*) AS rows, "
                f"count(*) - count({field.name}) AS nulls FROM {table}")
    return "\nUNION ALL\n".join(parts)


TABLE_PROFILE_SQL = _table_profile_sql()

QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, (SELECT count(*) FROM ({sql})) AS violations, "
    f"(SELECT count(*) FROM ({sql})) = 0 AS passed"
    for name, sql in [
        ("key_violations", KEY_VIOLATIONS_SQL),
        ("cust_duplicate_rows", CUST_DUPLICATE_ROWS_SQL),
        ("cust_superseded_rows", CUST_SUPERSEDED_ROWS_SQL),
        ("whitespace_values", WHITESPACE_VALUES_SQL),
        ("bad_cost_products", BAD_COST_PRODUCTS_SQL),
        ("versioned_product_keys", VERSIONED_PRODUCT_KEYS_SQL),
        ("bad_int_dates", BAD_INT_DATES_SQL),
        ("inconsistent_sales", INCONSISTENT_SALES_SQL),
        ("residual_inconsistent_sales", RESIDUAL_INCONSISTENT_SALES_SQL),
        ("future_birthdates", FUTURE_BIRTHDATES_SQL),
        ("inverted_product_dates", INVERTED_PRODUCT_DATES_SQL),
        ("customer_key_mismatch", CUSTOMER_KEY_MISMATCH_SQL),
        ("silver_key_violations", SILVER_KEY_VIOLATIONS_SQL),
        ("gold_key_violations", GOLD_KEY_VIOLATIONS_SQL),
    ])
