"""Gold layer: the star schema.

``dim_customer`` and ``dim_product`` are dimensions around the cleaned sales
table ``fact_sales``. ``sales_enriched`` is the denormalized reporting table
that most reports read: every fact line once, with one product and one
customer row attached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.codes import resolve_gender
from strata.operators.joins import lookup_left
from strata.plans import silver
from strata.sources.tables import read_raw

DIM_PRODUCT_COLUMNS = ["prd_id", "prd_key", "cat_id", "prd_sls_key", "prd_name", "category", "subcategory",
                       "prd_cost", "prd_line", "prd_start_date", "prd_end_date", "maintenance"]
DIM_CUSTOMER_COLUMNS = ["customer_id", "customer_key", "first_name", "last_name", "marital_status", "gender",
                        "create_date", "birthdate", "country"]
ENRICHED_COLUMNS = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "order_date", "ship_date", "due_date",
                    "sales_amount", "quantity", "price", "prd_id", "product_name", "category", "subcategory",
                    "prd_line", "customer_key", "country", "gender", "marital_status", "birthdate"]


def _customer_sources(cust_info: DataFrame, cust_dim: DataFrame, loc_dim: DataFrame) -> DataFrame:
    """Silver customers left-joined to every birth row and every location row with cid = cst_key.

    Both joins use the same key, so the shuffle on the customer key is shared.
    """
    births = cust_dim.select(F.col("cid").alias("birth_cid"), "bdate", "gen")
    places = loc_dim.select(F.col("cid").alias("location_cid"), "cntry")
    return (cust_info
            .join(births, cust_info["cst_key"] == births["birth_cid"], "left")
            .join(places, cust_info["cst_key"] == places["location_cid"], "left"))


def build_customer_wide(cust_info: DataFrame, cust_dim: DataFrame, loc_dim: DataFrame) -> DataFrame:
    """All three customer sources side by side, both genders and both ERP keys kept."""
    joined = _customer_sources(cust_info, cust_dim, loc_dim)
    return joined.select(
        F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_key"),
        F.col("cst_firstname").alias("first_name"), F.col("cst_lastname").alias("last_name"),
        F.col("cst_marital_status").alias("marital_status"), F.col("cst_gndr").alias("gender"),
        F.col("cst_create_date").alias("create_date"), F.col("birth_cid").alias("cid"),
        F.col("bdate").alias("birth_date"), "gen", F.col("location_cid").alias("dummy"),
        F.col("cntry").alias("country"))


def build_dim_customer(cust_info: DataFrame, cust_dim: DataFrame, loc_dim: DataFrame) -> DataFrame:
    """Customers with resolved gender, birth date and country.

    The CRM gender wins unless it is n/a; then the ERP gender; then n/a. A
    customer without a location row gets a NULL country. A key present twice
    on the ERP side gives two rows, which the gold key check reports.
    """
    joined = _customer_sources(cust_info, cust_dim, loc_dim)
    return joined.select(
        F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_key"),
        F.col("cst_firstname").alias("first_name"), F.col("cst_lastname").alias("last_name"),
        F.col("cst_marital_status").alias("marital_status"),
        resolve_gender("cst_gndr", "gen").alias("gender"),
        F.col("cst_create_date").alias("create_date"), F.col("bdate").alias("birthdate"),
        F.col("cntry").alias("country"))


def build_dim_product(prd_info: DataFrame, parts_category: DataFrame) -> DataFrame:
    """Current product versions (open validity period) with their category.

    The source's end dates do not count: a version is current when it is its
    key's last one.
    """
    current = prd_info.filter(F.col("prd_end_dt").isNull())
    categories = parts_category.select("id", "cat", "subcat", "maintenance")
    joined = current.join(categories, current["cat_id"] == categories["id"], "left")
    return joined.select(
        "prd_id", "prd_key", "cat_id", F.col("sls_prd_key").alias("prd_sls_key"),
        F.col("prd_nm").alias("prd_name"), F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"), "prd_cost", "prd_line",
        F.col("prd_start_dt").alias("prd_start_date"), F.col("prd_end_dt").cast("date").alias("prd_end_date"),
        "maintenance")


def one_product_per_sales_key(dim_product: DataFrame) -> DataFrame:
    """One dim_product row per sales key: the smallest prd_id.

    An aggregate (not a window) so that the planner knows the key is unique
    and can drop the join entirely when a report uses no product column.
    """
    row = F.struct("prd_id", "prd_name", "category", "subcategory", "prd_line")
    best = dim_product.filter(F.col("prd_sls_key").isNotNull()).groupBy("prd_sls_key").agg(F.min(row).alias("p"))
    return best.select(F.col("prd_sls_key").alias("__product_key"), "p.*")


def one_customer_per_id(dim_customer: DataFrame) -> DataFrame:
    """One dim_customer row per customer id: first by birthdate, country, gender ascending, NULLs last."""
    def nulls_last(c: str):
        return [F.col(c).isNull().alias(f"{c}_missing"), F.col(c).alias(f"{c}_value")]
    order = F.struct(*nulls_last("birthdate"), *nulls_last("country"), *nulls_last("gender"),
                     *nulls_last("customer_key"), *nulls_last("marital_status"))
    best = (dim_customer.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.min(order).alias("c")))
    return best.select(
        F.col("customer_id").alias("__customer_id"),
        F.col("c.customer_key_value").alias("customer_key"), F.col("c.country_value").alias("country"),
        F.col("c.gender_value").alias("gender"), F.col("c.marital_status_value").alias("marital_status"),
        F.col("c.birthdate_value").alias("birthdate"))


def build_sales_enriched(fact: DataFrame, dim_product: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Every fact line once, with its current product and customer attributes.

    Both dimensions are first reduced to one row per join key, so the left
    joins cannot duplicate lines. The lines of frequent products and customers,
    and those without a customer, are spread over all tasks.
    """
    joined = lookup_left(lookup_left(fact, one_product_per_sales_key(dim_product), "sls_prd_key", "__product_key"),
                         one_customer_per_id(dim_customer), "sls_cust_id", "__customer_id", counted=fact)
    return joined.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        F.col("sls_order_dt_new").alias("order_date"), F.col("sls_ship_dt_new").alias("ship_date"),
        F.col("sls_due_dt_new").alias("due_date"), F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"), F.col("sls_price").alias("price"),
        "prd_id", F.col("prd_name").alias("product_name"), "category", "subcategory", "prd_line",
        "customer_key", "country", "gender", "marital_status", "birthdate")


# Jobs over the raw extracts under ``root``.

def customer_wide(spark: SparkSession, root: str) -> DataFrame:
    """Wide customer view of the three cleaned sources."""
    return build_customer_wide(silver.silver_cust_info(spark, root), silver.silver_cust_dim(spark, root),
                               silver.silver_loc_dim(spark, root))


def gold_dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """The customer dimension."""
    return build_dim_customer(silver.silver_cust_info(spark, root), silver.silver_cust_dim(spark, root),
                              silver.silver_loc_dim(spark, root))


def gold_dim_product(spark: SparkSession, root: str) -> DataFrame:
    """The product dimension."""
    return build_dim_product(silver.current_products(read_raw(spark, root, "prd_info")),
                             read_raw(spark, root, "parts_category"))


def gold_fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact: the cleaned sales lines, nothing dropped."""
    return silver.silver_sales_details(spark, root)


def sales_enriched(spark: SparkSession, root: str) -> DataFrame:
    """The denormalized reporting table."""
    return build_sales_enriched(gold_fact_sales(spark, root), gold_dim_product(spark, root),
                                gold_dim_customer(spark, root))


# Expected-result SQL (DuckDB dialect) over the raw tables.

SILVER_CTES_SQL = (
    "silver_cust_info AS (" + silver.SILVER_CUST_INFO_SQL + "),\n"
    "silver_cust_dim AS (" + silver.SILVER_CUST_DIM_SQL + "),\n"
    "silver_loc_dim AS (" + silver.SILVER_LOC_DIM_SQL + "),\n"
    "silver_prd_info AS (" + silver.SILVER_PRD_INFO_SQL + "),\n"
    "silver_sales_details AS (" + silver.SILVER_SALES_DETAILS_SQL + ")"
)

CUSTOMER_WIDE_SQL = "WITH " + SILVER_CTES_SQL + """
SELECT ci.cst_id AS customer_id, ci.cst_key AS customer_key, ci.cst_firstname AS first_name,
       ci.cst_lastname AS last_name, ci.cst_marital_status AS marital_status, ci.cst_gndr AS gender,
       ci.cst_create_date AS create_date, cd.cid AS cid, cd.bdate AS birth_date, cd.gen AS gen,
       ld.cid AS dummy, ld.cntry AS country
FROM silver_cust_info ci
LEFT JOIN silver_cust_dim cd ON ci.cst_key = cd.cid
LEFT JOIN silver_loc_dim ld ON ci.cst_key = ld.cid
"""

DIM_CUSTOMER_BODY_SQL = """
SELECT ci.cst_id AS customer_id, ci.cst_key AS customer_key, ci.cst_firstname AS first_name,
       ci.cst_lastname AS last_name, ci.cst_marital_status AS marital_status,
       CASE WHEN ci.cst_gndr != 'n/a' THEN ci.cst_gndr ELSE COALESCE(cd.gen, 'n/a') END AS gender,
       ci.cst_create_date AS create_date, cd.bdate AS birthdate, ld.cntry AS country
FROM silver_cust_info ci
LEFT JOIN silver_cust_dim cd ON ci.cst_key = cd.cid
LEFT JOIN silver_loc_dim ld ON ci.cst_key = ld.cid
"""

DIM_PRODUCT_BODY_SQL = """
SELECT p.prd_id, p.prd_key, p.cat_id, p.sls_prd_key AS prd_sls_key, p.prd_nm AS prd_name,
       c.cat AS category, c.subcat AS subcategory, p.prd_cost, p.prd_line,
       p.prd_start_dt AS prd_start_date, p.prd_end_dt AS prd_end_date, c.maintenance
FROM silver_prd_info p
LEFT JOIN parts_category c ON p.cat_id = c.id
WHERE p.prd_end_dt IS NULL
"""

GOLD_CTES_SQL = (SILVER_CTES_SQL + ",\n"
                 "dim_customer AS (" + DIM_CUSTOMER_BODY_SQL + "),\n"
                 "dim_product AS (" + DIM_PRODUCT_BODY_SQL + "),\n"
                 "fact_sales AS (SELECT * FROM silver_sales_details)")

DIM_CUSTOMER_SQL = "WITH " + SILVER_CTES_SQL + DIM_CUSTOMER_BODY_SQL
DIM_PRODUCT_SQL = "WITH " + SILVER_CTES_SQL + DIM_PRODUCT_BODY_SQL
FACT_SALES_SQL = "WITH " + SILVER_CTES_SQL + "\nSELECT * FROM silver_sales_details"

SALES_ENRICHED_BODY_SQL = """
SELECT f.sls_ord_num, f.sls_prd_key, f.sls_cust_id, f.sls_order_dt_new AS order_date,
       f.sls_ship_dt_new AS ship_date, f.sls_due_dt_new AS due_date, f.sls_sales AS sales_amount,
       f.sls_quantity AS quantity, f.sls_price AS price, p.prd_id, p.prd_name AS product_name,
       p.category, p.subcategory, p.prd_line, c.customer_key, c.country, c.gender, c.marital_status,
       c.birthdate
FROM fact_sales f
LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY prd_sls_key ORDER BY prd_id) AS rn
                          FROM dim_product WHERE prd_sls_key IS NOT NULL) WHERE rn = 1) p
       ON f.sls_prd_key = p.prd_sls_key
LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (
                            PARTITION BY customer_id
                            ORDER BY birthdate ASC NULLS LAST, country ASC NULLS LAST, gender ASC NULLS LAST,
                                     customer_key ASC NULLS LAST, marital_status ASC NULLS LAST) AS rn
                          FROM dim_customer WHERE customer_id IS NOT NULL) WHERE rn = 1) c
       ON f.sls_cust_id = c.customer_id
"""

GOLD_ENRICHED_CTES_SQL = GOLD_CTES_SQL + ",\nsales_enriched AS (" + SALES_ENRICHED_BODY_SQL + ")"
SALES_ENRICHED_SQL = "WITH " + GOLD_ENRICHED_CTES_SQL + "\nSELECT * FROM sales_enriched"
