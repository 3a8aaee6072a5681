"""Reports over the star schema.

Reports by product or customer attributes first sum the fact per product or
customer, and then join the dimension to the sums: the lines of a frequent key
are combined before any shuffle, and only sums are joined. Reports that need
both dimensions read ``sales_enriched``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.codes import normalize_country
from strata.functions.dates import full_years_between, month_start, whole_months_between
from strata.functions.text import remove_all
from strata.operators.history import point_in_time_lookup, previous_value, shift_within_key
from strata.operators.ranking import global_positions, quantile_score, top_k_per_group
from strata.operators.scan import max_before
from strata.plans import gold, silver
from strata.session import work_root

TOTAL = "decimal(38,2)"
DEFAULT_AS_OF = "2025-01-01"
TOP_PRODUCTS_PER_CATEGORY = 10
TOP_CUSTOMERS_PER_COUNTRY = 5
SCORE_BUCKETS = 5


def _revenue(col: str = "sales_amount", name: str = "revenue") -> F.Column:
    return F.sum(col).cast(TOTAL).alias(name)


def _lines() -> F.Column:
    return F.count(F.lit(1)).alias("lines")


def _sums(*names: str) -> list[F.Column]:
    """Totals of sums that were made per key before a join."""
    types = {"revenue": TOTAL}
    return [F.sum(n).cast(types.get(n, "bigint")).alias(n) for n in names]


def sums_by_product(fact: DataFrame, dim_product: DataFrame, *groups: F.Column) -> DataFrame:
    """Revenue, units and lines per product key and ``groups``, with the current product's attributes."""
    sums = fact.groupBy("sls_prd_key", *groups).agg(_revenue("sls_sales"), F.sum("sls_quantity").alias("quantity"), _lines())
    products = gold.one_product_per_sales_key(dim_product)
    return sums.join(products, sums["sls_prd_key"] == products["__product_key"], "left")


def sums_by_customer(fact: DataFrame, dim_customer: DataFrame, *groups: F.Column) -> DataFrame:
    """Revenue and lines per customer id and ``groups``, with the customer's attributes; no id is one of the keys."""
    sums = fact.groupBy("sls_cust_id", *groups).agg(_revenue("sls_sales"), _lines())
    customers = gold.one_customer_per_id(dim_customer)
    return sums.join(customers, sums["sls_cust_id"] == customers["__customer_id"], "left")


def _by_product(spark: SparkSession, root: str, *groups: F.Column) -> DataFrame:
    return sums_by_product(gold.gold_fact_sales(spark, root), gold.gold_dim_product(spark, root), *groups)


def _by_customer(spark: SparkSession, root: str, *groups: F.Column) -> DataFrame:
    return sums_by_customer(gold.gold_fact_sales(spark, root), gold.gold_dim_customer(spark, root), *groups)


def sales_by_country_category(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units, lines and orders by customer country and product category."""
    e = gold.sales_enriched(spark, root)
    return e.groupBy("country", "category").agg(
        _revenue(), F.sum("quantity").cast("bigint").alias("quantity"), _lines(),
        F.count_distinct("sls_ord_num").alias("orders"))


def monthly_revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and lines per calendar month of the order date and product category."""
    monthly = _by_product(spark, root, month_start("sls_order_dt_new").alias("month")).filter(F.col("month").isNotNull())
    return monthly.groupBy("month", "category").agg(*_sums("revenue", "lines"))


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ten products with the highest revenue in each category."""
    ranked = top_k_per_group(_by_product(spark, root), ["category"],
                             [F.col("revenue").desc_nulls_last(), F.col("sls_prd_key").asc()],
                             TOP_PRODUCTS_PER_CATEGORY)
    return ranked.select("category", "rank", "sls_prd_key", F.col("prd_name").alias("product_name"), "revenue")


def _customer_lifetime(fact: DataFrame) -> DataFrame:
    return (fact.filter(F.col("sls_cust_id").isNotNull()).groupBy("sls_cust_id").agg(
        F.count_distinct("sls_ord_num").alias("orders"), _lines(), _revenue("sls_sales"),
        F.min("sls_order_dt_new").alias("first_order_date"), F.max("sls_order_dt_new").alias("last_order_date")))


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Orders, lines, revenue and first and last order date per customer id on the fact."""
    return _customer_lifetime(gold.gold_fact_sales(spark, root))


def order_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per sales order: customer, dates, lines, units and revenue."""
    fact = gold.gold_fact_sales(spark, root)
    return fact.groupBy("sls_ord_num").agg(
        F.min("sls_cust_id").alias("sls_cust_id"), F.min("sls_order_dt_new").alias("order_date"),
        F.max("sls_ship_dt_new").alias("ship_date"), _lines(),
        F.sum("sls_quantity").cast("bigint").alias("quantity"), _revenue("sls_sales"))


def shipping_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per order month: lines, mean days from order to shipment, lines shipped after their due date."""
    fact = gold.gold_fact_sales(spark, root).filter(F.col("sls_order_dt_new").isNotNull())
    return fact.groupBy(month_start("sls_order_dt_new").alias("month")).agg(
        _lines(),
        F.avg(F.datediff("sls_ship_dt_new", "sls_order_dt_new")).cast("double").alias("avg_days_to_ship"),
        F.count_if(F.col("sls_ship_dt_new") > F.col("sls_due_dt_new")).alias("late_lines"))


def _with_product_version(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Fact lines with the product version valid on the order date."""
    matched = point_in_time_lookup(fact, versions, "sls_prd_key", "sls_prd_key", "sls_order_dt_new",
                                   "prd_start_dt", "prd_end_dt", ["prd_id", "prd_cost"])
    return matched.select(
        "sls_ord_num", "sls_prd_key", F.col("sls_order_dt_new").alias("order_date"),
        F.col("sls_quantity").alias("quantity"), F.col("sls_sales").alias("sales_amount"),
        "prd_id", F.col("prd_cost").alias("version_cost"))


def sales_with_product_version(spark: SparkSession, root: str) -> DataFrame:
    """Each fact line with the product version valid on its order date."""
    return _with_product_version(gold.gold_fact_sales(spark, root), silver.silver_prd_info(spark, root))


def category_margin(spark: SparkSession, root: str) -> DataFrame:
    """Yearly revenue, cost at the time of sale and margin per category.

    Cost uses the product version valid on the order date; the category is
    that of the current product for the sales key, as in ``sales_enriched``.
    Lines are summed per product and day before the versions are looked up.
    """
    daily = gold.gold_fact_sales(spark, root).filter(F.col("sls_order_dt_new").isNotNull()).groupBy(
        "sls_prd_key", "sls_order_dt_new").agg(
        F.lit(None).cast("string").alias("sls_ord_num"), F.sum("sls_quantity").alias("sls_quantity"),
        F.sum("sls_sales").alias("sls_sales"))
    lines = _with_product_version(daily, silver.silver_prd_info(spark, root))
    categories = gold.one_product_per_sales_key(gold.gold_dim_product(spark, root)).select("__product_key", "category")
    joined = lines.join(categories, lines["sls_prd_key"] == categories["__product_key"], "left")
    totals = joined.groupBy(F.year("order_date").alias("year"), "category").agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast(TOTAL).alias("revenue"),
        F.coalesce(F.sum(F.col("quantity") * F.col("version_cost")), F.lit(0)).cast(TOTAL).alias("cost"))
    return totals.withColumn("margin", (F.col("revenue") - F.col("cost")).cast(TOTAL))


def repeat_purchase_interval(spark: SparkSession, root: str) -> DataFrame:
    """Days between consecutive orders of a customer, by country and year of the first order.

    Repeated lines are one order, dated by its earliest line. The customer's
    country joins after the lines have been reduced to orders.
    """
    orders = gold.gold_fact_sales(spark, root).select("sls_cust_id", "sls_ord_num", F.col("sls_order_dt_new").alias("day")) \
        .dropna(subset=["sls_cust_id", "day"]).groupBy("sls_cust_id", "sls_ord_num").agg(F.min("day").alias("day"))
    first = orders.groupBy("sls_cust_id").agg(F.year(F.min("day")).alias("first_order_year"), F.count("*").alias("orders"))
    countries = gold.one_customer_per_id(gold.gold_dim_customer(spark, root)).select("__customer_id", "country")
    customers = first.join(countries, F.col("sls_cust_id") == F.col("__customer_id"), "left")
    steps = shift_within_key(orders, "sls_cust_id", ["day", "sls_ord_num"], "day", "next_day") \
        .withColumn("days", F.datediff("next_day", "day"))
    last = F.col("days").isNull()  # true for exactly one order of each customer
    return steps.join(customers, "sls_cust_id").groupBy("country", "first_order_year").agg(
        F.count_if(last).alias("customers"), F.count_if(last & (F.col("orders") > 1)).alias("repeat_customers"),
        F.count("days").alias("intervals"), F.avg("days").alias("avg_days"), F.percentile("days", F.lit(0.5)).alias("median_days"))


def address_changes(loads: DataFrame) -> DataFrame:
    """Customers whose standardized country differs between two loads that follow each other.

    A load without a usable country for a customer, or with several different ones, does not count.
    """
    clean = loads.select(
        remove_all("cid", silver.LOCATION_KEY_SEPARATOR).alias("cid"), normalize_country("cntry").alias("cntry"), "load_date")
    known = clean.filter("cid is not null and cntry <> 'n/a' and load_date is not null").groupBy("cid", "load_date") \
        .agg(F.min("cntry").alias("old_country"), F.max("cntry").alias("other")).filter("old_country = other") \
        .select("cid", "load_date", "old_country", F.struct("old_country", "load_date").alias("state"))
    return shift_within_key(known, "cid", ["load_date"], "state", "next").filter("next.old_country <> old_country").select(
        "cid", "old_country", F.col("next.old_country").alias("new_country"), F.col("load_date").alias("old_load_date"),
        F.col("next.load_date").alias("new_load_date"))


def customer_address_changes(spark: SparkSession, root: str) -> DataFrame:
    """Moves of customers to another country, from all loads of the ERP locations."""
    return address_changes(spark.read.schema("cid string, cntry string, load_date date").parquet(f"{root}/loc_loads.parquet"))


def sales_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, buyers and lines by the customer's age at the order, in ten-year bands."""
    daily = _by_customer(spark, root, F.col("sls_order_dt_new").alias("order_date"))
    age = full_years_between("birthdate", "order_date")
    low = F.floor(age / 10).cast("int") * 10
    band = F.when(age >= 0, F.concat(low.cast("string"), F.lit("-"), (low + 9).cast("string")))
    return daily.groupBy(band.alias("age_band")).agg(
        F.count_distinct("sls_cust_id").alias("customers"), *_sums("lines", "revenue"))


def monthly_key_figures(fact: DataFrame) -> DataFrame:
    """Revenue, orders and buyers of every month from the first to the last with sales, with totals to date.

    A month without sales has zeros. A buyer is new in the month of their
    first line. Lines are reduced to one row per month, or per customer and
    month, before anything is joined.
    """
    lines = fact.select("sls_cust_id", "sls_ord_num", "sls_sales", month_start("sls_order_dt_new").alias("month")) \
        .filter(F.col("month").isNotNull())
    sales = lines.groupBy("month").agg(_revenue("sls_sales"), F.count_distinct("sls_ord_num").alias("orders"))
    active = lines.select("sls_cust_id", "month").dropna().distinct()
    buyers = active.groupBy("month").agg(F.count("*").alias("buyers"))
    new = active.groupBy("sls_cust_id").agg(F.min("month").alias("month")).groupBy("month").agg(F.count("*").alias("new_buyers"))
    calendar = lines.agg(F.min("month").alias("first"), F.max("month").alias("last")).dropna() \
        .select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    months = calendar.join(sales, "month", "left").join(buyers, "month", "left").join(new, "month", "left") \
        .withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(TOTAL)).fillna(0, ["orders", "buyers", "new_buyers"])
    # There are no gaps, so the row before of the same calendar month is that of the year before.
    year = Window.partitionBy(F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.select(
        "month", "revenue", "orders", "buyers", "new_buyers",
        F.when(F.col("orders") > 0, F.col("revenue").cast("double") / F.col("orders")).alias("avg_order_value"),
        F.sum("revenue").over(year).cast(TOTAL).alias("revenue_ytd"),
        F.lag("revenue").over(Window.partitionBy(F.month("month")).orderBy("month")).alias("revenue_prev_year"))


def monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Monthly key figures of all sales, for dashboards."""
    return monthly_key_figures(gold.gold_fact_sales(spark, root))


def new_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Registrations per calendar month of the cleaned customers (NULL month for unknown dates)."""
    ci = silver.silver_cust_info(spark, root)
    return ci.groupBy(month_start("cst_create_date").alias("month")).agg(
        F.count(F.lit(1)).alias("new_customers"))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers of each first-order month active in each later month.

    Lines are first reduced to distinct (customer, month) pairs, so every
    later step works on at most one row per customer and month.
    """
    fact = gold.gold_fact_sales(spark, root).filter(
        F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt_new").isNotNull())
    active = fact.select("sls_cust_id", month_start("sls_order_dt_new").alias("month")).distinct()
    cohorts = active.groupBy("sls_cust_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = (active.join(cohorts, "sls_cust_id")
                .groupBy("cohort_month", whole_months_between("cohort_month", "month").alias("months_since"))
                .agg(F.count(F.lit(1)).alias("customers")))
    return (activity.join(sizes, "cohort_month")
            .select("cohort_month", F.col("months_since").cast("int"), "customers", "cohort_size"))


def customer_rank_in_country(spark: SparkSession, root: str) -> DataFrame:
    """The five customers with the highest revenue in each country."""
    ranked = top_k_per_group(_by_customer(spark, root).filter(F.col("sls_cust_id").isNotNull()), ["country"],
                             [F.col("revenue").desc_nulls_last(), F.col("sls_cust_id").asc()],
                             TOP_CUSTOMERS_PER_COUNTRY)
    return ranked.select("country", "rank", "sls_cust_id", "revenue")


def sales_by_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, buyers and lines by resolved gender and marital status."""
    return _by_customer(spark, root).groupBy("gender", "marital_status").agg(
        F.count("sls_cust_id").alias("customers"), *_sums("lines", "revenue"))


def product_cost_history(spark: SparkSession, root: str) -> DataFrame:
    """Each product version with its validity, the previous version's cost and the change."""
    p = silver.silver_prd_info(spark, root)
    with_prev = previous_value(p, "prd_key", ["prd_start_dt", "prd_id"], "prd_cost", "prev_cost")
    return with_prev.select(
        "prd_key", "prd_id", "prd_start_dt", "prd_end_dt", "prd_cost", "prev_cost",
        (F.col("prd_cost") - F.col("prev_cost")).cast("decimal(19,2)").alias("cost_change"))


def revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by category and subcategory with category subtotals and a grand total."""
    rolled = _by_product(spark, root).rollup("category", "subcategory").agg(
        *_sums("revenue", "lines"), F.grouping_id().alias("__gid"))
    level = (F.when(F.col("__gid") == 0, "subcategory").when(F.col("__gid") == 1, "category")
             .otherwise("total"))
    return rolled.select(level.alias("level"), "category", "subcategory", "revenue", "lines")


def yearly_revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per category and year with the previous calendar year's revenue and the growth rate."""
    yearly = _by_product(spark, root, F.year("sls_order_dt_new").alias("year")).filter(F.col("year").isNotNull()) \
        .groupBy("category", "year").agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(TOTAL).alias("revenue"))
    w = Window.partitionBy("category").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev = F.when(prev_year == F.col("year") - 1, F.lag("revenue").over(w))
    out = yearly.withColumn("prev_revenue", prev.cast(TOTAL))
    growth = F.when(F.col("prev_revenue") != 0,
                    F.col("revenue").cast("double") / F.col("prev_revenue").cast("double") - 1)
    return out.withColumn("growth", growth).select("category", "year", "revenue", "prev_revenue", "growth")


def rfm_scores(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary quintile scores of each buying customer.

    Each score needs a customer's exact position in one global order. That is
    computed with a distributed sort and per-partition offsets rather than a
    window without partitioning, which would pull every customer into one task.
    """
    work_root(spark)
    clv = _customer_lifetime(gold.gold_fact_sales(spark, root)).filter(F.col("last_order_date").isNotNull())
    base = clv.select(
        "sls_cust_id",
        F.datediff(F.to_date(F.lit(as_of)), F.col("last_order_date")).cast("int").alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(TOTAL).alias("monetary"),
    ).checkpoint(eager=True)
    r = global_positions(base, [F.col("recency_days").desc(), F.col("sls_cust_id").asc()], "r_pos", "n")
    r = r.withColumn("r_score", quantile_score(F.col("r_pos"), F.col("n"), SCORE_BUCKETS)).select(
        "sls_cust_id", "r_score")
    f = global_positions(base, [F.col("frequency").asc(), F.col("sls_cust_id").asc()], "f_pos", "n")
    f = f.withColumn("f_score", quantile_score(F.col("f_pos"), F.col("n"), SCORE_BUCKETS)).select(
        "sls_cust_id", "f_score")
    m = global_positions(base, [F.col("monetary").asc(), F.col("sls_cust_id").asc()], "m_pos", "n")
    m = m.withColumn("m_score", quantile_score(F.col("m_pos"), F.col("n"), SCORE_BUCKETS)).select(
        "sls_cust_id", "m_score")
    return (base.join(r, "sls_cust_id").join(f, "sls_cust_id").join(m, "sls_cust_id")
            .select("sls_cust_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score"))


ORDER_NUMBER_PATTERN = r"^SO[0-9]+$"
LATE_ORDER_GRACE_DAYS = 30
EPOCH = "1970-01-01"


def late_arriving_orders(spark: SparkSession, root: str, grace_days: int = LATE_ORDER_GRACE_DAYS) -> DataFrame:
    """Orders that arrived late: dated well before an order with a lower number.

    Order numbers are ``SO`` followed by digits and otherwise rise with the
    order date, give or take a few days. Each order's date is its earliest
    parsed line date; orders without a date or with a malformed number are
    left out. Orders are taken in order of their number (then the full order
    number text), and each is compared with the latest date of all orders
    before it: it is late when it lies more than ``grace_days`` before that
    date. ``days_late`` is how many days it lies before it. Numbers may have
    any length, so ``order_number`` is text without leading zeros, and numbers
    are ordered by their count of digits first.
    """
    fact = gold.gold_fact_sales(spark, root)
    orders = (fact.filter(F.col("sls_ord_num").rlike(ORDER_NUMBER_PATTERN))
              .groupBy("sls_ord_num").agg(F.min("sls_order_dt_new").alias("order_date"))
              .filter(F.col("order_date").isNotNull())
              .withColumns({"order_number": F.regexp_replace("sls_ord_num", "^SO0*(?=[0-9])", ""),
                            "__day": F.datediff("order_date", F.to_date(F.lit(EPOCH))).cast("bigint")}))
    orders = orders.withColumn("__digits", F.length("order_number"))
    scanned = max_before(orders, ["__digits", "order_number", "sls_ord_num"], "__day", "__latest_day")
    late = scanned.filter(F.col("__latest_day") - F.col("__day") > grace_days)
    return late.select(
        "sls_ord_num", "order_number", "order_date",
        F.date_add(F.to_date(F.lit(EPOCH)), F.col("__latest_day").cast("int")).alias("latest_earlier_date"),
        (F.col("__latest_day") - F.col("__day")).cast("int").alias("days_late"))


def sales_by_product_line(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units and lines by product category and product line code, codes as they arrive."""
    return _by_product(spark, root).groupBy("category", "prd_line").agg(*_sums("revenue", "quantity", "lines"))


# Expected-result SQL (DuckDB dialect) over the raw tables, used to test the reports above.

_E = "WITH " + gold.GOLD_ENRICHED_CTES_SQL + "\n"

SALES_BY_COUNTRY_CATEGORY_SQL = _E + """
SELECT country, category, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS quantity,
       count(*) AS lines, count(DISTINCT sls_ord_num) AS orders
FROM sales_enriched GROUP BY country, category
"""

MONTHLY_REVENUE_BY_CATEGORY_SQL = _E + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, category,
       CAST(sum(sales_amount) AS DECIMAL(38,2)) AS revenue, count(*) AS lines
FROM sales_enriched WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

TOP_PRODUCTS_BY_REVENUE_SQL = _E + """
SELECT category, rank, sls_prd_key, product_name, revenue FROM (
  SELECT category, sls_prd_key, product_name, revenue,
         CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, sls_prd_key) AS INTEGER) AS rank
  FROM (SELECT category, sls_prd_key, max(product_name) AS product_name,
               CAST(sum(sales_amount) AS DECIMAL(38,2)) AS revenue
        FROM sales_enriched GROUP BY category, sls_prd_key))
WHERE rank <= 10
"""

_F = "WITH " + gold.GOLD_CTES_SQL + "\n"

_CLV_BODY_SQL = """
SELECT sls_cust_id, count(DISTINCT sls_ord_num) AS orders, count(*) AS lines,
       CAST(sum(sls_sales) AS DECIMAL(38,2)) AS revenue,
       min(sls_order_dt_new) AS first_order_date, max(sls_order_dt_new) AS last_order_date
FROM fact_sales WHERE sls_cust_id IS NOT NULL GROUP BY sls_cust_id
"""

CUSTOMER_LIFETIME_VALUE_SQL = _F + _CLV_BODY_SQL

ORDER_SUMMARY_SQL = _F + """
SELECT sls_ord_num, min(sls_cust_id) AS sls_cust_id, min(sls_order_dt_new) AS order_date,
       max(sls_ship_dt_new) AS ship_date, count(*) AS lines, CAST(sum(sls_quantity) AS BIGINT) AS quantity,
       CAST(sum(sls_sales) AS DECIMAL(38,2)) AS revenue
FROM fact_sales GROUP BY sls_ord_num
"""

REPEAT_PURCHASE_INTERVAL_SQL = _E + """
, orders AS (SELECT sls_cust_id, sls_ord_num, min(country) AS country, min(order_date) AS day FROM sales_enriched
             WHERE sls_cust_id IS NOT NULL AND order_date IS NOT NULL GROUP BY sls_cust_id, sls_ord_num),
steps AS (SELECT sls_cust_id, country, year(min(day) OVER (PARTITION BY sls_cust_id)) AS first_order_year,
                 day - lag(day) OVER (PARTITION BY sls_cust_id ORDER BY day, sls_ord_num) AS days FROM orders)
SELECT country, CAST(first_order_year AS INTEGER) AS first_order_year, count(DISTINCT sls_cust_id) AS customers,
       count(DISTINCT sls_cust_id) FILTER (WHERE days IS NOT NULL) AS repeat_customers, count(days) AS intervals,
       avg(days) AS avg_days, CAST(median(days) AS DOUBLE) AS median_days
FROM steps GROUP BY country, first_order_year
"""

# The location loads are cleaned as the location table is.
CUSTOMER_ADDRESS_CHANGES_SQL = "WITH loads AS (" + silver.SILVER_LOC_DIM_SQL.replace(
    "FROM loc_dim", ", load_date FROM loc_loads") + """),
known AS (SELECT cid, load_date, min(cntry) AS cntry FROM loads WHERE cid IS NOT NULL AND cntry <> 'n/a'
          GROUP BY cid, load_date HAVING count(DISTINCT cntry) = 1),
steps AS (SELECT cid, lag(cntry) OVER w AS old_country, cntry AS new_country, lag(load_date) OVER w AS old_load_date,
                 load_date AS new_load_date FROM known WINDOW w AS (PARTITION BY cid ORDER BY load_date))
SELECT * FROM steps WHERE old_country <> new_country
"""

SHIPPING_PERFORMANCE_SQL = _F + """
SELECT CAST(date_trunc('month', sls_order_dt_new) AS DATE) AS month, count(*) AS lines,
       avg(sls_ship_dt_new - sls_order_dt_new) AS avg_days_to_ship,
       count(*) FILTER (WHERE sls_ship_dt_new > sls_due_dt_new) AS late_lines
FROM fact_sales WHERE sls_order_dt_new IS NOT NULL GROUP BY 1
"""

_PIT_BODY_SQL = """
SELECT f.sls_ord_num, f.sls_prd_key, f.sls_order_dt_new AS order_date, f.sls_quantity AS quantity,
       f.sls_sales AS sales_amount, v.prd_id, v.prd_cost AS version_cost
FROM fact_sales f
LEFT JOIN silver_prd_info v
  ON f.sls_prd_key = v.sls_prd_key AND v.prd_start_dt <= f.sls_order_dt_new
 AND (v.prd_end_dt IS NULL OR f.sls_order_dt_new <= v.prd_end_dt)
"""

SALES_WITH_PRODUCT_VERSION_SQL = _F + _PIT_BODY_SQL

CATEGORY_MARGIN_SQL = _F + """
, lines AS (""" + _PIT_BODY_SQL + """),
categories AS (SELECT prd_sls_key, category FROM (
  SELECT prd_sls_key, category, row_number() OVER (PARTITION BY prd_sls_key ORDER BY prd_id) AS rn
  FROM dim_product WHERE prd_sls_key IS NOT NULL) WHERE rn = 1)
SELECT year, category, revenue, cost, CAST(revenue - cost AS DECIMAL(38,2)) AS margin FROM (
  SELECT CAST(year(l.order_date) AS INTEGER) AS year, c.category,
         CAST(COALESCE(sum(l.sales_amount), 0) AS DECIMAL(38,2)) AS revenue,
         CAST(COALESCE(sum(l.quantity * l.version_cost), 0) AS DECIMAL(38,2)) AS cost
  FROM lines l LEFT JOIN categories c ON l.sls_prd_key = c.prd_sls_key
  WHERE l.order_date IS NOT NULL GROUP BY 1, 2)
"""

SALES_BY_AGE_BAND_SQL = _E + """
, aged AS (
  SELECT *, year(order_date) - year(birthdate)
            - CASE WHEN month(order_date) * 100 + day(order_date) < month(birthdate) * 100 + day(birthdate)
                   THEN 1 ELSE 0 END AS age
  FROM sales_enriched)
SELECT CASE WHEN age >= 0 THEN CAST(CAST(floor(age / 10) * 10 AS INTEGER) AS VARCHAR) || '-'
                               || CAST(CAST(floor(age / 10) * 10 + 9 AS INTEGER) AS VARCHAR) END AS age_band,
       count(DISTINCT sls_cust_id) AS customers, count(*) AS lines, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS revenue
FROM aged GROUP BY 1
"""

MONTHLY_KPIS_SQL = _F + """
, lines AS (SELECT *, CAST(date_trunc('month', sls_order_dt_new) AS DATE) AS month FROM fact_sales WHERE sls_order_dt_new IS NOT NULL),
calendar AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM lines),
firsts AS (SELECT sls_cust_id, min(month) AS month FROM lines WHERE sls_cust_id IS NOT NULL GROUP BY 1),
figures AS (
  SELECT c.month, CAST(coalesce(sum(l.sls_sales), 0) AS DECIMAL(38,2)) AS revenue, count(DISTINCT l.sls_ord_num) AS orders,
         count(DISTINCT l.sls_cust_id) AS buyers, (SELECT count(*) FROM firsts f WHERE f.month = c.month) AS new_buyers
  FROM calendar c LEFT JOIN lines l ON l.month = c.month GROUP BY c.month)
SELECT f.month, f.revenue, f.orders, f.buyers, f.new_buyers,
       CASE WHEN f.orders > 0 THEN CAST(f.revenue AS DOUBLE) / f.orders END AS avg_order_value,
       CAST((SELECT sum(y.revenue) FROM figures y WHERE year(y.month) = year(f.month) AND y.month <= f.month) AS DECIMAL(38,2))
         AS revenue_ytd,
       p.revenue AS revenue_prev_year
FROM figures f LEFT JOIN figures p ON p.month = f.month - INTERVAL 1 YEAR
"""

NEW_CUSTOMERS_BY_MONTH_SQL = "WITH silver_cust_info AS (" + silver.SILVER_CUST_INFO_SQL + """)
SELECT CAST(date_trunc('month', cst_create_date) AS DATE) AS month, count(*) AS new_customers
FROM silver_cust_info GROUP BY 1
"""

COHORT_RETENTION_SQL = _F + """
, active AS (SELECT DISTINCT sls_cust_id, CAST(date_trunc('month', sls_order_dt_new) AS DATE) AS month
             FROM fact_sales WHERE sls_cust_id IS NOT NULL AND sls_order_dt_new IS NOT NULL),
cohorts AS (SELECT sls_cust_id, min(month) AS cohort_month FROM active GROUP BY 1)
SELECT c.cohort_month,
       CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month) AS INTEGER) AS months_since,
       count(*) AS customers,
       (SELECT count(*) FROM cohorts c2 WHERE c2.cohort_month = c.cohort_month) AS cohort_size
FROM active a JOIN cohorts c USING (sls_cust_id)
GROUP BY 1, 2
"""

CUSTOMER_RANK_IN_COUNTRY_SQL = _E + """
SELECT country, rank, sls_cust_id, revenue FROM (
  SELECT country, sls_cust_id, revenue,
         CAST(row_number() OVER (PARTITION BY country ORDER BY revenue DESC NULLS LAST, sls_cust_id) AS INTEGER) AS rank
  FROM (SELECT country, sls_cust_id, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS revenue
        FROM sales_enriched WHERE sls_cust_id IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 5
"""

SALES_BY_DEMOGRAPHICS_SQL = _E + """
SELECT gender, marital_status, count(DISTINCT sls_cust_id) AS customers, count(*) AS lines,
       CAST(sum(sales_amount) AS DECIMAL(38,2)) AS revenue
FROM sales_enriched GROUP BY 1, 2
"""

PRODUCT_COST_HISTORY_SQL = "WITH silver_prd_info AS (" + silver.SILVER_PRD_INFO_SQL + """)
SELECT prd_key, prd_id, prd_start_dt, prd_end_dt, prd_cost, prev_cost,
       CAST(prd_cost - prev_cost AS DECIMAL(19,2)) AS cost_change
FROM (SELECT *, lag(prd_cost) OVER (PARTITION BY prd_key ORDER BY prd_start_dt, prd_id) AS prev_cost
      FROM silver_prd_info)
"""

REVENUE_ROLLUP_SQL = _E + """
SELECT CASE grouping(category, subcategory) WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category' ELSE 'total' END
         AS level,
       category, subcategory, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS revenue, count(*) AS lines
FROM sales_enriched GROUP BY ROLLUP (category, subcategory)
"""

YEARLY_REVENUE_GROWTH_SQL = _E + """
, yearly AS (
  SELECT category, CAST(year(order_date) AS INTEGER) AS year,
         CAST(COALESCE(sum(sales_amount), 0) AS DECIMAL(38,2)) AS revenue
  FROM sales_enriched WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT y.category, y.year, y.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue != 0 THEN CAST(y.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) - 1 END AS growth
FROM yearly y LEFT JOIN yearly p ON y.category IS NOT DISTINCT FROM p.category AND p.year = y.year - 1
"""

RFM_SCORES_SQL = _F + """
, clv AS (""" + _CLV_BODY_SQL + """),
base AS (
  SELECT sls_cust_id, CAST(DATE '2025-01-01' - last_order_date AS INTEGER) AS recency_days,
         orders AS frequency, CAST(COALESCE(revenue, 0) AS DECIMAL(38,2)) AS monetary
  FROM clv WHERE last_order_date IS NOT NULL),
n AS (SELECT count(*) AS n FROM base)
SELECT sls_cust_id, recency_days, frequency, monetary,
       CAST(1 + (5 * (row_number() OVER (ORDER BY recency_days DESC, sls_cust_id) - 1)) // n AS INTEGER) AS r_score,
       CAST(1 + (5 * (row_number() OVER (ORDER BY frequency, sls_cust_id) - 1)) // n AS INTEGER) AS f_score,
       CAST(1 + (5 * (row_number() OVER (ORDER BY monetary, sls_cust_id) - 1)) // n AS INTEGER) AS m_score
FROM base, n
"""

LATE_ARRIVING_ORDERS_SQL = _F + """
, orders AS (
  SELECT sls_ord_num, min(sls_order_dt_new) AS order_date,
         coalesce(nullif(ltrim(substr(sls_ord_num, 3), '0'), ''), '0') AS order_number
  FROM fact_sales WHERE regexp_full_match(sls_ord_num, 'SO[0-9]+') GROUP BY sls_ord_num
  HAVING min(sls_order_dt_new) IS NOT NULL),
scanned AS (
  SELECT *, max(order_date) OVER (ORDER BY length(order_number), order_number, sls_ord_num
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_earlier_date
  FROM orders)
SELECT sls_ord_num, order_number, order_date, latest_earlier_date,
       CAST(latest_earlier_date - order_date AS INTEGER) AS days_late
FROM scanned WHERE latest_earlier_date - order_date > 30
"""

SALES_BY_PRODUCT_LINE_SQL = _E + """
SELECT category, prd_line, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS quantity, count(*) AS lines
FROM sales_enriched GROUP BY 1, 2
"""
