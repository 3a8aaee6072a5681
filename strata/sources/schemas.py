"""Declared schemas of the six raw extracts.

Column names are lower case. Every column is nullable: the extracts promise
very little, and the checks exist to find what is missing. Money is an exact
decimal(18,2), never a double, because the consistency checks test equality.
Order-system dates arrive as yyyyMMdd integers and stay integers in bronze.
"""

from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CUST_INFO = _schema(
    ("cst_id", LongType()),
    ("cst_key", StringType()),
    ("cst_firstname", StringType()),
    ("cst_lastname", StringType()),
    ("cst_marital_status", StringType()),
    ("cst_gndr", StringType()),
    ("cst_create_date", DateType()),
)

CUST_DIM = _schema(
    ("cid", StringType()),
    ("bdate", DateType()),
    ("gen", StringType()),
)

LOC_DIM = _schema(
    ("cid", StringType()),
    ("cntry", StringType()),
)

PRD_INFO = _schema(
    ("prd_id", LongType()),
    ("prd_key", StringType()),
    ("prd_nm", StringType()),
    ("prd_cost", MONEY),
    ("prd_line", StringType()),
    ("prd_start_dt", DateType()),
    ("prd_end_dt", StringType()),
)

PARTS_CATEGORY = _schema(
    ("id", StringType()),
    ("cat", StringType()),
    ("subcat", StringType()),
    ("maintenance", StringType()),
)

SALES_DETAILS = _schema(
    ("sls_ord_num", StringType()),
    ("sls_prd_key", StringType()),
    ("sls_cust_id", LongType()),
    ("sls_order_dt", LongType()),
    ("sls_ship_dt", LongType()),
    ("sls_due_dt", LongType()),
    ("sls_sales", MONEY),
    ("sls_quantity", LongType()),
    ("sls_price", MONEY),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "cust_info": CUST_INFO,
    "cust_dim": CUST_DIM,
    "loc_dim": LOC_DIM,
    "prd_info": PRD_INFO,
    "parts_category": PARTS_CATEGORY,
    "sales_details": SALES_DETAILS,
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# The natural key each raw table is expected to have (sales lines have none).
RAW_KEYS: dict[str, str] = {
    "cust_info": "cst_id",
    "cust_dim": "cid",
    "loc_dim": "cid",
    "prd_info": "prd_id",
    "parts_category": "id",
}
