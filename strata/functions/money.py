"""Sales amount expressions: the consistency rule and the repair.

A line is consistent when sales = quantity x price with all three present and
positive. The repair recomputes sales from quantity and the absolute price,
and recomputes a missing or non-positive price from the original sales and
quantity. Both repairs read the original values of the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import col_of

MONEY_TYPE = "decimal(18,2)"


def is_inconsistent(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """TRUE when sales differs from quantity x price, or any of the three is NULL or <= 0.

    Exact decimal comparison. Price against the exact quotient sales / quantity
    adds nothing: with quantity non-zero, price = sales / quantity exactly when
    sales = quantity x price.
    """
    s, q, p = col_of(sales), col_of(quantity), col_of(price)
    return F.coalesce(
        (s != q * p) | s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0),
        F.lit(True))


def repaired_sales(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Sales becomes quantity x |price| when missing, <= 0 or different from it; else unchanged.

    A comparison with NULL is no difference, so a positive sales amount stays
    when quantity or price is NULL.
    """
    s, q, p = col_of(sales), col_of(quantity), col_of(price)
    expected = q * F.abs(p)
    needs_fix = s.isNull() | (s <= 0) | F.coalesce(s != expected, F.lit(False))
    return F.when(needs_fix, expected).otherwise(s).cast(MONEY_TYPE)


def repaired_price(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Price becomes sales / quantity, rounded half away from zero to cents, when missing or <= 0.

    The quotient is NULL when sales or quantity is NULL or quantity is 0.
    Spark carries 22 decimal places in this quotient, so rounding it once to
    two places is exact for any 64-bit quantity.
    """
    s, q, p = col_of(sales), col_of(quantity), col_of(price)
    quotient = F.round(F.try_divide(s, F.nullif(q, F.lit(0))), 2)
    return F.when(p.isNull() | (p <= 0), quotient).otherwise(p).cast(MONEY_TYPE)
