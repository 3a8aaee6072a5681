"""Plan shape: no Python evaluation or cartesian products, filters reach the
scan, sales cleansing needs no shuffle, and top-1/top-k reduce before the shuffle."""

import pytest

from strata.operators.dedup import keep_latest
from strata.operators.quality import exact_duplicates
from strata.plans import checks, gold, reports, silver
from strata.sources.tables import read_raw
from tests.helpers import data_root


def plan_text(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_sales_cleansing_has_no_exchange(spark):
    text = plan_text(silver.silver_sales_details(spark, data_root("sf0.001")))
    assert "Exchange" not in text
    assert "* Project" in text  # the projection runs in generated code


def test_filters_and_columns_reach_the_scan(spark):
    text = plan_text(checks.bad_cost_products(spark, data_root("sf0.001")))
    assert "PushedFilters: [Or(IsNull(prd_cost),LessThan(prd_cost" in text
    text = plan_text(reports.monthly_revenue_by_category(spark, data_root("sf0.001")))
    sales_scan = [line for line in text.splitlines() if "ReadSchema" in line and "sls_ord_num" in line
                  or "ReadSchema" in line and "sls_sales" in line]
    assert sales_scan and all("sls_due_dt" not in line for line in sales_scan)


def test_unused_customer_join_is_removed(spark):
    text = plan_text(reports.monthly_revenue_by_category(spark, data_root("sf0.001")))
    assert "cust_info" not in text and "loc_dim" not in text


def test_top_one_per_key_is_limited_before_the_shuffle(spark):
    raw = read_raw(spark, data_root("sf0.001"), "cust_info")
    text = plan_text(keep_latest(raw, "cst_id", "cst_create_date"))
    assert "WindowGroupLimit" in text
    assert text.index("WindowGroupLimit") != text.rindex("WindowGroupLimit")


def test_rows_are_compared_in_full_only_if_their_hash_occurs_again(spark):
    # NULLs do not change a hash, so the first two rows have the same one.
    rows = spark.createDataFrame([("a", None), (None, "a"), ("b", None), ("b", None), (None, None), (None, None), (None, None)], "x string, y string")
    found = exact_duplicates(rows)
    assert {tuple(r) for r in found.collect()} == {("b", None, 2), (None, None, 3)}
    text = plan_text(found)
    assert "ShuffledHashJoin LeftSemi" in text and "SortMergeJoin" not in text
