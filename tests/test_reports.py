"""Reports over a small shop whose results were worked out by hand; all rows are made up for the tests."""

import datetime
from decimal import Decimal

import pytest

from strata.plans import reports
from strata.sources.schemas import RAW_SCHEMAS


def day(text):
    return datetime.date.fromisoformat(text)


CUSTOMERS = {
    "cust_info": [(i, f"AW000{i}", "A", "B", "M", "F", day("2019-05-01")) for i in (1, 2, 3)],
    "cust_dim": [("NASAW0001", day("1990-06-15"), "F"), ("AW0002", day("1980-01-01"), "F")],
    "loc_dim": [("AW-0001", "DE"), ("AW-0002", "US")],
}
PRODUCTS = {
    "prd_info": [(1, "AA-BB-TENT", "Tent", Decimal(4), "R", day("2019-01-01"), None),
                 (2, "AA-BB-TENT", "Tent", Decimal(6), "R", day("2020-07-01"), None),
                 (3, "CC-DD-BIKE", "Bike", Decimal(50), "R", day("2019-01-01"), None)],
    "parts_category": [("AA_BB", "Camping", "Tents", "No"), ("CC_DD", "Cycling", "Bikes", "Yes")],
}
SALES = [  # order, product, customer, ordered, shipped, due, sales, quantity, price
    ("SO1", "TENT", 1, 20200115, 20200118, 20200125, 20, 2, 10),
    ("SO2", "TENT", 1, 20200801, 20200802, 20200811, 30, 3, 10),
    ("SO3", "BIKE", 2, 20200120, 20200201, 20200131, 100, 1, 100),
    ("SO4", "BIKE", 2, 20210320, 20210321, 20210330, 200, 2, 100),
    ("SO5", "TENT", 3, 20210105, 20210106, 20210115, 15, 1, 15),
    ("SO6", "BIKE", 1, 0, 20210106, 20210115, 100, 1, 100),
]


def write_shop(spark, folder, sales):
    lines = [(*s[:6], Decimal(s[6]), s[7], Decimal(s[8])) for s in sales]
    for name, rows in {**CUSTOMERS, **PRODUCTS, "sales_details": lines}.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return write_shop(spark, tmp_path_factory.mktemp("shop"), SALES)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_margin_uses_the_cost_on_the_order_date(spark, shop):
    assert rows(reports.category_margin(spark, shop)) == {
        (2020, "Camping", 50, 26, 24), (2020, "Cycling", 100, 50, 50), (2021, "Camping", 15, 6, 9), (2021, "Cycling", 200, 100, 100)}


def test_growth_over_the_previous_year(spark, shop):
    found = {(r.category, r.year): (r.revenue, r.prev_revenue, r.growth and round(r.growth, 9))
             for r in reports.yearly_revenue_growth(spark, shop).collect()}
    assert found == {("Camping", 2020): (50, None, None), ("Camping", 2021): (15, 50, -0.7),
                     ("Cycling", 2020): (100, None, None), ("Cycling", 2021): (200, 100, 1.0)}


def test_shipping_days_and_late_lines(spark, shop):
    assert rows(reports.shipping_performance(spark, shop)) == {
        (day("2020-01-01"), 2, 7.5, 1), (day("2020-08-01"), 1, 1.0, 0), (day("2021-01-01"), 1, 1.0, 0), (day("2021-03-01"), 1, 1.0, 0)}


def test_age_at_the_order_decides_the_band(spark, shop):
    assert {(r.age_band, r.customers, r.lines, r.revenue) for r in reports.sales_by_age_band(spark, shop).collect()} == {
        ("20-29", 1, 1, 20), ("30-39", 1, 1, 30), ("40-49", 1, 2, 300), (None, 2, 2, 115)}


def test_retention_of_first_order_months(spark, shop):
    assert rows(reports.cohort_retention(spark, shop)) == {
        (day("2020-01-01"), 0, 2, 2), (day("2020-01-01"), 7, 1, 2), (day("2020-01-01"), 14, 1, 2), (day("2021-01-01"), 0, 1, 1)}


def test_scores_rank_recency_frequency_and_revenue(spark, shop):
    """The i-th of three customers scores 1 + floor(5 * (i - 1) / 3): 1, 2 and 4."""
    found = reports.rfm_scores(spark, shop, as_of="2021-04-01").collect()
    assert {r.sls_cust_id: (r.recency_days, r.frequency, r.monetary, r.r_score, r.f_score, r.m_score) for r in found} == {
        1: (243, 3, 150, 1, 4, 2), 2: (12, 2, 300, 4, 2, 4), 3: (86, 1, 15, 2, 1, 1)}


def test_late_orders_with_numbers_of_any_length(spark, tmp_path):
    big = "1" + "0" * 40
    sales = [(n, "TENT", 1, d, 20210106, 20210115, 10, 1, 10) for n, d in [
        ("SO007", 20200601), (f"SO{big}", 20200101), ("SO12", 20200520), ("SO00", 20190101), ("X1", 20180101)]]
    found = reports.late_arriving_orders(spark, write_shop(spark, tmp_path / "late", sales))
    assert rows(found) == {(f"SO{big}", big, day("2020-01-01"), day("2020-06-01"), 152)}
