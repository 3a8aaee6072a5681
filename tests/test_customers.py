"""Customer history, erasure and repurchase prediction on hand-made rows, and monthly key figures."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.plans import customers, reports, silver
from strata.sources.schemas import RAW_SCHEMAS
from strata.sources.tables import read_raw
from tests.helpers import assert_same_rows, data_root


def day(text):
    return text and dt.date.fromisoformat(text)


def registrations(spark, rows):
    return spark.createDataFrame([(i, k, "Ann", last, "M", g, day(d)) for i, k, last, g, d in rows], RAW_SCHEMAS["cust_info"])


def test_versions_of_a_customer(spark):
    rows = [(1, "K1", "Lee", "F", None), (1, "K1", " Lee", "F", "2020-01-05"), (1, "K1", "Ray", "F", "2021-03-01"),
            (1, "K1", "Ray", "F", "2021-03-01"), (1, "K1", "Ray ", "F", "2022-01-01"), (1, "K1", "Lee", None, "2023-01-01"),
            (2, "K2", None, "M", "2020-01-01"), (2, "K2", "Zed", "M", "2020-01-01"), (None, "K3", "Lost", "F", "2020-01-01")]
    found = customers.build_customer_history(registrations(spark, rows))
    assert sorted((r.cst_id, r.version, r.cst_lastname, r.cst_gndr, r.valid_from, r.valid_to) for r in found.collect()) == [
        (1, 1, "Lee", "Female", None, day("2021-02-28")), (1, 2, "Ray", "Female", day("2021-03-01"), day("2022-12-31")),
        (1, 3, "Lee", "n/a", day("2023-01-01"), None), (2, 1, "Zed", "Male", day("2020-01-01"), None)]
    again = customers.build_customer_history(registrations(spark, rows[::-1] + rows[:4]))
    assert again.exceptAll(found).isEmpty() and found.exceptAll(again).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_the_last_version_is_the_current_customer(spark, scale):
    raw = read_raw(spark, data_root(scale), "cust_info")
    last = customers.build_customer_history(raw).filter("valid_to is null").select("cst_id", *customers.STATE)
    current = silver.clean_cust_info(raw).select("cst_id", *customers.STATE)
    assert last.exceptAll(current).isEmpty() and current.exceptAll(last).isEmpty()
    assert_same_rows(customers.customer_history(spark, data_root(scale)), customers.CUSTOMER_HISTORY_SQL, data_root(scale))


def test_erasure_follows_a_customer_through_all_tables(spark):
    info = registrations(spark, [(1, "K1", "Old", "F", "2019-01-01"), (2, "K2", "New", "F", "2023-01-01"), (3, "K3", "Buys", "M", None),
                                 (4, "K2", "Shares", "F", None), (None, "K9", "None", "F", None)])
    keys = ["NASK1", "K1", "NASK2", "K3", None, "K9"]
    places = [k and k.replace("NAS", "").replace("K", "K-") for k in keys]
    line = {f.name: None for f in RAW_SCHEMAS["sales_details"].fields} | {"sls_ord_num": "SO1"}
    sales = [(1, 20200101), (1, None), (2, 20190101), (3, 20220101), (4, 20211231), (None, 20200101)]
    tables = {
        "cust_info": info, "cust_dim": spark.createDataFrame([(k, None, "F") for k in keys], RAW_SCHEMAS["cust_dim"]),
        "loc_dim": spark.createDataFrame([(k, "DE") for k in places], RAW_SCHEMAS["loc_dim"]),
        "loc_loads": spark.createDataFrame([(k, "DE", None) for k in places], customers.LOC_LOADS_SCHEMA),
        "sales_details": spark.createDataFrame([tuple((line | {"sls_cust_id": c, "sls_ship_dt": s}).values()) for c, s in sales],
                                               RAW_SCHEMAS["sales_details"])}
    inactive = customers.inactive_customers(tables["cust_info"], tables["sales_details"], "2022-01-01")
    assert {r.cst_id for r in inactive.collect()} == {1, 4}
    out = customers.erase_customers(tables, inactive)
    assert {r.cst_id for r in out["cust_info"].collect()} == {None, 2, 3}
    assert {r.cid for r in out["cust_dim"].collect()} == {"NASK2", "K3", None, "K9"}  # K2 still belongs to customer 2
    assert {r.cid for r in out["loc_dim"].collect()} == {r.cid for r in out["loc_loads"].collect()} == {"K-2", "K-3", None, "K-9"}
    assert sorted((r.sls_cust_id or 0, r.sls_ship_dt or 0) for r in out["sales_details"].collect()) == \
        [(0, 0), (0, 20200101), (0, 20200101), (0, 20211231), (2, 20190101), (3, 20220101)]
    assert customers.inactive_customers(out["cust_info"], out["sales_details"], "2022-01-01").isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_erasure_counts(spark, scale):
    assert_same_rows(customers.customer_erasure(spark, data_root(scale)), customers.CUSTOMER_ERASURE_SQL, data_root(scale))


def orders(spark, rows):
    return spark.createDataFrame([(c, o, day(d), Decimal(s)) for c, o, d, s in rows],
                                 "sls_cust_id long, sls_ord_num string, sls_order_dt_new date, sls_sales decimal(18,2)")


def test_prediction_learns_from_the_past_only(spark):
    # Customers with even ids buy every 60 days, all others bought once, long ago.
    start = dt.date(2022, 1, 1)
    rows = [(c, f"SO{c}-{k}", str(start + dt.timedelta(60 * k + c % 7)), 1) for c in range(0, 400, 2) for k in range(18)]
    rows += [(c, f"SO{c}", str(start), 1) for c in range(1, 400, 2)]
    fact, later = orders(spark, rows), F.col("sls_order_dt_new") >= "2024-07-01"
    found = {r.sls_cust_id: r for r in customers.predict_repurchase(fact, "2024-07-01", 180).collect()}
    assert len(found) == 400 and all(r.bought_again == (c % 2 == 0) and 0 < r.probability < 1 for c, r in found.items())
    assert min(r.probability for c, r in found.items() if c % 2 == 0) > 0.8 > 0.2 > max(r.probability for c, r in found.items() if c % 2)
    without = customers.predict_repurchase(fact.filter(~later), "2024-07-01", 180).collect()
    assert {r.sls_cust_id: r.probability for r in without} == {c: r.probability for c, r in found.items()}
    assert not any(r.bought_again for r in without)
    assert [r.probability for r in customers.predict_repurchase(orders(spark, [(1, "SO1", "2024-06-30", 1)]), "2024-07-01", 180).collect()] == [0.5]


def test_months_without_sales_and_the_turn_of_the_year(spark):
    fact = orders(spark, [(1, "SO1", "2022-11-03", 10), (1, "SO1", "2022-11-04", 5), (2, "SO2", "2023-01-31", 7), (1, "SO3", "2023-01-01", 1),
                          (None, "SO4", "2023-11-30", 4), (3, "SO5", None, 100)])
    rows = {str(r.month)[:7]: tuple(r)[1:] for r in reports.monthly_key_figures(fact).collect()}
    assert len(rows) == 13
    assert rows["2022-11"] == (15, 1, 1, 1, 15.0, 15, None)
    assert rows["2022-12"] == (0, 0, 0, 0, None, 15, None)
    assert rows["2023-01"] == (8, 2, 2, 1, 4.0, 8, None)
    assert rows["2023-11"] == (4, 1, 0, 0, 4.0, 12, 15)
    assert reports.monthly_key_figures(fact.limit(0)).count() == 0
    assert_same_rows(reports.monthly_kpis(spark, data_root("odd")), reports.MONTHLY_KPIS_SQL, data_root("odd"))
