"""Cleansing rules, checks and mutations on small hand-built rows.

All rows in this file are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.functions.codes import normalize_country, normalize_gender, resolve_gender
from strata.functions.dates import full_years_between, int_to_date_guarded, int_to_date_strict, iso_text_to_date
from strata.functions.money import is_inconsistent
from strata.functions.text import blank_to_null, remove_all, strip_prefix_once, strip_spaces
from strata.operators import mutations as m
from strata.operators import quality as q
from strata.operators.dedup import keep_latest
from strata.plans import gold, silver
from strata.sources.schemas import CUST_DIM, CUST_INFO, LOC_DIM, PARTS_CATEGORY, PRD_INFO, SALES_DETAILS

D = Decimal


def d(s):
    return dt.date.fromisoformat(s) if s else None


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def apply(spark, values, fn, dtype="string"):
    return [r[0] for r in one_column(spark, values, dtype).select(fn(F.col("v"))).collect()]


def sales_rows(spark, triples):
    rows = [("SO1", "K", 1, 20200101, 20200105, 20200115, s, qty, p) for s, qty, p in triples]
    return spark.createDataFrame(rows, SALES_DETAILS)


REPAIRS = [
    # (sales, quantity, price) -> (sales, quantity, price), passes the consistency check afterwards
    ((D("20"), 2, D("10")), (D("20"), 2, D("10")), True),
    ((None, 2, D("10")), (D("20"), 2, D("10")), True),
    ((D("-20"), 2, D("10")), (D("20"), 2, D("10")), True),
    ((D("25"), 2, D("10")), (D("20"), 2, D("10")), True),
    ((D("20"), 2, None), (D("20"), 2, D("10")), True),
    ((D("20"), 2, D("-10")), (D("20"), 2, D("10")), True),
    ((D("50"), 2, D("-10")), (D("20"), 2, D("25")), False),
    ((None, 2, D("-10")), (D("20"), 2, None), False),
    ((D("20"), 2, D("0")), (D("0"), 2, D("10")), False),
    ((D("-20"), 2, None), (None, 2, D("-10")), False),
    ((D("20"), None, D("10")), (D("20"), None, D("10")), False),
    ((D("20"), 0, None), (D("20"), 0, None), False),
    ((D("10"), 3, None), (D("10"), 3, D("3.33")), False),
    ((D("-0.05"), 2, None), (None, 2, D("-0.03")), False),
]


def test_sales_repair_reads_original_values(spark):
    raw = sales_rows(spark, [r[0] for r in REPAIRS])
    out = silver.clean_sales_details(raw)
    got = out.select("sls_sales", "sls_quantity", "sls_price",
                     is_inconsistent("sls_sales", "sls_quantity", "sls_price").alias("bad")).collect()
    for (_, expected, passes), row in zip(REPAIRS, got):
        assert tuple(row[:3]) == expected
        assert row[3] == (not passes)


def test_order_date_guard(spark):
    values = [20130715, 0, -1234567, 1234, 201301011, 20130230, None, 20240229, 20230229, 10000101]
    got = apply(spark, values, int_to_date_guarded, "bigint")
    assert got == [d("2013-07-15"), None, None, None, None, None, None, d("2024-02-29"), None, d("1000-01-01")]


def test_strict_dates_fail_on_invalid_values(spark):
    assert apply(spark, [20130715, None], int_to_date_strict, "bigint") == [d("2013-07-15"), None]
    with pytest.raises(Exception, match="invalid yyyyMMdd"):
        one_column(spark, [20130230], "bigint").select(int_to_date_strict("v")).collect()


def test_iso_end_dates(spark):
    got = apply(spark, [" 2020-01-31 ", "31-01-20", "", None, "2020-1-31", "n/a", "2020-02-30"], iso_text_to_date)
    assert got == [d("2020-01-31"), None, None, None, None, None, None]


def test_text_rules(spark):
    assert apply(spark, [" Kai ", " ", "\tKai\t", None], lambda c: blank_to_null(strip_spaces(c))) == \
        ["Kai", None, "\tKai\t", None]
    assert apply(spark, ["NASAW1", "NASNAS1", "nasAW1", "NAS", "AW1"], lambda c: strip_prefix_once(c, "NAS")) == \
        ["AW1", "NAS1", "nasAW1", None, "AW1"]
    assert apply(spark, ["AW-0-1", "-", "AW1"], lambda c: remove_all(c, "-")) == ["AW01", None, "AW1"]


def test_gender_and_country(spark):
    genders = [" m ", "Female ", "MALE", " ", None, "f", "male", "Male", "Unknown", "F"]
    assert apply(spark, genders, normalize_gender) == \
        ["Male", "Female", "n/a", "n/a", "n/a", "Female", "n/a", "Male", "n/a", "Female"]
    countries = ["DE ", "USA", "de", " ", None, "US", " Côte d'Ivoire ", "Germany", ""]
    assert apply(spark, countries, normalize_country) == \
        ["Germany", "United States", "de", "n/a", "n/a", "United States", "Côte d'Ivoire", "Germany", "n/a"]


def test_crm_codes_are_exact(spark):
    rows = [(1, "AW0001", " Ann ", "Lee\t", "M", "M", d("2020-01-01")),
            (2, "AW0002", "Bo", " ", "m", "F", d("2020-01-01")),
            (3, "AW0003", None, None, "S ", "f", None),
            (4, "AW0004", "Cy", "Xu", None, None, d("2020-01-01"))]
    out = silver.clean_cust_info(spark.createDataFrame(rows, CUST_INFO)).orderBy("cst_id").collect()
    assert [(r.cst_firstname, r.cst_lastname, r.cst_marital_status, r.cst_gndr) for r in out] == [
        ("Ann", "Lee\t", "Married", "Male"), ("Bo", None, "n/a", "Female"),
        (None, None, "n/a", "n/a"), ("Cy", "Xu", "n/a", "n/a")]


DEDUP_CASES = [
    # create dates of one id -> dates kept by the warehouse rule, dates kept by the literal rule
    (["2020-01-01", "2020-01-02", "2020-01-03"], ["2020-01-03"], ["2020-01-03"]),
    (["2020-01-01", "2020-01-02", "2020-01-02"], ["2020-01-02"], []),
    ([None, "2020-01-01"], ["2020-01-01"], [None]),
    ([None, None], [None], [None, None]),
]


@pytest.mark.parametrize("dates,latest,literal", DEDUP_CASES)
def test_dedup_rules(spark, dates, latest, literal):
    rows = [(7, "AW0007", f"n{i}", "x", "S", "M", d(s)) for i, s in enumerate(dates)]
    df = spark.createDataFrame(rows, CUST_INFO)
    assert sorted([r.cst_create_date for r in keep_latest(df, "cst_id", "cst_create_date").collect()],
                  key=str) == [d(s) for s in latest]
    kept = q.literal_dedup(df, "cst_id", "cst_create_date").collect()
    assert sorted([r.cst_create_date for r in kept], key=str) == sorted([d(s) for s in literal], key=str)
    superseded = q.superseded_rows(df, "cst_id", "cst_create_date").count()
    assert superseded + len(kept) == len(rows)


def test_dedup_ties_break_on_remaining_columns(spark):
    rows = [(9, "AW0009", "Zed", "x", "S", None, d("2021-05-05")),
            (9, "AW0009", "Amy", "x", "S", None, d("2021-05-05")),
            (9, "AW0009", None, "x", "S", "F", d("2021-05-05")),
            (None, "XX", "Nul", "x", "S", "F", d("2022-01-01"))]
    out = keep_latest(spark.createDataFrame(rows, CUST_INFO), "cst_id", "cst_create_date").collect()
    assert [(r.cst_id, r.cst_firstname) for r in out] == [(9, "Amy")]


def test_key_checks(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k bigint, v string")
    assert sorted(q.check_primary_key(df, "k").collect(), key=str) == sorted([(1, 2), (None, 1)], key=str)
    assert sorted(r.v for r in q.rows_with_repeated_key(df, "k").collect()) == ["a", "b"]


def test_whitespace_check(spark):
    rows = [(1, "AW1", " a", "b", "S", "M", None), (2, "AW2", " ", "b", None, "M\t", None),
            (3, "AW3", "a", None, "S", "M", None)]
    out = q.check_whitespace(spark.createDataFrame(rows, CUST_INFO), "cst_id",
                             ["cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]).collect()
    assert sorted(tuple(r) for r in out) == [(1, "cst_firstname", " a"), (2, "cst_firstname", " ")]


def test_future_dates(spark):
    rows = [("AW1", d("2025-01-02"), "M"), ("AW2", d("2025-01-01"), "M"), ("AW3", None, "F")]
    out = q.check_future_dates(spark.createDataFrame(rows, CUST_DIM), "bdate", "2025-01-01").collect()
    assert [r.cid for r in out] == ["AW1"]


def test_delete_where_keeps_false_and_null(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    assert sorted(m.delete_where(df, F.col("x") == 1).collect(), key=str) == sorted([(2,), (None,)], key=str)


def test_merge_update(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, v string")
    source = spark.createDataFrame([(1, None), (2, "B")], "k int, nv string")
    out = m.merge_update(target, source, ["k"], {"v": "nv"}).orderBy("k").collect()
    assert [tuple(r) for r in out] == [(1, None), (2, "B"), (3, "c")]
    duplicated = spark.createDataFrame([(1, "x"), (1, "y")], "k int, nv string")
    with pytest.raises(Exception, match="more than one row"):
        m.merge_update(target, duplicated, ["k"], {"v": "nv"}).collect()


def test_update_set_reads_old_values(spark):
    df = spark.createDataFrame([(1, 10)], "a int, b int")
    out = m.update_set(df, {"a": F.col("b"), "b": F.col("a")}).collect()
    assert tuple(out[0]) == (10, 1)


def test_sort_order_nulls_last(spark):
    df = one_column(spark, ["b", None, "a"])
    assert [r.v for r in df.orderBy(F.col("v").asc_nulls_last()).collect()] == ["a", "b", None]


def test_product_keys_and_validity(spark):
    rows = [(1, "AB-CD-XY-100-L", "p", None, "R ", d("2019-03-01"), "2030-01-01"),
            (2, "AB-CD-XY-100-L", "p", D("-5"), "R ", d("2020-03-01"), None),
            (3, "AB-CD", "q", D("4"), None, d("2020-01-01"), "n/a"),
            (4, "ZZ-ZZ-TIE", "t", D("1"), "M ", d("2021-01-01"), None),
            (5, "ZZ-ZZ-TIE", "t", D("1"), "M ", d("2021-01-01"), None)]
    out = {r.prd_id: r for r in silver.clean_prd_info(spark.createDataFrame(rows, PRD_INFO)).collect()}
    assert (out[1].cat_id, out[1].sls_prd_key, out[1].prd_cost) == ("AB_CD", "XY-100-L", D("0.00"))
    assert (out[3].cat_id, out[3].sls_prd_key) == ("AB_CD", None)
    assert out[2].prd_cost == D("-5.00")
    assert (out[1].prd_end_dt, out[2].prd_end_dt) == (d("2020-02-29"), None)
    assert (out[4].prd_end_dt, out[5].prd_end_dt) == (d("2020-12-31"), None)


def test_gender_resolution(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), (None, "Female"), ("n/a", None)],
                               "m string, f string")
    assert [r[0] for r in df.select(resolve_gender("m", "f")).collect()] == ["Male", "Female", "Female", "n/a"]


def test_dim_customer_fan_out_and_missing_location(spark):
    customers = spark.createDataFrame([(1, "AW1", "A", "B", "M", "n/a", d("2020-01-01"))], CUST_INFO)
    births = spark.createDataFrame([("NASAW1", d("1980-01-01"), "F"), ("AW1", d("1981-01-01"), "m")], CUST_DIM)
    places = spark.createDataFrame([], LOC_DIM)
    dim = gold.build_dim_customer(silver.clean_cust_info(customers), silver.clean_cust_dim(births),
                                  silver.clean_loc_dim(places))
    rows = sorted(dim.collect(), key=lambda r: r.birthdate)
    assert [(r.gender, r.country) for r in rows] == [("Female", None), ("Male", None)]
    assert q.check_primary_key(dim, "customer_id").collect()[0].n == 2


def test_dim_product_keeps_unknown_category_and_padding(spark):
    products = spark.createDataFrame([(1, "CO-PE-K1", "pedal", D("1"), "R ", d("2020-01-01"), "2019-01-01")],
                                     PRD_INFO)
    categories = spark.createDataFrame([("CO_PD", "Components", "Pedals", "No")], PARTS_CATEGORY)
    row = gold.build_dim_product(silver.clean_prd_info(products), categories).collect()[0]
    assert (row.cat_id, row.category, row.prd_line, row.prd_end_date) == ("CO_PE", None, "R ", None)


def test_age_in_full_years(spark):
    df = spark.createDataFrame([(d("2000-02-29"), d("2001-02-28")), (d("2000-02-29"), d("2001-03-01")),
                                (d("1990-06-15"), d("2020-06-14")), (d("1990-06-15"), d("2020-06-15"))],
                               "b date, o date")
    assert [r[0] for r in df.select(full_years_between("b", "o")).collect()] == [0, 1, 29, 30]


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_max_before_matches_a_running_maximum(spark, partitions):
    from strata.operators.scan import max_before
    values = [5, 3, 9, 1, 9, 2, 12, 4, 4, 0, 15, 7]
    rows = [(i, f"k{i:02d}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "n bigint, k string, v bigint")
    got = {r.n: r.before for r in max_before(df, ["n", "k"], "v", "before", partitions).collect()}
    expected = {i: (max(values[:i]) if i else None) for i in range(len(values))}
    assert got == expected


def test_text_dates_with_explicit_patterns(spark):
    from strata.functions.dates import text_to_date
    got = apply(spark, ["31-01-05", " 01-12-03 ", "2005-01-31", None], lambda c: text_to_date(c, "dd-MM-yy"))
    assert got == [d("2005-01-31"), d("2003-12-01"), None, None]


def test_quality_report_is_written_as_a_table(spark, small_root):
    import tempfile

    from strata.plans import checks
    path = checks.write_quality_report(spark, small_root, tempfile.mkdtemp(prefix="quality-") + "/report")
    written = spark.read.parquet(path)
    assert written.columns == ["check_name", "violations", "passed"]
    assert written.count() == len(checks.QUALITY_CHECKS)


@pytest.mark.parametrize("partitions", [1, 4, 9])
def test_shift_within_key_spreads_a_hot_key(spark, partitions):
    import random

    from strata.operators.history import shift_within_key
    rng = random.Random(partitions)
    # Made-up rows: one key holds most of them, a few keys are small, one key is NULL.
    rows = [("hot", i, rng.randint(0, 50)) for i in range(300)]
    rows += [(k, i, rng.randint(0, 50)) for k in ("a", "b", None) for i in range(5)]
    df = spark.createDataFrame(rows, "k string, i int, v int")
    nxt = {(r.k, r.i): r.nv for r in shift_within_key(df, "k", ["i"], "v", "nv", 1, partitions).collect()}
    prv = {(r.k, r.i): r.pv for r in shift_within_key(df, "k", ["i"], "v", "pv", -1, partitions).collect()}
    by_key = {}
    for k, i, v in rows:
        by_key.setdefault(k, []).append((i, v))
    for k, items in by_key.items():
        items.sort()
        for pos, (i, _) in enumerate(items):
            assert nxt[(k, i)] == (items[pos + 1][1] if pos + 1 < len(items) else None)
            assert prv[(k, i)] == (items[pos - 1][1] if pos else None)


def test_gold_tables_have_their_published_columns_and_types(spark, small_root):
    dim_customer = gold.gold_dim_customer(spark, small_root)
    dim_product = gold.gold_dim_product(spark, small_root)
    enriched = gold.sales_enriched(spark, small_root)
    assert dim_customer.columns == gold.DIM_CUSTOMER_COLUMNS
    assert dim_product.columns == gold.DIM_PRODUCT_COLUMNS
    assert enriched.columns == gold.ENRICHED_COLUMNS
    types = dict(enriched.dtypes)
    assert (types["sales_amount"], types["order_date"], types["prd_id"]) == ("decimal(18,2)", "date", "bigint")
    assert dict(dim_product.dtypes)["prd_end_date"] == "date"
