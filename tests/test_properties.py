"""Properties of the core rules on generated rows (made up by hypothesis)."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.operators.dedup import keep_latest
from strata.plans import silver
from strata.sources.schemas import CUST_INFO, PRD_INFO, SALES_DETAILS

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

dates = st.one_of(st.none(), st.dates(dt.date(2020, 1, 1), dt.date(2020, 1, 6)))
names = st.one_of(st.none(), st.sampled_from(["Ann", " Ann", "Bo ", "", " ", "Zoë", "ann"]))
customer_rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 5)), st.just("AW"), names, names,
                                   st.sampled_from(["M", "S", None, "m"]), st.sampled_from(["M", "F", None]),
                                   dates), min_size=1, max_size=25)


def _rank_key(row):
    """The winner rule in plain Python: newest date, NULL oldest, then remaining columns ascending, NULLs last."""
    date = row[6]
    rest = tuple((v is None, v if v is not None else "") for v in row[1:6])
    return ((date is None), -(date.toordinal() if date else 0)) + rest


@SETTINGS
@given(rows=customer_rows, parts=st.integers(1, 5))
def test_keep_latest_is_the_rule_and_ignores_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, CUST_INFO).repartition(parts)
    got = sorted(tuple(r) for r in keep_latest(df, "cst_id", "cst_create_date").collect())
    expected = {}
    for row in rows:
        if row[0] is not None and (row[0] not in expected or _rank_key(row) < _rank_key(expected[row[0]])):
            expected[row[0]] = row
    assert got == sorted(expected.values())


money = st.one_of(st.none(), st.decimals(Decimal("-50"), Decimal("500"), places=2))
quantities = st.one_of(st.none(), st.integers(-2, 9))
any_line = st.tuples(money, quantities, money)
consistent_line = st.builds(lambda q, p: (q * p, q, p), st.integers(1, 9), st.decimals(Decimal("0.01"), Decimal("500"), places=2))


@SETTINGS
@given(lines=st.lists(st.one_of(any_line, consistent_line), min_size=1, max_size=30))
def test_repair_keeps_consistent_lines_and_never_drops(spark, lines):
    rows = [("SO1", "K", 1, 20200101, 20200102, 20200111, s, q, p) for s, q, p in lines]
    # The order number tells the lines apart.
    raw = spark.createDataFrame([(f"SO{i}", *r[1:]) for i, r in enumerate(rows)], SALES_DETAILS)
    fixed = {r.sls_ord_num: (r.sls_sales, r.sls_quantity, r.sls_price) for r in silver.clean_sales_details(raw).collect()}
    assert len(fixed) == len(lines)
    for i, (sales, quantity, price) in enumerate(lines):
        if None not in (sales, quantity, price) and sales > 0 and price > 0 and sales == quantity * price:
            assert fixed[f"SO{i}"] == (sales, quantity, price)


versions = st.lists(st.tuples(st.sampled_from(["AA-BB-K1", "AA-BB-K2", "CC-DD-K3"]),
                              st.dates(dt.date(2019, 1, 1), dt.date(2019, 1, 20))), min_size=1, max_size=20)


@SETTINGS
@given(rows=versions)
def test_rebuilt_history_has_no_gaps_or_overlaps(spark, rows):
    raw = spark.createDataFrame([(i, k, "p", Decimal("1"), "R ", start, None) for i, (k, start) in enumerate(rows)],
                                PRD_INFO)
    out = silver.clean_prd_info(raw).collect()
    by_key = {}
    for r in out:
        by_key.setdefault(r.prd_key, []).append(r)
    for key, vs in by_key.items():
        vs.sort(key=lambda r: (r.prd_start_dt, r.prd_id))
        assert sum(1 for v in vs if v.prd_end_dt is None) == 1
        assert vs[-1].prd_end_dt is None
        for a, b in zip(vs, vs[1:]):
            assert a.prd_end_dt == b.prd_start_dt - dt.timedelta(days=1)


def test_results_do_not_depend_on_shuffle_width(spark):
    import os

    from strata.plans import checks, reports
    from tests.helpers import normalized, spark_rows
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    jobs = [reports.sales_by_country_category, reports.customer_rank_in_country, reports.rfm_scores,
            checks.cust_superseded_rows, reports.late_arriving_orders]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for width in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", width)
            results.append([normalized(spark_rows(job(spark, root))) for job in jobs])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def _brute_superseded(rows):
    """Rows sharing (id, date) with a row ranked 2+ newest-first, NULL dates ranked first (ties any order)."""
    by_id = {}
    for row in rows:
        if row[0] is not None:
            by_id.setdefault(row[0], []).append(row[6])
    flagged = set()
    for key, dates in by_id.items():
        ordered = sorted(dates, key=lambda x: (x is not None, -(x.toordinal() if x else 0)))
        flagged |= {(key, x) for x in ordered[1:] if x is not None}
    return [r for r in rows if r[0] is not None and r[6] is not None and (r[0], r[6]) in flagged]


@SETTINGS
@given(rows=customer_rows)
def test_literal_dedup_matches_the_ranking_rule(spark, rows):
    from strata.operators.quality import literal_dedup, superseded_rows
    df = spark.createDataFrame(rows, CUST_INFO)
    superseded = sorted(map(tuple, superseded_rows(df, "cst_id", "cst_create_date").collect()), key=str)
    expected = sorted(_brute_superseded(rows), key=str)
    assert superseded == expected
    kept = sorted(map(tuple, literal_dedup(df, "cst_id", "cst_create_date").collect()), key=str)
    remaining = list(rows)
    for row in expected:
        remaining.remove(row)
    assert kept == sorted(remaining, key=str)
