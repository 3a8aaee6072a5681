"""Reports that follow a key through time, on hand-worked rows; all rows are made up for the tests."""

import datetime
import os
from decimal import Decimal

from strata.plans import gold, reports, silver
from strata.sources import storage
from strata.sources.tables import read_csv
from strata.sources.schemas import RAW_SCHEMAS
from strata.streaming import customers, products, sales
from tests.helpers import normalized, spark_rows


def day(text):
    return datetime.date.fromisoformat(text)


def test_address_changes_ignore_unusable_loads(spark):
    a, b, c, d = (day(f"2024-0{m}-01") for m in (1, 2, 3, 4))
    rows = [("AW-1", "DE", a), ("AW1", "Germany", b), ("AW-1", " ", c), ("AW-1", "USA", d),  # one move
            ("AW-2", "France", a), ("AW-2", "France", b), ("AW-2", "Italy", b), ("AW-2", "France", c),  # b is unclear
            ("AW-3", "US", a), ("AW-3", "Spain", c), ("AW-3", "United States", d), (None, "US", a), ("AW-4", "US", a)]
    found = reports.address_changes(spark.createDataFrame(rows, "cid string, cntry string, load_date date"))
    assert sorted(map(tuple, found.collect())) == [
        ("AW1", "Germany", "United States", b, d), ("AW3", "Spain", "United States", c, d),
        ("AW3", "United States", "Spain", a, c)]


def test_missing_costs_come_from_the_last_known_version(spark):
    rows = [(1, "AA-BB-X", None), (2, "AA-BB-X", 5), (3, "AA-BB-X", None), (4, "AA-BB-X", -1), (5, "AA-BB-X", None),
            (6, "AA-BB-X", 0), (7, "AA-BB-X", None), (8, "AA-BB-Y", None)]
    raw = spark.createDataFrame([(i, k, "n", None if c is None else Decimal(c), "R", day(f"2024-01-0{i}"), None) for i, k, c in rows],
                                "prd_id long, prd_key string, prd_nm string, prd_cost decimal(18,2), prd_line string, "
                                "prd_start_dt date, prd_end_dt string")
    found = silver.backfill_costs(raw, silver.clean_prd_info(raw))
    assert {r.prd_id: (int(r.prd_cost), r.cost_from) for r in found.collect()} == {
        1: (0, None), 2: (5, None), 3: (5, 2), 4: (-1, None), 5: (5, 2), 6: (0, None), 7: (0, 6), 8: (0, None)}


def test_repeat_purchase_interval_of_known_customers(spark, small_root):
    found = reports.repeat_purchase_interval(spark, small_root).collect()
    lines = [r for r in gold.sales_enriched(spark, small_root).collect() if r.sls_cust_id is not None and r.order_date]
    orders, country = {}, {}
    for r in lines:
        own = orders.setdefault(r.sls_cust_id, {})
        own[r.sls_ord_num] = min(own.get(r.sls_ord_num, r.order_date), r.order_date)
        country[r.sls_cust_id] = r.country
    groups = {}
    for c, own in orders.items():
        days = sorted(own.values())
        g = groups.setdefault((country[c], days[0].year), [0, 0, []])
        g[0] += 1
        g[1] += len(days) > 1
        g[2] += [(b - a).days for a, b in zip(days, days[1:])]
    assert {(r.country, r.first_order_year): [r.customers, r.repeat_customers, r.intervals] for r in found} == \
        {k: [n, m, len(x)] for k, (n, m, x) in groups.items()}
    for r in found:
        x = sorted(groups[r.country, r.first_order_year][2])
        assert r.median_days == ((x[(len(x) - 1) // 2] + x[len(x) // 2]) / 2 if x else None)


def test_streams_read_tables_of_several_files(spark, small_root, tmp_path):
    for table in ("cust_info", "prd_info", "sales_details"):
        spark.read.parquet(os.path.join(small_root, f"{table}.parquet")).repartition(3) \
            .write.parquet(str(tmp_path / f"{table}.parquet"))
    root = str(tmp_path)
    for stream, batch in ((customers.customer_stream_upsert, silver.silver_cust_info),
                          (products.product_stream_history, silver.silver_prd_info),
                          (sales.sales_stream_cleanse, silver.silver_sales_details)):
        assert normalized(spark_rows(stream(spark, root))) == normalized(spark_rows(batch(spark, small_root)))
    assert sales.sales_stream_daily_revenue(spark, root).count() == \
        sales.sales_stream_daily_revenue(spark, small_root).count() > 0


def test_quotes_in_csv_files(spark, tmp_path):
    import csv

    rows = [["1", "AW1", 'a "b", c', "", "M", "F", "2024-01-02"], ["2", "AW2", " x ", 'q""', "S", "M", ""]]
    with open(tmp_path / "c.csv", "w", newline="") as file:
        out = csv.writer(file)
        out.writerow(RAW_SCHEMAS["cust_info"].names)
        out.writerows(rows)
    found = read_csv(spark, str(tmp_path / "c.csv"), RAW_SCHEMAS["cust_info"]).orderBy("cst_id").collect()
    assert [r.cst_firstname for r in found] == ['a "b", c', " x "] and found[1].cst_lastname == 'q""'


def test_a_build_of_new_inputs_replaces_the_old_tables(spark, small_root, tmp_path):
    from strata.plans import warehouse

    root, out = tmp_path / "raw", str(tmp_path / "out")
    for name in RAW_SCHEMAS:
        rows = spark.read.parquet(os.path.join(small_root, f"{name}.parquet"))
        (rows.limit(10) if name == "sales_details" else rows).write.parquet(str(root / f"{name}.parquet"))

    def sizes():
        return {(r.layer, r.table_name): r.rows for r in warehouse.warehouse_build(spark, str(root), out).collect()}

    assert sizes()["gold", "fact_sales"] == 10
    written = storage.file_states(spark, f"{out}/gold/fact_sales")
    sizes()
    assert storage.file_states(spark, f"{out}/gold/fact_sales") == written, "the same inputs are not built again"
    spark.read.parquet(os.path.join(small_root, "sales_details.parquet")).limit(30) \
        .write.mode("append").parquet(str(root / "sales_details.parquet"))
    assert sizes()["gold", "fact_sales"] == 40
    assert spark.sql("select count(*) from fact_sales").first()[0] == 40
