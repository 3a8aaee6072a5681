"""The warehouse build from CSV extracts: values survive the trip exactly, the
build is repeatable, and a resumed build recomputes only what did not commit."""

import datetime
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from strata.plans import checks, gold, reports, warehouse
from strata.sources.schemas import RAW_TABLES
from strata.sources.tables import read_raw
from tests.helpers import data_root, normalized, spark_rows


@pytest.fixture(scope="module")
def csv_root(spark):
    """The odd-rows tables written as CSV extracts, padding and empty strings kept."""
    folder = tempfile.mkdtemp(prefix="csv-extracts-")
    for name in RAW_TABLES:
        (read_raw(spark, data_root("odd"), name).write.option("header", True)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(os.path.join(folder, f"{name}.csv")))
    return folder


def test_bronze_from_csv_equals_input(spark, csv_root):
    out = tempfile.mkdtemp(prefix="bronze-")
    report = {r.table_name: (r.rows, r.columns)
              for r in warehouse.bronze_load(spark, csv_root, out, source_format="csv").collect()}
    for name in RAW_TABLES:
        source = read_raw(spark, data_root("odd"), name)
        landed = spark.read.parquet(warehouse.layer_path(out, "bronze", name))
        assert landed.columns == source.columns
        assert normalized(spark_rows(landed)) == normalized(spark_rows(source)), name
        assert report[name] == (source.count(), len(source.columns))


def test_csv_read_fails_on_values_that_do_not_fit(spark):
    folder = tempfile.mkdtemp(prefix="bad-csv-")
    path = os.path.join(folder, "prd_info.csv")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w") as f:
        # Made-up rows for the test: the second id is not a number.
        f.write("prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt\n")
        f.write("1,AB-CD-X1,Tent,10.00,R ,2020-01-01,\n")
        f.write("two,AB-CD-X2,Tent,10.00,R ,2020-01-01,\n")
    with pytest.raises(Exception):
        warehouse.read_extract(spark, folder, "prd_info", "csv").collect()


def _layers(spark, out):
    return {(layer, t): normalized(spark_rows(spark.read.parquet(warehouse.layer_path(out, layer, t))))
            for layer, tables in [("bronze", RAW_TABLES), ("silver", list(warehouse.SILVER_JOBS)),
                                  ("gold", ["dim_customer", "dim_product", "fact_sales"])]
            for t in tables}


def test_build_is_repeatable_and_resumable(spark, csv_root):
    first = tempfile.mkdtemp(prefix="wh-a-")
    report = normalized(spark_rows(warehouse.warehouse_build(spark, csv_root, first, source_format="csv")))
    again = normalized(spark_rows(warehouse.warehouse_build(spark, csv_root, first, source_format="csv")))
    assert report == again
    # Simulate a stop before the fact table and a silver table committed.
    os.remove(os.path.join(warehouse.layer_path(first, "gold", "fact_sales"), "_SUCCESS"))
    os.remove(os.path.join(warehouse.layer_path(first, "silver", "cust_info"), "_SUCCESS"))
    resumed = normalized(spark_rows(warehouse.warehouse_build(spark, csv_root, first, source_format="csv")))
    assert resumed == report
    fresh = tempfile.mkdtemp(prefix="wh-b-")
    warehouse.warehouse_build(spark, csv_root, fresh, source_format="csv", resume=False).collect()
    assert _layers(spark, first) == _layers(spark, fresh)
    rows = {(r.layer, r.table_name): r.rows for r in spark.createDataFrame(report, ["layer", "table_name", "rows"])
            .collect()}
    assert rows[("gold", "fact_sales")] == rows[("bronze", "sales_details")]
    checks = spark.read.parquet(warehouse.layer_path(first, "checks", "key_violations"))
    assert set(checks.columns) == {"layer", "table_name", "column_name", "key_value", "n"}


def test_build_writes_checks_and_publishes_views(spark):
    out = tempfile.mkdtemp(prefix="wh-c-")
    warehouse.warehouse_build(spark, data_root("sf0.001"), out).collect()
    reconciliation = spark.read.parquet(warehouse.layer_path(out, "checks", "fact_reconciliation")).collect()
    assert len(reconciliation) == 1 and reconciliation[0].matches
    assert spark.read.parquet(warehouse.layer_path(out, "checks", "open_version_violations")).count() == 0
    residual = spark.read.parquet(warehouse.layer_path(out, "checks", "residual_inconsistent_sales")).count()
    assert residual == checks.residual_inconsistent_sales(spark, data_root("sf0.001")).count()
    assert warehouse.register_gold_views(spark, out) == ["dim_customer", "dim_product", "fact_sales"]
    fact_rows = spark.sql("SELECT count(*) AS n FROM fact_sales").first().n
    assert fact_rows == read_raw(spark, data_root("sf0.001"), "sales_details").count()
    enriched_path = warehouse.write_sales_enriched(spark, out, os.path.join(out, "reporting", "again"))
    enriched = spark.read.parquet(enriched_path)
    assert enriched.count() == fact_rows
    total = enriched.agg(F.sum("sales_amount")).first()[0]
    assert total == spark.sql("SELECT sum(sls_sales) AS s FROM fact_sales").first().s


def test_reports_keep_the_fact_total(spark):
    root = data_root("odd")
    fact_total = gold.gold_fact_sales(spark, root).agg(F.sum("sls_sales")).first()[0]
    assert gold.sales_enriched(spark, root).agg(F.sum("sales_amount")).first()[0] == fact_total
    assert reports.sales_by_country_category(spark, root).agg(F.sum("revenue")).first()[0] == fact_total
    by_level = {r.level: r.revenue for r in reports.revenue_rollup(spark, root).filter("level = 'total'").collect()}
    assert by_level["total"] == fact_total


def test_one_month_of_stored_sales_lies_in_few_files(spark):
    """Read from the footers, as readers do to skip files and row groups."""
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # the test table would fit into one file
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    try:
        fact = warehouse.build_warehouse(spark, data_root("sf0.01"), tempfile.mkdtemp(prefix="layout-"))["gold"]["fact_sales"]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    month = (datetime.date(2024, 3, 1), datetime.date(2024, 3, 31))
    groups = touched = 0
    for file in fact.inputFiles():
        footer = pq.ParquetFile(file.removeprefix("file://")).metadata
        place = footer.schema.names.index("sls_order_dt_new")
        for i in range(footer.num_row_groups):
            stats = footer.row_group(i).column(place).statistics
            groups += 1
            touched += stats.has_min_max and stats.min <= month[1] and stats.max >= month[0]
    assert groups >= 20 and 1 <= touched <= 3
