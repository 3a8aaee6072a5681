"""The star schema for BI tools and the files about single customers."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from strata.plans import exports
from strata.sources.schemas import RAW_SCHEMAS
from strata.sources.tables import read_csv, write_csv
from tests.helpers import assert_same_rows, data_root

DAY = dt.date(2024, 2, 28)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_star_finds_a_row_for_every_line(spark, scale, tmp_path):
    root, out = data_root(scale), str(tmp_path / "star")
    assert_same_rows(exports.bi_star(spark, root, out), exports.BI_STAR_SQL, root)
    star = {name: spark.read.parquet(f"{out}/parquet/{name}") for name in (*exports.REFERENCES, "fact_sales")}
    assert all(glob.glob(f"{out}/csv/{name}/*.csv.gz") for name in star)
    joined = star["fact_sales"]
    for name, reference in exports.REFERENCES.items():
        joined = joined.join(star[name], reference)
    enriched = exports.gold.sales_enriched(spark, root)
    columns = ["sls_ord_num", "sls_cust_id", "category", "country", "gender", "birthdate"]
    assert joined.select(columns).exceptAll(enriched.select(columns)).isEmpty()
    assert joined.count() == enriched.count() == star["fact_sales"].count()


def test_lines_without_partners_refer_to_unknown(spark, tmp_path):
    fact = spark.createDataFrame([(1, "A", DAY), (1, "A", DAY), (2, "unknown", DAY + dt.timedelta(2)), (None, "B", None)],
                                 "sls_cust_id long, sls_prd_key string, sls_order_dt_new date")
    people = spark.createDataFrame([(1, 'Ann "A"\nLee, x'), (-1, " ")], "customer_id long, last_name string") \
        .selectExpr("*", "'' birthdate", "null country", "'\\r' gender", "'k' customer_key", "'m' marital_status")
    products = spark.createDataFrame([(7, "A"), (5, "A"), (6, "unknown"), (8, None)], "prd_id long, prd_sls_key string")
    report = exports.export_star(fact, products, people.withColumn("country", F.col("country").cast("string")), str(tmp_path / "s"))
    assert {tuple(r) for r in report.collect()} == {("fact_sales", 4, 0), ("dim_customer", 3, 2), ("dim_product", 3, 1), ("dim_date", 4, 1)}
    stored = spark.read.parquet(str(tmp_path / "s" / "parquet" / "fact_sales"))
    assert sorted((r.customer_ref, r.product_ref, r.date_ref) for r in stored.collect()) == [
        ("1", "5", "2024-02-28"), ("1", "5", "2024-02-28"), ("unknown", "6", "2024-03-01"), ("unknown", "unknown", "unknown")]
    empty = exports.export_star(fact.limit(0), products.limit(0), people.limit(0).withColumn("country", F.lit("")), str(tmp_path / "e"))
    assert {tuple(r) for r in empty.collect()} == {("fact_sales", 0, 0), ("dim_customer", 1, 0), ("dim_product", 1, 0), ("dim_date", 1, 0)}


def test_a_broken_reference_fails(spark):
    dims = {name: spark.createDataFrame([("1",), ("1",)], f"{ref} string") for name, ref in exports.REFERENCES.items()}
    fact = spark.createDataFrame([("1", "1", "1")], ", ".join(f"{ref} string" for ref in exports.REFERENCES.values()))
    with pytest.raises(RuntimeError, match="dim_customer"):
        exports.check_star(dims | {"fact_sales": fact})


def test_csv_round_trip_of_awkward_text(spark, tmp_path):
    texts = ["", None, " a ", '"', 'a""b', "x\ny", "x\r\ny", "\r", "a\\", '\\"', ",", "ä\t", "\n"]
    table = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "n long, t string, u string")
    back = read_csv(spark, write_csv(table, os.path.join(tmp_path, "csv"), rows_per_file=3), table.schema, line_breaks=True)
    assert {r.n: r.t for r in back.collect()} == dict(enumerate(texts))
    assert exports.content(back) == exports.content(table)
    assert exports.content(table) != exports.content(table.withColumn("t", F.coalesce("t", F.lit(""))))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_customer_files(spark, scale):
    root = data_root(scale)
    files = exports.customer_files(spark, root)
    assert_same_rows(files, exports.CUSTOMER_FILES_SQL, root)
    info = exports.read_raw(spark, root, "cust_info").filter("cst_id is not null")
    assert files.select("cst_id", F.inline("registrations")).exceptAll(info).isEmpty()


def test_customer_files_are_small_and_compressed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exports, "CUSTOMERS_PER_FILE", 20)
    out = str(tmp_path / "files")
    files = exports.customer_files(spark, data_root("sf0.001"), out)
    parts = glob.glob(f"{out}/part-*")
    assert all(p.endswith(".json.gz") for p in parts) and len(parts) >= files.count() / 20 > 1


def test_rows_of_several_registrations_are_listed_once(spark):
    def table(name, *rows):
        return spark.createDataFrame(rows, RAW_SCHEMAS[name])
    info = table("cust_info", (1, "K1", "Ann", None, "M", "F", DAY), (1, "K1", "Ann", None, None, "F", DAY), (1, "K2", "Ann", None, "M", "F", None),
                 (2, "K1", None, None, None, None, None), (None, "K3", None, None, None, None, None))
    sales = [("SO2", "P", 1), ("SO1", "P", 1), ("SO1", None, 1), ("SO1", "P", None), ("SO9", "P", 3)]
    lines = spark.createDataFrame(sales, "sls_ord_num string, sls_prd_key string, sls_cust_id long") \
        .selectExpr(*[f"cast({f.name if f.name in ('sls_ord_num', 'sls_prd_key', 'sls_cust_id') else 'null'} as {f.dataType.simpleString()}) {f.name}"
                      for f in RAW_SCHEMAS["sales_details"].fields])
    places = table("loc_dim", ("K-1", "DE"), ("K3", "DE"))
    files = exports.build_customer_files({
        "cust_info": info, "cust_dim": table("cust_dim", ("NASK1", None, "F"), ("NASK1", None, "F"), ("K2", DAY, "F")), "loc_dim": places,
        "loc_loads": places.withColumn("load_date", F.lit(DAY)), "sales_details": lines})
    found = {r.cst_id: r for r in files.collect()}
    assert set(found) == {1, 2}
    assert [(r.cst_key, r.cst_marital_status) for r in found[1].registrations] == [("K1", None), ("K1", "M"), ("K2", "M")]
    assert [b.cid for b in found[1].births] == ["K2", "NASK1", "NASK1"] and [b.cid for b in found[2].births] == ["NASK1", "NASK1"]
    assert [(p.cid, p.load_date) for p in found[1].locations] == [("K-1", None), ("K-1", DAY)]
    assert [(o.sls_ord_num, [x.sls_prd_key for x in o.lines]) for o in found[1].orders] == [("SO1", [None, "P"]), ("SO2", ["P"])]
    assert found[2].orders == []
