"""Adding deliveries to a warehouse: the result equals one build from all rows."""

import pytest
from pyspark.sql import functions as F

from strata.plans import refresh
from strata.plans.warehouse import build_warehouse
from strata.session import scratch_path
from strata.sources.schemas import RAW_TABLES
from strata.sources.tables import read_raw
from tests.helpers import data_root


def write_part(spark, root, folder, part):
    """The rows of each extract whose hash falls into one of three parts; keys are torn apart on purpose."""
    for table in RAW_TABLES:
        rows = read_raw(spark, root, table)
        rows.filter(F.pmod(F.xxhash64(*rows.columns), F.lit(3)) == part).write.parquet(f"{folder}/{table}.parquet")
    return folder


def assert_same_tables(spark, snapshot, expected):
    for layer, tables in expected.items():
        for name, df in tables.items():
            found = refresh.read_table(spark, snapshot, layer, name)
            assert found.columns == df.columns
            assert found.exceptAll(df).isEmpty() and df.exceptAll(found).isEmpty(), f"{layer}/{name}"


def test_deliveries_repeats_and_restarts_equal_one_build(spark, monkeypatch):
    root, folder = data_root("odd"), scratch_path(spark, "refresh-test")
    parts = [write_part(spark, root, f"{folder}/part{i}", i) for i in range(3)]
    out = f"{folder}/warehouse"
    build_warehouse(spark, parts[0], out)
    first = refresh.current_snapshot(spark, out)

    with monkeypatch.context() as stopped:  # the job stops before it can publish
        stopped.setattr(refresh, "publish", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.add_delivery(spark, out, parts[1])
    assert refresh.current_snapshot(spark, out) == first

    second = refresh.add_delivery(spark, out, parts[1])
    third = refresh.add_delivery(spark, out, parts[2])
    assert refresh.add_delivery(spark, out, parts[1]) == third == refresh.current_snapshot(spark, out)
    assert (second.number, third.number) == (1, 2)
    assert_same_tables(spark, third, build_warehouse(spark, root, f"{folder}/whole"))

    refresh.register_snapshot_views(spark, third)
    assert spark.sql("select count(*) from fact_sales").first()[0] == read_raw(spark, root, "sales_details").count()
    for row in refresh.gold_changes(spark, second, third).collect():
        old, new = (refresh.read_table(spark, s, "gold", row.table_name) for s in (second, third))
        assert (row.rows_before, row.added, row.removed, row.rows_after) == \
            (old.count(), new.exceptAll(old).count(), old.exceptAll(new).count(), new.count())
    assert all(r.added == r.removed == 0 for r in refresh.gold_changes(spark, third, third).collect())


def test_a_new_category_reaches_its_products_only(spark):
    root, folder = data_root("sf0.001"), scratch_path(spark, "refresh-test")
    for table in RAW_TABLES:
        rows = read_raw(spark, root, table)
        rows.filter("id <> 'CO_RF'" if table == "parts_category" else "true").write.parquet(f"{folder}/first/{table}.parquet")
    read_raw(spark, root, "parts_category").filter("id = 'CO_RF'").write.parquet(f"{folder}/late/parts_category.parquet")
    changes = {r.table_name: r for r in refresh.build_and_refresh(spark, f"{folder}/first", f"{folder}/late", f"{folder}/out").collect()}
    touched = spark.table("dim_product").filter("cat_id = 'CO_RF'")
    assert changes["dim_product"].added == changes["dim_product"].removed == touched.count() == touched.filter("category is not null").count()
    assert changes["dim_customer"].added == changes["fact_sales"].added == 0
