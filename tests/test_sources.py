"""Readers and writers of tables and views."""

import csv
import os
import tempfile
from decimal import Decimal

import pytest

from strata.sources.schemas import RAW_SCHEMAS
from strata.sources.tables import (
    conform_to_schema,
    create_view,
    read_csv,
    read_layer,
    read_raw,
    table_scan,
    write_layer,
)
from tests.helpers import data_root, normalized, spark_rows


def test_raw_tables_have_declared_schemas(spark):
    for name, schema in RAW_SCHEMAS.items():
        df = read_raw(spark, data_root("sf0.001"), name)
        assert [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in schema.fields]


def test_conform_rejects_missing_columns_and_values_that_do_not_fit(spark):
    df = spark.createDataFrame([("1",)], "cid string")
    with pytest.raises(ValueError):
        conform_to_schema(df, RAW_SCHEMAS["cust_dim"])
    # Made-up row: a date column holding text that is not a date.
    bad = spark.createDataFrame([("AW1", "not a date", "M")], "CID string, BDATE string, GEN string")
    with pytest.raises(Exception):
        conform_to_schema(bad, RAW_SCHEMAS["cust_dim"]).collect()


def test_views_scans_and_layers_round_trip(spark):
    df = read_raw(spark, data_root("sf0.001"), "loc_dim")
    view = create_view(df, "loc_dim_view")
    assert normalized(spark_rows(spark.sql("SELECT * FROM loc_dim_view"))) == normalized(spark_rows(df))
    assert table_scan(spark, "loc_dim_view").count() == df.count() == view.count()
    path = os.path.join(tempfile.mkdtemp(prefix="layer-"), "loc_dim")
    write_layer(df, path)
    write_layer(df, path)
    assert normalized(spark_rows(read_layer(spark, path))) == normalized(spark_rows(table_scan(spark, path)))
    assert read_layer(spark, path).count() == df.count()
    with pytest.raises(Exception):
        write_layer(df, path, overwrite=False)


def csv_file(rows):
    """A CSV file as Python's own writer makes it."""
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "rows.csv")
    with open(path, "w", newline="") as f:
        csv.writer(f).writerows(rows)
    return path


PRODUCT = "prd_id prd_key prd_nm prd_cost prd_line prd_start_dt prd_end_dt".split()


def test_csv_keeps_quotes_commas_and_amounts(spark):
    # Made-up products for the test.
    path = csv_file([PRODUCT, [1, "K", 'a "b" c', "10.50", "R ", "2020-01-01", ""], [2, "K", 'x, "y"', "", "", "2020-01-02", "n/a"]])
    rows = read_csv(spark, path, RAW_SCHEMAS["prd_info"]).orderBy("prd_id").collect()
    assert [(r.prd_nm, r.prd_cost) for r in rows] == [('a "b" c', Decimal("10.50")), ('x, "y"', None)]


def test_csv_fails_on_an_amount_that_would_be_rounded(spark):
    path = csv_file([PRODUCT, [1, "K", "Tent", "10.005", "R ", "2020-01-01", ""]])
    with pytest.raises(Exception, match="exactly"):
        read_csv(spark, path, RAW_SCHEMAS["prd_info"]).collect()


@pytest.mark.parametrize(("kind", "value", "target", "fits"), [
    ("double", "1.7", "prd_id", False), ("double", "2", "prd_id", True), ("string", "2", "prd_id", True),
    ("double", "10.01", "prd_cost", True), ("double", "10.005", "prd_cost", False),
    ("decimal(18,4)", "10.005", "prd_cost", False), ("string", "10.005", "prd_cost", False), ("int", "7", "prd_cost", True),
    ("timestamp", "2020-01-01 00:00:00", "prd_start_dt", True), ("timestamp", "2020-01-01 12:00:00", "prd_start_dt", False),
    ("string", "2020-01-01", "prd_start_dt", True), ("string", "2020-01-01 12:00:00", "prd_start_dt", False),
])
def test_conform_fails_on_values_that_a_cast_would_change(spark, kind, value, target, fits):
    schema = type(RAW_SCHEMAS["prd_info"])([RAW_SCHEMAS["prd_info"][target]])
    df = conform_to_schema(spark.sql(f"SELECT CAST('{value}' AS {kind}) AS {target} UNION ALL SELECT NULL"), schema)
    if fits:
        assert [r[0] is None for r in df.collect()] == [False, True]
    else:
        with pytest.raises(Exception, match="exactly"):
            df.collect()
