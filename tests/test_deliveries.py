"""CSV deliveries with bad records, and sales stored by month."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

from strata.plans import months
from strata.plans.gold import gold_fact_sales
from strata.session import scratch_path
from strata.sources.deliveries import load_delivery
from tests.helpers import data_root

SCHEMA = StructType([StructField("id", LongType()), StructField("name", StringType()), StructField("price", DecimalType(10, 2)),
                     StructField("day", DateType())])
HEADER = "id,name,price,day"

#: Records as they stand in a file, with the values they stand for, or None if they do not fit.
RECORDS = [
    ('1,"Lee, ""Jr""",1.50,2024-01-31', (1, 'Lee, "Jr"', 1.5, dt.date(2024, 1, 31))),
    (",,,", (None, None, None, None)),
    ('2,"",2,', (2, "", 2, None)),
    ('3,"two\r\nlines\n\nand ""quotes""",3.00,2024-02-29', (3, 'two\r\nlines\n\nand "quotes"', 3, dt.date(2024, 2, 29))),
    ('4," padded\t",-0.10,', (4, " padded\t", -0.1, None)),
    ('3,"two\r\nlines\n\nand ""quotes""",3.00,2024-02-29', (3, 'two\r\nlines\n\nand "quotes"', 3, dt.date(2024, 2, 29))),
    ('5,"x",1,2024-13-01', None), ('6,"x",1.005,', None), ("x,,,", None), ('7,"too",1,,', None), ("8,few", None),
    ('9,"bad\r\nday",,2023-02-29', None), ("10.5,,,", None), ("99999999999999999999,,,", None),
]


@pytest.mark.parametrize("block", ["128m", "40b"])
def test_records_land_as_written_or_in_quarantine(spark, tmp_path, block):
    for i in range(2):
        (tmp_path / f"{i}.csv").write_bytes("".join(r + "\r\n" for r in [HEADER, *(r for r, _ in RECORDS)]).encode())
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for k in before:
        spark.conf.set(k, block)  # blocks of 40 bytes cut through records
    try:
        out = scratch_path(spark, "delivery-test")
        loaded = load_delivery(spark, str(tmp_path), SCHEMA, f"{out}/bronze", f"{out}/quarantine").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    good = [(v[0], v[1], v[2] if v[2] is None else float(v[2]), v[3]) for _, v in RECORDS if v]
    assert sorted(((r.id, r.name, r.price if r.price is None else float(r.price), r.day) for r in loaded), key=str) == sorted(2 * good, key=str)
    bad = [r.record for r in spark.read.parquet(f"{out}/quarantine").collect()]
    assert sorted(bad) == sorted(2 * [r for r, v in RECORDS if v is None])


def test_one_month_is_read_and_replaced_alone(spark):
    fact, store = gold_fact_sales(spark, data_root("odd")), scratch_path(spark, "months-test")
    march = F.col("sls_order_dt_new").between("2024-03-01", "2024-03-31")
    spoilt = fact.filter(~F.coalesce(march & (F.col("sls_quantity") == 1), F.lit(False)))
    first = months.store_fact(spark, spoilt, store)
    assert months.store_fact(spark, fact, store) == first  # a restart keeps what was published
    read = months.read_months(spark, first, ["2024-03-01"])
    assert read.count() == spoilt.filter(march).count() and all("month=2024-03-01" in f for f in read.inputFiles())
    assert months.read_months(spark, first, ["1999-01-01"]).count() == 0

    second = months.replace_month(spark, store, "2024-03-01", fact.filter(march))
    assert {m for m in first.tables if first.tables[m] != second.tables[m]} == {"2024-03-01"}
    whole = months.read_months(spark, second)
    assert whole.exceptAll(fact).isEmpty() and fact.exceptAll(whole).isEmpty()
    assert months.replace_month(spark, store, "2024-03-01", fact.filter(march)) == second
    with pytest.raises(ValueError, match="another month"):
        months.replace_month(spark, store, "2024-04-01", fact.filter(march))
    changed = months.compare_months(spark, first, second).filter("lines_before <> lines_after").collect()
    assert [str(r.month) for r in changed] == ["2024-03-01"]
