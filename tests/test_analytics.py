"""Analytics without expected-result SQL, checked against brute force or their tolerances."""

import itertools
import math
import os
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow.parquet as pq

from strata.operators.itemsets import frequent_itemsets
from strata.plans import gold
from strata.sources.tables import read_raw
from tests.helpers import data_root


def _sales(scale):
    return pq.read_table(os.path.join(data_root(scale), "sales_details.parquet"),
                         columns=["sls_ord_num", "sls_prd_key"]).to_pylist()


def test_frequent_itemsets_match_brute_force(spark):
    scale, share = "sf0.001", 0.002
    baskets = defaultdict(set)
    for row in _sales(scale):
        baskets[row["sls_ord_num"]]
        if row["sls_prd_key"] is not None:
            baskets[row["sls_ord_num"]].add(row["sls_prd_key"])
    need = math.ceil(share * len(baskets))
    counts = Counter()
    for items in baskets.values():
        for size in range(1, len(items) + 1):
            counts.update(itertools.combinations(sorted(items), size))
    expected = {k: v for k, v in counts.items() if v >= need}
    got = frequent_itemsets(read_raw(spark, data_root(scale), "sales_details"), "sls_ord_num", "sls_prd_key", share)
    assert {tuple(r["items"]): r["orders"] for r in got.collect()} == expected
    assert all(r["size"] == len(r["items"]) for r in got.collect())


def _months_between(a, b):
    return (b.year - a.year) * 12 + b.month - a.month


def _month_add(d, n):
    y, m = divmod(d.month - 1 + n, 12)
    return d.replace(year=d.year + y, month=m + 1)


def test_duckdb_available():
    assert duckdb.sql("SELECT 1").fetchall() == [(1,)]
