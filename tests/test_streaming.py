"""Streaming jobs: files arrive in any order and batch size, with a stop and
restart in the middle; the final tables equal what the batch jobs compute."""

import os
import tempfile

import numpy as np
import pyarrow.parquet as pq

from strata.plans import silver
from strata.streaming import customers, products, sales
from tests.helpers import data_root, normalized, spark_rows


def land_in_parts(table: str, scale: str, parts: int, order_by=None, seed: int = 3):
    """Split a raw table into ``parts`` chunks, rows shuffled (or newest ``order_by`` first), types kept."""
    data = pq.read_table(os.path.join(data_root(scale), f"{table}.parquet"))
    if order_by:
        data = data.sort_by([(order_by, "descending")])
    else:
        data = data.take(np.random.default_rng(seed).permutation(data.num_rows))
    folder = tempfile.mkdtemp(prefix=f"stream-src-{table}-")
    size = -(-data.num_rows // parts)
    chunks = [data.slice(i * size, size) for i in range(parts)]
    return folder, chunks, data


def drop_file(folder: str, chunk, index: int) -> None:
    pq.write_table(chunk, os.path.join(folder, f"part-{index:03d}.parquet"))


def run_in_two_halves(start, folder, chunks, out, checkpoint, between=None):
    half = len(chunks) // 2
    for i, chunk in enumerate(chunks[:half]):
        drop_file(folder, chunk, i)
    start(folder, out, checkpoint).awaitTermination()
    if between:
        between()
    for i, chunk in enumerate(chunks[half:], start=half):
        drop_file(folder, chunk, i)
    start(folder, out, checkpoint).awaitTermination()


def test_sales_cleanse_restart_neither_loses_nor_repeats(spark):
    folder, chunks, _ = land_in_parts("sales_details", "odd", 6)
    work = tempfile.mkdtemp(prefix="stream-out-")

    def start(src, out, ckpt):
        return sales.start_sales_cleanse(spark, src, out, ckpt, max_files_per_trigger=1)

    run_in_two_halves(start, folder, chunks, f"{work}/t", f"{work}/c")
    expected = silver.clean_sales_details(spark.read.parquet(folder))
    assert normalized(spark_rows(spark.read.parquet(f"{work}/t"))) == normalized(spark_rows(expected))


def test_daily_revenue_counts_late_lines(spark):
    # Newest order dates arrive first, so later files hold lines hundreds of days older.
    folder, chunks, _ = land_in_parts("sales_details", "sf0.001", 5, order_by="sls_order_dt")
    work = tempfile.mkdtemp(prefix="stream-out-")

    def start(src, out, ckpt):
        return sales.start_daily_revenue(spark, src, out, ckpt, max_files_per_trigger=1)

    run_in_two_halves(start, folder, chunks, f"{work}/t", f"{work}/c")
    expected = sales.daily_revenue(silver.clean_sales_details(spark.read.parquet(folder)))
    got = sales.read_daily_revenue(spark, f"{work}/t")
    assert normalized(spark_rows(got)) == normalized(spark_rows(expected))


def test_customer_upsert_is_order_independent(spark):
    folder, chunks, _ = land_in_parts("cust_info", "odd", 4, seed=11)
    work = tempfile.mkdtemp(prefix="stream-out-")

    def start(src, out, ckpt):
        return customers.start_customer_upsert(spark, src, out, ckpt, max_files_per_trigger=1)

    run_in_two_halves(start, folder, chunks, f"{work}/t", f"{work}/c",
                      between=lambda: customers.compact_customers(spark, f"{work}/t"))
    expected = silver.clean_cust_info(spark.read.parquet(folder))
    got = customers.read_silver_customers(spark, f"{work}/t")
    assert normalized(spark_rows(got)) == normalized(spark_rows(expected))


def test_product_history_recomputes_touched_keys(spark):
    folder, chunks, _ = land_in_parts("prd_info", "odd", 4, seed=5)
    work = tempfile.mkdtemp(prefix="stream-out-")

    def start(src, out, ckpt):
        return products.start_product_history(spark, src, out, ckpt, max_files_per_trigger=1)

    run_in_two_halves(start, folder, chunks, f"{work}/t", f"{work}/c",
                      between=lambda: products.compact_products(spark, f"{work}/t"))
    expected = silver.clean_prd_info(spark.read.parquet(folder))
    got = products.read_silver_products(spark, f"{work}/t")
    assert normalized(spark_rows(got)) == normalized(spark_rows(expected))
