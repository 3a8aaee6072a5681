"""Keep the silver customer table current from a stream of CRM registrations.

The winner per customer id is a maximum under a total order (latest create
date, NULL oldest, then the remaining raw columns), so winners merge: the
winner of all rows is the winner of the per-batch winners. Each micro-batch
therefore appends only its own winners to a change log -- one shuffle of the
batch, no state and no rewrite of the table -- and reading the silver table
takes the winner per id over the log and cleans it. Work per micro-batch is
proportional to the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata.plans import silver
from strata.session import scratch_path
from strata.sources.schemas import CUST_INFO
from strata.streaming import changelog
from strata.streaming.sources import extract_files, read_raw_stream


def start_customer_upsert(spark: SparkSession, source: str, table: str, checkpoint: str,
                          file_pattern: str | None = None, max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Upsert raw CRM rows arriving under ``source`` into the customer change log at ``table``.

    A replayed micro-batch overwrites its own change-log entry, so a restart
    neither loses nor repeats rows.
    """
    rows = read_raw_stream(spark, source, "cust_info", file_pattern, max_files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        changelog.write_changes(silver.latest_customer_rows(batch), table, batch_id)

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _winners(changes: DataFrame) -> DataFrame:
    return silver.latest_customer_rows(changes.select(*CUST_INFO.names))


def compact_customers(spark: SparkSession, table: str) -> int | None:
    """Write the current winners as a base snapshot so later reads skip the older batches."""
    return changelog.compact(spark, table, CUST_INFO, _winners)


def read_silver_customers(spark: SparkSession, table: str) -> DataFrame:
    """The silver customer table: the winning raw row per id over all batches, cleaned."""
    return silver.standardize_customers(_winners(changelog.read_changes(spark, table, CUST_INFO)))


def customer_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream the raw CRM rows under ``root`` into the silver customer table and return it."""
    work = scratch_path(spark, "customer-stream")
    source, pattern = extract_files(spark, root, "cust_info")
    start_customer_upsert(spark, source, f"{work}/customers", f"{work}/checkpoint", file_pattern=pattern).awaitTermination()
    return read_silver_customers(spark, f"{work}/customers")
