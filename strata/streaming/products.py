"""Maintain the silver product version history from a stream of product versions.

Each micro-batch cleans its arriving versions (derived keys, default cost),
keeps one row per prd_id and appends them to a change log -- work per batch
is proportional to the batch and no per-key state is held anywhere. Reading
the silver table merges by prd_id (the latest batch wins) and recomputes the
end dates of every product key from all its versions, so a version arriving
between two known ones ends the earlier one. End dates are rebuilt with the
same skew-safe shift as the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.operators.dedup import keep_first
from strata.operators.history import rebuild_validity
from strata.plans import silver
from strata.session import scratch_path
from strata.streaming import changelog
from strata.streaming.sources import extract_files, read_raw_stream

SCHEMA = silver.SILVER_PRD_SCHEMA
VERSION_COLUMNS = [c for c in SCHEMA.names if c != "prd_end_dt"]
VERSION_SCHEMA = StructType([SCHEMA[c] for c in VERSION_COLUMNS])


def batch_versions(raw: DataFrame) -> DataFrame:
    """Cleaned versions of one batch, one per prd_id (chosen by all columns, so replays agree)."""
    cleaned = silver.with_product_keys(raw).select(*VERSION_COLUMNS)
    return keep_first(cleaned, ["prd_id"], [F.col(c).asc_nulls_last() for c in VERSION_COLUMNS])


def start_product_history(spark: SparkSession, source: str, table: str, checkpoint: str,
                          file_pattern: str | None = None, max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Append the cleaned versions arriving under ``source`` to the product change log at ``table``."""
    raw = read_raw_stream(spark, source, "prd_info", file_pattern, max_files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        changelog.write_changes(batch_versions(batch), table, batch_id)

    writer = raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _latest_versions(changes: DataFrame) -> DataFrame:
    return keep_first(changes, ["prd_id"], [F.col(changelog.BATCH_COLUMN).desc()]).select(*VERSION_COLUMNS)


def compact_products(spark: SparkSession, table: str) -> int | None:
    """Write the latest row per prd_id as a base snapshot so later reads skip the older batches."""
    return changelog.compact(spark, table, VERSION_SCHEMA, _latest_versions)


def read_silver_products(spark: SparkSession, table: str) -> DataFrame:
    """The silver product table: the latest version row per prd_id with rebuilt end dates."""
    current = _latest_versions(changelog.read_changes(spark, table, VERSION_SCHEMA))
    dated = current.withColumn("prd_end_dt", F.lit(None).cast("date"))
    return rebuild_validity(dated, "prd_key", "prd_start_dt", "prd_end_dt", tie_breakers=["prd_id"]) \
        .select(*SCHEMA.names)


def product_stream_history(spark: SparkSession, root: str) -> DataFrame:
    """Stream the raw product versions under ``root`` into the silver product table and return it."""
    work = scratch_path(spark, "product-stream")
    source, pattern = extract_files(spark, root, "prd_info")
    start_product_history(spark, source, f"{work}/products", f"{work}/checkpoint", file_pattern=pattern).awaitTermination()
    return read_silver_products(spark, f"{work}/products")
