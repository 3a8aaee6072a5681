"""Streaming sales cleansing and running daily revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DecimalType, LongType, StructField, StructType

from strata.plans import silver
from strata.session import scratch_path
from strata.streaming.sources import extract_files, read_raw_stream
from strata.streaming.tables import read_version, write_version

DAILY_REVENUE_SCHEMA = StructType([
    StructField("order_date", DateType(), True),
    StructField("lines", LongType(), True),
    StructField("revenue", DecimalType(38, 2), True),
])


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def start_sales_cleanse(spark: SparkSession, source: str, target: str, checkpoint: str,
                        file_pattern: str | None = None, max_files_per_trigger: int | None = None,
                        available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Clean each arriving sales line and append it to the silver sales table at ``target``.

    The rules are row-local, so the stream needs no state. The Parquet file
    sink records committed files in its own log and the source offsets live
    in ``checkpoint``: a restart after a stop neither loses nor repeats a line.
    """
    lines = read_raw_stream(spark, source, "sales_details", file_pattern, max_files_per_trigger)
    writer = (silver.clean_sales_details(lines).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, available_now, interval).start(target)


def daily_revenue(lines: DataFrame) -> DataFrame:
    """Lines and repaired revenue per order day of cleaned sales lines (NULL order days excluded)."""
    dated = lines.filter(F.col("sls_order_dt_new").isNotNull())
    return dated.groupBy(F.col("sls_order_dt_new").alias("order_date")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sls_sales").cast("decimal(38,2)").alias("revenue"))


def start_daily_revenue(spark: SparkSession, source: str, target: str, checkpoint: str,
                        file_pattern: str | None = None, max_files_per_trigger: int | None = None,
                        available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Keep per-day revenue of streamed sales lines current at ``target``.

    There is deliberately no watermark: a line whose order date is hundreds
    of days older than anything seen still updates its day. The state is one
    row per calendar day, so it stays small however long the stream runs.
    Each micro-batch writes the complete, corrected table as a new version.
    """
    lines = silver.clean_sales_details(
        read_raw_stream(spark, source, "sales_details", file_pattern, max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(batch.select(*DAILY_REVENUE_SCHEMA.names), target, batch_id)

    writer = (daily_revenue(lines).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    return _trigger(writer, available_now, interval).start()


def read_daily_revenue(spark: SparkSession, target: str) -> DataFrame:
    return read_version(spark, target, DAILY_REVENUE_SCHEMA)


def sales_stream_cleanse(spark: SparkSession, root: str) -> DataFrame:
    """Stream the raw sales lines under ``root`` through cleansing and return the silver table it built."""
    work = scratch_path(spark, "sales-stream")
    source, pattern = extract_files(spark, root, "sales_details")
    start_sales_cleanse(spark, source, f"{work}/silver_sales_details", f"{work}/checkpoint", file_pattern=pattern).awaitTermination()
    return spark.read.parquet(f"{work}/silver_sales_details")


def sales_stream_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Stream the raw sales lines under ``root`` into running daily revenue and return the final table."""
    work = scratch_path(spark, "daily-revenue-stream")
    source, pattern = extract_files(spark, root, "sales_details")
    start_daily_revenue(spark, source, f"{work}/daily_revenue", f"{work}/checkpoint", file_pattern=pattern).awaitTermination()
    return read_daily_revenue(spark, f"{work}/daily_revenue")


DAILY_REVENUE_SQL = "WITH silver_sales_details AS (" + silver.SILVER_SALES_DETAILS_SQL + """)
SELECT sls_order_dt_new AS order_date, count(*) AS lines, CAST(sum(sls_sales) AS DECIMAL(38,2)) AS revenue
FROM silver_sales_details WHERE sls_order_dt_new IS NOT NULL GROUP BY 1
"""
