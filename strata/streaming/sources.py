"""Streaming reads of raw extracts landing as Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.sources.schemas import RAW_SCHEMAS
from strata.sources.storage import is_folder
from strata.sources.tables import conform_to_schema


def extract_files(spark: SparkSession, root: str, table: str) -> tuple[str, str | None]:
    """Folder to watch and file pattern for ``{root}/{table}.parquet``, be it one file or a folder of part files."""
    path = f"{root.rstrip('/')}/{table}.parquet"
    return (path, None) if is_folder(spark, path) else (root, f"{table}.parquet")


def read_raw_stream(spark: SparkSession, source: str, table: str, file_pattern: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the raw ``table`` rows from Parquet files under ``source``.

    ``file_pattern`` restricts the files read (for a folder shared by several
    tables); ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return conform_to_schema(reader.parquet(source), RAW_SCHEMAS[table])
