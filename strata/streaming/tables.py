"""Versioned tables written by streaming jobs whose result is small and rewritten whole.

A micro-batch writes a complete new version of the table to
``{path}/v={batch:020d}``. A version counts once its write has committed
(``_SUCCESS``). Reading picks the newest committed version; a replayed
micro-batch rewrites its own version, so replays after a failure give the
same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.sources import storage

VERSION_PREFIX = "v="


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/{VERSION_PREFIX}{version:020d}"


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    versions = []
    for name in storage.list_children(spark, path):
        if name.startswith(VERSION_PREFIX) and name[len(VERSION_PREFIX):].isdigit():
            version = int(name[len(VERSION_PREFIX):])
            if storage.is_complete(spark, version_path(path, version)):
                versions.append(version)
    return sorted(versions)


def read_version(spark: SparkSession, path: str, schema: StructType, before: int | None = None) -> DataFrame:
    """The newest committed version (older than ``before`` when given), or an empty table."""
    versions = [v for v in committed_versions(spark, path) if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(path, versions[-1]))


def write_version(df: DataFrame, path: str, version: int) -> None:
    df.write.mode("overwrite").parquet(version_path(path, version))
