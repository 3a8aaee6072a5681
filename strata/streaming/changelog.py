"""Append-only change logs written by streaming jobs.

Each micro-batch writes the rows it changed to ``{path}/batch_id={n}``,
replacing whatever an interrupted attempt of the same batch left there, so a
replayed batch never duplicates rows. Only entries whose write committed
(``_SUCCESS``) are read.

Reading merges the log by key. To keep reads bounded, :func:`compact` writes
the merged rows up to batch ``n`` as a base snapshot ``{path}/base={n}``;
readers then take the newest committed base and only the batches after it.
Older entries are left in place and simply no longer read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from strata.sources import storage

BATCH_COLUMN = "batch_id"
BATCH_PREFIX = f"{BATCH_COLUMN}="
BASE_PREFIX = "base="


def batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH_PREFIX}{batch_id}"


def base_path(path: str, upto: int) -> str:
    return f"{path.rstrip('/')}/{BASE_PREFIX}{upto}"


def write_changes(changes: DataFrame, path: str, batch_id: int) -> None:
    changes.write.mode("overwrite").parquet(batch_path(path, batch_id))


def _committed(spark: SparkSession, path: str, prefix: str, to_path) -> list[int]:
    found = []
    for name in storage.list_children(spark, path):
        if name.startswith(prefix) and name[len(prefix):].isdigit():
            number = int(name[len(prefix):])
            if storage.is_complete(spark, to_path(path, number)):
                found.append(number)
    return sorted(found)


def committed_batches(spark: SparkSession, path: str) -> list[int]:
    return _committed(spark, path, BATCH_PREFIX, batch_path)


def read_changes(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest committed base (its rows tagged with the batch it covers) and all later batches."""
    full = StructType(schema.fields + [StructField(BATCH_COLUMN, LongType(), True)])
    bases = _committed(spark, path, BASE_PREFIX, base_path)
    upto = bases[-1] if bases else -1
    parts = []
    if bases:
        parts.append(spark.read.schema(schema).parquet(base_path(path, upto))
                     .withColumn(BATCH_COLUMN, F.lit(upto).cast("bigint")))
    later = [b for b in committed_batches(spark, path) if b > upto]
    if later:
        parts.append(spark.read.schema(full).option("basePath", path)
                     .parquet(*[batch_path(path, b) for b in later]).select(*full.names))
    if not parts:
        return spark.createDataFrame([], full)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def compact(spark: SparkSession, path: str, schema: StructType,
            merge: Callable[[DataFrame], DataFrame]) -> int | None:
    """Write the merged rows of every committed entry as a base snapshot; returns the batch it covers.

    ``merge`` turns the log rows (with ``batch_id``) into one row per key with
    the columns of ``schema``. Run it while no micro-batch is being written,
    for instance between triggers.
    """
    batches = committed_batches(spark, path)
    if not batches:
        return None
    upto = batches[-1]
    merged = merge(read_changes(spark, path, schema).filter(F.col(BATCH_COLUMN) <= upto))
    merged.select(*schema.names).write.mode("overwrite").parquet(base_path(path, upto))
    return upto
