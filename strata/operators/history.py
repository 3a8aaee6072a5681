"""Validity history of versioned rows (type-2 dimensions)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.joins import spread_keys
from strata.session import work_root


def _segments(df: DataFrame, key: str, order: Sequence[str], partitions: int | None) -> DataFrame:
    """Rows range-partitioned by (key, order) and tagged with their partition, checkpointed.

    Range partitioning splits a key with very many rows over several
    partitions; each (key, partition) pair is a segment of the key's ordered
    rows. The checkpoint fixes the tagging, so every later use agrees.
    """
    work_root(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (df.repartitionByRange(n, key, *order).withColumn("__seg", F.spark_partition_id())
            .checkpoint(eager=True))


def shift_within_key(df: DataFrame, key: str, order: Sequence[str], value: str, out: str,
                     offset: int = 1, partitions: int | None = None) -> DataFrame:
    """Add the ``value`` of the next (``offset=1``) or previous (``offset=-1``) row of the same key.

    Rows of a key are taken in ascending ``order`` (a total order within the
    key). No key is processed in one task: rows are shifted within segments of
    a range partitioning, and the first/last row of each segment takes its
    neighbour from a table with one row per segment, where a key has at most
    one row per partition.
    """
    if offset not in (1, -1):
        raise ValueError("offset must be 1 or -1")
    shift = F.lead if offset == 1 else F.lag
    seg = _segments(df, key, order, partitions)
    within = Window.partitionBy(key, "__seg").orderBy(*order)
    local = seg.withColumns({
        "__local": shift(F.col(value)).over(within),
        "__edge": shift(F.lit(1)).over(within).isNull(),
    })
    edge_row = F.struct(*[F.col(c) for c in order], F.col(value).alias("__v"))
    edge_agg = F.min(edge_row) if offset == 1 else F.max(edge_row)
    edges = seg.groupBy(key, "__seg").agg(edge_agg.alias("__edge_row"))
    # At most one row per key and partition: a bounded window per key.
    across = Window.partitionBy(key).orderBy("__seg")
    neighbours = edges.select(
        F.col(key).alias("__key"), F.col("__seg").alias("__nseg"),
        shift(F.col("__edge_row.__v")).over(across).alias("__neighbour"))
    cond = local[key].eqNullSafe(neighbours["__key"]) & (local["__seg"] == neighbours["__nseg"])
    joined = local.join(neighbours, cond, "left")
    result: Column = F.when(F.col("__edge"), F.col("__neighbour")).otherwise(F.col("__local"))
    return joined.withColumn(out, result).select(*df.columns, out)


def last_known_value(df: DataFrame, key: str, order: Sequence[str], value: str, out: str,
                     partitions: int | None = None) -> DataFrame:
    """Add the nearest non-NULL ``value`` among the same and the earlier rows of the key (NULL if there is none).

    Works on segments as :func:`shift_within_key` does: a row without one in
    its own segment takes the last known value of the segments before.
    """
    seg = _segments(df, key, order, partitions)
    within = Window.partitionBy(key, "__seg").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = seg.withColumn("__local", F.last(value, ignorenulls=True).over(within))
    ends = seg.filter(F.col(value).isNotNull()).groupBy(key, "__seg") \
        .agg(F.max(F.struct(*order, F.col(value).alias("__v"))).alias("__end"))
    all_segments = seg.select(key, "__seg").distinct().join(
        ends.select(F.col(key).alias("__key"), F.col("__seg").alias("__eseg"), "__end"),
        F.col(key).eqNullSafe(F.col("__key")) & (F.col("__seg") == F.col("__eseg")), "left")
    before = Window.partitionBy("__bkey").orderBy("__bseg").rowsBetween(Window.unboundedPreceding, -1)
    carried = all_segments.select(F.col(key).alias("__bkey"), F.col("__seg").alias("__bseg"), "__end") \
        .withColumn("__carried", F.last("__end.__v", ignorenulls=True).over(before))
    joined = local.join(carried, F.col(key).eqNullSafe(F.col("__bkey")) & (F.col("__seg") == F.col("__bseg")), "left")
    return joined.withColumn(out, F.coalesce("__local", "__carried")).select(*df.columns, out)


def rebuild_validity(df: DataFrame, key: str, start: str, end: str, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Overwrite ``end`` with the next version's start minus one day; NULL on the last version.

    Versions of a key are ordered by ``start`` then ``tie_breakers``. The
    result is gap-free with exactly one open version per key, and a key with
    very many versions is spread over many tasks (see :func:`shift_within_key`).
    """
    shifted = shift_within_key(df.drop(end), key, [start, *tie_breakers], start, "__next_start", 1)
    with_end = shifted.withColumn(end, F.date_sub(F.col("__next_start"), 1))
    return with_end.select(*[c if c != end else end for c in df.columns])


def previous_value(df: DataFrame, key: str, order: Sequence[str], value: str, out: str) -> DataFrame:
    """Add the preceding row's ``value`` within ``key`` under ``order`` (NULL for the first)."""
    return shift_within_key(df, key, order, value, out, -1)


def point_in_time_lookup(facts: DataFrame, versions: DataFrame, fact_key: str, version_key: str,
                         fact_date: str, start: str, end: str, take: Sequence[str]) -> DataFrame:
    """Attach to each fact row the version whose ``[start, end]`` contains the fact's date.

    ``end`` NULL means open. Validity periods must not overlap, so at most one
    version matches and every fact row appears exactly once (left join). This
    is an equi-join on the key with the range as a join condition; the facts
    of frequent keys are spread over all tasks.
    """
    v = versions.select(F.col(version_key).alias("__pit_key"), F.col(start).alias("__pit_start"),
                        F.col(end).alias("__pit_end"), *[F.col(c).alias(f"__pit_{c}") for c in take])
    left, right, same_key = spread_keys(facts, v, fact_key, "__pit_key")
    day = left[fact_date]
    joined = left.join(right, same_key & (right["__pit_start"] <= day) & (right["__pit_end"].isNull() | (day <= right["__pit_end"])),
                       "left")
    return joined.select(*[left[c] for c in facts.columns], *[F.col(f"__pit_{c}").alias(c) for c in take])
