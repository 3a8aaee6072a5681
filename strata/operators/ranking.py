"""Ranking: top-k per group and exact positions in a global order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import work_root


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group under ``order`` (a total order gives distinct ranks).

    ``row_number() <= k`` lets Spark insert a partial ``WindowGroupLimit``
    before the shuffle, so each map task forwards at most k rows per group
    and a group holding most of the rows does not land whole in one task.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def global_positions(df: DataFrame, order: Sequence[Column], position_col: str = "position",
                     count_col: str | None = None) -> DataFrame:
    """Add each row's 1-based position in one global order, computed without a single-task window.

    The rows are range-partitioned and sorted by ``order`` (Spark's sort), each
    row is tagged with its partition and offset inside it, and the per-partition
    row counts -- one small row per partition -- give each partition's starting
    position. The sorted, tagged data is checkpointed so that both uses read
    the same rows. ``order`` must be a total order for the result to be
    deterministic. ``count_col`` optionally adds the total number of rows.
    """
    work_root(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("__mid", F.monotonically_increasing_id())
    tagged = tagged.withColumns({
        "__part": F.shiftright(F.col("__mid"), 33),
        "__offset": F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1)),
    }).drop("__mid").checkpoint(eager=True)
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    starts = sizes.select(
        "__part",
        (F.sum("__size").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__start"),
        F.sum("__size").over(Window.partitionBy(F.lit(0))).alias("__total"),
    )
    # One row per partition of the sorted data: bounded by the partition count, safe to broadcast.
    out = tagged.join(F.broadcast(starts), "__part")
    extra = {position_col: (F.coalesce(F.col("__start"), F.lit(0)) + F.col("__offset") + 1)}
    if count_col:
        extra[count_col] = F.col("__total")
    return out.withColumns(extra).drop("__part", "__offset", "__start", "__total")


def quantile_score(position: Column, total: Column, buckets: int) -> Column:
    """Score 1..buckets for the i-th of n rows: 1 + floor(buckets * (i - 1) / n)."""
    scaled = F.lit(buckets).cast("bigint") * (position - 1)
    # Exact integer floor division: subtract the remainder first, then divide.
    return (F.lit(1) + ((scaled - F.pmod(scaled, total)) / total)).cast("int")
