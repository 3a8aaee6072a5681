"""Approximate aggregates for dashboards at large scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, min_share: float, count_col: str = "lines_estimate") -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their row counts.

    One scan: counts are combined map-side, so each task ships at most one
    row per distinct key it saw, and the total is summed from the per-key
    counts through a scalar subquery instead of a second scan of the input.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    total = counts.select(F.sum(count_col)).scalar()
    return counts.filter(F.col(count_col) >= F.lit(min_share) * total)


def approx_quantiles(df: DataFrame, groups: list[str], value: str, probabilities: list[float],
                     names: list[str], accuracy: int = 10_000) -> DataFrame:
    """Per-group approximate quantiles (Greenwald-Khanna sketches merged across tasks) and the exact count.

    Each returned value is an actual value of the group whose rank is within
    ``n / accuracy`` of the requested rank.
    """
    sketch = F.percentile_approx(value, probabilities, accuracy)
    agg = df.filter(F.col(value).isNotNull()).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("lines"), sketch.alias("__q"))
    value_type = df.schema[value].dataType.simpleString()
    return agg.select(*groups, "lines",
                      *[F.col("__q")[i].cast(value_type).alias(n) for i, n in enumerate(names)])
