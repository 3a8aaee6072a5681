"""Table mutations as pure DataFrame transformations.

Parquet tables do not support row-level UPDATE, DELETE or MERGE, and a layer
is never rewritten in place, so each mutation returns a new DataFrame that the
caller writes to the next layer's location.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is TRUE; rows where it is FALSE or NULL stay."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def delete_exists(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Remove rows that have a match in ``other`` on all ``on`` columns (NULL never matches)."""
    return df.join(other.select(*on), list(on), "left_anti")


def update_set(df: DataFrame, assignments: Mapping[str, Column]) -> DataFrame:
    """Rewrite columns on every row; every expression reads the row's old values."""
    return df.withColumns(dict(assignments))


def add_column(df: DataFrame, name: str, data_type: str, expr: Column | None = None) -> DataFrame:
    """Append a nullable column of ``data_type``, backfilled with ``expr`` (NULL when omitted)."""
    value = F.lit(None) if expr is None else expr
    return df.withColumn(name, value.cast(data_type))


def merge_update(df: DataFrame, source: DataFrame, on: Sequence[str],
                 assignments: Mapping[str, str]) -> DataFrame:
    """MERGE with only ``WHEN MATCHED THEN UPDATE``.

    ``assignments`` maps a target column to a source column. A matched row
    takes the source value even when it is NULL; unmatched rows stay as they
    are. A target row matched by more than one source row fails the job, as a
    MERGE does. The source is reduced to one row per key before the join, so
    the join cannot multiply target rows.
    """
    on = list(on)
    src_cols = list(dict.fromkeys(assignments.values()))
    reduced = source.groupBy(*on).agg(
        F.count(F.lit(1)).alias("__merge_sources"),
        *[F.first(c, ignorenulls=False).alias(f"__merge_{c}") for c in src_cols],
    )
    joined = df.join(reduced, on, "left")
    matched = joined["__merge_sources"].isNotNull()
    duplicate = joined["__merge_sources"] > 1
    updates = {}
    for target, src in assignments.items():
        new_value = F.when(duplicate, F.raise_error(F.lit(
            "merge source has more than one row for a target key"))).otherwise(F.col(f"__merge_{src}"))
        updates[target] = F.when(matched, new_value).otherwise(F.col(target)).cast(df.schema[target].dataType)
    return joined.withColumns(updates).select(*df.columns)
