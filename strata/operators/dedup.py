"""Keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.mutations import delete_where


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order``.

    Written as ``row_number() = 1`` so that Spark plans a partial
    ``WindowGroupLimit`` before the shuffle: every map task already keeps only
    its best row per key, which makes a key holding a large share of the rows
    cheap to deduplicate.
    """
    rn = "__keep_first_rn"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


def keep_latest(df: DataFrame, key: str, date: str) -> DataFrame:
    """One row per non-NULL key: the latest ``date`` wins, NULL dates count as oldest.

    Ties are broken by the remaining columns in schema order, ascending,
    NULLs last, so the choice does not depend on input order. Rows with a NULL
    key are dropped first; otherwise they would all meet in one window
    partition.
    """
    rest = [c for c in df.columns if c not in (key, date)]
    order = [F.col(date).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in rest]
    return keep_first(delete_where(df, F.col(key).isNull()), [key], order)
