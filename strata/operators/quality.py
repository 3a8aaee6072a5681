"""Data-quality checks. A check returns offending rows or a profile; it never changes data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import differs_from_trim
from strata.operators.mutations import delete_exists


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL (even once) or occur on more than one row, with their row count ``n``.

    A two-phase aggregate: map-side partial counts make a hot key cheap.
    """
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            .filter((F.col("n") > 1) | F.col(key).isNull()))


def rows_with_repeated_key(df: DataFrame, key: str) -> DataFrame:
    """Every row whose non-NULL key occurs on two or more rows, columns unchanged."""
    repeated = (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") > 1).select(key))
    return df.join(repeated, key, "left_semi")


def superseded_keys(df: DataFrame, key: str, date: str) -> DataFrame:
    """(key, date) pairs that a newest-first ranking would delete literally.

    Within a key, rows are ranked by ``date`` descending with NULL dates first.
    A (key, date) pair is superseded when it equals, with plain equality, that
    of some row ranked 2 or later: every dated pair of a key that also has a
    NULL-dated row, every pair older than the key's newest date, and the newest
    date itself when it occurs more than once. Computed from aggregates rather
    than a window so that a key with very many rows is counted map-side.
    """
    per_date = (df.filter(F.col(key).isNotNull())
                .groupBy(key, date).agg(F.count(F.lit(1)).alias("_rows")))
    per_key = per_date.groupBy(key).agg(
        F.max(F.col(date).isNull().cast("int")).alias("_has_null_date"),
        F.max(date).alias("_newest"))
    return (per_date.filter(F.col(date).isNotNull()).join(per_key, key)
            .filter((F.col("_has_null_date") == 1) | (F.col(date) < F.col("_newest"))
                    | (F.col("_rows") > 1))
            .select(key, date))


def superseded_rows(df: DataFrame, key: str, date: str) -> DataFrame:
    """Rows the literal newest-first deduplication deletes (see :func:`superseded_keys`)."""
    return df.join(superseded_keys(df, key, date), [key, date], "left_semi").select(*df.columns)


def literal_dedup(df: DataFrame, key: str, date: str) -> DataFrame:
    """The input minus exactly :func:`superseded_rows`; NULL keys and NULL dates never match."""
    return delete_exists(df, superseded_keys(df, key, date), [key, date]).select(*df.columns)


def unpivot_columns(df: DataFrame, ids: Sequence[str], columns: Sequence[str],
                    name_col: str = "column_name", value_col: str = "value",
                    value_type: str = "string") -> DataFrame:
    """One row per input row and listed column, NULL values kept, in one pass over the input."""
    casted = df.select(*ids, *[F.col(c).cast(value_type).alias(c) for c in columns])
    return casted.unpivot(list(ids), list(columns), name_col, value_col)


def check_whitespace(df: DataFrame, id_col: str, columns: Sequence[str]) -> DataFrame:
    """(id, column_name, value) for values with leading or trailing spaces, all-space values included."""
    long = unpivot_columns(df, [id_col], columns)
    return long.filter(differs_from_trim("value"))


def value_counts(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, value, n) for every distinct raw value of the listed columns."""
    long = unpivot_columns(df, [], columns)
    return (long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(table_name).alias("table_name"), "column_name", "value", "n"))


def check_negative_or_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is NULL or below zero; zero passes."""
    return df.filter(F.col(column).isNull() | (F.col(column) < 0))


def check_non_positive_or_null(df: DataFrame, columns: Sequence[str], ids: Sequence[str]) -> DataFrame:
    """(ids..., column_name, value) for each listed column whose value is NULL or <= 0."""
    long = unpivot_columns(df, ids, columns, value_type=df.schema[columns[0]].dataType.simpleString())
    return long.filter(F.col("value").isNull() | (F.col("value") <= 0))


def repeated_values(df: DataFrame, key: str) -> DataFrame:
    """Key values occurring on more than one row, with their count ``versions``."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("versions"))
            .filter(F.col("versions") > 1))


def check_future_dates(df: DataFrame, column: str, as_of: str | None = None) -> DataFrame:
    """Rows whose date lies after ``as_of`` (today when omitted); NULL and ``as_of`` itself pass."""
    bound: Column = F.current_date() if as_of is None else F.to_date(F.lit(as_of))
    return df.filter(F.col(column) > bound)


def check_derived_key(df: DataFrame, key: str, prefix: str, id_col: str) -> DataFrame:
    """Rows whose key is not ``prefix`` followed by the id's digits (NULL-safe), with the expected key."""
    expected = F.concat(F.lit(prefix), F.col(id_col).cast("string"))
    return (df.withColumn("expected_key", expected)
            .filter(~F.col(key).eqNullSafe(F.col("expected_key"))))


def exact_duplicates(df: DataFrame, copies_col: str = "copies") -> DataFrame:
    """Distinct rows (NULLs equal) occurring two or more times, with their number of copies.

    Rows are first counted by a hash, which takes much less memory than whole
    rows. Only rows whose hash occurs again are then compared in full. The
    hashes that occur again are the side held in memory, so nothing is sorted.
    """
    value = F.xxhash64(*df.columns)
    again = (df.select(value.alias("__again")).groupBy("__again").agg(F.count(F.lit(1)).alias("__n"))
             .filter("__n > 1").select("__again").hint("shuffle_hash"))
    return (df.join(again, value == F.col("__again"), "left_semi")
            .groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies_col))
            .filter(F.col(copies_col) > 1))


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, position, data_type, rows, nulls), one row per column, in one scan.

    All counts come from a single aggregate over the table; the per-column
    rows are then produced by ``stack`` on that one-row result.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(F.col(f.name).isNull()).alias(f"__nulls_{i}") for i, f in enumerate(fields)])
    args = []
    for i, f in enumerate(fields):
        args += [F.lit(f.name), F.lit(i + 1), F.lit(f.dataType.simpleString()), F.col(f"__nulls_{i}")]
    stacked = counts.select(F.col("__rows"), F.stack(F.lit(len(fields)), *args))
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        F.col("col0").alias("column_name"),
        F.col("col1").cast("int").alias("position"),
        F.col("col2").alias("data_type"),
        F.col("__rows").cast("bigint").alias("rows"),
        F.col("col3").cast("bigint").alias("nulls"),
    )
