"""Readers and writers.

Raw extracts are read with their declared schema, never inferred. Layers are
written as Parquet, each to its own folder, with overwrite semantics so that a
rerun replaces what an interrupted run left behind.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from strata.sources.schemas import RAW_SCHEMAS

#: Holds every amount with up to 18 decimal places, so that digits beyond a column's own scale can be seen.
WIDE_DECIMAL = DecimalType(38, 18)


def exact_cast(value: Column, source: DataType, target: DataType) -> Column:
    """Cast a column, failing on a value that the cast would round or cut.

    ANSI casts already fail on overflow and on malformed text, but they round
    ``10.005`` to ``10.01``, turn ``1.7`` into ``1`` and drop the time of day.
    """
    cast = value.cast(target)
    if isinstance(target, DateType) and isinstance(source, (StringType, TimestampType, TimestampNTZType)):
        full = value.cast(TimestampNTZType()) if isinstance(source, StringType) else value
    elif isinstance(target, (DecimalType, IntegralType)) and isinstance(source, StringType):
        full = value.cast(WIDE_DECIMAL)
    elif isinstance(target, NumericType) and isinstance(source, FractionalType) and source != target:
        full = value
    else:
        return cast
    back = cast.cast(source) if full is value else cast.cast(
        TimestampNTZType() if isinstance(target, DateType) else WIDE_DECIMAL)
    message = F.concat(F.lit(f"does not fit {target.simpleString()} exactly: "), value.cast("string"))
    return F.when(back.eqNullSafe(full), cast).otherwise(F.raise_error(message).cast(target))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns, in order, with the declared types.

    Parquet files may carry narrower or wider physical types (int vs bigint);
    a value that its column's type cannot hold exactly fails the read.
    """
    by_lower = {name.lower(): name for name in df.columns}
    missing = [f.name for f in schema.fields if f.name not in by_lower]
    if missing:
        raise ValueError(f"columns {missing} are missing; found {df.columns}")
    return df.select(*[exact_cast(df[by_lower[f.name]], df.schema[by_lower[f.name]].dataType, f.dataType).alias(f.name)
                       for f in schema.fields])


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw extract stored as ``{root}/{name}.parquet`` with its declared schema."""
    schema = RAW_SCHEMAS[name]
    return conform_to_schema(spark.read.parquet(os.path.join(root, f"{name}.parquet")), schema)


def read_raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All six raw extracts under ``root``."""
    return {name: read_raw(spark, root, name) for name in RAW_SCHEMAS}


# The CSV reader reports an unquoted empty field as this value, so that it can
# be told apart from a quoted empty string and turned into NULL.
NULL_SENTINEL = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType, line_breaks: bool = False) -> DataFrame:
    """Read a comma-separated extract with a header row and an explicit schema.

    Values are kept exactly: padding is not trimmed, an empty unquoted field
    is NULL while a quoted empty field (``""``) stays an empty string, and a
    value that its column type cannot hold exactly fails the read. Line
    endings may be LF or CRLF. With ``line_breaks``, values may hold line breaks;
    each file is then read by one task, and its lines must end in LF.
    """
    wide = StructType([StructField(f.name, WIDE_DECIMAL if isinstance(f.dataType, DecimalType) else f.dataType)
                       for f in schema.fields])
    df = (
        spark.read.option("header", True)
        .option("mode", "FAILFAST")
        .option("nullValue", NULL_SENTINEL)
        .option("emptyValue", "")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("enforceSchema", False)
        .options(**({"multiLine": True, "lineSep": "\n"} if line_breaks else {}))
        .schema(wide)
        .csv(path)
    )
    return conform_to_schema(df, schema)


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> str:
    """Write a table as CSV files with a header each, in the form that :func:`read_csv` reads with ``line_breaks``.

    NULL is an empty field and empty text a quoted one. The files are compressed
    (gzip) and end in ``.csv.gz``. The folder must be new.
    """
    df.write.option("header", True).option("escape", '"').option("nullValue", "").option("emptyValue", '""') \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("lineSep", "\n") \
        .option("dateFormat", "yyyy-MM-dd").option("maxRecordsPerFile", rows_per_file).option("compression", "gzip").csv(path)
    return path


def table_scan(spark: SparkSession, name_or_path: str) -> DataFrame:
    """``SELECT *`` from a registered table or view, or from a Parquet folder."""
    if os.path.sep in name_or_path or "://" in name_or_path:
        return spark.read.parquet(name_or_path)
    return spark.table(name_or_path)


def create_view(df: DataFrame, name: str) -> DataFrame:
    """Register a DataFrame as a temporary view and return the view's scan."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def cluster_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Deal rows by ranges of ``columns`` and sort them, so that each file written holds neighbouring values.

    Readers that filter by the first column then skip most files and row groups
    by their statistics. Further columns split a value that many rows share.
    """
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)


def write_layer(df: DataFrame, path: str, partition_by: list[str] | None = None, overwrite: bool = True) -> str:
    """Write a table to its own folder.

    Layer tables are replaced by a rerun (``overwrite``); with
    ``overwrite=False`` an existing folder makes the write fail instead.
    Zstandard makes the files about a fifth smaller than Spark's default codec.
    """
    writer = df.write.mode("overwrite" if overwrite else "errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_layer(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a table written by :func:`write_layer`."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
