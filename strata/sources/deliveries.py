"""Loading CSV deliveries that may hold records which do not fit.

Good records land in the bronze layer exactly as written. All others are put
aside whole, with their original text, instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType, StructField, StructType

from strata.functions.dates import ISO_PATTERN
from strata.sources.tables import NULL_SENTINEL, WIDE_DECIMAL, read_layer, write_layer

PARSE = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "__bad", "quote": '"', "escape": '"', "nullValue": NULL_SENTINEL,
         "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "multiLine": "true"}


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files as text (``record``), without the header line of each file.

    A line break belongs to a value if an odd number of quotes stands before it
    in the file. Files are read in blocks by many tasks: quotes are counted per
    block, so each block knows how it begins. Only the lines of records with
    line breaks are then put together.
    """
    text = F.col("value")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), (F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))).alias("quotes"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each block of a file.
    blocks = lines.groupBy("file", "block").agg(F.sum("quotes").alias("n")) \
        .select("file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before_block"))
    in_block = Window.partitionBy("file", "block").orderBy("line")
    before = F.coalesce(F.sum("quotes").over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = lines.withColumns({"before": before, "nth": F.row_number().over(in_block)}).join(F.broadcast(blocks), ["file", "block"]) \
        .filter((F.col("block") > 0) | (F.col("nth") > 1)) \
        .withColumn("inside", (F.col("before_block") + F.col("before")) % 2).withColumn("broken", (F.col("inside") + F.col("quotes")) % 2)
    whole = placed.filter("inside = 0 and broken = 0").select(F.col("value").alias("record"))
    number = F.count_if(F.col("inside") == 0).over(Window.partitionBy("file").orderBy("block", "line"))
    joined = placed.filter("inside = 1 or broken = 1").withColumn("number", number).groupBy("file", "number") \
        .agg(F.sort_array(F.collect_list(F.struct("block", "line", "value"))).alias("parts")) \
        .select(F.array_join(F.col("parts.value"), "\n").alias("record"))
    return whole.union(joined).select(F.regexp_replace("record", "\r$", "").alias("record")).filter("record <> ''")


def exact_value(text: Column, target: DataType) -> Column:
    """Text as a value of the type, or NULL if the type cannot hold exactly what is written."""
    if isinstance(target, StringType):
        return text
    if isinstance(target, DateType):
        return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, ISO_PATTERN))
    if isinstance(target, (IntegralType, DecimalType)):
        value = text.try_cast(target)
        return F.when(text.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z") & (value.cast(WIDE_DECIMAL) == text.try_cast(WIDE_DECIMAL)), value)
    raise ValueError(f"{target.simpleString()} is not supported in CSV deliveries")


def parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Add to each ``record`` its values by ``schema`` and whether all of them fit (``fits``).

    An empty field without quotes is NULL, and one with quotes is empty text.
    """
    texts = StructType([*(StructField(f.name, StringType()) for f in schema.fields), StructField("__bad", StringType())])
    parsed = records.withColumn("__values", F.from_csv("record", texts.simpleString()[7:-1].replace(":", " "), PARSE))
    fits = F.col("__values.__bad").isNull()
    values = {}
    for f in schema.fields:
        text = F.col("__values")[f.name]
        values[f.name] = exact_value(text, f.dataType)
        fits = fits & (text.isNull() | values[f.name].isNotNull())
    return parsed.withColumns(values | {"fits": fits}).drop("__values")


def load_delivery(spark: SparkSession, path: str, schema: StructType, bronze: str, quarantine: str) -> DataFrame:
    """Load CSV files with a header line into the folder ``bronze`` and return the table.

    Records with a value that its type cannot hold, or with too few or too many
    fields, go to the folder ``quarantine`` as text. Both folders must be new.
    """
    parsed = parse_records(csv_records(spark, path), schema)
    write_layer(parsed.filter(~F.col("fits")).select("record"), quarantine, overwrite=False)
    write_layer(parsed.filter("fits").select(schema.names), bronze, overwrite=False)
    return read_layer(spark, bronze)
