"""Token ids as ORC files in document order: run-length encoded, indexed and with Bloom filters on the ids."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from strata.llm.tasks import TASK_SLICE_BYTES, column
from strata.llm.text import text_slices
from strata.llm.tokenizer import library_encoder, read_definition
from strata.session import scratch_path, ship_library


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, id_column: str = "doc_id",
                      text_column: str = "text", stripe_mb: int = 16, index_rows: int = 1000) -> str:
    """Tokenize every whole text, append ``end_id``, and write the ids in ascending document order.

    The table is dealt by ranges of the id (Spark samples it for even ranges),
    so file after file holds the next documents. ORC run-length encodes the
    integers, keeps the range of ids of every stripe and of every
    ``index_rows`` rows, and a Bloom filter on the id, so a reader can take
    single stripes or skip those without a wanted document. Each row also
    holds ``part`` and ``start_in_part``; :func:`read_token_files` turns them
    into positions over all documents. Null ids come first, and rows with the
    same id follow each other in the order of their text. ``path`` must not exist.
    An empty table gives files without rows.
    """
    definition = read_definition(tokenizer_path)
    ship_library(docs.sparkSession)
    schema = StructType([StructField(id_column, docs.schema[id_column].dataType), *StructType.fromDDL(
        "part int, start_in_part long, n_tokens int, ids array<int>").fields])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = library_encoder(definition), 0
        for part in text_slices(batches, "text", TASK_SLICE_BYTES):
            ids, begin = encoder.encode(part.column("text"))
            ids = np.insert(ids, begin[1:], end_id).astype(np.int32)
            begin = begin + np.arange(len(begin))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("part"), pa.array(before + begin[:-1]),
                 pa.array(np.diff(begin).astype(np.int32)), pa.ListArray.from_arrays(begin.astype(np.int32), ids)],
                schema.names)
            before += int(begin[-1])

    ordered = docs.select(column(id_column).alias("id"), column(text_column).cast("string").alias("text")) \
        .repartitionByRange("id").sortWithinPartitions("id", "text").withColumn("part", F.spark_partition_id())
    ordered.mapInArrow(run, schema).write.option("compression", "zstd") \
        .option("orc.bloom.filter.columns", id_column).option("orc.stripe.size", stripe_mb << 20) \
        .option("orc.row.index.stride", index_rows).orc(path)
    return path


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of :func:`write_token_files` with ``start``: the tokens of all documents before each."""
    rows = spark.read.orc(path)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    # One row for each file that was written, so the running total is small and so is what is sent to the tasks.
    before = sizes.select("part", F.coalesce(F.sum("size").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(before), "part").withColumn("start", F.col("before") + F.col("start_in_part")) \
        .drop("part", "before", "start_in_part")


def token_digests(tokens: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Id, ``start``, ``n_tokens`` and ``ids_crc32`` (unsigned, of little-endian unsigned 32-bit ids) of each row."""
    schema = StructType([StructField(id_column, tokens.schema[id_column].dataType), *StructType.fromDDL(
        "start long, n_tokens long, ids_crc32 long").fields])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            flat, at = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("start"), pa.array(np.diff(at).astype(np.int64)),
                                              pa.array(sums, pa.int64())], schema.names)

    return tokens.select(column(id_column).alias("id"), "start", "ids").mapInArrow(run, schema)


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the tokens of all documents under the shared work folder, read them back and return their digests."""
    path = write_token_files(spark.read.parquet(f"{root}/documents.parquet"), scratch_path(spark, "token-files"),
                             os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_digests(read_token_files(spark, path))
