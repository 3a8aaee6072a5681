"""Packing documents into training sequences of a fixed length with the best-two-fit rule."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from strata.llm.tasks import TASK_SLICE_BYTES, column
from strata.llm.text import text_slices
from strata.llm.tokenizer import library_encoder, read_definition
from strata.session import ship_library, work_root

#: Pieces packed by one task. Each task leaves at most a few sequences with room to spare.
PIECES_PER_TASK = 131_072


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize every whole text, append ``end_id``, and cut only what is longer than ``length``.

    Returns one row per piece: the id, ``piece`` (from 0), ``start`` (tokens of
    the document before it), ``length`` and ``ids_crc32`` (unsigned, of its ids
    as little-endian unsigned 32-bit integers). A null text counts as empty
    and gives one piece with the end id alone.
    """
    definition, size = read_definition(tokenizer_path), length
    ship_library(docs.sparkSession)
    schema = StructType([StructField(id_column, docs.schema[id_column].dataType), *StructType.fromDDL(
        "piece int, start long, length long, ids_crc32 long").fields])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(definition)
        end = np.array([end_id], "<u4")
        for part in text_slices(batches, "text", TASK_SLICE_BYTES):
            ids, begin = encoder.encode(part.column("text"))
            rows = []
            for row, (a, b) in enumerate(pairwise(begin.tolist())):
                own = np.concatenate([ids[a:b], end]).astype("<u4", copy=False)
                rows += [(row, k, s, min(size, len(own) - s), zlib.crc32(own[s:s + size]))
                         for k, s in enumerate(range(0, len(own), size))]
            row, *found = np.array(rows, np.int64).T
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(row)), pa.array(found[0].astype(np.int32)), *map(pa.array, found[1:])],
                schema.names)

    return docs.select(column(id_column).alias("id"), column(text_column).cast("string").alias("text")) \
        .mapInArrow(run, schema)


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack items into bins: the bin of each item, and its offset there.

    A bin is filled greedily with the longest item that still fits. Then its
    shortest item gives way to two unpacked items if they fill the room that
    it leaves more tightly. Items are never longer than ``capacity``.
    """
    left = np.bincount(lengths, minlength=capacity + 1).tolist()
    there = sum(1 << n for n, c in enumerate(left) if c)  # bit n: an item of length n is unpacked
    placed: list[int] = []
    sizes: list[int] = []

    def take(n: int) -> None:
        nonlocal there
        left[n] -= 1
        if not left[n]:
            there ^= 1 << n

    def longest(most: int) -> int:
        return (there & ((2 << most) - 1)).bit_length() - 1

    while there:
        items, gap = [], capacity
        while gap >= 0 and (n := longest(gap)) >= 0:
            take(n)
            items.append(n)
            gap -= n
        if gap and there:
            short, room = items[-1], gap + items[-1]
            best, pair = short, None
            first = longest(room)
            while first >= 0 and 2 * first >= best:
                left[first] -= 1
                if not left[first]:
                    there ^= 1 << first
                second = longest(min(first, room - first))
                if not left[first]:
                    there ^= 1 << first
                left[first] += 1
                if second >= 0 and first + second > best:
                    best, pair = first + second, (first, second)
                    if best == room:
                        break
                first = longest(first - 1) if first else -1
            if pair:
                items.pop()
                left[short] += 1
                there |= 1 << short
                take(pair[0])
                take(pair[1])
                items += pair
        placed += items
        sizes.append(len(items))
    order = np.array(placed, np.int64)
    bins = np.repeat(np.arange(len(sizes)), sizes)
    ends = np.cumsum(order)
    first = np.cumsum(sizes) - np.array(sizes, np.int64)
    offsets = ends - order - np.repeat((ends - order)[first] if len(order) else order, sizes)
    # Items of one length are alike: the k-th placed item of a length is the k-th of the input.
    ours, theirs = np.argsort(lengths, kind="stable"), np.argsort(order, kind="stable")
    bin_of, offset_of = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
    bin_of[ours], offset_of[ours] = bins[theirs], offsets[theirs]
    return bin_of, offset_of


def pack_pieces(pieces: DataFrame, capacity: int = 2048, length_column: str = "length",
                pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Assign every piece a sequence and a place there (``sequence_id``, ``offset``, both long).

    Pieces are dealt evenly to tasks, whatever their keys, and each task packs
    its share, so that no task grows with the table. The rows are checkpointed
    first: a repeated task then finds the same share.
    """
    work_root(pieces.sparkSession)
    ship_library(pieces.sparkSession)
    fixed = pieces.checkpoint()
    groups = max(1, -(-fixed.count() // pieces_per_task))
    schema = StructType([*pieces.schema.fields, *StructType.fromDDL("sequence_id long, offset long").fields])

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_two_fit(rows[length_column].to_numpy(np.int64), capacity)
        return rows.drop(columns="__group").assign(sequence_id=(int(key[0]) << 32) + bins, offset=offsets)

    return fixed.withColumn("__group", F.monotonically_increasing_id() % groups).groupBy("__group") \
        .applyInPandas(pack, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack whole documents into as few sequences of at most ``length`` tokens as the rule finds.

    Returns the rows of :func:`tokenized_pieces` with ``sequence_id`` and
    ``offset``. The pieces of a sequence follow each other without a gap from
    offset 0. An empty table gives an empty result.
    """
    return pack_pieces(tokenized_pieces(docs, tokenizer_path, length, end_id, id_column, text_column), length)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
