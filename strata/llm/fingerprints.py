"""Document fingerprints by one-permutation MinHash over word shingles."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from strata.llm.tasks import TASK_SLICE_BYTES, column
from strata.llm.text import mix, text_slices, windows, words
from strata.session import ship_library

SHINGLE_WORDS = 5
BINS = 512
BITS = 4


def bin_minima(texts: pa.Array, bins: int = BINS, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of each text as one row of ``bins`` small numbers; texts without words have only zeros.

    Every shingle is hashed once. The top bits of the hash choose a bin, which
    keeps its smallest hash. An empty bin takes that of a filled one, found by
    a fixed random walk that is the same for all documents (optimal
    densification). Of each bin's hash, mixed with the bin's number so that
    copies do not agree by chance together, the low bits are returned.
    """
    hashes, begin = windows(words(texts), shingle_words)
    shift = np.uint64(64 - bins.bit_length() + 1)
    owner, smallest = [], []
    for i, (a, b) in enumerate(zip(begin[:-1].tolist(), begin[1:].tolist(), strict=True)):
        if b > a:
            own = np.sort(hashes[a:b])
            where = own >> shift
            first = own[np.concatenate([[True], where[1:] != where[:-1]])]
            smallest.append(first)
            owner.append(np.full(len(first), i))
    out = np.zeros((len(texts), bins), np.uint64)
    if not owner:
        return out.astype(np.uint8)
    rows, kept = np.concatenate(owner), np.concatenate(smallest)
    filled = np.zeros((len(texts), bins), bool)
    at = (kept >> shift).astype(np.int64)
    filled[rows, at] = True
    out[rows, at] = kept
    row, empty = np.nonzero(~filled & filled.any(axis=1)[:, None])
    step = 0
    while len(row):
        step += 1
        source = (mix((empty.astype(np.uint64) << np.uint64(32)) + np.uint64(step)) >> shift).astype(np.int64)
        found = filled[row, source]
        out[row[found], empty[found]] = out[row[found], source[found]]
        row, empty = row[~found], empty[~found]
    low = mix(out + np.arange(bins, dtype=np.uint64)) & np.uint64((1 << BITS) - 1)
    return np.where(filled.any(axis=1)[:, None], low, np.uint64(0)).astype(np.uint8)


def pack_bits(values: np.ndarray) -> list[str]:
    """Rows of 4-bit numbers as hexadecimal text, two numbers a byte."""
    return [row.tobytes().hex() for row in (values[:, ::2] << 4 | values[:, 1::2])]


def likeness(a: np.ndarray, b: np.ndarray, empty_a: np.ndarray, empty_b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of fingerprints, corrected for numbers that agree by chance.

    Texts without words are alike to each other (1) and to nothing else (0).
    """
    chance = 2.0 ** -BITS
    estimate = np.clip(((a == b).mean(axis=1) - chance) / (1 - chance), 0, 1)
    return np.where(empty_a | empty_b, (empty_a & empty_b).astype(float), estimate)


def with_next_document(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents in order, with the one that follows at hand in every partition.

    Columns ``id``, ``text`` and ``turn``. A partition holds a range of ids
    (``turn`` 0), sorted, and after it the first document of the next range
    (``turn`` 1). After the last range comes the first document of all. Only
    the first id of every range goes through the driver, and only these
    documents are held twice.
    """
    spark = docs.sparkSession
    chosen = docs.select(column(id_column).alias("id"), column(text_column).cast("string").alias("text"))
    # A stated number of ranges is kept as it is: ids alone are small, and would be gathered in a single range.
    wide = int(spark.conf.get("spark.sql.shuffle.partitions"))
    first = [r[0] for r in chosen.select("id").repartitionByRange(wide, "id").groupBy(F.spark_partition_id())
             .agg(F.min("id")).select("min(id)").sort("min(id)").collect()]
    ranges = max(1, len(first))
    edges = pd.Series(first[1:] if first[:1] == [None] else first)
    shift = ranges - len(edges)

    @F.pandas_udf("array<int>")
    def parts(ids: pd.Series) -> pd.Series:
        at = np.searchsorted(edges, ids.fillna(edges.iloc[0]) if len(edges) else np.zeros(len(ids)), "right") - 1 + shift
        at = np.where(ids.isna(), 0, at)
        starts = ids.isin(edges) | (ids.isna() & bool(shift))
        return pd.Series([[p, (p - 1) % ranges] if s else [p] for p, s in zip(at.tolist(), starts, strict=True)])

    ship_library(spark)
    return chosen.select("id", "text", F.posexplode(parts("id")).alias("turn", "part")) \
        .repartitionById(ranges, F.col("part")).sortWithinPartitions("turn", "id", "text").select("id", "text", "turn")


def fingerprint_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every whole text and an edited form of it, and compare them.

    The edited text has the last quarter of its code points replaced by the
    first as many of the next document in ascending id order (the first
    document follows the last). A fingerprint holds 512 numbers of 4 bits.

    Returns one row per input row: the id, ``n_chars`` (code points),
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint`` (hexadecimal),
    ``near_edited`` and ``near_next`` (estimated similarity of the text to its
    edited form and to the next document). A null text counts as empty. Null
    ids come first; rows with the same id follow in the order of their text.
    """
    schema = StructType([StructField(id_column, docs.schema[id_column].dataType), *StructType.fromDDL(
        "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double").fields])

    def compare(ids: list, texts: list[str], marks: np.ndarray, blank: np.ndarray) -> pa.RecordBatch:
        """Rows for all documents but the last, which is only the next one of its predecessor."""
        cuts = [len(t) // 4 for t in texts[:-1]]
        edited = [t[:len(t) - n] + after[:n] for t, after, n in zip(texts, texts[1:], cuts, strict=False)]
        column_ = pa.array(edited, pa.large_string())
        changed, none = bin_minima(column_), np.diff(words(column_).first) == 0
        return pa.RecordBatch.from_arrays([
            ids, pa.array([len(t) for t in texts[:-1]], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
            pa.array(pack_bits(marks[:-1])), pa.array(pack_bits(changed)),
            pa.array(likeness(marks[:-1], changed, blank[:-1], none)),
            pa.array(likeness(marks[:-1], marks[1:], blank[:-1], blank[1:]))], schema.names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None
        for part in text_slices(batches, "text", TASK_SLICE_BYTES):
            own = int((part.column("turn").to_numpy() == 0).sum())
            part = part.slice(0, min(own + 1, part.num_rows))
            texts, ids = part.column("text"), part.column("id")
            marks, blank = bin_minima(texts), np.diff(words(texts).first) == 0
            ids, texts = ids.slice(0, own), texts.to_pylist()
            if held:
                ids = pa.concat_arrays([held[0], ids])
                texts, marks, blank = [held[1], *texts], np.vstack([held[2], marks]), np.append(held[3], blank)
            yield compare(ids.slice(0, len(texts) - 1), texts, marks, blank)
            if len(ids) < len(texts):
                return
            held = ids.slice(len(ids) - 1), texts[-1], marks[-1:], blank[-1]

    return with_next_document(docs, id_column, text_column).mapInArrow(run, schema)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of their edited forms."""
    return fingerprint_documents(spark.read.parquet(f"{root}/documents.parquet"))
