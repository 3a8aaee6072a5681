"""Near-duplicate documents: b-bit MinHash finds candidates, full shingle sets confirm them."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tasks import TASK_SLICE_BYTES, column, per_text
from strata.llm.text import mix, text_slices, windows, words
from strata.llm.tokenizer import ragged
from strata.operators.components import connected_components
from strata.operators.joins import lookup_left
from strata.session import ship_library, work_root

SHINGLE_WORDS = 5

#: Minima in a band, and the highest probability that two texts at the threshold share no band.
ROWS = 6
MISSED = 0.00002

#: Bits kept of each minimum, and how far below the threshold an estimate may lie (over 5 standard errors).
BITS = 4
MARGIN = 0.16

#: Documents of one band, and shingles of theirs, that one task compares. Larger bands are cut into blocks.
BLOCK = 2048
BLOCK_SHINGLES = 4_000_000

#: About so many documents of a large band are in all of its blocks, so that links to them join the blocks.
HUBS = 32


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of every text, sorted, and where each text's begin."""
    hashes, begin = windows(words(texts), SHINGLE_WORDS)
    sets = []
    for a, b in pairwise(begin.tolist()):
        own = np.sort(hashes[a:b])
        sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if b > a else own)
    return np.concatenate([hashes[:0], *sets]), np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])


def set_ids(hashes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """One number for each set, the same for equal sets, whatever the order of their members."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)))])
    return mix(sums[begin[1:]] - sums[begin[:-1]] + np.diff(begin).astype(np.uint64)).view(np.int64)


def band_count(percent: int) -> int:
    """How many bands find all but ``MISSED`` of the pairs with this similarity: 24 for 85 percent, 40 for 80."""
    return 8 * math.ceil(math.log(MISSED) / math.log1p(-min(percent, 99) ** ROWS / 100 ** ROWS) / 8)


def minima(hashes: np.ndarray, begin: np.ndarray, bands: int) -> np.ndarray:
    """The MinHash signature of each non-empty set, one row for each hash function."""
    multipliers = mix(np.arange(1, bands * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    return np.stack([np.minimum.reduceat(hashes * m, begin) for m in multipliers]) if len(begin) else \
        np.zeros((len(multipliers), 0), np.uint64)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One number for each band of each signature."""
    bands = len(signature) // ROWS
    keys = np.zeros((bands, signature.shape[1]), np.uint64)
    for row in range(ROWS):
        keys = mix(keys + signature[row::ROWS])
    return mix(keys + np.arange(bands, dtype=np.uint64)[:, None]).T.view(np.int64)


def packed_bits(signature: np.ndarray) -> np.ndarray:
    """The low bits of every minimum, 16 minima in each 64-bit number."""
    low = mix(signature) & np.uint64((1 << BITS) - 1)
    out = np.zeros((len(low) // 16, low.shape[1]), np.uint64)
    for i in range(16):
        out |= low[i::16] << np.uint64(i * BITS)
    return np.ascontiguousarray(out.T)


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Jaccard similarity by counting equal groups of bits, corrected for groups that agree by chance."""
    x = one ^ others
    x |= x >> np.uint64(1)
    x |= x >> np.uint64(2)
    differ = np.bitwise_count(x & np.uint64(0x1111111111111111)).sum(axis=-1, dtype=np.int64)
    chance = 2.0 ** -BITS
    return (1 - differ / (16 * one.shape[-1]) - chance) / (1 - chance)


def confirm_links(nodes: np.ndarray, group: np.ndarray, side: np.ndarray, bits: np.ndarray, hashes: np.ndarray,
                  begin: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the documents of one block or pair of blocks.

    Documents on different sides are compared, or all with each other if there
    is one side. ``group`` numbers what earlier links join. A pair is looked at
    if the estimate allows it and no chain of confirmed links joins it yet;
    intersections are counted on the full sets.
    """
    n, sizes = len(nodes), np.diff(begin)
    _, shingle = np.unique(hashes, return_inverse=True)
    holders = np.repeat(np.arange(n), sizes)[np.argsort(shingle, kind="stable")]
    held = np.bincount(shingle)
    first = np.cumsum(held) - held
    group, found = group.copy(), []
    across = side.any()
    for i in range(n - 1):
        near = np.flatnonzero((group[i + 1:] != group[i]) & ((side[i + 1:] != side[i]) | (not across))) + i + 1
        near = near[estimated_similarity(bits[i], bits[near]) >= percent / 100 - MARGIN]
        if not len(near):
            continue
        own = shingle[begin[i]:begin[i + 1]]
        common = np.bincount(holders[ragged(first[own], held[own])], minlength=n)[near]
        for j in near[100 * common >= percent * (sizes[i] + sizes[near] - common)].tolist():
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                found.append((int(nodes[i]), int(nodes[j])))
    return found


def block_count(documents: Column, shingles: Column) -> Column:
    """In how many blocks so many documents with so many shingles are compared."""
    return F.ceil(F.greatest(documents / BLOCK, shingles / BLOCK_SHINGLES)).cast("int")


def block_meetings(sets: DataFrame) -> DataFrame:
    """Which sets meet first: those of the same block of a band, and the hubs of the band.

    ``sets`` holds one row per distinct set, with its ``node``, ``n_shingles``
    and ``bands``. Bands with the same members count once. Returns ``band``,
    the blocks ``i`` and ``j`` that meet (here the same), the ``side`` of the
    set, its ``node``, ``n_shingles``, the ``component`` known of it (null),
    and ``again``: whether the band has more blocks and this is the set's own.
    """
    members = sets.select("node", "n_shingles", F.explode("bands").alias("band"))
    bands = members.groupBy("band").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("total"),
        F.sum(F.shiftright(F.xxhash64("node"), 24)).alias("who")) \
        .filter("n > 1").groupBy("n", "total", "who").agg(F.min("band").alias("band"))
    blocks = block_count(F.col("n"), F.col("total"))
    own = F.pmod(F.xxhash64("node", F.lit(1)), blocks).cast("int")
    hub = F.pmod(F.xxhash64("node", F.lit(2)), F.col("n")) < HUBS
    return members.join(bands.select("band", "n", "total"), "band").select(
        "band", F.explode(F.when(hub, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(own))).alias("i"),
        "node", "n_shingles", own.alias("own"), blocks.alias("blocks")) \
        .select("band", "i", F.col("i").alias("j"), F.lit(False).alias("side"), "node", "n_shingles",
                F.lit(None).cast("long").alias("component"), F.expr("blocks > 1 and i = own").alias("again"))


def remaining_meetings(meetings: DataFrame, found: DataFrame) -> DataFrame:
    """Which sets of bands with several blocks must still meet, in the columns of :func:`block_meetings`.

    ``found`` names the components of the first links. Sets of the largest
    component of a band meet only those outside it, so that a large group of
    near copies costs no more than its size once its members are joined.
    """
    members = meetings.filter("again").select("band", "node", "n_shingles") \
        .join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    parts = members.groupBy("band", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"))
    bands = parts.groupBy("band").agg(
        F.max(F.struct("n", "total", "component")).alias("main"), F.sum("n").alias("n"), F.sum("total").alias("total")) \
        .filter("n > main.n").select(
            "band", F.col("main.component").alias("main"),
            block_count(F.col("n") - F.col("main.n"), F.col("total") - F.col("main.total")).alias("outside"),
            block_count(F.col("main.n"), F.col("main.total")).alias("inside"))
    joined = F.col("component") == F.col("main")
    key = F.xxhash64("node", F.lit(3))
    own = F.when(joined, F.col("outside") + F.pmod(key, F.col("inside"))).otherwise(F.pmod(key, F.col("outside")))
    last = F.when(joined, F.col("outside") - 1).otherwise(F.col("outside") + F.col("inside") - 1)
    return members.join(bands, "band").select(
        "band", "node", "n_shingles", "component", own.cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), last)).alias("other")) \
        .select("band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                (F.col("own") > F.col("other")).alias("side"), "node", "n_shingles", "component")


def near_duplicate_groups(docs: DataFrame, percent: int = 80, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Group documents whose sets of 5-word shingles are alike, directly or through others.

    Words are lower-cased (A-Z only) runs of bytes other than white space; a
    text with fewer than five words has its whole sequence as its only
    shingle. Two documents are linked if at least ``percent`` percent of the
    union of their sets is common to both. Equal sets are merged first, so
    exact copies cost nothing further. The others get a MinHash signature;
    sets that share a band of it are compared by the packed low bits of their
    minima, and what these allow is confirmed on the full sets. A band too
    large for one task is compared block by block first, and then only between
    sets that no links join yet.

    Returns one row per input row: the id, ``n_shingles``, ``component_id``
    (smallest id of the group) and ``kept`` (whether the row has that id).
    Documents without words are linked with nothing. Null ids are never the
    smallest of a group that has others; a group of null ids alone has the
    component null and all its rows are kept. An empty table gives an empty result.
    """
    work_root(docs.sparkSession)
    n_bands = band_count(percent)

    def build():
        def sketch(texts: pa.Array) -> list:
            hashes, begin = shingle_sets(texts)
            some = np.diff(begin) > 0
            keys = band_keys(minima(hashes, begin[:-1][some], n_bands))
            at = np.concatenate([[0], np.cumsum(some * n_bands)]).astype(np.int32)
            return [np.diff(begin), pa.array(set_ids(hashes, begin), mask=~some), pa.ListArray.from_arrays(at, keys.ravel())]

        return sketch

    sketches = per_text(docs, build, "n_shingles long, node long, bands array<long>", id_column, text_column) \
        .withColumnRenamed(id_column, "id").checkpoint()
    smallest = sketches.filter("node is not null").groupBy("node").agg(F.min("id").alias("id"))
    one_each = sketches.filter("node is not null").select("node", "n_shingles", "bands").dropDuplicates(["node"])
    texts = docs.select(column(id_column).alias("id"), column(text_column).cast("string").alias("text"))

    def links(meetings: DataFrame) -> DataFrame:
        wanted = smallest.join(meetings.select("node").distinct(), "node", "left_semi").select(F.col("id").alias("wanted"))
        return confirmed_links(texts.join(wanted, texts["id"].eqNullSafe(wanted["wanted"]), "left_semi"), meetings, percent)

    first = block_meetings(one_each).checkpoint()
    found = connected_components(links(first))
    second = remaining_meetings(first, found).checkpoint()
    if not second.isEmpty():
        found = connected_components(found.select(F.col("node").alias("left"), F.col("component").alias("right"))
                                     .union(links(second)))
    group = found.join(smallest, "node").groupBy("component").agg(F.min("id").alias("component_id"))
    named = smallest.join(found, "node", "left").join(group, "component", "left") \
        .select(F.col("node").alias("of"), F.coalesce("component_id", "id").alias("component_id"))
    # Copies of one text have the same node, and texts without words have none.
    return lookup_left(sketches.select("id", "n_shingles", "node"), named, "node", "of").select(
        F.col("id").alias(id_column), "n_shingles",
        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")) \
        .withColumn("kept", column(id_column).eqNullSafe(F.col("component_id")))


def confirmed_links(texts: DataFrame, meetings: DataFrame, percent: int) -> DataFrame:
    """Links (``left``, ``right``) between the sets that meet, confirmed on the full sets of ``texts``."""
    ship_library(texts.sparkSession)
    n_bands = band_count(percent)

    def full(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", TASK_SLICE_BYTES):
            hashes, begin = shingle_sets(part.column("text"))
            some = np.diff(begin) > 0
            bits = packed_bits(minima(hashes, begin[:-1][some], n_bands))
            yield pa.RecordBatch.from_arrays([
                pa.array(set_ids(hashes, begin)[some]), pa.array([b.tobytes() for b in bits], pa.binary()),
                pa.array([hashes[a:b].tobytes() for a, b in pairwise(begin.tolist()) if b > a], pa.binary())],
                ["node", "bits", "shingles"])

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        sets = rows.column("shingles").to_pylist()
        begin = np.concatenate([[0], np.cumsum([len(s) // 8 for s in sets])])
        nodes = rows.column("node")
        _, group = np.unique(pc.coalesce(rows.column("component"), nodes).to_numpy(), return_inverse=True)
        found = confirm_links(
            nodes.to_numpy(), group, rows.column("side").to_numpy(),
            np.frombuffer(b"".join(rows.column("bits").to_pylist()), np.uint64).reshape(len(sets), -1),
            np.frombuffer(b"".join(sets), np.uint64), begin, percent)
        left, right = zip(*found, strict=True) if found else ((), ())
        return pa.table({"left": pa.array(left, pa.int64()), "right": pa.array(right, pa.int64())})

    sets = texts.mapInArrow(full, "node long, bits binary, shingles binary").dropDuplicates(["node"])
    return meetings.drop("n_shingles", "again").join(sets, "node").groupBy("band", "i", "j") \
        .applyInArrow(compare, "left long, right long")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that have at least 85 percent of their shingles in common."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"), percent=85)
