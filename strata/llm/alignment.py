"""Alignment of two tokenizers over the same texts: which of their tokens share bytes."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from strata.llm.tasks import column
from strata.llm.text import text_bytes, text_slices
from strata.llm.tokenizer import PieceTable, TextEncoder, byte_alphabet, ragged, read_definition
from strata.session import scratch_path, ship_library

#: Text aligned at once, and distinct pieces remembered for each tokenizer: both sides together take about 300 MB.
SLICE_BYTES = 1 << 19
REMEMBERED = 500_000

SPACE_MARK = "▁"  # how sentencepiece vocabularies write a space


class ByteLevelTokens:
    """Ids of texts under a byte-level tokenizer file, whose special strings count as plain text."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        vocabulary = spec["model"]["vocab"]
        self.encoder = TextEncoder(json.dumps(spec | {"added_tokens": [], "post_processor": None}))
        self.encoder.table = PieceTable(self.encoder.table.compute, REMEMBERED)
        codes = {c: b for b, c in enumerate(byte_alphabet())}
        self.token_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.token_bytes[i] = bytes(codes[c] for c in token) if all(c in codes for c in token) else token.encode()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text's begin (and the last end)."""
        return self.encoder.encode(texts)


class PieceTokens:
    """Ids of texts under a sentencepiece model; every text has to begin with the space that the model adds.

    No piece of the vocabulary holds a space after another character, so a text
    can be cut before every run of spaces, and each distinct part is encoded once.
    """

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        self.token_bytes = [bytes([int(p[3:5], 16)]) if self.library.is_byte(i) else p.replace(SPACE_MARK, " ").encode()
                            for i, p in enumerate(pieces)]
        self.cuts = not any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces)
        self.table = PieceTable(self._encode_parts, REMEMBERED)

    def _encode_parts(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = self.library.encode([p[1:].decode() for p in parts], num_threads=1)
        lone = self.library.piece_to_id(SPACE_MARK)
        found = [f or [lone] for f in found]  # the library adds no space to an empty text
        return np.array([len(f) for f in found], np.int64), np.array([*chain.from_iterable(found)], np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text's begin (and the last end)."""
        flat, at = text_bytes(texts)
        space = flat == 0x20
        begins = np.zeros(len(flat) + 1, bool)
        if self.cuts:
            begins[1:-1] = space[1:] & ~space[:-1]
        begins[at] = True
        starts = np.flatnonzero(begins[:-1])
        entries = self.table.find(flat, starts, np.append(starts, len(flat))[1:])
        first = self.table.begin[entries]
        counts = self.table.begin[entries + 1] - first
        sums = np.concatenate([[0], np.cumsum(counts)])
        return self.table.ids[ragged(first, counts)], sums[np.searchsorted(starts, at)]


class Aligner:
    """Groups and links of the tokens that two tokenizers give the same texts."""

    def __init__(self, definition: str, model: bytes) -> None:
        self.a, self.b = ByteLevelTokens(definition), PieceTokens(model)
        self.sizes = [np.array([len(t) for t in x.token_bytes], np.int64) for x in (self.a, self.b)]
        flat = [np.frombuffer(b"".join(x.token_bytes), np.uint8) for x in (self.a, self.b)]
        self.vocabulary = [(f, np.cumsum(n) - n) for f, n in zip(flat, self.sizes, strict=True)]
        digits = np.arange(max(map(len, self.sizes))).astype("S")
        self.width = digits.dtype.itemsize
        #: Every id in decimal digits, filled up with zero bytes, and a place for the separator that follows.
        self.decimal = np.zeros((len(digits), self.width + 1), np.uint8)
        self.decimal[:, :-1] = digits.view(np.uint8).reshape(-1, self.width)

    def _covers(self, which: int, ids: np.ndarray, flat: np.ndarray, at: np.ndarray, first: np.ndarray) -> np.ndarray:
        """For which texts the joined bytes of the tokens are those of the text."""
        sizes = self.sizes[which][ids]
        sums = np.concatenate([[0], np.cumsum(sizes)])
        same = np.diff(sums[first]) == np.diff(at)
        data, begin = self.vocabulary[which]
        if same.all():
            equal = data[ragged(begin[ids], sizes)] == flat
            wrong = np.concatenate([[0], np.cumsum(~equal)])
            return np.diff(wrong[at]) == 0
        for i in np.flatnonzero(same):
            part = slice(first[i], first[i + 1])
            same[i] = np.array_equal(data[ragged(begin[ids[part]], sizes[part])], flat[at[i]:at[i + 1]])
        return same

    def __call__(self, texts: pa.Array) -> dict[str, np.ndarray | list]:
        """The measures of each text, and the ``links`` between ids: owner, ids of both sides and how often.

        All tokens are sorted by their start, and the running maximum of their
        ends is kept: a token that starts where the maximum stands begins a new
        group. Within the groups, tokens whose bytes overlap are linked.
        """
        n = len(texts)
        flat, _ = text_bytes(texts)
        full = pc.binary_length(texts).to_numpy(zero_copy_only=False) > 0
        spaced = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string()))
        spaced = spaced.filter(pa.array(full))
        which = np.flatnonzero(full)
        for _ in range(2):  # again without the texts that either side spells otherwise
            flat, at = text_bytes(spaced)
            found = [x.encode(spaced) for x in (self.a, self.b)]
            fits = np.logical_and(*(self._covers(i, ids, flat, at, first) for i, (ids, first) in enumerate(found)))
            if fits.all():
                break
            spaced, which = spaced.filter(pa.array(fits)), which[fits]
        (a, a_first), (b, b_first) = found
        a_end, b_end = (np.cumsum(s[ids]) for s, ids in zip(self.sizes, (a, b), strict=True))
        ids = np.concatenate([a, b]).astype(np.int64)
        side = np.repeat([0, 1], [len(a), len(b)])
        ends = np.concatenate([a_end, b_end])
        starts = np.concatenate([a_end - self.sizes[0][a], b_end - self.sizes[1][b]])
        order = np.lexsort((side, starts))
        reached = np.maximum.accumulate(ends[order]) if len(order) else ends
        new = np.concatenate([[True], starts[order][1:] >= reached[:-1]])[:len(order)]
        group = np.empty(len(order), np.int64)
        group[order] = np.cumsum(new) - 1
        group_first = np.searchsorted(starts[order][new], at)

        # A token of A overlaps the tokens of B from the first that ends after its start to the last that starts before its end.
        a_start, b_start = starts[:len(a)], starts[len(a):]
        low = np.searchsorted(b_end, a_start, "right")
        counts = np.searchsorted(b_start, a_end, "left") - low
        linked = b[ragged(low, counts)].astype(np.int64) if len(a) else b.astype(np.int64)
        owner = np.repeat(np.arange(len(which)), np.diff(a_first))
        keys = (np.repeat(owner, counts) * len(self.sizes[1]) + linked) * len(self.sizes[0]) + np.repeat(a, counts)
        keys, times = np.unique(keys, return_counts=True)
        keys, a_ids = np.divmod(keys, len(self.sizes[0]))
        owners, b_ids = np.divmod(keys, len(self.sizes[1]))

        out = {k: np.zeros(n, np.int64) for k in ("n_a", "n_b", "n_groups", "n_links")}
        out["n_a"][which], out["n_b"][which] = np.diff(a_first), np.diff(b_first)
        out["n_groups"][which] = np.diff(group_first)
        out["n_links"][which] = np.bincount(owner, counts, len(which))
        out["groups"] = [b""] * n
        for i, text in zip(which.tolist(), self._written(ids, side, group, np.diff(a_first) + np.diff(b_first), at, starts),
                           strict=True):
            out["groups"][i] = text
        out["links"] = (which[owners], a_ids, b_ids, times)
        return out

    def _written(self, ids: np.ndarray, side: np.ndarray, group: np.ndarray, sizes: np.ndarray, at: np.ndarray,
                 starts: np.ndarray) -> Iterator[bytes]:
        """Every text's groups as ``a1,a2|b1;a3|b2,b3``."""
        order = np.lexsort((starts, side, group))
        side, group = side[order], group[order]
        rows = self.decimal[ids[order]]
        rows[:, -1] = ord(",")
        if len(rows):
            last = np.append(group[1:] != group[:-1], True)
            rows[np.append(side[1:] != side[:-1], True) & (side == 0), -1] = ord("|")
            rows[last, -1] = ord(";")
        ends = np.cumsum(sizes)
        for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True):
            yield rows[a:b].tobytes().translate(None, b"\0")[:-1]


@lru_cache(maxsize=2)
def aligner(definition: str, model: bytes) -> Aligner:
    """One aligner for each pair of tokenizers and Python worker."""
    return Aligner(definition, model)


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str, id_column: str = "doc_id",
                 text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """Align the tokens of a byte-level tokenizer (A) and a sentencepiece model (B) over every whole text.

    A reads a space and then the text; B adds that space itself. Tokens lie on
    the same bytes, and the text is cut into groups wherever a token of A and
    one of B end together.

    Returns two tables that are written once. The first has one row per input
    row: ``row`` (a number of its own), the id, ``n_a``, ``n_b``, ``n_groups``,
    ``n_links`` (pairs of tokens with a common byte), ``groups_sha256`` (of the
    groups written as ``a1,a2|b1;a3|b2,b3``) and ``links``: each pair of ids
    with how often the text links it. The second has each pair of ids of all
    texts, ``a`` and ``b``, with its ``count`` and whether that is the highest
    of its B id (``best``; several may tie).

    A text that is null or empty, or that either tokenizer spells with other
    bytes, has no tokens: zeros, no links and an empty ``groups_sha256``. Null
    ids and repeated rows stay as they are. Other columns are not read.
    """
    spark = docs.sparkSession
    ship_library(spark)
    definition = read_definition(byte_level_path)
    with open(piece_path, "rb") as file:
        model = file.read()
    numbers = ["n_a", "n_b", "n_groups", "n_links"]
    schema = StructType([StructField(id_column, docs.schema[id_column].dataType), *StructType.fromDDL(
        "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "links array<struct<a: int, b: int, times: int>>").fields])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(definition, model)
        for part in text_slices(batches, "text", SLICE_BYTES):
            found = align(part.column("text"))
            owner, *links = found["links"]
            at = np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32)
            pairs = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in links], ["a", "b", "times"])
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *(pa.array(found[c]) for c in numbers),
                 pa.array([hashlib.sha256(g).hexdigest() if g else "" for g in found["groups"]], pa.string()),
                 pa.ListArray.from_arrays(at, pairs)], schema.names)

    folder = scratch_path(spark, "alignment")
    docs.select(column(id_column).alias("id"), column(text_column).cast("string").alias("text")).mapInArrow(run, schema) \
        .withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    counts = texts.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(F.sum("link.times").alias("count"))
    counts.write.parquet(f"{folder}/counted")
    counts = spark.read.parquet(f"{folder}/counted")
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best")) \
        .write.parquet(f"{folder}/pairs")
    return texts, spark.read.parquet(f"{folder}/pairs")


def score_alignments(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add to each text of :func:`align_tokens` how common its links are in all texts.

    ``n_best`` counts the links to the commonest partner of their B id, and
    ``count_sum`` adds up the counts of all links. Spark sends ``pairs`` to the
    tasks if its files are small enough and otherwise deals both sides by pair.
    """
    links = texts.select("row", F.explode("links").alias("link")).select("row", "link.*")
    sums = links.join(pairs, ["a", "b"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    return texts.drop("links").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"]).drop("row")


def document_alignments(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common their links are."""
    folder = os.environ["TOKENIZER_DIR"]
    texts, pairs = align_tokens(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"),
                                os.path.join(folder, "piece_bpe_32k.model"))
    return score_alignments(texts, pairs).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
