"""Quality rules: base checks on words and lines, then limits on how well a text compresses."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tasks import column, per_text
from strata.llm.text import text_bytes, windows, words
from strata.session import work_root

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

#: For texts from so many bytes on: the lowest and highest ratio of compressed to plain size that any table may hold,
#: and the highest for texts in single-byte characters, where random letters and digits stay above 0.72.
#: Short texts compress badly whatever they say, so their upper limit is looser and their lower one higher.
DOCUMENT_BANDS = ((0, 0.0, 10.0, 10.0), (200, 0.22, 1.0, 1.0), (1000, 0.17, 0.85, 0.70), (5000, 0.12, 0.75, 0.70),
                  (50_000, 0.08, 0.70, 0.70))

#: The same for chunks of a fixed size; a text is rejected when more than ``CHUNK_SHARE`` of its chunks are outside.
CHUNK_BYTES = 4096
CHUNK_LIMITS = (0.13, 0.80, 0.70)
CHUNK_SHARE = 0.5

#: Within these, a ratio may be so many scaled median deviations away from the median of texts of like length.
#: There are four bands of length for each doubling. The fewer texts a band has, the less it says: its range widens with the
#: square of ``FEW_TEXTS`` over their number (twice as wide at that number), and its neighbours' ranges follow it less.
DEVIATIONS = 6
LEAST_DEVIATION = 0.005
FEW_TEXTS = 30

#: Chunks have a band of their own, between those of texts just shorter and just longer than a chunk.
CHUNK_BAND = 47.5

#: What all ratios of one text weigh together in a median.
TEXT_WEIGHT = 1_000_000


def repeated_window_words(hashes: np.ndarray, size: int = 8) -> int:
    """How many words lie in runs of ``size`` words that occur twice or more; ``hashes`` stand for the runs."""
    if len(hashes) < 2:
        return 0
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    if not same.any():
        return 0
    again = np.zeros(len(hashes) + size, np.int64)
    again[order[1:][same]] = again[order[:-1][same]] = 1
    begin = again[:len(hashes)].copy()
    covered = np.zeros(len(hashes) + size, np.int64)
    covered[:len(hashes)] += begin
    covered[size:] -= begin
    return int((np.cumsum(covered[:-1]) > 0).sum())


def compression_ratios(text: memoryview, pack: zstandard.ZstdCompressor) -> tuple[float, list[float]]:
    """Compressed share of the whole text and of each of its chunks; the last chunk ends with the text and may overlap."""
    n = len(text)
    starts = [*range(0, n - CHUNK_BYTES, CHUNK_BYTES), n - CHUNK_BYTES] if n >= CHUNK_BYTES else []
    chunks = [text[i:i + CHUNK_BYTES] for i in starts]
    return len(pack.compress(text)) / n if n else 1.0, [len(pack.compress(c)) / len(c) for c in chunks]


def usual_ratios(measured: DataFrame) -> DataFrame:
    """The range of usual ratios (``low``, ``high``) for each ``width`` of characters and ``band`` of length.

    Only texts that pass the base rules count, and copies count once, so that a
    text with many copies does not make all others unusual. Nor do near copies:
    a range is as wide as that of the next band on either side at least. All
    chunks of the texts form a band of their own, in which each text has the
    same weight, however many chunks it has.
    """
    key = ["width", "band"]
    of_text = F.array(F.struct("band", F.round("compressed_share", 4).alias("ratio"), F.lit(TEXT_WEIGHT).alias("weight"), F.lit(1).alias("texts")))
    of_chunks = F.transform("chunks", lambda ratio, i: F.struct(
        F.lit(CHUNK_BAND).alias("band"), F.round(ratio, 4).alias("ratio"),
        F.ceil(TEXT_WEIGHT / F.size("chunks")).alias("weight"), (i == 0).cast("int").alias("texts")))
    ratios = measured.filter("not base_failed").dropDuplicates(["n_bytes", "crc"]).select("width", F.inline(F.concat(of_text, of_chunks)))
    middles = ratios.groupBy(key).agg(F.percentile("ratio", 0.5, F.col("weight")).alias("middle"), F.sum("texts").alias("n"))
    deviation = F.greatest(1.4826 * F.percentile(F.abs(F.col("ratio") - F.col("middle")), 0.5, F.col("weight")), F.lit(LEAST_DEVIATION))
    near = Window.partitionBy("width").orderBy("band").rangeBetween(-1, 1)
    lent = F.max(F.col("deviation") * F.col("n") / (F.col("n") + FEW_TEXTS)).over(near)
    spread = DEVIATIONS * F.greatest("deviation", lent) * (1 + F.pow(FEW_TEXTS / F.col("n"), F.lit(2)))
    return ratios.join(F.broadcast(middles), key).groupBy(*key, "middle", "n").agg(deviation.alias("deviation")) \
        .withColumn("spread", spread) \
        .select(*key, (F.col("middle") - F.col("spread")).alias("low"), (F.col("middle") + F.col("spread")).alias("high"))


def within(ratio: Column, limits: Sequence[float], low: str, high: str) -> Column:
    """Whether a ratio is within fixed limits and within the usual range, if there is one."""
    most = F.when(F.col("width") == 1, limits[2]).otherwise(limits[1])
    return (ratio >= F.greatest(F.lit(limits[0]), F.col(low))) & (ratio <= F.least(most, F.col(high)))


def apply_quality_rules(docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30,
                        id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measure every whole text and decide whether it is worth keeping.

    A text fails the base rules with fewer than ``min_words`` words, or when
    more than ``max_repeat_percent`` percent of its words lie in 8-word runs
    that it repeats. What passes is compressed with zstandard, whole and in
    fixed chunks: repetitive text shrinks too much, random text too little.
    The limits follow from what is usual in the table for texts of like length
    and width of characters; fixed outer limits hold besides.

    Returns one row per input row: the id, ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that
    equal an earlier line), ``n_repeat_words``, ``base_failed``, ``kept``,
    ``compressed_share`` and ``odd_chunk_share``. A null text has no words and
    fails. Null ids and repeated rows stay as they are, an empty table gives an
    empty result, and other columns are not read.
    """
    work_root(docs.sparkSession)

    def build():
        pack = zstandard.ZstdCompressor(level=3)

        def measure(texts: pa.Array) -> list:
            found = words(texts, lower=False)
            flat, at = text_bytes(texts)
            n_words = np.diff(found.first)
            begins = np.concatenate([[0], np.cumsum((flat & 0xC0) != 0x80)])
            chars = np.concatenate([[0], np.cumsum(begins[found.ends] - begins[found.starts])])
            symbols = np.concatenate([[0], np.cumsum(SYMBOLS[flat])])
            runs, run_at = windows(found, 8)
            repeated = [repeated_window_words(runs[a:b]) if n >= 8 else 0
                        for a, b, n in zip(run_at[:-1].tolist(), run_at[1:].tolist(), n_words.tolist(), strict=True)]
            data = memoryview(flat.tobytes())
            doubles, crcs, ratios, chunks = [], [], [], []
            for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
                lines = [x for x in bytes(data[a:b]).split(b"\n") if x.strip(b" \t\n\r\x0b\x0c")]
                doubles.append(len(lines) - len(set(lines)))
                crcs.append(zlib.crc32(data[a:b]))
                whole, parts = compression_ratios(data[a:b], pack)
                ratios.append(whole)
                chunks.append(parts)
            repeat = np.array(repeated, np.int64)
            failed = (n_words < min_words) | (100 * repeat > max_repeat_percent * n_words)
            n_bytes = np.diff(at)
            width = np.rint(n_bytes / np.maximum(np.diff(begins[at]), 1)).astype(np.int32)
            return [n_words, np.diff(chars[found.first]), np.diff(symbols[at]), np.array(doubles, np.int64), repeat, failed,
                    np.array(ratios, float), pa.array(chunks, pa.list_(pa.float64())), n_bytes.astype(np.int64), width,
                    np.array(crcs, np.int64)]

        return measure

    measured = per_text(docs, build, "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                        "base_failed boolean, compressed_share double, chunks array<double>, n_bytes long, width int, crc long",
                        id_column, text_column) \
        .withColumn("band", F.floor(4 * F.log2(F.greatest("n_bytes", F.lit(1)))).cast("double")).checkpoint()
    usual = usual_ratios(measured)
    of_chunks = usual.filter(F.col("band") == CHUNK_BAND) \
        .select("width", F.col("low").alias("chunk_low"), F.col("high").alias("chunk_high"))
    fits = F.lit(False)
    for begin, *limits in DOCUMENT_BANDS:
        fits = F.when(F.col("n_bytes") >= begin, within(F.col("compressed_share"), limits, "low", "high")).otherwise(fits)
    odd = F.size(F.filter("chunks", lambda c: ~within(c, CHUNK_LIMITS, "chunk_low", "chunk_high")))
    return measured.join(F.broadcast(usual), ["width", "band"], "left").join(F.broadcast(of_chunks), "width", "left") \
        .withColumn("odd_chunk_share", F.when(F.size("chunks") > 0, odd / F.size("chunks")).otherwise(0.0)) \
        .withColumn("kept", ~F.col("base_failed") & fits & (F.col("odd_chunk_share") <= CHUNK_SHARE)) \
        .select(column(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                "compressed_share", "odd_chunk_share")


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """The measures and the verdict for every document."""
    return apply_quality_rules(spark.read.parquet(f"{root}/documents.parquet"))
