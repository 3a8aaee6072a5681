"""Toxic passages: maximum-scoring segments of token log-odds, judged by extreme-value statistics."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.samples import labelled_sample
from strata.llm.tasks import TASK_SLICE_BYTES, per_text
from strata.llm.text import NO_LETTER, hash_ranges, text_bytes, text_slices, word_ranges
from strata.session import ship_library, work_root

#: Labelled documents used for counting, and terms that the model keeps.
MAX_LABELLED = 50_000
MAX_TERMS = 50_000

#: One toxic document among so many is assumed until labels say otherwise.
USUAL_CLEAN = 20

STEM_BYTES = 4
_STEM = np.uint64(0x5851F42D4C957F2D)


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of telling words and stems, and the constants that judge a passage's score.

    A passage with a score of at least s starts at ``rate * exp(-decay * s)``
    of the words of clean text. ``usual`` holds the best scores of toxic
    documents, sorted.
    """

    terms: np.ndarray  # hashes, sorted
    scores: np.ndarray
    prior: float  # share of toxic documents
    drift: float = 0.05  # what every other word takes from a passage
    decay: float = 1.0
    rate: float = 1.0
    usual: np.ndarray = field(default_factory=lambda: np.zeros(0))


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words in lower case and of their stems, and where each text's words begin."""
    flat, at = text_bytes(pc.utf8_lower(texts))
    starts, ends = word_ranges(flat, at, NO_LETTER)
    stems = hash_ranges(flat, starts, np.minimum(ends, starts + STEM_BYTES)) ^ _STEM
    return hash_ranges(flat, starts, ends), stems, np.searchsorted(starts, at)


def term_counts(sample: DataFrame) -> DataFrame:
    """In how many toxic and clean documents each word and stem occurs: ``term``, ``toxic``, ``clean``.

    The term 0 counts the documents and the term 1 their words. Equal texts
    count once, as toxic if any of them is labelled so.
    """
    ship_library(sample.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", TASK_SLICE_BYTES):
            words, stems, first = tokens(part.column("text"))
            label = part.column("label").to_numpy() > 0
            sizes = np.diff(first)
            each = [np.unique(np.concatenate([words[a:b], stems[a:b]])) for a, b in zip(first[:-1], first[1:], strict=True)]
            toxic = np.repeat(label, [len(e) for e in each])
            terms, at = np.unique(np.concatenate([words[:0], *each]), return_inverse=True)
            counts = [np.bincount(at, w, len(terms)) for w in (toxic, ~toxic)]
            totals = [[w.sum(), sizes[w].sum()] for w in (label, ~label)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.arange(2), terms.view(np.int64)])),
                 *(pa.array(np.concatenate([t, c]).astype(np.int64)) for t, c in zip(totals, counts, strict=True))],
                ["term", "toxic", "clean"])

    return sample.groupBy("text").agg(F.max("label").alias("label")).mapInArrow(run, "term long, toxic long, clean long") \
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def telling_terms(counts: DataFrame, drift: float, min_z: float, min_odds: float, prior_weight: float,
                  max_terms: int) -> ToxicityModel:
    """The words and stems whose counts (see :func:`term_counts`) tell toxic from clean documents."""
    totals = {r["term"]: r for r in counts.filter("term in (0, 1)").collect()}
    n1, n0 = (totals[0][c] if totals else 0 for c in ("toxic", "clean"))
    prior = (n1 + 1) / (n1 + n0 + USUAL_CLEAN)
    toxic, clean = F.col("toxic"), F.col("clean")
    both = toxic + clean
    odds = F.log((toxic + prior_weight * prior) / (clean + prior_weight * (1 - prior))) + math.log((1 - prior) / prior)
    surprise = F.sqrt(2 * (toxic * F.log(toxic / (both * prior))
                           + F.when(clean > 0, clean * F.log(clean / (both * (1 - prior)))).otherwise(0)))
    found = counts.filter("term not in (0, 1) and toxic > 1").select("term", odds.alias("score"), surprise.alias("z")) \
        .filter((F.col("z") >= min_z) & (F.col("score") >= min_odds)).orderBy(F.desc("z"), "term").limit(max_terms).toPandas()
    terms, scores = found["term"].to_numpy(np.int64).view(np.uint64), found["score"].to_numpy(float)
    order = np.argsort(terms)
    return ToxicityModel(terms[order], scores[order], prior, drift)


def calibrate(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Learn from documents that the terms were not chosen on how high passages score in clean and in toxic text.

    Scores of chance passages have an exponential tail, so that the best one of
    a text follows an extreme-value distribution. Only their sums and at most
    1,000 scores of toxic documents reach the driver.
    """

    def build():
        def best(texts: pa.Array) -> list:
            found, first = passages(model, texts)
            scores = [[s[2] for s in f] for f in found]
            return [np.diff(first), np.array([max(s, default=0.0) for s in scores]), np.array([len(s) for s in scores]),
                    np.array([float(sum(s)) for s in scores])]

        return best

    labels = sample.select("id", "label")
    seen = per_text(sample, build, "n_words long, best double, n long, total double", "id").join(labels, "id")
    clean = seen.filter("label = 0").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_words", "n", "total"))).first()
    usual = seen.filter("label > 0").orderBy(F.xxhash64("id")).limit(1000).select("best").toPandas()["best"]
    # One made-up passage with the mean score of a term keeps the tail finite if clean text has none.
    middle = float(model.scores.mean()) if len(model.scores) else 1.0
    mean = (clean["total"] + middle) / (clean["n"] + 1)
    least = float(model.scores.min()) if len(model.scores) else 0.0
    decay = 1 / max(mean - least, 0.25)
    return replace(model, decay=decay, rate=(clean["n"] + 1) / (clean["n_words"] + 1) * math.exp(decay * least),
                   usual=np.sort(usual.to_numpy(float)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", min_z: float = 4.0, min_odds: float = 2.5,
                 drift: float = 0.05, prior_weight: float = 4.0, max_labelled: int = MAX_LABELLED,
                 max_terms: int = MAX_TERMS, id_column: str = "doc_id", text_column: str = "text") -> ToxicityModel:
    """Learn telling words from at most ``max_labelled`` labelled documents.

    The log-odds of a word between toxic and clean documents have a Dirichlet
    prior of ``prior_weight`` documents with the usual share of toxic ones.
    Words and stems are kept if their log-odds are at least ``min_odds`` and
    their counts are as unlikely by chance as ``min_z`` standard deviations (a
    likelihood ratio); at most ``max_terms`` of them, the surest first. A first
    model of three quarters of the sample is calibrated on the last quarter;
    the terms of the result come from all of it. Without toxic or without clean
    documents, the model has no terms.
    """
    work_root(docs.sparkSession)
    sample = labelled_sample(docs, labels, label, max_labelled, id_column, text_column).checkpoint()
    rules = drift, min_z, min_odds, prior_weight, max_terms
    last = F.pmod(F.xxhash64("id", F.lit(5)), F.lit(4)) == 0
    judged = calibrate(telling_terms(term_counts(sample.filter(~last)).checkpoint(), *rules), sample.filter(last))
    full = telling_terms(term_counts(sample).checkpoint(), *rules)
    return replace(judged, terms=full.terms, scores=full.scores, prior=full.prior)


def maximal_segments(at: np.ndarray, scores: np.ndarray, drift: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, last word, score) in one pass over the scoring words.

    ``at`` holds their positions; every word between them takes ``drift``. A
    segment is maximal if no longer one around it scores more and no part of it
    could be left out at either end (the linear-time rule of Ruzzo and Tompa).
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, sum before it, sum up to its end
    total, last = 0.0, -1
    for i, s in zip(at.tolist(), scores.tolist(), strict=True):
        total -= drift * (i - last - 1)
        new = (i, i, total, total + s)
        total += s
        last = i
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= new[2]:
                j -= 1
            if j < 0 or found[j][3] >= new[3]:
                found.append(new)
                break
            new = (found[j][0], new[1], found[j][2], new[3])
            del found[j:]
    return [(a, b, up - low) for a, b, low, up in found]


def passages(model: ToxicityModel, texts: pa.Array) -> tuple[list[list[tuple[int, int, float]]], np.ndarray]:
    """The maximal segments of every text, and where each text's words begin."""
    words, stems, first = tokens(texts)
    values = np.zeros(len(words))
    if len(model.terms):
        for hashes in (stems, words):  # a word's own log-odds go before those of its stem
            near = np.minimum(np.searchsorted(model.terms, hashes), len(model.terms) - 1)
            values = np.where(model.terms[near] == hashes, model.scores[near], values)
    hits = np.flatnonzero(values)
    bounds = np.searchsorted(hits, first).tolist()
    return [maximal_segments(hits[a:b] - start, values[hits[a:b]], model.drift) if b > a else []
            for a, b, start in zip(bounds, bounds[1:], first.tolist(), strict=False)], first


def passage_chance(model: ToxicityModel, score: float, n_words: int) -> float:
    """How many passages with at least this score clean text of this length has by chance."""
    return model.rate * n_words * math.exp(-min(700.0, model.decay * score))


def toxic_probability(model: ToxicityModel, found: list[tuple[int, int, float]], n_words: int) -> float:
    """Probability that a text with these passages is toxic.

    Compares how rarely clean text scores as high with how rarely toxic text
    scores as low. The chances of separate passages multiply. A model without
    terms, which is what too few labels or labels of one kind give, finds
    nothing toxic: its probability is 0.
    """
    if not len(model.terms):
        return 0.0
    high = math.prod(min(1.0, passage_chance(model, s[2], n_words)) for s in found)
    best = max((s[2] for s in found), default=0.0)
    low = (np.searchsorted(model.usual, best, "right") + 0.5) / (len(model.usual) + 1)
    odds = model.prior / (1 - model.prior) * low / max(high, 1e-300)
    return odds / (1 + odds)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, significant: float = 0.01,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text and list its toxic passages.

    Each word has the log-odds of the model (its own or its stem's). One pass
    finds all maximal segments. The number of chance passages that clean text
    of the same length would have turns the scores into the probability that
    the document is toxic.

    Returns one row per input row: the id, ``score`` (0 to 1), ``predicted``
    (1 from ``threshold`` on) and ``passages``: first word, last word, score
    and ``chance`` of each passage whose chance is at most ``significant``. A
    null or empty text has the score of a text without toxic words. Null ids
    and repeated rows stay as they are, and an empty table gives an empty result.
    """

    def build():
        def judge(texts: pa.Array) -> list:
            found, first = passages(model, texts)
            sizes = np.diff(first).tolist()
            scores = [toxic_probability(model, f, n) for f, n in zip(found, sizes, strict=True)]
            toxic = [[{"first_word": a, "last_word": b, "score": s, "chance": c} for a, b, s in f
                      if (c := passage_chance(model, s, n)) <= significant] for f, n in zip(found, sizes, strict=True)]
            score = np.array(scores)
            return [score, (score >= threshold).astype(np.int32), pa.array(toxic, pa.list_(pa.struct([
                ("first_word", pa.int64()), ("last_word", pa.int64()), ("score", pa.float64()), ("chance", pa.float64())])))]

        return judge

    return per_text(docs, build, "score double, predicted int, passages array<struct<first_word: long, last_word: long, "
                    "score: double, chance: double>>", id_column, text_column)


def held_out(id_column: str = "doc_id"):
    """Whether a document's labels are kept for testing: every fourth id by a checksum of its digits."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_toxicity(docs, labels.filter(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted", "passages")
