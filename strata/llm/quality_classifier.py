"""Quality grades by ordinal regression on hashed text, fitted to graded ratings."""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.samples import labelled_sample
from strata.llm.tasks import per_text
from strata.llm.text import mix, text_bytes, words

#: Rated documents used for fitting, and buckets that text features are hashed to.
MAX_RATED = 8_000
BUCKETS = 4096
_SHARES = 8


@dataclass(frozen=True)
class GradeModel:
    """Weights that all grades share, and the ordered thresholds between the ``grades``."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray


def features(texts: pa.Array) -> np.ndarray:
    """One row of ``BUCKETS`` numbers for each text.

    Hashed runs of three characters (bytes) give the square roots of their
    shares. The last buckets say how much of the text is words seen earlier in
    it, and how long it is.
    """
    flat, at = text_bytes(texts)
    found = words(texts, lower=False)
    codes = np.concatenate([flat, np.zeros(2, np.uint8)]).astype(np.uint64)
    room = BUCKETS - 2 * _SHARES
    runs = (mix(codes[:-2] | codes[1:-1] << np.uint64(8) | codes[2:] << np.uint64(16)) % np.uint64(room)).astype(np.int64)
    out = np.zeros((len(texts), BUCKETS), np.float32)
    for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), strict=True)):
        if b - a > 2:
            out[i, :room] = np.sqrt(np.bincount(runs[a:b - 2], minlength=room) / (b - a - 2))
        own = found.hashes[found.first[i]:found.first[i + 1]]
        again = 1 - len(np.unique(own)) / len(own) if len(own) else 0
        out[i, room + min(_SHARES - 1, int(again * _SHARES))] = 1
        out[i, room + _SHARES + min(_SHARES - 1, len(own).bit_length() // 2)] = 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def fit_cumulative_link(x: np.ndarray, grade: np.ndarray, penalty: float = 1e-4, rounds: int = 400) -> GradeModel:
    """Fit P(grade > k) = sigmoid(weights . x - threshold k) to the ratings by gradient descent (Adam).

    Thresholds are kept in order by fitting the distances between them. Equal
    ratings everywhere give a model that always answers that grade.
    """
    grades, y = np.unique(grade, return_inverse=True)
    cuts = len(grades) - 1
    if cuts < 1:
        return GradeModel(np.zeros(x.shape[1], np.float32), np.zeros(0), grades)
    above = (y[:, None] > np.arange(cuts)).mean(axis=0)
    start = -np.log(above / (1 - above))
    # Parameters: the weights, the first threshold, and the logarithms of the distances to the next ones.
    now = np.concatenate([np.zeros(x.shape[1]), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    m, v = np.zeros_like(now), np.zeros_like(now)
    n, rows = len(y), np.arange(len(y))
    for step in range(1, rounds + 1):
        w, steps = now[:x.shape[1]], np.exp(now[x.shape[1] + 1:])
        cut = now[x.shape[1]] + np.concatenate([[0], np.cumsum(steps)])
        over = _sigmoid((x @ w.astype(np.float32))[:, None] - cut)
        edge = np.concatenate([np.ones((n, 1)), over, np.zeros((n, 1))], axis=1)
        slope = edge * (1 - edge)
        chance = np.maximum(edge[rows, y] - edge[rows, y + 1], 1e-9)
        up, down = slope[rows, y] / chance, slope[rows, y + 1] / chance  # by the cut below and above the own grade
        by_cut = np.zeros((n, cuts + 2))
        by_cut[rows, y] += up
        by_cut[rows, y + 1] -= down
        by_cut = by_cut[:, 1:-1].mean(axis=0)
        back = np.cumsum(by_cut[::-1])[::-1]
        gradient = np.concatenate([x.T @ ((down - up) / n).astype(np.float32) + penalty * w, back[:1], back[1:] * steps])
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient ** 2
        now = now - 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    steps = np.exp(now[x.shape[1] + 1:])
    return GradeModel(now[:x.shape[1]].astype(np.float32), now[x.shape[1]] + np.concatenate([[0], np.cumsum(steps)]), grades)


def fit_grades(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rated: int = MAX_RATED,
               id_column: str = "doc_id", text_column: str = "text") -> GradeModel:
    """Fit the grades of at most ``max_rated`` rated documents, whose features alone reach the driver."""
    sample = labelled_sample(docs, labels, label, max_rated, id_column, text_column)

    def build():
        # Most features of a text are zero, so they take a fraction of the room when compressed.
        return lambda texts: [pa.array([zlib.compress(x.astype(np.float16).tobytes(), 1) for x in features(texts)], pa.binary())]

    rated = per_text(sample, build, "features binary", "label", "text").toArrow()
    if not rated.num_rows:
        return GradeModel(np.zeros(BUCKETS, np.float32), np.zeros(0), np.zeros(1, np.int64))
    x = np.empty((rated.num_rows, BUCKETS), np.float32)
    for i, row in enumerate(rated.column("features")):
        x[i] = np.frombuffer(zlib.decompress(row.as_buffer()), np.float16)
    return fit_cumulative_link(x, rated.column("label").to_numpy().astype(np.int64))


def grade_documents(docs: DataFrame, model: GradeModel, least: float | None = None, certainty: float = 0.4,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Expected grade of every whole text, and the probability that it reaches the grade ``least``.

    ``least`` is the second grade of the model by default. Returns one row per
    input row: the id, ``expected_grade``, ``tail_probability`` and ``kept``
    (the probability is at least ``certainty``). A null text counts as empty
    and is graded like any other. A model with a single grade keeps all rows
    if that grade is enough. Null ids and repeated rows stay as they are, and an
    empty table gives an empty result.
    """
    wanted = model.grades[min(1, len(model.grades) - 1)] if least is None else least

    def build():
        def grade(texts: pa.Array) -> list:
            over = _sigmoid((features(texts) @ model.weights)[:, None] - model.thresholds)
            edge = np.concatenate([np.ones((len(texts), 1)), over, np.zeros((len(texts), 1))], axis=1)
            chance = edge[:, :-1] - edge[:, 1:]
            tail = chance[:, model.grades >= wanted].sum(axis=1)
            return [chance @ model.grades.astype(float), tail, tail >= certainty]

        return grade

    return per_text(docs, build, "expected_grade double, tail_probability double, kept boolean", id_column, text_column)


def document_grades(spark: SparkSession, root: str) -> DataFrame:
    """Quality grade of every document, learned from the rated ones."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    return grade_documents(docs, fit_grades(docs, labels.filter(F.col("quality").isNotNull())))
