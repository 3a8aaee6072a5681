import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm.quality_classifier import BUCKETS, GradeModel, fit_cumulative_link, fit_grades, grade_documents
from strata.llm.text import mix
from strata.llm.toxicity import ToxicityModel, fit_toxicity, maximal_segments, score_toxicity, tokens
from strata.llm.warc import normalise_archives, read_records, write_archives
from strata.session import scratch_path
from tests.llm.helpers import ODD_TEXTS, documents, prose


def test_segments_equal_a_search_by_definition():
    """All maximal segments: the best segment, then the same to its left and right, as Ruzzo and Tompa define them."""

    def by_definition(x, low, high):
        best = max(((sum(x[a:b]), a - b, a, b) for a in range(low, high) for b in range(a + 1, high + 1)), default=(0,))
        if best[0] <= 1e-9:
            return []
        total, _, a, b = best
        return [*by_definition(x, low, a), (a, b - 1, total), *by_definition(x, b, high)]

    draw = random.Random(4)
    for _ in range(300):
        x = [draw.uniform(0.2, 2) if draw.random() < 0.3 else -0.37 for _ in range(draw.randrange(1, 25))]
        hits = np.flatnonzero(np.array(x) > 0)
        found = maximal_segments(hits, np.array(x)[hits], 0.37)
        expected = by_definition(x, 0, len(x))
        assert [f[:2] for f in found] == [e[:2] for e in expected]
        assert np.allclose([f[2] for f in found], [e[2] for e in expected])


def test_toxic_words_are_learned_and_their_passages_found(spark):
    insults = ["blorfhead", "zunkface", "grimpot"]  # made up for the test

    def text(i, toxic):
        words = prose(i, 120).split()
        for k in range(5 if toxic else 0):
            words[40 + 3 * k] = insults[(i + k) % 3]
        return " ".join(words)

    labels = [(i, int(i % 5 == 0)) for i in range(300)]
    docs = documents(spark, [*(text(i, i % 5 == 0) for i in range(400)), *ODD_TEXTS])
    model = fit_toxicity(docs, spark.createDataFrame([*labels, (None, 1), (7, None)], "doc_id long, toxic int"))
    rows = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert all(rows[i].predicted == int(i % 5 == 0) for i in range(400))
    assert all(rows[i].predicted == 0 for i in range(400, 400 + len(ODD_TEXTS)))
    assert rows[300].passages[0].first_word == 40 and rows[300].passages[0].last_word == 52
    assert score_toxicity(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(i, 0) for i in range(40)], [(i, 1) for i in range(40)], [(0, 1), (1, 0)],
                                    [(0, 1), (1, 1), (2, 0), (3, 0)]])
def test_few_labels_or_labels_of_one_kind_make_no_clean_text_toxic(spark, labels):
    docs = documents(spark, [*(prose(i, 100) for i in range(60)), *ODD_TEXTS])
    model = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    rows = score_toxicity(docs, model).collect()
    assert len(rows) == 60 + len(ODD_TEXTS) and all(r.predicted == 0 and 0 <= r.score < 0.3 for r in rows)


def test_ordered_thresholds_of_four_grades():
    draw = np.random.default_rng(1)
    x = draw.normal(size=(3000, 5)).astype(np.float32)
    hidden = x @ np.array([2, -1, 0.5, 0, 0]) + draw.logistic(size=3000)
    grade = np.digitize(hidden, [-2, 0, 3])
    model = fit_cumulative_link(x, grade)
    assert np.allclose(model.thresholds, [-2, 0, 3], atol=0.35) and np.allclose(model.weights[:2], [2, -1], atol=0.3)
    assert (np.diff(model.thresholds) > 0).all()


def test_graded_texts_are_kept_or_rejected(spark):
    texts = [prose(i, 80) if i % 3 else " ".join(w.upper() + "!!" for w in prose(i, 80).split()) for i in range(300)]
    docs = documents(spark, [*texts, *ODD_TEXTS])
    labels = spark.createDataFrame([(i, int(i % 3 > 0) + int(i % 3 > 1)) for i in range(200)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in grade_documents(docs, fit_grades(docs, labels)).collect()}
    assert len(rows) == len(texts) + len(ODD_TEXTS)
    assert all(rows[i].kept == (i % 3 > 0) for i in range(200, 300))
    assert 0.0 <= rows[201].expected_grade < 0.5 < rows[202].expected_grade <= 2
    one = fit_grades(docs, labels.limit(0))
    assert grade_documents(docs, one).filter("kept").count() == docs.count()
    assert isinstance(one, GradeModel) and grade_documents(docs.limit(0), one).count() == 0


@pytest.fixture(scope="module")
def archived(spark):
    long, twice = "<p>" + prose(1, 60_000) + "</p>", "<p>" + prose(2, 400) + "</p>"
    html = [long, twice, None, "", "small", "small", twice, "é" * 600, twice, "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n"]
    rows = [(i, f"http://example.org/a b\n{i}" if i else None, h) for i, h in enumerate(html)]
    pages = spark.createDataFrame([*rows, (None, None, None)], "page_id long, url string, html string")
    folder = scratch_path(spark, "archives")
    index = normalise_archives(write_archives(pages.repartition(3), f"{folder}/a"), f"{folder}/b")
    return [h or "" for h in html], index


def test_archives_read_back_as_written(archived):
    import hashlib

    html, index = archived
    rows = {r.record_id.removeprefix("urn:x-page:"): r for r in read_records(index).collect()}
    assert len(rows) == len(html) + 1 and rows[""].payload_bytes == 0
    for i, text in enumerate(html):
        row = rows[str(i)]
        assert (row.payload_bytes, row.payload_digest) == (len(text.encode()), hashlib.sha1(text.encode()).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", "urn:x-page:8") if i in (1, 6) else ("response", None))


def test_every_record_is_a_gzip_member_with_an_index_line(archived):
    import gzip

    from pyarrow.fs import FileSystem

    for (name,), rows in index_by_file(archived[1]):
        system, path = FileSystem.from_uri(name)
        data = system.open_input_stream(path, compression=None).read()
        lines = system.open_input_stream(f"{path}.idx").read().decode().splitlines()
        assert lines == [f"{r.offset}\t{r.length}\t{r.record_id}" for r in rows]
        parts = [gzip.decompress(data[r.offset:r.offset + r.length]) for r in rows]
        assert all(p.startswith(b"WARC/1.1\r\n") for p in parts) and b"".join(parts) == gzip.decompress(data)


def test_copies_of_one_page_are_spread_over_archives_and_readers(spark, monkeypatch):
    html = ["<p>" + "same " * 300 + "</p>"] * 900 + [f"<p>{prose(i, 150)}</p>" for i in range(100)]
    pages = spark.createDataFrame([(i, None, h) for i, h in enumerate(html)], "page_id long, url string, html string").repartition(4)
    folder = scratch_path(spark, "archives")
    adaptive, joins = (spark.conf.get(c) for c in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        index = normalise_archives(write_archives(pages, f"{folder}/a"), f"{folder}/b")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", joins)
    sizes = [len(rows) for _, rows in index_by_file(index)]
    assert sum(sizes) == 1000 and max(sizes) < 500
    monkeypatch.setattr("strata.llm.warc.READ_BYTES", 20_000)
    rows = read_records(index)
    assert rows.rdd.getNumPartitions() == 1 + index.agg({"length": "sum"}).first()[0] // 20_000 > 3
    kinds = {r.record_id: (r.record_type, r.refers_to) for r in rows.collect()}
    assert len(kinds) == 1000 and kinds["urn:x-page:899"] == ("response", None)
    assert sum(k == ("revisit", "urn:x-page:899") for k in kinds.values()) == 899


def test_compression_limits_move_smoothly_as_texts_are_added(spark):
    from pyspark.sql import functions as F

    from strata.llm.quality_rules import usual_ratios

    schema = "n_bytes long, crc long, width int, band double, compressed_share double, chunks array<double>, base_failed boolean"
    rows = [(5000 + i, i, 1, 49.0, 0.4 + 0.01 * (i % 5), [], False) for i in range(60)]
    measured = spark.createDataFrame(rows, schema)
    frames = [usual_ratios(measured.filter(F.col("crc") < n)).withColumn("n", F.lit(n)) for n in (1, 2, 3, 5, 10, 20, 29, 30, 31, 45, 60)]
    ranges = {}
    for df in frames:
        r = df.first()
        ranges[r.n] = (r.low, r.high)
    widths = [high - low for low, high in ranges.values()]
    assert len(ranges) == 11 and widths[0] > 0.6 and widths[-1] < 0.25
    assert all(abs(ranges[30][k] - ranges[n][k]) < 0.02 for n in (29, 31) for k in (0, 1))


def test_usual_chunks_follow_from_whole_texts(spark):
    from strata.llm.quality_rules import CHUNK_BAND, usual_ratios

    schema = "n_bytes long, crc long, width int, band double, compressed_share double, chunks array<double>, base_failed boolean"
    rows = [(20_000 + i, i, 1, 57.0, 0.4, [0.6, 0.4, 0.41, 0.39, 0.4], False) for i in range(60)]
    rows.append((4_000_000, 60, 1, 87.0, 0.4, [0.2] * 1000, False))  # one long text does not outweigh the others
    found = usual_ratios(spark.createDataFrame(rows, schema)).filter(F.col("band") == CHUNK_BAND).first()
    assert (found.low + found.high) / 2 == pytest.approx(0.4)


def test_features_reach_the_driver_compressed(spark, monkeypatch):
    docs = documents(spark, [prose(i, 50) for i in range(20)])
    received = []
    original = type(docs).toArrow
    monkeypatch.setattr(type(docs), "toArrow", lambda df: received.append(original(df)) or received[-1])
    fit_grades(docs, docs.selectExpr("doc_id", "doc_id % 2 quality"))
    assert received[0].num_rows == 20 and received[0].nbytes < 20 * BUCKETS / 2


def test_grades_follow_from_the_features_of_each_text(spark):
    """P(grade > k) = 1 / (1 + exp(threshold k - w x)), with features counted one text and one character run at a time."""
    draw = np.random.default_rng(2)
    model = GradeModel(draw.normal(size=BUCKETS).astype(np.float32), np.array([-0.5, 0.25]), np.array([0, 1, 3]))
    texts = [t or "" for t in ODD_TEXTS] + [prose(i, 5 + 40 * i) for i in range(12)]
    room = BUCKETS - 16
    rows = {r.doc_id: r for r in grade_documents(documents(spark, texts), model, least=1).collect()}
    for i, text in enumerate(texts):
        data, x = text.encode(), np.zeros(BUCKETS)
        for run in zip(data, data[1:], data[2:], strict=False):
            value = np.array([run[0] | run[1] << 8 | run[2] << 16], np.uint64)
            x[int(mix(value)[0]) % room] += 1 / (len(data) - 2)
        x = np.sqrt(x)
        own = [w for w in re.split(rb"[ \t-\r]+", data) if w]
        x[room + min(7, int(8 * (1 - len(set(own)) / len(own)) if own else 0))] = 1
        x[room + 8 + min(7, len(own).bit_length() // 2)] = 1
        above = [1 / (1 + math.exp(t - float(x @ model.weights))) for t in model.thresholds]
        assert rows[i].tail_probability == pytest.approx(above[0], abs=1e-4)
        assert rows[i].expected_grade == pytest.approx((above[0] - above[1]) + 3 * above[1], abs=1e-3)
        assert rows[i].kept == (rows[i].tail_probability >= 0.4)


def test_toxic_scores_follow_from_the_passages(spark):
    """Worked out by hand for a model with one made-up toxic word, worth 3; every other word takes 0.5 from a passage."""
    word = np.array([tokens(pa.array(["grimpot"], pa.large_string()))[0][0]])
    model = ToxicityModel(word, np.array([3.0]), 0.1, 0.5, 1.2, 0.01, np.array([1.0, 3.0, 6.0]))
    #: Text, its number of words, and the scores of its passages.
    cases = [("", 0, []), ("kind words", 2, []), ("a grimpot b", 3, [3.0]), ("Grimpot x GRIMPOT!", 3, [5.5]),
             ("grimpot " + "x " * 7 + "grimpot", 9, [3.0, 3.0])]
    docs = documents(spark, [c[0] for c in cases])
    rows = {r.doc_id: r for r in score_toxicity(docs.union(docs), model).collect()}
    for i, (_, n, scores) in enumerate(cases):
        by_chance = math.prod(min(1.0, 0.01 * n * math.exp(-1.2 * s)) for s in scores)
        as_low = (sum(u <= max(scores, default=0) for u in model.usual) + 0.5) / 4
        odds = 0.1 / 0.9 * as_low / by_chance
        assert rows[i].score == pytest.approx(odds / (1 + odds))


def index_by_file(index):
    rows = sorted(index.collect(), key=lambda r: (r.archive, r.offset))
    return [((name,), [r for r in rows if r.archive == name]) for name in dict.fromkeys(r.archive for r in rows)]


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = scratch_path(spark, "archives")
    assert read_records(normalise_archives(write_archives(pages, f"{folder}/a"), f"{folder}/b")).count() == 0


def test_pyarrow_is_not_asked_for_null_texts():
    from strata.llm.text import text_slices

    batch = pa.record_batch({"text": pa.array([None, "x" * 10, "y"])})
    parts = [p.column("text").to_pylist() for p in text_slices([batch], max_bytes=4)]
    assert parts == [[""], ["x" * 10], ["y"]]
