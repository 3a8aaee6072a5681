"""The corpus pipeline on documents whose fate is known. All texts are made up for the test."""

import pytest

import corpus_pipeline
from strata.session import scratch_path
from tests.llm.helpers import prose

INSULTS = ["blorfhead", "zunkface", "grimpot"]


def insulting(i):
    words = prose(1000 + i, 120).split()
    for k in range(5):
        words[40 + 3 * k] = INSULTS[(i + k) % 3]
    return " ".join(words)


def shouting(i):
    return " ".join(w.upper() + "!!" for w in prose(2000 + i, 120).split())


@pytest.mark.parametrize("labelled", [True, False])
def test_bad_toxic_and_repeated_documents_go_and_all_others_are_packed(spark, labelled):
    texts = {i: prose(i, 120) for i in range(150)} | {200 + i: insulting(i) for i in range(60)} | {300 + i: shouting(i) for i in range(60)}
    copies = {400: texts[3], 401: texts[3], 402: texts[4] + " end", 403: "word " * 3000}
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in (texts | copies).items()]
    docs = spark.createDataFrame([*rows, rows[5], (500, None, None, None, None)], "doc_id long, text string, lang string, source string, n_chars long")
    labels = [(i, int(i < 300), int(200 <= i < 300)) for i in texts if i % 10 < 8] if labelled else []
    root = scratch_path(spark, "pipeline-test")
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")

    packed = corpus_pipeline.run(spark, root).toPandas()
    kept = set(packed["doc_id"])
    clean = set(range(150)) if labelled else set(texts)
    assert clean - {3, 4} <= kept and len(kept & {3, 400, 401}) == len(kept & {4, 402}) == 1
    assert not kept - clean - {400, 401, 402, 403, 500}
    assert (packed[packed["doc_id"] == 5]["piece"] == 0).sum() == 1
    assert packed.groupby("sequence_id")["length"].sum().max() <= 2048
