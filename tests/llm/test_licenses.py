import random
import re

from strata.llm.licenses import NOTICES, PHRASES, Template, scan_licenses
from tests.llm.helpers import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def places(text, phrase):
    found, wanted = words(text), words(phrase)
    return [i for i in range(len(found)) if found[i:i + len(wanted)] == wanted]


def made_up(n):
    """Texts that mix the words of the phrases, so that parts of them stand next to whole ones."""
    draw = random.Random(5)
    parts = ["under the", "MIT", "license", "Apache", "License,", "Version 2.0", "version 2", "CC", "BY-NC", "by", "nc", "the", "É2", "\n"]
    return [" ".join(draw.choices([*parts, *(p.text for p in PHRASES)], k=draw.randrange(40))) for _ in range(n)]


def test_every_place_of_a_phrase_is_found(spark):
    texts = [*ODD_TEXTS, *made_up(300), "cc by nc", "under the mit", "CC-BY-NC " * 3000, prose(3, 30_000) + " Under the MIT License."]
    rows = {r.doc_id: r for r in scan_licenses(documents(spark, texts).repartition(4), PHRASES).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert rows[i].n_words == len(words(text))
        assert sorted((s.template, s.first_word) for s in rows[i].spans) == \
            [(t, p) for t, phrase in enumerate(PHRASES) for p in places(text, phrase.text)]


def changed(text, every, seed):
    """The text with one word in ``every`` left out, replaced or followed by another."""
    draw, out = random.Random(seed), []
    for i, word in enumerate(text.split()):
        if i % every == every - 1:
            out += [[], ["other"], [word, "added"]][draw.randrange(3)]
        else:
            out.append(word)
    return " ".join(out)


def test_changed_notices_are_found_where_they_stand(spark):
    notices = [t for t in NOTICES if not t.phrase]
    texts = [f"{prose(i, 300)} {changed(t.text, 9, i)} {prose(i + 50, 200)}" for i, t in enumerate(notices)]
    clean = [prose(i, 500) for i in range(20)] + ["of the license " * 500, "this software and to permit persons"]
    rows = {r.doc_id: r for r in scan_licenses(documents(spark, texts + clean)).collect()}
    for i, t in enumerate(notices):
        span = next(s for s in rows[i].spans if s.label == t.label)
        n = len(words(changed(t.text, 9, i)))
        assert abs(span.first_word - 300) <= 12 and abs(span.last_word - (299 + n)) <= 12 and span.likeness < 1
    assert all(not rows[len(texts) + i].spans for i in range(len(clean)))
    unchanged = scan_licenses(documents(spark, [t.text for t in notices])).collect()
    assert all({s.label for s in r.spans} == {notices[r.doc_id].label} for r in unchanged)


def test_null_ids_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "CC BY-NC"), (None, "CC BY-NC"), (None, None), (1, "x"), (1, "under the MIT license")],
                                 "doc_id long, text string")
    rows = scan_licenses(docs).collect()
    assert sorted((r.doc_id or 0, r.n_words, len(r.spans)) for r in rows) == [(0, 0, 0), (0, 3, 1), (0, 3, 1), (1, 1, 0), (1, 4, 1)]
    assert scan_licenses(docs.limit(0)).count() == 0
    own = scan_licenses(docs, [Template("own", "Under the MIT", True)]).filter("size(spans) > 0").collect()
    assert [r.spans[0].label for r in own] == ["own"]
