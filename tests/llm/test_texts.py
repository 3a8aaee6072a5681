import hashlib
import random
import re
import string

import numpy as np
import pytest
import zstandard

from strata.llm.fingerprints import fingerprint_documents
from strata.llm.near_duplicates import near_duplicate_groups
from strata.llm.quality_rules import apply_quality_rules, compression_ratios
from tests.llm.helpers import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, size=5):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def edited(text, seed, changes):
    draw, words = random.Random(seed), text.split()
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10 ** 6)}"
    return " ".join(words)


def expected_groups(texts, percent):
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group, [len(s) for s in sets]


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, percent):
    base = [prose(i, 150) for i in range(4)]
    texts = [*ODD_TEXTS, "One", "ONE  ", *base, base[0].upper(), base[1]]
    texts += [edited(base[i % 4], i, i % 9) for i in range(160)]
    found = {r.doc_id: r for r in near_duplicate_groups(documents(spark, texts), percent).collect()}
    group, sizes = expected_groups(texts, percent)
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].n_shingles for i in range(len(texts))] == sizes
    assert all(found[i].kept == (group[i] == i) for i in range(len(texts)))


@pytest.mark.parametrize(("limit", "value", "hubs"), [("BLOCK", 10, 3), ("BLOCK", 10, 0), ("BLOCK_SHINGLES", 1000, 0)])
def test_large_bands_are_compared_in_blocks(spark, monkeypatch, limit, value, hubs):
    monkeypatch.setattr(f"strata.llm.near_duplicates.{limit}", value)
    monkeypatch.setattr("strata.llm.near_duplicates.HUBS", hubs)
    texts = [edited(prose(9, 150), i, i % 7) for i in range(90)]
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(documents(spark, texts), 85).collect()}
    assert [found[i] for i in range(len(texts))] == expected_groups(texts, 85)[0]


def test_near_duplicates_of_null_repeated_and_no_rows(spark):
    rows = [(None, "a b"), (None, "a b"), (3, "a b"), (4, None), (5, "q"), (5, "q"), (None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicate_groups(docs).collect()))
    assert found == [(0, 0, True), (0, 3, False), (0, 3, False), (3, 3, True), (4, 4, True), (5, 5, True), (5, 5, True)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_fingerprints_estimate_similarity(spark):
    texts = [*ODD_TEXTS, prose(1, 600), edited(prose(1, 600), 2, 20), prose(1, 600), prose(5, 50), prose(6, 8)]
    rows = sorted(fingerprint_documents(documents(spark, texts).repartition(4)).collect(), key=lambda r: r.doc_id)
    assert len(rows) == len(texts)
    plain = [t or "" for t in texts]
    for i, row in enumerate(rows):
        after = plain[(i + 1) % len(plain)]
        cut = len(plain[i]) // 4
        changed = plain[i][:len(plain[i]) - cut] + after[:cut]
        assert row.n_chars == len(plain[i]) and row.edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert abs(row.near_edited - jaccard(shingles(plain[i]), shingles(changed))) < 0.12, texts[i]
        assert abs(row.near_next - jaccard(shingles(plain[i]), shingles(after))) < 0.12
    n = len(ODD_TEXTS)
    assert rows[n].fingerprint == rows[n + 2].fingerprint != rows[n + 1].fingerprint


def test_fingerprints_of_null_ids_one_row_and_none(spark):
    docs = spark.createDataFrame([(None, "b"), (2, "abcd"), (None, "a")], "doc_id long, text string")
    rows = {r.n_chars: r for r in fingerprint_documents(docs).filter("doc_id = 2").collect()}
    assert rows[4].edited_sha256 == hashlib.sha256(b"abca").hexdigest()
    assert fingerprint_documents(docs).count() == 3
    alone = fingerprint_documents(docs.filter("doc_id = 2")).collect()
    assert len(alone) == 1 and alone[0].near_next == 1.0
    assert fingerprint_documents(docs.limit(0)).count() == 0


def measures(text):
    """The base measures of one text, counted word by word."""
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)}
    lines, doubles = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            doubles += line in lines
            lines.add(line)
    failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), doubles, len(inside), failed)


def test_quality_measures_and_verdicts(spark):
    line = prose(3, 12)
    draw = random.Random(1)
    noise = " ".join("".join(chr(draw.randrange(33, 127)) for _ in range(9)) for _ in range(900))
    texts = [*ODD_TEXTS, prose(1, 900), f"{line}\n" * 6, f"{line}\n{prose(4, 90)}\n{line}\n", "a #b <c> " * 30, noise,
             prose(8, 300, words=3)]
    rows = {r.doc_id: r for r in apply_quality_rules(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == measures(text)
    n = len(ODD_TEXTS)
    assert rows[n].kept and not rows[n + 1].kept
    assert not rows[n + 4].base_failed and not rows[n + 4].kept, "random characters do not compress"
    assert apply_quality_rules(documents(spark, ["x"]).limit(0)).count() == 0


def noise(seed, size):
    """Random letters and digits in words of 3 to 12, made up for the tests."""
    draw, text = random.Random(seed), ""
    while len(text) < size:
        text += "".join(draw.choices(string.ascii_letters + string.digits, k=draw.randint(3, 12))) + " "
    return text[:size]


def test_noise_is_rejected_at_every_length(spark):
    texts = [noise(n, n) for n in range(1000, 5001, 250)] + [noise(1, 20_000), prose(1, 150), prose(2, 700)]
    rows = {r.doc_id: r for r in apply_quality_rules(documents(spark, texts)).collect()}
    assert [rows[i].kept for i in range(len(texts))] == [False] * 18 + [True] * 2
    assert not any(r.base_failed for r in rows.values())


def test_texts_unlike_others_of_their_length_are_rejected(spark):
    usual = [prose(i, 300 + i % 40) for i in range(200)] + [prose(999, 320)] * 600
    odd = [prose(i, 320, words=40) for i in range(5)]
    foreign = [prose(i, 320).translate({c: c + 0x4E00 for c in range(97, 123)}) for i in range(5)]
    rows = {r.doc_id: r for r in apply_quality_rules(documents(spark, usual + odd + foreign)).collect()}
    assert not any(r.base_failed for r in rows.values())
    kept = [rows[i].kept for i in range(len(rows))]
    assert kept == [True] * 800 + [False] * 5 + [True] * 5, "copies and other scripts do not shift what is usual"


def test_chunks_cover_the_end_of_a_text(spark):
    pack = zstandard.ZstdCompressor(level=3)
    counts = {n: len(compression_ratios(memoryview(prose(1, 2000).encode()[:n]), pack)[1]) for n in (4095, 4096, 4097, 8192, 12_197)}
    assert counts == {4095: 0, 4096: 1, 4097: 2, 8192: 2, 12_197: 3}
    text = prose(1, 900)[:4096] + "ba" * 4050
    row = apply_quality_rules(documents(spark, [text])).first()
    assert not row.base_failed and row.compressed_share > 0.12
    assert row.odd_chunk_share == pytest.approx(2 / 3) and not row.kept


def test_optimal_densification_fills_every_bin():
    import pyarrow as pa

    from strata.llm.fingerprints import bin_minima

    rows = bin_minima(pa.array(["just six words in this text", ""], pa.large_string()))
    assert len(np.unique(rows[0])) == 16 and not rows[1].any()
