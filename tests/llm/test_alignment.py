import hashlib
from collections import Counter

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from strata.llm.alignment import Aligner, align_tokens, score_alignments
from strata.llm.tokenizer import read_definition
from tests.llm.helpers import ODD_TEXTS, documents, prose, tokenizer
from tests.llm.test_tokens import random_texts

A, B = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
TEXTS = [*ODD_TEXTS, "a▁b", "▁", "<s> </s> <0x41> <unk>", "x  \n   y\tz   ", "a" * 5000, prose(1, 3000), prose(2, 40), prose(2, 40)]


def expected(texts):
    """The same measures token by token: byte ranges, common ends and all overlapping pairs."""
    a, b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    letters = {c: i for i, c in enumerate(_alphabet())}
    out = []
    for text in texts:
        sides = []
        if text:
            found = a.encode(" " + text, add_special_tokens=False)
            sides.append([(i, bytes(letters[c] for c in t)) for i, t in zip(found.ids, found.tokens, strict=True)])
            sides.append([(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                           else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)])
        if not text or any(b"".join(t for _, t in s) != (" " + text).encode() for s in sides):
            out.append((0, 0, 0, "", []))
            continue
        ranges = []
        for side in sides:
            at, placed = 0, []
            for i, token in side:
                placed.append((i, at, at + len(token)))
                at += len(token)
            ranges.append(placed)
        cuts = sorted({e for *_, e in ranges[0]} & {e for *_, e in ranges[1]})
        groups = ";".join("|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in ranges)
                          for low, high in zip([0, *cuts], cuts, strict=False))
        links, first = [], 0
        for i, s, e in ranges[0]:
            while ranges[1][first][2] <= s:
                first += 1
            k = first
            while k < len(ranges[1]) and ranges[1][k][1] < e:
                links.append((i, ranges[1][k][0]))
                k += 1
        out.append((len(sides[0]), len(sides[1]), len(cuts), groups, links))
    return out


def _alphabet():
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


def test_groups_and_links_equal_those_found_token_by_token():
    texts = TEXTS + random_texts(500)
    with open(B, "rb") as file:
        found = Aligner(read_definition(A), file.read())(pa.array([t or "" for t in texts], pa.large_string()))
    links = [Counter() for _ in texts]
    for i, a, b, n in zip(*(x.tolist() for x in found["links"]), strict=True):
        links[i][a, b] = n
    for i, (n_a, n_b, n_groups, groups, pairs) in enumerate(expected(texts)):
        assert (found["n_a"][i], found["n_b"][i], found["n_groups"][i], found["n_links"][i]) == \
            (n_a, n_b, n_groups, len(pairs)), repr(texts[i])
        assert found["groups"][i].decode() == groups and links[i] == Counter(pairs)


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_links_are_counted_over_all_texts(spark, broadcast):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        rows = {r.doc_id: r for r in score_alignments(*align_tokens(documents(spark, TEXTS).repartition(3), A, B)).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    texts = expected(TEXTS)
    counts = Counter(pair for *_, links in texts for pair in links)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    assert len(rows) == len(TEXTS)
    for i, (n_a, n_b, n_groups, groups, links) in enumerate(texts):
        r = rows[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (n_a, n_b, n_groups, len(links))
        assert r.n_best == sum(counts[x] == highest[x[1]] for x in links)
        assert r.count_sum == sum(counts[x] for x in links)
        assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")


def test_empty_tables_null_ids_and_repeated_rows(spark):
    assert score_alignments(*align_tokens(documents(spark, ["x"]).limit(0), A, B)).count() == 0
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, None), (3, "c")], "doc_id long, text string")
    rows = score_alignments(*align_tokens(docs, A, B)).collect()
    assert sorted((r.doc_id or 0, r.n_a, r.count_sum) for r in rows) == [(0, 2, 4), (0, 2, 4), (3, 0, 0), (3, 1, 1)]
