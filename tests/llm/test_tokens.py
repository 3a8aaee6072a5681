import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from strata.llm.merges import ArrayMerger, QueueMerger, decoder, merging_encoder
from strata.llm.packing import best_two_fit, pack_documents, tokenized_pieces
from strata.llm.round_trip import encode_documents, round_trip_digests
from strata.llm.token_counts import count_tokens
from strata.llm.token_files import read_token_files, token_digests, write_token_files
from strata.llm.tokenizer import PieceTable, TextEncoder, library_encoder, read_definition
from strata.session import scratch_path
from tests.llm.helpers import ODD_TEXTS, documents, prose, tokenizer

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXTS = [*ODD_TEXTS, prose(1, 5000), prose(2, 30), prose(2, 30)]


def random_texts(n):
    draw = random.Random(3)
    return ["".join(chr(draw.choice([draw.randrange(0x530), draw.randrange(128), draw.choice([0x2003, 0x4E00, 0xA0, 97]),
                                     32, 10])) for _ in range(draw.randrange(40))) for _ in range(n)]


@pytest.mark.parametrize("file", FILES)
@pytest.mark.parametrize("make", [library_encoder, lambda d: merging_encoder(d, ArrayMerger),
                                  lambda d: merging_encoder(d, QueueMerger)])
def test_ids_equal_those_of_the_library(file, make):
    definition = read_definition(tokenizer(file))
    library = Tokenizer.from_str(definition)
    texts = [t or "" for t in TEXTS] + random_texts(3000)
    ids, at = make(definition).encode(pa.array(texts, pa.large_string()))
    for text, a, b in zip(texts, at[:-1], at[1:], strict=True):
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids[a:b].tolist() == expected, repr(text)
        assert decoder(definition).decode(ids[a:b]) == library.decode(expected, skip_special_tokens=False).encode()


def test_a_full_table_forgets_and_still_finds():
    encoder = TextEncoder(read_definition(tokenizer(FILES[0])))
    encoder.table = PieceTable(encoder._encode_pieces, limit=50)
    for seed in range(5):
        text = prose(seed, 45)
        ids, _ = encoder.encode(pa.array([text], pa.large_string()))
        assert ids.tolist() == encoder.splitter.library.encode(text, add_special_tokens=False).ids


def test_a_text_may_hold_more_pieces_than_the_table_remembers():
    encoder = TextEncoder(read_definition(tokenizer(FILES[1])))
    encoder.table = PieceTable(encoder._encode_pieces, limit=50)
    for text in (" ".join(f"w{i}" for i in range(3000)), "a b c"):
        ids, _ = encoder.encode(pa.array([text], pa.large_string()))
        assert ids.tolist() == encoder.splitter.library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("file", FILES)
def test_very_long_words_merge_as_in_the_library(file):
    definition, draw = read_definition(tokenizer(file)), random.Random(4)
    library, encoder = Tokenizer.from_str(definition), merging_encoder(definition, ArrayMerger)
    for word in ("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=300_000)), "a" * 4001, "ab" * 2000 + "hello" * 900):
        ids, _ = encoder.encode(pa.array([word], pa.large_string()))
        assert ids.tolist() == library.encode(word, add_special_tokens=False).ids


def test_counts_and_round_trip(spark):
    library = Tokenizer.from_file(tokenizer(FILES[0]))
    docs = documents(spark, TEXTS)
    counts = {r.doc_id: r for r in count_tokens(docs, tokenizer(FILES[0])).collect()}
    trips = {r.doc_id: r for r in round_trip_digests(docs, tokenizer(FILES[0])).collect()}
    arrays = {r.doc_id: r.ids for r in encode_documents(docs, tokenizer(FILES[0])).collect()}
    assert len(counts) == len(trips) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (counts[i].n_bytes, counts[i].n_tokens, counts[i].over_limit) == \
            (len((text or "").encode()), len(ids), len(ids) > 2048)
        assert arrays[i] == ids and trips[i].n_tokens == len(ids)
        assert trips[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert trips[i].decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_packing_is_gapless_and_tight(spark):
    docs = documents(spark, [*TEXTS, *(prose(i, 20 + 37 * i % 900) for i in range(300))])
    rows = pack_documents(docs, tokenizer(FILES[0])).toPandas()
    assert len(rows) == tokenized_pieces(docs, tokenizer(FILES[0])).count()
    for _, bin_ in rows.groupby("sequence_id"):
        bin_ = bin_.sort_values("offset")
        assert bin_["offset"].tolist() == [0, *bin_["length"].cumsum()[:-1]]
        assert bin_["length"].sum() <= 2048
    assert rows["sequence_id"].nunique() <= -(-rows["length"].sum() // 2048) + 1
    library = Tokenizer.from_file(tokenizer(FILES[0]))
    for i, text in enumerate(TEXTS):
        own = rows[rows["doc_id"] == i].sort_values("piece")
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert own["start"].tolist() == [*range(0, len(ids), 2048)]
        assert own["ids_crc32"].tolist() == [zlib.crc32(ids[s:s + 2048].tobytes()) for s in range(0, len(ids), 2048)]


def test_two_shorter_items_replace_the_last_one():
    # Greedy: 6 and 3 leave a gap of 1. 2 and 2 fill the gap that the 3 leaves.
    bins, offsets = best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert bins.tolist() == [0, 1, 0, 0] and sorted(offsets[[0, 2, 3]].tolist()) == [0, 6, 8]
    assert best_two_fit(np.zeros(0, np.int64), 10)[0].tolist() == []


def test_token_files_hold_all_ids_in_order(spark):
    library = Tokenizer.from_file(tokenizer(FILES[1]))
    docs = documents(spark, TEXTS).repartition(5)
    path = write_token_files(docs, scratch_path(spark, "token-files"), tokenizer(FILES[1]))
    found = {r.doc_id: r for r in token_digests(read_token_files(spark, path)).collect()}
    before = 0
    for i, text in enumerate(TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (before, len(ids), zlib.crc32(ids.tobytes()))
        before += len(ids)


def test_readers_of_token_files_skip_what_holds_no_wanted_document(spark):
    docs = spark.range(9000).selectExpr("id * 2 as doc_id", "concat('text ', id) as text")
    path = write_token_files(docs, scratch_path(spark, "token-files"), tokenizer(FILES[1]))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for wanted, found, most in ((7000, 1, 1000), (7001, 0, 0)):  # the Bloom filter knows that there is no odd id
            rows = spark.read.orc(path).filter(f"doc_id = {wanted}")
            assert len(rows.collect()) == found
            plan = rows._jdf.queryExecution().executedPlan()
            while plan.children().nonEmpty():
                plan = plan.children().head()
            assert plan.metrics().apply("numOutputRows").value() <= most
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_empty_tables_and_null_ids(spark):
    empty = documents(spark, ["x"]).limit(0)
    file = tokenizer(FILES[0])
    assert count_tokens(empty, file).count() == round_trip_digests(empty, file).count() == 0
    assert pack_documents(empty, file).count() == 0
    path = write_token_files(empty, scratch_path(spark, "token-files"), file)
    assert token_digests(read_token_files(spark, path)).count() == 0
    nulls = spark.createDataFrame([(None, "a b"), (None, None), (1, "c")], "doc_id long, text string")
    assert sorted(r.n_tokens for r in count_tokens(nulls, file).collect()) == [0, 1, 2]
    path = write_token_files(nulls, scratch_path(spark, "token-files"), file)
    assert sorted(r.start for r in token_digests(read_token_files(spark, path)).collect()) == [0, 1, 4]
