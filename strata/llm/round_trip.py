"""Byte-pair encoding with a priority queue over linked symbols, and decoding back to text."""

from __future__ import annotations

import hashlib
import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strata.llm.merges import QueueMerger, decoder, merging_encoder
from strata.llm.tasks import per_text
from strata.llm.tokenizer import read_definition


def encode_documents(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """The token ids of every whole text (``ids``, an array) under a byte-pair tokenizer file.

    A null text has no ids. Repeated rows and null ids stay as they are; other
    columns are not read.
    """
    definition = read_definition(tokenizer_path)

    def build():
        encoder = merging_encoder(definition, QueueMerger)

        def encode(texts: pa.Array) -> list:
            ids, begin = encoder.encode(texts)
            return [pa.ListArray.from_arrays(begin.astype(np.int32), ids.astype(np.int32))]

        return encode

    return per_text(docs, build, "ids array<int>", id_column, text_column)


def round_trip_digests(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Encode every whole text, decode its ids again, and return digests of both.

    Words are merged one at a time from a priority queue of merge ranks over a
    doubly linked list of symbols. Decoding joins the vocabulary's strings.

    Returns one row per input row: the id, ``n_tokens``, ``ids_sha256`` (of the
    ids as little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of
    the decoded text in UTF-8). A null text counts as empty: no tokens, and the
    digests of nothing. Other columns are not read.
    """
    definition = read_definition(tokenizer_path)

    def build():
        encoder, back = merging_encoder(definition, QueueMerger), decoder(definition)

        def digest(texts: pa.Array) -> list:
            ids, begin = encoder.encode(texts)
            each = [ids[a:b] for a, b in pairwise(begin)]
            return [np.diff(begin), [hashlib.sha256(x.astype("<u4", copy=False)).hexdigest() for x in each],
                    [hashlib.sha256(back.decode(x)).hexdigest() for x in each]]

        return digest

    return per_text(docs, build, "n_tokens long, ids_sha256 string, decoded_sha256 string", id_column, text_column)


def document_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    return round_trip_digests(spark.read.parquet(f"{root}/documents.parquet"),
                              os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
