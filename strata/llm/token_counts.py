"""Token counts of documents by rank-synchronous merging of whole batches of words."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from strata.llm.merges import ArrayMerger, merging_encoder
from strata.llm.tasks import per_text
from strata.llm.tokenizer import read_definition


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Count the tokens that a byte-pair tokenizer file gives each whole text.

    New words of a batch are merged together in flat arrays: each pass merges
    the lowest-ranked pair of every word at once, and the symbols that survive
    are counted. No special tokens are added and nothing is cut.

    Returns one row per input row: the id, ``n_bytes`` (UTF-8), ``n_tokens``
    and ``over_limit`` (more than ``limit`` tokens). A null text counts as
    empty and has no tokens. Repeated rows and null ids stay as they are;
    other columns are not read. An empty table gives an empty result.
    """
    definition = read_definition(tokenizer_path)

    def build():
        encoder = merging_encoder(definition, ArrayMerger)

        def count(texts: pa.Array) -> list:
            tokens = np.diff(encoder.count(texts))
            return [pc.binary_length(texts).cast(pa.int64()), tokens, tokens > limit]

        return count

    return per_text(docs, build, "n_bytes long, n_tokens long, over_limit boolean", id_column, text_column)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a 2,048-token context."""
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
