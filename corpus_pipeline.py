"""A corpus pipeline: from raw documents to packed training sequences.

Every stage reads what the one before it kept, as Parquet under the shared
work folder, so a lost executor repeats one stage's tasks at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import near_duplicates, packing, quality_classifier, toxicity
from strata.session import scratch_path


#: The key of a row while a stage works: ids may be null or repeated with other texts.
ROW = "__row"


def keyed(docs: DataFrame) -> DataFrame:
    """Documents with their id and a hash of their text as one key."""
    return docs.withColumn(ROW, F.struct("doc_id", F.xxhash64("text").alias("text_hash")))


def keep(rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The keyed rows that a stage's verdicts let pass."""
    return rows.join(verdicts.select(ROW), ROW, "left_semi")


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality_classifier.fit_grades(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rows = keyed(docs)
    return keep(rows, quality_classifier.grade_documents(rows, model, id_column=ROW).filter("kept")).select(docs.columns)


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rows = keyed(docs)
    return keep(rows, toxicity.score_toxicity(rows, model, id_column=ROW).filter("predicted = 0")).select(docs.columns)


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of copies and near copies; repeated rows count as copies."""
    rows = keyed(docs)
    return keep(rows, near_duplicates.near_duplicate_groups(rows, id_column=ROW).filter("kept")) \
        .dropDuplicates([ROW]).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the remaining documents, placed in training sequences of 2,048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("quality", quality), ("toxicity", clean), ("near_duplicates", distinct), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
