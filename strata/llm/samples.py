"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tasks import column


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Texts (``id``, ``text``) with their ``label`` for at most ``most`` labelled ids, chosen by a hash of the id.

    Null labels and null ids are left out, and an id with several labels counts
    once, with the highest. The chosen labels are few enough to send to every task.
    """
    chosen = labels.select(column(id_column).alias("id"), column(label).cast("int").alias("label")).dropna() \
        .groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id", F.lit(17)), "id").limit(most)
    return docs.select(column(id_column).alias("id"), column(text_column).cast("string").alias("text")) \
        .join(F.broadcast(chosen), "id").select("id", "text", "label")
