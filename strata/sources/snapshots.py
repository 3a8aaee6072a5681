"""Versions of stored tables.

A snapshot lists the folders that make up each table. New rows go to new
folders, and a snapshot is published as one small file after all of them are
complete: readers see either the old tables or the new ones, and a job that
stops halfway leaves nothing but folders that no snapshot lists. Files of older
snapshots stay as they are.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources import storage


@dataclass(frozen=True)
class Snapshot:
    """One version of a set of tables: the folders of each, and the deliveries that it holds."""

    number: int
    tables: dict[str, list[str]]
    deliveries: list[str] = field(default_factory=list)


def latest_snapshot(spark: SparkSession, log: str) -> Snapshot | None:
    """The newest snapshot published in the folder ``log``, or None."""
    names = [n for n in storage.list_children(spark, log) if n.endswith(".json") and not n.startswith((".", "_"))]
    return Snapshot(**json.loads(storage.read_text(spark, f"{log}/{max(names)}"))) if names else None


def publish(spark: SparkSession, log: str, snapshot: Snapshot) -> Snapshot:
    """Publish a snapshot; fails if its number is taken, as by another job that was faster."""
    storage.publish_text(spark, f"{log}/{snapshot.number:08d}.json", json.dumps(vars(snapshot), indent=1))
    return snapshot


def read_folders(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """A table that is stored in several folders."""
    return spark.read.parquet(*folders)


def content_digest(tables: dict[str, DataFrame]) -> str:
    """A digest of the rows of several tables, whatever their order and files."""
    parts = []
    for name, df in sorted(tables.items()):
        n, total = df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
        parts += [f"{name} {n} {total}"] if n else []
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()


def count_changes(spark: SparkSession, before: Sequence[str], after: Sequence[str]) -> DataFrame:
    """One row with ``rows_before``, ``added``, ``removed`` and ``rows_after`` between two versions of a table.

    Rows are compared in all columns and count as often as they occur. Folders
    that both versions share are only counted, not compared.
    """
    shared = [f for f in after if f in set(before)]
    sides = [(1, [f for f in after if f not in shared]), (-1, [f for f in before if f not in shared])]
    kept = read_folders(spark, shared).agg(F.count("*").alias("kept")) if shared else spark.range(1).select(F.lit(0).alias("kept"))
    frames = [read_folders(spark, folders).withColumn("__side", F.lit(side)) for side, folders in sides if folders]
    if not frames:
        totals = spark.range(1).select(*(F.lit(0).alias(c) for c in ("added", "removed", "old", "new")))
    else:
        both = frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])
        each = both.groupBy([c for c in both.columns if c != "__side"]).agg(
            F.sum("__side").alias("more"), F.count_if(F.col("__side") < 0).alias("old"), F.count_if(F.col("__side") > 0).alias("new"))
        totals = each.agg(*(F.coalesce(F.sum(v), F.lit(0)).alias(k) for k, v in {
            "added": F.greatest("more", F.lit(0)), "removed": F.greatest(-F.col("more"), F.lit(0)),
            "old": F.col("old"), "new": F.col("new")}.items()))
    # Both sides are single rows.
    one = F.lit(1).alias("__one")
    return totals.select("*", one).join(F.broadcast(kept.select("*", one)), "__one").select(
        (F.col("kept") + F.col("old")).cast("bigint").alias("rows_before"), F.col("added").cast("bigint").alias("added"),
        F.col("removed").cast("bigint").alias("removed"), (F.col("kept") + F.col("new")).cast("bigint").alias("rows_after"))
