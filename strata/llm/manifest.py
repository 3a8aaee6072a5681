"""Merkle manifests: one digest for a whole dataset, and a proof for every row that it belongs to it.

The rows of each group are the leaves of a tree in which every three
consecutive nodes are hashed into one. The roots of the groups are the leaves
of one more tree, and its root stands for the dataset. A row's proof holds the
digests beside its way up: with them, anyone who has the row can compute the
root again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tasks import column
from strata.session import scratch_path

FAN = 3
#: Levels that one task hashes at once, and the nodes that it reads for that.
STEPS = 6
BLOCK = FAN ** STEPS

#: The tree over the groups. Those of the groups begin with "=", that of rows without a group is empty.
TOP = "^"


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 (hex) of values in order: ``-`` for a null, else the length in UTF-8 bytes, a colon and the value."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-"))
             for v in values]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _joined(digests: Column, first: Column | int, n: Column | int) -> Column:
    """Digests of an array from ``first`` (counted from 0), one after the other."""
    return F.array_join(F.slice(digests, F.lit(first) + 1, F.lit(n)), "")


def _beside(digests: Column, i: Column) -> Column:
    """The siblings of node ``i`` of a level: the digests before and after it in its run, as bytes."""
    place = F.pmod(i, F.lit(FAN))
    return F.struct(F.unhex(_joined(digests, i - place, place)).alias("before"),
                    F.unhex(_joined(digests, i + 1, FAN - 1 - place)).alias("after"))


def _next_level(digests: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(digests) - 1) / FAN).cast("int"))
    return F.transform(runs, lambda i: F.sha2(_joined(digests, i * FAN, FAN).cast("binary"), 256))


def ordered_leaves(rows: DataFrame, order: Sequence[str], folder: str) -> DataFrame:
    """Add to each row its place in its ``tree`` (``pos``) and the size of the tree (``total``).

    The rows are dealt by ranges and counted by range, so that a tree with most
    of the rows is spread over all tasks.
    """
    rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order) \
        .withColumn("at", F.monotonically_increasing_id()).write.parquet(folder)
    rows = rows.sparkSession.read.parquet(folder).withColumn("part", F.shiftright("at", 33))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("at").alias("first")).select(
        "tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("total"))
    return rows.join(ranges, ["tree", "part"]).withColumn("pos", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def hash_trees(leaves: DataFrame, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Hash the trees of ``leaves`` (``tree``, ``total``, ``pos``, ``digest``) upwards, several levels in each task.

    Returns the leaves with the siblings ``beside`` them, the nodes above them
    that have a parent (``tree``, ``level``, ``pos``, ``beside``), and the roots
    (``tree``, ``height``, ``digest``).
    """
    kept = [c for c in leaves.columns if c not in ("tree", "total", "pos", "digest")]
    nodes, base, inner, roots, bottom = leaves, 0, [], [], None
    while True:
        block = F.floor(F.col("pos") / BLOCK)
        levels = F.aggregate(
            F.sequence(F.lit(0), F.lit(STEPS - 1)), F.array(F.col("items.digest")),
            lambda done, i: F.when(F.col("total") > F.pow(F.lit(FAN), i),
                                   F.concat(done, F.array(_next_level(F.element_at(done, -1))))).otherwise(done))
        nodes.groupBy("tree", "total", block.alias("block")) \
            .agg(F.sort_array(F.collect_list(F.struct("pos", "digest", *kept))).alias("items")) \
            .withColumn("levels", levels).write.parquet(f"{folder}/{base}")
        blocks = leaves.sparkSession.read.parquet(f"{folder}/{base}")
        if bottom is None:
            bottom = blocks.select("tree", "total", F.inline(F.transform("items", lambda x, i: F.struct(
                x.pos.alias("pos"), x.digest.alias("digest"), *(x[c].alias(c) for c in kept),
                _beside(F.col("levels")[0], i).alias("beside")))))
        level = blocks.select("tree", "total", "block", F.posexplode(F.slice("levels", 1, STEPS)).alias("step", "digests")) \
            .filter((F.col("total") > F.pow(F.lit(FAN), "step")) & (F.col("step") + base > 0))
        inner.append(level.select("tree", (F.col("step") + base).alias("level"), "block", "step", F.inline(F.transform(
            "digests", lambda x, i: F.struct(i.alias("i"), _beside(F.col("digests"), i).alias("beside"))))).select(
            "tree", "level", (F.col("block") * F.pow(F.lit(FAN), STEPS - F.col("step")).cast("long") + F.col("i")).alias("pos"),
            "beside"))
        top = F.element_at("levels", -1)[0].alias("digest")
        roots.append(blocks.filter(F.col("total") <= BLOCK).select("tree", (F.size("levels") - 1 + base).alias("height"), top))
        nodes = blocks.filter(F.col("total") > BLOCK).select(
            "tree", F.ceil(F.col("total") / BLOCK).alias("total"), F.col("block").alias("pos"), top)
        if nodes.isEmpty():
            return bottom, reduce(DataFrame.union, inner), reduce(DataFrame.union, roots)
        base, kept = base + STEPS, []


def paths_to_root(nodes: DataFrame, folder: str) -> DataFrame:
    """Extend the ``proof`` of every node to the root by pointer jumping.

    ``node`` names a node, ``up`` the ancestor that its proof reaches, and
    ``rise`` how many levels of nodes lie below it. Each round joins the table
    with itself: a node takes over its ancestor's proof and the ancestor of
    that, so the distance doubles. After ``r`` rounds, only nodes with ``2**r``
    levels below them are still ancestors, so the joined side shrinks fast.
    """
    going, done, distance = nodes, [], 1
    while True:
        going.write.parquet(f"{folder}/{distance}")
        reached = nodes.sparkSession.read.parquet(f"{folder}/{distance}")
        done.append(reached.filter("up is null"))
        going = reached.filter("up is not null")
        if going.isEmpty():
            return reduce(DataFrame.union, done)
        # Nodes that are done still serve as ancestors.
        ahead = reduce(DataFrame.union, [*done, going]).filter(F.col("rise") >= distance).select(
            F.col("node").alias("up"), F.col("up").alias("next"), F.col("proof").alias("more"), F.col("subroot").alias("above"))
        going = going.join(ahead, "up").select("node", F.col("next").alias("up"), "rise", F.concat("proof", "more").alias("proof"),
                                               F.coalesce("subroot", "above").alias("subroot"))
        distance *= 2


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    def up(digest: Column, beside: Column) -> Column:
        return F.sha2(F.concat(F.lower(F.hex(beside["before"])), digest, F.lower(F.hex(beside["after"]))).cast("binary"), 256)
    return F.aggregate(proof, leaf, up)


def proof_text(proof: Column) -> Column:
    """All digests of a proof in hex, level by level and from left to right."""
    return F.array_join(F.transform(proof, lambda s: F.lower(F.concat(F.hex(s["before"]), F.hex(s["after"])))), "")


def build_manifest(docs: DataFrame, columns: Sequence[str], group_column: str = "source", id_column: str = "doc_id",
                   keep: dict[str, Column] | None = None) -> DataFrame:
    """Digests and proofs of all rows of a table.

    ``columns`` are hashed into each row's leaf. The leaves of a group stand in
    ascending order of the id, then of their digest; null ids come first, and
    rows without a group form one of their own, the first. Repeated rows are
    leaves of their own.

    Returns one row per input row: the id, ``leaf``, ``subroot`` (of its
    group), ``root`` and ``proof``, an array with the digests ``before`` and
    ``after`` the row's way at each level, which :func:`fold` takes. A level
    at which a node stands alone has neither. ``keep`` adds columns computed
    from the row. An empty table gives an empty result.
    """
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "manifest")
    keep = keep or {}
    rows = docs.select(F.coalesce(F.concat(F.lit("="), column(group_column).cast("string")), F.lit("")).alias("tree"),
                       row_digest([column(c) for c in columns]).alias("digest"), column(id_column).alias("id"),
                       F.struct(F.lit(None).cast("int").alias("_"), *(v.alias(k) for k, v in keep.items())).alias("kept"))
    leaves, inner, subroots = hash_trees(ordered_leaves(rows, ["id", "digest"], f"{folder}/rows"), f"{folder}/groups")
    groups = subroots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("name"), "height", "digest")
    groups, upper, roots = hash_trees(ordered_leaves(groups, ["name"], f"{folder}/subroots"), f"{folder}/top")
    found = roots.first()

    def named(tree: Column | str, level: Column | int, pos: Column | int) -> Column:
        return F.struct(F.lit(tree).alias("tree"), F.lit(level).cast("int").alias("level"), F.lit(pos).cast("long").alias("pos"))

    height = found["height"] if found else 0
    parent = F.floor(F.col("pos") / FAN)
    none, no_proof = F.lit(None).cast("string"), F.array().cast("array<struct<before: binary, after: binary>>")
    below = inner.select(named(F.col("tree"), F.col("level"), F.col("pos")).alias("node"),
                         named(F.col("tree"), F.col("level") + 1, parent).alias("up"), (F.col("level") - 1).alias("rise"),
                         F.array("beside").alias("proof"), none.alias("subroot"))

    def to_top(level: Column) -> Column:  # the root has no row of its own, so the ways end below it
        return F.when(level + 1 < height, named(TOP, level + 1, parent))

    ends = groups.select(named(F.col("name"), F.col("height"), 0).alias("node"), to_top(F.lit(0)).alias("up"),
                         (F.col("height") - 1).alias("rise"),
                         (F.when(F.col("total") > 1, F.array("beside")).otherwise(no_proof)).alias("proof"),
                         F.col("digest").alias("subroot"))
    above = upper.select(named(TOP, F.col("level"), F.col("pos")).alias("node"), to_top(F.col("level")).alias("up"),
                         F.lit(1 << 30).alias("rise"), F.array("beside").alias("proof"), none.alias("subroot"))
    paths = paths_to_root(below.union(ends).union(above), f"{folder}/paths").select("node", F.col("proof").alias("rest"), "subroot")

    own = F.when(F.col("total") > 1, F.array("beside")).otherwise(no_proof)
    # Three leaves at most share a parent, so this join has no hot keys.
    return leaves.withColumn("node", named(F.col("tree"), F.when(F.col("total") > 1, 1).otherwise(0), parent)) \
        .join(paths, "node").select(
            F.col("id").alias(id_column), F.col("digest").alias("leaf"), "subroot",
            F.lit(found["digest"] if found else None).cast("string").alias("root"), F.concat(own, "rest").alias("proof"),
            *(F.col("kept")[k].alias(k) for k in keep))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Prove every document, and show that half of them would fail had they lost their line breaks.

    The documents that are tampered with are those whose id has an even CRC-32.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = row_digest([*(F.col(c) for c in columns[:-1]), F.replace("text", F.lit("\n"), F.lit(""))])
    even = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    manifest = build_manifest(docs, columns, keep={"tampered": F.when(even & F.contains("text", F.lit("\n")), changed)})
    return manifest.withColumn("folded_root", fold(F.coalesce("tampered", "leaf"), F.col("proof"))).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(proof_text(F.col("proof")).cast("binary"), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
