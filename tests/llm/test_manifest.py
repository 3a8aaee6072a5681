import hashlib
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from strata.llm.manifest import build_manifest, fold, proof_text, row_digest

COLUMNS = ["doc_id", "source", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(digests):
    """The root, and for each leaf the digests beside its way up."""
    proofs, owners = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(i, min(i + 3, len(digests))) for i in range(0, len(digests), 3)]
        for run in runs:
            for i in run:
                for o in owners[i]:
                    proofs[o] += [digests[j] for j in run if j != i]
        digests = [digest(*(digests[i] for i in run)) for run in runs]
        owners = [[o for i in run for o in owners[i]] for run in runs]
    return digests[0], proofs


def expected(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0] or 0, leaf(row)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    parts = [tree([x[2] for x in sorted(groups[n])]) for n in names]
    root, tops = tree([p[0] for p in parts])
    return root, sorted((x[2], sub, "".join(proof + top)) for n, (sub, proofs), top in zip(names, parts, tops, strict=True)
                        for x, proof in zip(sorted(groups[n]), proofs, strict=True))


def found(docs, **options):
    rows = build_manifest(docs, COLUMNS, **options)
    return rows.withColumn("text", proof_text(F.col("proof"))).withColumn("folded", fold(F.col("leaf"), F.col("proof"))).collect()


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 3}, {"a": 2, None: 1}, {"a": 28, "b": 1, "é": 9, "z": 4, "": 10, None: 3},
    {"hot": 3000, **{f"s{i}": 1 + i % 5 for i in range(40)}}, {f"s{i}": 1 for i in range(800)}])
def test_digests_and_proofs_equal_those_hashed_in_order(spark, sizes):
    rows = [(i, s, f"text {i}\n") for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    root, leaves = expected(rows)
    result = found(docs)
    assert {r.root for r in result} == {r.folded for r in result} == {root}
    assert sorted((r.leaf, r.subroot, r.text) for r in result) == leaves


def test_nulls_repeated_rows_and_clashing_names(spark):
    rows = [(None, None, None), (None, None, None), (None, "a", "x"), (1, "a", None), (1, "a", ""), (1, "a", ""), (2, None, "é"),
            (3, "a", "x" * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string") \
        .withColumns({c: F.lit(0) for c in ("tree", "pos", "total", "node", "leaf")})
    root, leaves = expected(rows)
    result = found(docs)
    assert sorted((r.leaf, r.subroot, r.text) for r in result) == leaves and {r.folded for r in result} == {root}
    assert build_manifest(docs.limit(0), COLUMNS).count() == 0


def test_changed_rows_do_not_lead_to_the_root(spark):
    rows = [(i, f"s{i % 4}", f"line\n{i}") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    changed = row_digest([F.col("doc_id"), F.col("source"), F.replace("text", F.lit("\n"), F.lit(""))])
    odd = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 1
    manifest = build_manifest(docs, COLUMNS, keep={"claimed": F.when(odd, changed).otherwise(row_digest([F.col(c) for c in COLUMNS]))})
    for r in manifest.withColumn("folded", fold(F.col("claimed"), F.col("proof"))).collect():
        assert (r.folded != r.root) == (zlib.crc32(str(r.doc_id).encode()) % 2 == 1)
