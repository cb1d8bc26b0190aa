import hashlib

import pytest
from pyspark.sql import functions as F

from simprep.llm import merkle_manifest as M
from simprep.llm.merkle_manifest import verify_rows

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


def siblings(nodes, at):
    """All siblings from a node up to the top, level by level."""
    found = []
    while len(nodes) > 1:
        start = at - at % 3
        found += [n for i, n in enumerate(nodes[start : start + 3], start) if i != at]
        nodes, at = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], at // 3
    return found


def plain_manifest(rows, arrived):
    """``{leaf: (subroot, root, proof, root with the arrived row in its place)}``."""
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is not None, rows[i][0] or 0, plain_leaf(rows[i])))
    parts = {}
    for i in order:
        parts.setdefault(rows[i][1], []).append(i)
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    leaves = {p: [plain_leaf(rows[i]) for i in parts[p]] for p in names}
    subroots = [plain_root(leaves[p]) for p in names]
    found = {}
    for k, p in enumerate(names):
        for at, i in enumerate(parts[p]):
            proof = digest(*siblings(leaves[p], at), *siblings(subroots, k))
            changed = [*leaves[p][:at], plain_leaf(arrived[i]), *leaves[p][at + 1 :]]
            folded = plain_root([*subroots[:k], plain_root(changed), *subroots[k + 1 :]])
            found[leaves[p][at]] = (subroots[k], plain_root(subroots), proof, folded)
    return found


def check(documents):
    """Compare with the plain manifest; texts arrive without their line breaks."""
    received = documents.withColumn("arrived", F.replace("text", F.lit("\n"), F.lit("")))
    rows = [tuple(r[c] for c in FIELDS) for r in documents.collect()]
    expected = plain_manifest(rows, [(*r[:4], r[4] and r[4].replace("\n", "")) for r in rows])
    got = verify_rows(received, received={"text": "arrived"}).collect()
    assert sorted(r.leaf for r in got) == sorted(plain_leaf(r) for r in rows)
    for r in got:
        assert (r.subroot, r.root, r.proof_sha256, r.folded_root) == expected[r.leaf]
        assert r.verified == (r.folded_root == r.root)
    return got


@pytest.mark.parametrize("levels", [1, 2, 9])
def test_manifest_equals_plain_trees(spark, data_root, monkeypatch, levels):
    """Small blocks make the tree climb through several tiers of tasks."""
    monkeypatch.setattr(M, "LEVELS", levels)
    monkeypatch.setattr(M, "BLOCK", 3**levels)
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").where("doc_id < 120").dropDuplicates()
    docs = docs.withColumn("source", F.when(F.col("doc_id") % 3 > 0, F.lit("hot")).otherwise(F.col("source")))
    got = check(docs)
    assert {r.verified for r in got} == {True, False}


def test_single_rows_and_parts(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    one = [(7, "a", "en", 3, "x\ny")]
    got = check(spark.createDataFrame(one, schema))[0]
    assert got.leaf == got.subroot == got.root and got.proof_sha256 == digest() and not got.verified
    parts = [(1, None, None, None, None), (2, "", "en", 0, ""), (3, "é", "fr", 1, "é"), (4, "z", "fr", 1, "z")]
    assert all(r.verified for r in check(spark.createDataFrame(parts, schema)))


def test_odd_rows(spark, odd_documents):
    got = verify_rows(odd_documents).collect()
    assert len(got) == odd_documents.count()
    assert all(r.verified for r in got) and len({r.root for r in got}) == 1
    empty = verify_rows(odd_documents.limit(0))
    assert empty.count() == 0 and empty.columns[0] == "doc_id"
