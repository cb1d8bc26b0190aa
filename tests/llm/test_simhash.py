import re

import numpy as np
import xxhash

from simprep.llm import vantage_points as V
from simprep.llm.simhash_dedup import keep_one_per_component, simhash_components


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return "0" * 16
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"


def linked(prints, bits):
    groups = V.Groups(len(prints))
    for i, p in enumerate(prints):
        near = np.flatnonzero(np.bitwise_count(prints ^ p) <= bits)
        groups.link(np.full(len(near), i), near)
    return groups.roots()


def test_trees_lose_no_link():
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 2**63, 1_500, dtype=np.uint64)
    for _ in range(4):
        prints = np.unique(np.append(prints, prints[:700] ^ (np.uint64(1) << rng.integers(0, 64, 700).astype(np.uint64))))
    expected = linked(prints, 2)
    tree, shards = V.build_tree(prints[::2], 5, 2)
    at, shard, home = V.route(tree, prints, 2)
    assert shards > 8 and home.sum() == len(prints)
    groups = V.Groups(len(prints))
    for s in range(shards):
        own = at[shard == s]
        groups.link(own, own[V.link_close(prints[own], home[shard == s], 2)])
    assert np.array_equal(groups.roots(), expected)


def test_components_equal_brute_force(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").where("doc_id < 400")
    rows = sorted(simhash_components(docs).collect())
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert [r.fingerprint for r in rows] == [plain_fingerprint(texts[r.doc_id]) for r in rows]
    roots = linked(np.array([int(r.fingerprint, 16) for r in rows], np.uint64), 2)
    assert [r.component_id for r in rows] == [rows[i].doc_id for i in roots]


def test_odd_rows(spark, odd_documents):
    rows = simhash_components(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    component = {r.doc_id: r.component_id for r in rows}
    assert component[1] == component[2] == 1
    assert component[3] == component[4] == component[8] == 3
    kept = keep_one_per_component(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 5, 6, 7]
    assert simhash_components(odd_documents.limit(0)).count() == 0


def test_repeated_id_keeps_its_unique_text(spark):
    rows = [(3, "one text for two ids"), (5, "one text for two ids"), (5, "another text that nobody else has")]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string")
    assert sorted(tuple(r) for r in keep_one_per_component(docs).collect()) == [rows[0], rows[2]]
    assert keep_one_per_component(docs.limit(0)).count() == 0
