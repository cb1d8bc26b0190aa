import random

import numpy as np

from simprep.llm import minhash_dedup as M
from simprep.llm.minhash_dedup import minhash_components


def plain_set(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def plain_components(rows, width, percent):
    """``{position: smallest id}`` by comparing every two documents."""
    sets = [plain_set(text, width) for _, text in rows]
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            both = len(one & sets[j])
            if both and 100 * both >= percent * len(one | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {}
    for (name, _), g in zip(rows, group, strict=True):
        smallest[g] = min(smallest.get(g, name), name)
    return [smallest[g] for g in group]


def near_copies(rng, words, copies):
    base = rng.choices(words, k=150)
    for _ in range(copies):
        edited = list(base)
        for at in rng.sample(range(150), rng.randrange(0, 16)):
            edited[at] = rng.choice(words)
        yield " ".join(edited)


def test_components_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3_000)]
    phrase = " ".join(rng.choices(words, k=40))
    texts = [t for size in (120, 30, 5, 2, 2) for t in near_copies(rng, words, size)]
    texts += [phrase + " " + " ".join(rng.choices(words, k=rng.randrange(5, 90))) for _ in range(60)]
    texts += ["One two", "one  TWO", "one", "one two three four five six", "one two three four five seven", "", None]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    got = minhash_components(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2).collect()
    got = sorted(got)
    assert [r.component_id for r in got] == plain_components(rows, 2, 80)
    assert [r.n_shingles for r in got] == [len(plain_set(t, 2)) for t in texts]
    assert all(r.kept == (r.component_id == r.doc_id) for r in got)


def test_components_of_the_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").where("doc_id < 600")
    rows = sorted((r.doc_id, r.text) for r in docs.collect() if r.text is not None)
    got = {r.doc_id: r.component_id for r in minhash_components(docs, shingle_words=2).collect()}
    assert [got[i] for i, _ in rows] == plain_components(rows, 2, 80)


def test_large_cells_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(M, "BLOCK", 16)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(2_000)]
    rows = list(enumerate(near_copies(rng, words, 90)))
    got = sorted(minhash_components(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2).collect())
    assert [r.component_id for r in got] == plain_components(rows, 2, 80)


def test_union_sketch_estimates_are_exact_for_small_sets():
    biggest = np.iinfo(np.uint64).max
    one = np.array([1, 4, 7, 9, biggest, biggest], np.uint64)
    others = np.array([[1, 4, 9, biggest, biggest, biggest], [2, 3, 5, 6, 8, 9]], np.uint64)
    shared, union = M.union_estimate(one, others)
    assert shared.tolist() == [3, 0] and union.tolist() == [4, 6]


def test_odd_rows(spark, odd_documents):
    rows = minhash_components(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    component = {r.doc_id: r.component_id for r in rows}
    assert component == {1: 1, 2: 1, 3: 3, 4: 4, None: None, 5: 5, 6: 6, 7: 7, 8: 8}
    assert sum(r.kept for r in rows) == 9
    assert minhash_components(odd_documents.limit(0)).count() == 0


def test_repeated_id_with_another_text(spark):
    base = " ".join(f"a{i}" for i in range(60))
    rows = [(1, base), (1, "something else"), (2, base + " more"), (3, "something else")]
    got = minhash_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.component_id) for r in got.collect()) == [(1, 1), (1, 1), (2, 1), (3, 1)]


def test_runs_of_shared_hashes():
    assert M.run_length(80) == (3, 5)
    assert M.run_length(50)[0] == 1 and M.run_length(50)[1] == 0
    rng = np.random.default_rng(2)
    shared = rng.random((100_000, 64)) < 0.8
    assert (shared[:, :-2] & shared[:, 1:-1] & shared[:, 2:]).any(axis=1).all()


def test_tiny_sets(spark):
    texts = ["a b c d e", "a b c d e f", "b a", "a b", "c d e f", "x y z", "x y z w v", "x y z w v u"]
    rows = list(enumerate(texts))
    got = sorted(minhash_components(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=1).collect())
    assert [r.component_id for r in got] == plain_components(rows, 1, 80)
