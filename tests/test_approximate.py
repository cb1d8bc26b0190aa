"""Approximate summaries checked against exact values on a real folder."""

from pyspark.sql import functions as F
from simprep.plans import chat_queries as C
from simprep.plans import log_queries as L


def test_item_frequency_estimates(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = {r.item: r.freq for r in L.item_frequencies(spark, folder).collect()}
    approx = {r.item: r.approx_freq for r in L.approx_item_frequencies(spark, folder).collect()}
    assert set(approx) == set(exact)
    close = sum(abs(approx[i] - f) <= 0.05 * f + 2 for i, f in exact.items())
    assert close >= 0.95 * len(exact)
    top = max(exact, key=exact.get)
    assert abs(approx[top] - exact[top]) <= 0.05 * exact[top]


def rank_ok(values, q, got):
    """``got`` is a value whose rank is within 1% (plus one) of the exact rank for ``q``."""
    values = sorted(values)
    n = len(values)
    target = q * n
    lo = sum(v < got for v in values)
    hi = sum(v <= got for v in values)
    slack = 0.01 * n + 1
    return lo - slack <= target <= hi + slack


def test_basket_size_quantiles(spark, data_root):
    folder = f"{data_root}/sf0.01"
    sizes = {}
    for r in L.log_baskets(spark, folder).where(F.col("n") >= 1).select("year", "n").collect():
        sizes.setdefault(r.year, []).append(r.n)
    for r in L.basket_size_quantiles(spark, folder).collect():
        values = sizes[r.year]
        assert r.n_baskets == len(values) and r.max_n == max(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert rank_ok(values, q, got)


def test_rendered_length_quantiles(spark, data_root):
    folder = f"{data_root}/sf0.01"
    lengths = {}
    for r in C.render_chat(spark, folder).where(F.col("text").isNotNull()).collect():
        lengths.setdefault(r.split, []).append(len(r.text))
    for r in C.rendered_length_quantiles(spark, folder).collect():
        values = lengths[r.split]
        assert r.n == len(values) and r.max_len == max(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert rank_ok(values, q, got)


def test_seeded_shards_follow_the_sampler_laws(spark, data_root):
    folder = f"{data_root}/sf0.01"
    first = sorted(tuple(r) for r in C.shard_examples(spark, folder).collect())
    again = sorted(tuple(r) for r in C.shard_examples(spark, folder).collect())
    assert first == again
    renderable = {}
    for r in C.render_chat(spark, folder).where(F.col("text").isNotNull()).collect():
        renderable.setdefault(r.split, set()).add(r.example_id)
    for split, ids in renderable.items():
        rows = [r for r in first if r[0] == split]
        n, w = len(ids), 4
        m = -(-n // w) * w
        assert len(rows) == m
        assert {r[3] for r in rows} == ids
        per_shard = {}
        for r in rows:
            per_shard[r[1]] = per_shard.get(r[1], 0) + 1
        assert set(per_shard.values()) == {m // w}
        counts = {}
        for r in rows:
            counts[r[3]] = counts.get(r[3], 0) + 1
        assert sum(c == 2 for c in counts.values()) == m - n
        # the repeated examples are the first m - n of the order (slots 0 .. m-n-1)
        order = {r[1] + w * r[2]: r[3] for r in rows}
        assert {order[s] for s in range(m - n)} == {i for i, c in counts.items() if c == 2}
