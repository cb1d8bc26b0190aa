import random
import zlib

import pytest
from pyspark.sql import functions as F

from simprep.llm.balanced_sharding import shard_documents
from simprep.llm.source_mixing import mix_sources, sample_mixture


def loads(rows, shards):
    return [sum(r["size"] for r in rows if r.shard == s) for s in range(shards)]


def test_shards_are_even_gapless_and_keep_groups(spark):
    text = (
        F.when(F.col("doc_id") % 3 == 0, "one text that a third of all rows share")
        .when(F.col("doc_id") % 3 == 1, F.concat(F.lit("pair "), F.floor(F.col("doc_id") / 6).cast("string")))
        .otherwise(F.concat(F.col("doc_id").cast("string"), F.repeat(F.lit(" w"), (F.col("doc_id") % 90).cast("int"))))
    )
    docs = spark.range(6_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = shard_documents(docs, shards=8).collect()
    found = loads(rows, 8)
    assert max(found) - min(found) <= 0.01 * sum(found) / 8
    for s in range(8):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert all(r.text_crc32 == zlib.crc32(texts[r.doc_id].encode()) for r in rows)
    places = {}
    for r in rows:
        if texts[r.doc_id].startswith("pair"):
            places.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert sum(len(p) == 1 for p in places.values()) >= 0.9 * len(places)


def test_raked_shares_meet_their_targets(spark):
    docs = spark.range(4_000).select(
        F.col("id").alias("doc_id"),
        F.repeat(F.lit("word "), (F.col("id") % 50 + 1).cast("int")).alias("text"),
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("s"), (F.col("id") % 7).cast("string"))).alias("source"),
        F.when(F.col("id") % 5 < 4, "en").otherwise("de").alias("lang"),
    )
    mixed = mix_sources(docs, temper=0.8, share=0.7).cache()
    total = mixed.agg(F.sum("tokens"), F.sum("weight"), F.sum(F.when(F.col("selected"), F.col("tokens")))).first()
    assert total[1] == pytest.approx(0.7 * total[0], rel=0.01)
    assert total[2] == pytest.approx(0.7 * total[0], rel=0.05)
    for margin in ("source", "language"):
        sums = mixed.groupBy(margin).agg(F.sum("tokens").alias("n"), F.sum("weight").alias("w")).collect()
        ratios = [r.w / r.n**0.8 for r in sums if r.w < 0.99 * r.n]
        assert max(ratios) == pytest.approx(min(ratios), rel=0.01)


def test_topics_come_from_the_words_and_are_balanced(spark):
    """Made-up texts: common words, one-off words, and three subjects of very different size in each language."""
    rng = random.Random(6)
    subjects = {"en": ["kidney", "violin", "glacier"], "de": ["niere", "geige", "gletscher"]}
    rows = []
    for i in range(1_500):
        lang = "de" if i % 3 == 0 else "en"
        n = i // 3 % 20
        subject = subjects[lang][0 if n == 0 else 1 if n == 1 else 2 if n == 2 else rng.randrange(3)] if n < 4 else None
        common = [rng.choice(["the", "of", "and", "to"]) for _ in range(30)]
        once = [f"{rng.choice('bdfg')}{rng.choice('aeiou')}{rng.choice('klmn')}{rng.choice('aeiou')}" for _ in range(4)]
        words = common + once
        rng.shuffle(words)
        if subject:
            words[3:3], words[30:30] = [subject], [subject]
        rows.append((i, " ".join(words), f"s{i % 4}", lang, subject))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, subject string")
    mixed = mix_sources(docs, temper=0.5, share=0.5).join(docs.select("doc_id", "subject"), "doc_id").cache()
    told = mixed.where("subject is not null").collect()
    assert sum(r.topic == f"{r.language}/{r.subject}" for r in told) >= 0.95 * len(told)
    total = mixed.agg(F.sum("tokens")).first()[0]
    for margin in ("source", "language", "topic"):
        within = ["language"] if margin == "topic" else []
        sums = mixed.groupBy(margin, *within).agg(F.sum("tokens").alias("n"), F.sum("weight").alias("w")).collect()
        assert sum(r.w for r in sums) == pytest.approx(0.5 * total, rel=0.01)
        for outer in {r[within[0]] if within else None for r in sums}:
            ratios = [r.w / r.n**0.5 for r in sums if r.w < 0.98 * r.n and (not within or r.language == outer)]
            assert max(ratios) == pytest.approx(min(ratios), rel=0.02)


def test_odd_rows(odd_documents):
    rows = shard_documents(odd_documents, shards=2).collect()
    assert len(rows) == odd_documents.count()
    assert next(r for r in rows if r.doc_id == 3)["size"] == 1
    assert mix_sources(odd_documents).count() == odd_documents.count()
    assert sample_mixture(odd_documents).columns == odd_documents.columns
    assert shard_documents(odd_documents.limit(0)).count() == 0
    assert mix_sources(odd_documents.limit(0)).count() == 0


def fitted_by_hand(cells, targets, sweeps=200):
    """Plain iterative proportional fitting; ``cells`` maps (source, language, topic) to tokens."""
    weights = {cell: float(tokens) for cell, tokens in cells.items()}
    for _ in range(sweeps):
        for k, target in enumerate(targets):
            for value, goal in target.items():
                held = sum(w for cell, w in weights.items() if cell[k] == value)
                for cell in weights:
                    if cell[k] == value:
                        weights[cell] = min(cells[cell], weights[cell] * goal / held)
    return weights


def test_stated_weights_equal_plain_fitting(spark):
    rng = random.Random(8)
    rows = [
        (i, "w " * rng.randrange(5, 60), rng.choice("aab"), rng.choice(["en", "en", "de"]), rng.choice(["law", "art", "art"]))
        for i in range(3_000)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, subject string")
    shares = {"source": {"a": 1.0, "b": 1.0}, "language": {"en": 3.0, "de": 2.0}, "topic": {"law": 2.0, "art": 3.0}}
    tables = {m: spark.createDataFrame(list(s.items()), "value string, weight double") for m, s in shares.items()}
    mixed = mix_sources(docs, share=0.4, topic_col="subject", weights=tables).cache()
    sums = mixed.groupBy("source", "language", "topic").agg(F.sum("tokens").alias("n"), F.sum("weight").alias("w"))
    cells = {(r.source, r.language, r.topic): (r.n, r.w) for r in sums.collect()}
    budget = 0.4 * sum(n for n, _ in cells.values())
    goals = [{v: budget * w / sum(s.values()) for v, w in s.items()} for s in shares.values()]
    for cell, expected in fitted_by_hand({c: n for c, (n, _) in cells.items()}, goals).items():
        assert cells[cell][1] == pytest.approx(expected, rel=0.005)
    fits = mixed.agg(*[F.max(F.abs(F.col(f"{m}_fit") - 1)) for m in shares]).first()
    assert max(fits) < 0.002


def test_unmet_targets_are_reported_and_unnamed_values_left_out(spark):
    rows = [(i, "w " * 10, "a" if i < 50 else "b" if i < 90 else None, "en" if i < 50 else "de") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    tables = {
        "source": spark.createDataFrame([("a", 1.0), ("b", 1.0)], "value string, weight double"),
        "language": spark.createDataFrame([("en", 1.0), ("de", 3.0)], "value string, weight double"),
    }
    # Source a is all English, so half the tokens cannot be a while a quarter is English.
    mixed = mix_sources(docs, share=0.4, weights=tables).collect()
    assert not any(r.selected for r in mixed if r.source == "(unknown)")
    assert any(abs(f - 1) > 0.05 for r in mixed for f in (r.source_fit, r.language_fit) if f is not None)
    with pytest.raises(ValueError):
        mix_sources(docs, weights={"colour": tables["source"]})
