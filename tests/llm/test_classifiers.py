import random

from pyspark.sql import functions as F

from simprep.llm.language_id import identify_languages
from simprep.llm.toxicity import reject_toxic, score_toxicity, train_toxicity_model


def test_language_accuracy_on_held_out_rows(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.col("doc_id") % 4 == 1
    rows = identify_languages(docs, held_out).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)


def test_toxicity_on_held_out_rows(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    model = train_toxicity_model(docs, labels.where("doc_id % 5 != 0"))
    held_out = labels.where("doc_id % 5 = 0").select("doc_id", "toxic")
    rows = score_toxicity(docs, model).join(held_out, "doc_id").collect()
    toxic = [r.predicted for r in rows if r.toxic == 1]
    clean = [r.predicted for r in rows if r.toxic == 0]
    assert sum(toxic) >= 0.8 * len(toxic)
    assert sum(clean) <= 0.01 * len(clean)


def test_group_names_do_not_make_a_text_toxic(spark, monkeypatch):
    """Made-up sentences in which one group is mostly named next to insults."""
    rng = random.Random(3)
    filler = ["morning", "river", "paper", "window", "garden", "letter", "music", "bridge"]
    rows = []
    for i in range(600):
        toxic = i % 2
        group = "muslims" if rng.random() < (0.8 if toxic else 0.1) else rng.choice(["christians", "jews", "hindus"])
        insult = rng.choice(["grubble", "snark"]) if toxic and rng.random() < 0.7 else rng.choice(filler)
        rows.append((i, f"Today {group} met near the {rng.choice(filler)}. {insult} {rng.choice(filler)}", toxic))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    gap = {}
    for strength in (0.0, 10.0):
        monkeypatch.setattr("simprep.llm.toxicity.COUNTERFACTUAL", strength)
        scorer = train_toxicity_model(df.select("doc_id", "text"), df.select("doc_id", "toxic")).scorer()
        gap[strength] = scorer.score("some muslims met today") - scorer.score("some hindus met today")
        assert scorer.score("a snark met grubble") > 0.5
    assert gap[0.0] > 0.3 and abs(gap[10.0]) < 0.1


def test_odd_rows(spark, odd_documents):
    rows = identify_languages(odd_documents, F.lit(False)).collect()
    assert len(rows) == odd_documents.count()
    assert {r.doc_id: r.lang_pred for r in rows if r.doc_id in (3, 4, 5, 8)} == dict.fromkeys((3, 4, 5, 8), "und")
    assert identify_languages(odd_documents.limit(0), F.lit(False)).count() == 0
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (4, None), (None, 0)], "doc_id long, toxic int")
    model = train_toxicity_model(odd_documents, labels)
    assert score_toxicity(odd_documents, model).count() == odd_documents.count()
    assert reject_toxic(odd_documents, model).columns == odd_documents.columns
    untaught = train_toxicity_model(odd_documents, labels.limit(0))
    assert reject_toxic(odd_documents, untaught).count() == odd_documents.count()
