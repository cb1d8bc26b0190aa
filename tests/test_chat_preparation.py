"""Numbering examples without ids, prompt batches for generation, and subword counts."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from simprep.functions.chat import render_chat
from simprep.functions.tokens import PAD_ID
from simprep.operators.batches import assign_batches, group_by_length, padding_waste, shard_examples
from simprep.operators.subwords import count_subwords, merged_length
from simprep.plans import chat_queries as C
from simprep.plans.generation_batches import prompts_and_answers
from simprep.sources.examples import EXAMPLE_SCHEMA, number_examples


def example(example_id, *turns):
    # Made-up chat turns for the test.
    messages = [(role, [("text", text)]) for role, text in turns]
    return (example_id, messages, [])


def test_positions_follow_files_and_rows_however_they_are_read(spark, scratch):
    rows = [example(i, ("user", f"question {i}")) for i in range(400)]
    stored = spark.createDataFrame(rows, EXAMPLE_SCHEMA).repartition(5)
    stored.drop("example_id").write.parquet(f"{scratch}/split")
    expected = {}
    for k, text in enumerate(
        r.text
        for r in spark.read.parquet(f"{scratch}/split")
        .select(
            F.col("_metadata.file_name").alias("file"),
            F.monotonically_increasing_id().alias("row"),
            F.col("messages")[0]["content"][0]["text"].alias("text"),
        )
        .orderBy("file", "row")
        .collect()
    ):
        expected[text] = k
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (before, "2000"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            numbered = number_examples(spark, {"train": f"{scratch}/split"})
            got = {r.messages[0].content[0].text: r.position for r in numbered.collect()}
            assert got == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_prompt_ends_where_the_last_assistant_answer_begins(spark):
    rows = [
        example(1, ("user", "a"), ("assistant", "b"), ("user", "c"), ("assistant", "d"), ("user", "e")),
        example(2, ("user", "only a question")),
        example(3, ("assistant", "first words")),
        (4, None, None),
        (5, [("assistant", None)], None),
    ]
    examples = spark.createDataFrame(rows, EXAMPLE_SCHEMA).withColumn("split", F.lit("eval"))
    whole = {r.example_id: r.text for r in examples.select("example_id", render_chat(F.col("messages")).alias("text")).collect()}
    got = {r.example_id: r for r in prompts_and_answers(examples).collect()}
    assert {k: r.answer for k, r in got.items()} == {1: "d", 3: "first words"}
    for k, r in got.items():
        assert whole[k].startswith(r.prompt + r.answer)
        assert r.prompt.endswith("ASSISTANT: ")


def test_generation_batches_pad_on_the_left(spark, data_root):
    rows = C.prepare_generation_batches(spark, f"{data_root}/sf0.001").orderBy("example_id").collect()
    assert rows
    for k in range(0, len(rows), 8):
        batch = rows[k : k + 8]
        tokens = [[i for i, m in zip(r.input_ids, r.attention_mask) if m] for r in batch]
        longest = max(map(len, tokens))
        for r, real in zip(batch, tokens):
            gap = longest - len(real)
            assert r.batch_id == k // 8
            assert r.input_ids == [PAD_ID] * gap + real
            assert r.attention_mask == [0] * gap + [1] * len(real)
            assert real[0] == 1


def test_length_groups_use_every_example_and_never_overlap_in_a_window(spark):
    draw = random.Random(8)
    made = {"train": 150, "eval": 3, "one": 1}
    lengths = spark.createDataFrame(
        [(split, i, draw.randint(1, 40)) for split, n in made.items() for i in range(n)],
        "split string, example_id long, n_tokens int",
    )
    slots = shard_examples(lengths.select("split", "example_id"), 4, seed=0)

    def grouped(seed):
        dealt = group_by_length(slots, lengths, 4, batch_size=4, window_batches=3, seed=seed)
        return sorted(tuple(r) for r in dealt.collect())

    rows = grouped(0)
    assert rows == grouped(0) and rows != grouped(1)
    assert [r[:3] for r in rows] == sorted(tuple(r) for r in slots.select("split", "shard", "shard_pos").collect())
    uses = Counter((r[0], r[3]) for r in rows)
    assert len(uses) == lengths.count()
    windows = defaultdict(lambda: defaultdict(list))
    for split, shard, pos, _, n_tokens in rows:
        windows[split, pos // 12][shard, pos // 4].append(n_tokens)
    for batches in windows.values():
        by_length = sorted(batches.values(), key=lambda b: (min(b), max(b)))
        assert all(max(a) <= min(b) for a, b in zip(by_length, by_length[1:]))
    for split, n in made.items():
        seen = [c for (s, _), c in uses.items() if s == split]
        assert sum(seen) == -(-n // 4) * 4 and max(seen) - min(seen) <= 1
    waste = [
        padding_waste(assign_batches(s, 4), lengths).where("split = 'train'").agg(F.sum("pad_tokens")).first()[0]
        for s in (slots, group_by_length(slots, lengths, 4, 4, 3).drop("n_tokens"))
    ]
    assert waste[1] < waste[0] / 4


def plain_length(word, ranks):
    parts = list(word)
    while True:
        joins = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        if not joins:
            return sum(1 if p in ranks else len(p.encode()) for p in parts)
        i = min(joins)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


def test_word_lengths_equal_merging_one_pair_at_a_time():
    draw = random.Random(5)
    for _ in range(300):
        pieces = {"".join(draw.choices("ab▁é", k=draw.randint(1, 5))) for _ in range(25)}
        ranks = {p: draw.randint(1, 12) for p in sorted(pieces)}
        for _ in range(20):
            word = "".join(draw.choices("ab▁éz", k=draw.randint(0, 14)))
            assert merged_length(word, ranks) == plain_length(word, ranks), (word, ranks)


def test_subwords_of_texts_with_markers_and_odd_rows(spark):
    pieces = spark.createDataFrame(
        [("▁", "text", 9), ("a", "text", 9), ("▁a", "text", 3), ("▁a", "text", 1), ("b", "special", 0)],
        "piece string, kind string, merge_rank long",
    )
    texts = ["a a", "a<image>a</s>", "", None, "b", "é", " ", "<image>", "a\na"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = [r.n for r in frame.select("i", count_subwords(F.col("text"), pieces).alias("n")).orderBy("i").collect()]
    assert got == [2, 4, 0, None, 2, 3, 2, 1, 3]
