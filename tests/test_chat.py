from pyspark.sql import functions as F

from simprep.functions.chat import PREAMBLE, render_chat
from simprep.functions.tokens import code_point_ids, decode_code_points
from simprep.operators import batches as Bt
from simprep.operators.chat import first_image, flatten_messages, validate_chat_examples
from simprep.sources.examples import EXAMPLE_SCHEMA, conversations_to_examples

S = " " * 28


def examples(spark, rows):
    return spark.createDataFrame(rows, EXAMPLE_SCHEMA)


def text_part(t):
    return {"type": "text", "text": t}


def render_one(spark, messages, images=None):
    df = examples(spark, [(1, messages, images)])
    return df.select(render_chat(F.col("messages")).alias("t")).first().t


def test_preamble_length():
    assert len(PREAMBLE) == 211


def test_basic_chat(spark):
    msgs = [
        {"role": "user", "content": [text_part("Hi"), {"type": "image", "text": None}]},
        {"role": "assistant", "content": [text_part("Yo")]},
    ]
    assert render_one(spark, msgs) == PREAMBLE + S + "USER: Hi<image>" + S + " ASSISTANT: Yo" + S + "</s>"


def test_system_and_other_roles_render_as_assistant(spark):
    for role in ("system", "User", "tool", None):
        msgs = [{"role": role, "content": [text_part("X")]}]
        assert render_one(spark, msgs) == PREAMBLE + "ASSISTANT: X" + S + "</s>"


def test_unknown_part_and_null_text(spark):
    msgs = [{"role": "user", "content": [{"type": "audio", "text": "zz"}, {"type": None, "text": "q"}]}]
    assert render_one(spark, msgs) == PREAMBLE + S + "USER: " + S + " "
    msgs = [{"role": "user", "content": [text_part(None), text_part("")]}]
    assert render_one(spark, msgs) == PREAMBLE + S + "USER: None" + S + " "


def test_no_messages_and_unrenderable(spark):
    assert render_one(spark, []) == PREAMBLE
    assert render_one(spark, None) is None
    assert render_one(spark, [{"role": "user", "content": None}]) is None


def test_validation_reasons(spark):
    df = examples(
        spark,
        [
            (1, None, None),
            (2, [{"role": "user", "content": None}], []),
            (3, [], None),
            (4, [{"role": None, "content": [{"type": "audio", "text": None}]}], None),
        ],
    )
    got = {r.example_id: r.reason for r in validate_chat_examples(df).collect()}
    assert got == {1: "null_messages", 2: "null_content"}


def test_flatten_rows(spark):
    msgs = [
        {"role": "user", "content": [{"type": "image", "text": None}, text_part(" a\n")]},
        {"role": "assistant", "content": None},
    ]
    got = [tuple(r) for r in flatten_messages(examples(spark, [(5, msgs, None)])).orderBy("msg_index").collect()]
    assert got == [(5, 0, "user", "<image> a\n"), (5, 1, "assistant", None)]


def test_first_image(spark):
    x, y = {"bytes": b"\xff\xd8x", "path": "x.jpg"}, {"bytes": None, "path": "y.png"}
    df = first_image(examples(spark, [(1, [], [x, y]), (2, [], []), (3, [], None)]))
    got = {r.example_id: (r.image_bytes, r.image_path) for r in df.collect()}
    assert got == {1: (bytearray(b"\xff\xd8x"), "x.jpg"), 2: (None, None), 3: (None, None)}


def test_stand_in_tokens_and_decode(spark):
    df = spark.createDataFrame([("<image></s>",), ("a😀\n<image>b</s>",)], "t string")
    got = [r.ids for r in df.select(code_point_ids(F.col("t")).alias("ids")).collect()]
    assert got[0] == [1, 32000, 2]
    assert got[1] == [1, 97, 128512, 10, 32000, 98, 2]
    back = df.select(decode_code_points(code_point_ids(F.col("t"))).alias("d")).collect()
    assert [r.d for r in back] == ["", "a😀\nb"]


def test_padding_and_masks(spark):
    ids = spark.createDataFrame([("train", 1, [5, 6, 7, 2]), ("train", 2, [5, 2])], "split string, example_id bigint, input_ids array<int>")
    slots = Bt.assign_batches(Bt.shard_examples(ids.select("split", "example_id"), 1, shuffle=False))
    lengths = ids.select("split", "example_id", F.size("input_ids").alias("n_tokens"))
    for pad, labels in ((0, [5, 2, -100, -100]), (2, [5, -100, -100, -100])):
        rows = Bt.pad_batches(slots, lengths, ids, pad).withColumn("labels", Bt.mask_labels(F.col("input_ids"), pad))
        second = rows.where("example_id = 2").first()
        assert second.input_ids == [5, 2, pad, pad]
        assert second.attention_mask == [1, 1, 0, 0]
        assert second.labels == labels
    plain = ids.select(Bt.mask_labels(F.col("input_ids"), None).alias("l")).where(F.size("l") == 2).first()
    assert plain.l == [5, 2]


def shards_of(spark, n, w):
    ids = spark.createDataFrame([("train", i) for i in range(n)], "split string, example_id bigint")
    rows = Bt.shard_examples(ids, w, shuffle=False).collect()
    out = [[] for _ in range(w)]
    for r in sorted(rows, key=lambda r: (r.shard, r.shard_pos)):
        out[r.shard].append(r.example_id)
    return out


def test_shard_layouts(spark):
    assert shards_of(spark, 8, 4) == [[0, 4], [1, 5], [2, 6], [3, 7]]
    assert shards_of(spark, 10, 4) == [[0, 4, 8], [1, 5, 9], [2, 6, 0], [3, 7, 1]]
    assert shards_of(spark, 2, 5) == [[0], [1], [0], [1], [0]]


def test_seeded_shards_are_stable_and_cover(spark):
    ids = spark.createDataFrame([("train", i) for i in range(37)], "split string, example_id bigint")
    a = sorted(tuple(r) for r in Bt.shard_examples(ids, 4, seed=7).collect())
    b = sorted(tuple(r) for r in Bt.shard_examples(ids.repartition(5), 4, seed=7).collect())
    assert a == b
    assert {r[3] for r in a} == set(range(37)) and len(a) == 40


def test_short_last_batch(spark):
    ids = spark.createDataFrame([("train", i) for i in range(20)], "split string, example_id bigint")
    rows = Bt.assign_batches(Bt.shard_examples(ids, 1, shuffle=False), 8, 2).groupBy("batch_id", "step").count()
    assert sorted(tuple(r) for r in rows.collect()) == [(0, 0, 8), (1, 0, 8), (2, 1, 4)]


def test_conversations_to_examples_order(spark):
    conv = spark.createDataFrame(
        [(1, 2, "assistant", "b"), (1, 1, "user", "a"), (1, None, "user", "z"), (2, 1, "system", "s")],
        "conv_id bigint, turn bigint, role string, text string",
    )
    got = {r.example_id: [(m.role, m.content[0].text) for m in r.messages] for r in conversations_to_examples(conv).collect()}
    assert got == {1: [("user", "a"), ("assistant", "b"), ("user", "z")], 2: [("system", "s")]}
