"""Training batches as stored: the right rows, files in order, images shuffled once."""

import re

import pytest
from pyspark.sql import functions as F

from simprep.plans.training_batches import collate, read_batches, stored_layout, write_batches

SETTINGS = {"num_shards": 3, "batch_size": 2, "accumulation": 2}


@pytest.fixture(scope="module")
def examples(spark):
    """Made-up chats of two splits; every third one has no image."""
    rows = [
        ("train" if i % 5 else "eval", i, [("user", [("text", "word " * (i % 7))])], [] if i % 3 == 0 else [(bytes([i % 256]) * 50, f"{i}.png")])
        for i in range(200)
    ]
    return spark.createDataFrame(
        rows,
        "split string, example_id long, messages array<struct<role:string,content:array<struct<type:string,text:string>>>>,"
        " images array<struct<bytes:binary,path:string>>",
    )


def _rows(df):
    return sorted(tuple(r) for r in df.drop("image_bytes", "image_path").collect())


@pytest.mark.parametrize("shuffle", [True, False])
def test_stored_rows_equal_collated_ones(spark, examples, scratch, shuffle):
    out = f"{scratch}/batches"
    write_batches(stored_layout(examples, seed=4, shuffle=shuffle, **SETTINGS), out)
    stored = read_batches(spark, out)
    assert _rows(stored) == _rows(collate(examples, seed=4, shuffle=shuffle, **SETTINGS))
    images = {r.example_id: r.images[0] if r.images else (None, None) for r in examples.collect()}
    assert all((r.image_bytes, r.image_path) == tuple(images[r.example_id]) for r in stored.collect())


def test_a_file_holds_consecutive_whole_steps(spark, examples, scratch):
    out = f"{scratch}/batches"
    write_batches(stored_layout(examples, **SETTINGS), out)
    stored = spark.read.parquet(out).withColumn("file", F.input_file_name())
    repeats = stored.groupBy("split", "example_id").agg(F.count("*").alias("n")).where("n > 1")
    files = stored.join(repeats, ["split", "example_id"], "left_anti").groupBy("split", "shard", "file")
    steps = files.agg(F.collect_set("step").alias("steps")).collect()
    assert len(steps) > 6
    for split, shard in {(r.split, r.shard) for r in steps}:
        held = [s for r in steps if (r.split, r.shard) == (split, shard) for s in r.steps]
        assert len(held) == len(set(held))
    assert all(max(r.steps) - min(r.steps) == len(r.steps) - 1 for r in steps)


def test_image_bytes_cross_one_shuffle(spark, examples, capsys):
    rows = stored_layout(examples, **SETTINGS)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows.explain("formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffles = re.findall(r"^\(\d+\) Exchange\nInput.*image_bytes", capsys.readouterr().out, re.MULTILINE)
    assert len(shuffles) == 1
