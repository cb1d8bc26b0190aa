"""Queries over the chat-example splits, each a function of ``(spark, data_dir)``.

``data_dir`` holds ``chat_train`` and ``chat_eval`` (and the shared ``conversations``
table). Sharding uses four replicas, batches of eight and two batches per optimizer
step; tokens are the stand-in code points with ``<image>`` 32000, ``</s>`` 2, start 1
and padding 32001.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simprep.functions.chat import render_chat as render_expr
from simprep.functions.tokens import code_point_count
from simprep.operators import batches as Bt
from simprep.operators import chat as C
from simprep.operators.tokenize import CodePointTokenizer
from simprep.operators.subwords import count_subwords
from simprep.plans import training_batches as TB
from simprep.plans.generation_batches import prepare_generation_batches as generation_batches
from simprep.plans.tables import read_table, table_path
from simprep.session import fresh_path, stage_table
from simprep.sources.examples import conversations_to_examples as to_examples
from simprep.sources.examples import number_examples as number_splits
from simprep.sources.examples import scan_example_splits as scan_splits

NUM_SHARDS = 4
BATCH_SIZE = 8
ACCUMULATION = 2
SEED = 0
RESUME_STEP = 3


def example_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both splits with their ``split`` tag; nothing dropped or deduplicated."""
    return scan_splits(
        spark,
        {"train": table_path(data_dir, "chat_train"), "eval": table_path(data_dir, "chat_eval")},
    )


def number_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both splits read without ids, each example with its position in the stored order."""
    return number_splits(
        spark,
        {"train": table_path(data_dir, "chat_train"), "eval": table_path(data_dir, "chat_eval")},
    )


def validate_chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrenderable examples with their reason, written to a quarantine table."""
    path = fresh_path(spark, "chat-quarantine")
    C.validate_chat_examples(example_splits(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def flatten_content(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.flatten_messages(example_splits(spark, data_dir))


def render_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.render_examples(example_splits(spark, data_dir)).select("split", "example_id", "text")


def near_duplicate_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training examples whose text nearly repeats that of an example with a smaller id.

    The examples of both deliveries that are not returned are written as the cleaned split.
    """
    added = scan_splits(spark, {"train": table_path(data_dir, "chat_added")})
    examples = scan_splits(spark, {"train": table_path(data_dir, "chat_train")}).unionByName(added)
    repeats = stage_table(C.near_duplicate_examples(examples), "repeated-examples")
    stage_table(examples.join(repeats, "example_id", "left_anti"), "cleaned-examples")
    return repeats


def first_image(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.first_image(example_splits(spark, data_dir)).select(
        "split", "example_id", "image_bytes", "image_path"
    )


def image_marker_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.image_marker_mismatch(example_splits(spark, data_dir))


def rendered_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.rendered_length_quantiles(C.render_examples(example_splits(spark, data_dir)))


def _renderable_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    examples = example_splits(spark, data_dir)
    return examples.where(render_expr(F.col("messages")).isNotNull()).select("split", "example_id")


def shard_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded sharding (seed 0) of each split's renderable examples over 4 replicas."""
    return Bt.shard_examples(_renderable_ids(spark, data_dir), NUM_SHARDS, SEED).select(
        "split", "shard", "shard_pos", "example_id"
    )


def shard_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return Bt.shard_coverage(Bt.shard_examples(_renderable_ids(spark, data_dir), NUM_SHARDS, SEED))


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unshuffled sharding (ids ascending), batches of 8, two batches per step."""
    slots = Bt.shard_examples(_renderable_ids(spark, data_dir), NUM_SHARDS, shuffle=False)
    return Bt.assign_batches(slots, BATCH_SIZE, ACCUMULATION).select(
        "split", "shard", "shard_pos", "example_id", "batch_id", "pos_in_batch", "step"
    )


def collate(spark: SparkSession, data_dir: str) -> DataFrame:
    return TB.collate(
        example_splits(spark, data_dir), CodePointTokenizer(), NUM_SHARDS, BATCH_SIZE, ACCUMULATION, SEED, shuffle=False
    )


def pad_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return collate(spark, data_dir).select(
        "split", "shard", "shard_pos", "batch_id", "example_id", "input_ids", "attention_mask"
    )


def mask_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return collate(spark, data_dir).select("split", "shard", "shard_pos", "example_id", "labels")


def _token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """``split, example_id, n_tokens`` of the renderable examples, stored once."""
    rendered = C.render_examples(example_splits(spark, data_dir)).where(F.col("text").isNotNull())
    return stage_table(
        rendered.select("split", "example_id", code_point_count(F.col("text")).alias("n_tokens")), "lengths"
    )


def length_grouped_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded batches whose examples are of similar length, so that little of them is padding."""
    lengths = _token_lengths(spark, data_dir)
    slots = Bt.shard_examples(lengths.select("split", "example_id"), NUM_SHARDS, SEED)
    grouped = Bt.group_by_length(slots, lengths, NUM_SHARDS, BATCH_SIZE, seed=SEED)
    return Bt.assign_batches(grouped, BATCH_SIZE, ACCUMULATION).select(
        "split", "shard", "shard_pos", "batch_id", "example_id", "n_tokens"
    )


def padding_waste_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each batch is padding, from token counts alone."""
    lengths = _token_lengths(spark, data_dir)
    slots = Bt.shard_examples(lengths.select("split", "example_id"), NUM_SHARDS, SEED, shuffle=False)
    return Bt.padding_waste(Bt.assign_batches(slots, BATCH_SIZE, ACCUMULATION), lengths)


def decode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text back from the padded ids, special ids dropped."""
    tokenizer = CodePointTokenizer()
    return collate(spark, data_dir).select(
        "split", "shard", "shard_pos", "example_id",
        tokenizer.decode(F.col("input_ids")).alias("text"),
    )


def prepare_training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job with seeded sharding, stored per split and shard, read back."""
    return TB.prepare_training_batches(
        spark,
        example_splits(spark, data_dir),
        fresh_path(spark, "training-batches"),
        fresh_path(spark, "training-quarantine"),
        CodePointTokenizer(),
        NUM_SHARDS,
        BATCH_SIZE,
        ACCUMULATION,
        SEED,
        shuffle=True,
    )


def prepare_generation_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eval split as left-padded prompt batches with the expected answers, stored and read back."""
    evaluation = scan_splits(spark, {"eval": table_path(data_dir, "chat_eval")})
    return generation_batches(
        spark, evaluation, fresh_path(spark, "generation-batches"), CodePointTokenizer(), BATCH_SIZE
    )


def tokenized_length_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, subword tokens and the longest message per split and role."""
    messages = C.flatten_messages(example_splits(spark, data_dir)).where(F.col("content_text").isNotNull())
    counted = messages.select(
        "split",
        "role",
        count_subwords(F.col("content_text"), read_table(spark, data_dir, "vocab_pieces")).alias("tokens"),
    )
    return counted.groupBy("split", "role").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum("tokens").alias("n_tokens"),
        F.max("tokens").alias("max_tokens"),
    )


def resume_batches_from_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an unshuffled run of the train split, then resume it from step 3."""
    train = example_splits(spark, data_dir).where(F.col("split") == "train")
    stored = fresh_path(spark, "training-batches")
    laid_out = TB.stored_layout(
        train, CodePointTokenizer(), NUM_SHARDS, BATCH_SIZE, ACCUMULATION, SEED, shuffle=False
    )
    TB.write_batches(laid_out, stored)
    return TB.resume_batches(spark, stored, "train", RESUME_STEP)


def conversations_to_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_examples(read_table(spark, data_dir, "conversations"))


def render_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    examples = conversations_to_examples(spark, data_dir)
    return examples.select("example_id", render_expr(F.col("messages")).alias("text"))
