"""Preparing training-ready rows from chat examples, and resuming from a stored run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simprep.functions.chat import DEFAULT_TEMPLATE, ChatTemplate
from simprep.operators.batches import assign_batches, mask_labels, pad_batches, sampling_order, shard_examples
from simprep.operators.chat import first_image, render_examples, validate_chat_examples
from simprep.operators.tokenize import CodePointTokenizer
from simprep.session import shuffle_partitions, stage_table

COLLATED_COLUMNS = [
    "split", "shard", "shard_pos", "batch_id", "step", "example_id",
    "input_ids", "attention_mask", "labels", "image_bytes", "image_path",
]


def tokenized_examples(
    examples: DataFrame, tokenizer=None, template: ChatTemplate = DEFAULT_TEMPLATE, stage: bool = True
) -> DataFrame:
    """``split, example_id, input_ids, n_tokens`` of renderable examples.

    Tokenising is the costly step with a real vocabulary, so the result is staged once
    under the shared folder; sharding then reads only its narrow columns.
    """
    tokenizer = tokenizer or CodePointTokenizer()
    rendered = render_examples(examples, template).where(F.col("text").isNotNull())
    tokens = rendered.select(
        "split", "example_id", tokenizer.ids(F.col("text")).alias("input_ids")
    ).withColumn("n_tokens", F.size("input_ids"))
    return stage_table(tokens, "tokens") if stage else tokens


def _slots(tokens: DataFrame, num_shards: int, batch_size: int, accumulation: int, seed: int, shuffle: bool) -> DataFrame:
    ids = tokens.select("split", "example_id")
    return assign_batches(shard_examples(ids, num_shards, seed, shuffle), batch_size, accumulation)


def _padded(slots: DataFrame, tokens: DataFrame, pad_id: int, side: str) -> DataFrame:
    """``slots`` with padded tokens, their mask and labels."""
    padded = pad_batches(slots, tokens.drop("input_ids"), tokens.drop("n_tokens"), pad_id, side=side)
    return padded.withColumn("labels", mask_labels(F.col("input_ids"), pad_id))


def _images(examples: DataFrame) -> DataFrame:
    return first_image(examples).select("split", "example_id", "image_bytes", "image_path")


def collate(
    examples: DataFrame,
    tokenizer=None,
    num_shards: int = 4,
    batch_size: int = 8,
    accumulation: int = 2,
    seed: int = 0,
    shuffle: bool = True,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    padding_side: str = "right",
) -> DataFrame:
    """Examples in; one padded, masked row per (split, shard, shard_pos) out.

    Renders, pairs the first image, tokenises, shards (seeded or by id), batches,
    pads each batch to its longest sequence with the tokenizer's pad id, builds the
    attention mask from lengths and copies the ids into labels with padding as -100.
    Examples that cannot be rendered are left out (see ``validate_chat_examples``).
    """
    tokenizer = tokenizer or CodePointTokenizer()
    tokens = tokenized_examples(examples, tokenizer, template)
    slots = _slots(tokens, num_shards, batch_size, accumulation, seed, shuffle)
    padded = _padded(slots, tokens, tokenizer.pad_id, padding_side)
    # Images are large: they come from the source and join in once, at the end.
    return padded.join(_images(examples), ["split", "example_id"]).select(*COLLATED_COLUMNS)


def file_starts(slots: DataFrame, num_shards: int, steps_of: int, files: int, order: Column) -> DataFrame:
    """``split, starts, first_file``: where in the sampling order each output file of a split begins.

    A file takes the same run of positions from every shard, a multiple of ``steps_of``, so that
    no optimizer step is cut. There are about ``files`` starts in all, whatever the data size.
    """
    positions = -(-slots.count() // (num_shards * files)) or 1
    per_file = -(-positions // steps_of) * steps_of * num_shards
    starts = (
        slots.where((F.col("slot") < F.col("n_examples")) & (F.col("slot") % per_file == 0))
        .groupBy("split")
        .agg(F.array_sort(F.collect_list(F.struct(order.alias("place"), "example_id"))).alias("starts"))
    )
    before = Window.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    return starts.withColumn("first_file", F.coalesce(F.sum(F.size("starts")).over(before), F.lit(0)))


def stored_layout(
    examples: DataFrame,
    tokenizer=None,
    num_shards: int = 4,
    batch_size: int = 8,
    accumulation: int = 2,
    seed: int = 0,
    shuffle: bool = True,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    padding_side: str = "right",
) -> DataFrame:
    """The rows of ``collate``, partitioned and sorted as they are to be stored.

    The narrow slots decide where each file begins in the sampling order. Every image then
    knows its file from its own id, so image bytes are shuffled once: straight to the task
    that writes them, where the padded rows meet them.
    """
    tokenizer = tokenizer or CodePointTokenizer()
    tokens = tokenized_examples(examples, tokenizer, template)
    slots = stage_table(_slots(tokens, num_shards, batch_size, accumulation, seed, shuffle), "slots")
    tasks, order = shuffle_partitions(examples.sparkSession), sampling_order(seed, shuffle)
    starts = stage_table(file_starts(slots, num_shards, batch_size * accumulation, tasks, order), "file-starts")

    def routed(rows: DataFrame) -> DataFrame:
        place = F.struct(order.alias("place"), "example_id")
        file = F.col("first_file") + F.size(F.filter("starts", lambda s: s <= place)) - 1
        found = rows.join(F.broadcast(starts), "split").withColumn("task", F.pmod(file, F.lit(tasks)).cast("int"))
        return found.drop("starts", "first_file").repartitionById(tasks, "task")

    return (
        routed(_padded(slots, tokens, tokenizer.pad_id, padding_side))
        .join(routed(_images(examples)), ["task", "split", "example_id"])
        .select(*COLLATED_COLUMNS)
        .sortWithinPartitions("split", "shard", "shard_pos")
    )


def write_batches(laid_out: DataFrame, output_path: str) -> None:
    """Store the rows of ``stored_layout`` as one Parquet dataset per split, partitioned by shard.

    Each file holds a contiguous run of one shard's batches, in order. Only the few examples
    that are repeated to fill the last positions lie in the file of their first use.
    """
    laid_out.write.mode("errorifexists").partitionBy("split", "shard").parquet(output_path)


def prepare_training_batches(
    spark: SparkSession,
    examples: DataFrame,
    output_path: str,
    quarantine_path: str,
    tokenizer=None,
    num_shards: int = 4,
    batch_size: int = 8,
    accumulation: int = 2,
    seed: int = 0,
    shuffle: bool = True,
    padding_side: str = "right",
) -> DataFrame:
    """The whole preparation job; returns the stored rows read back.

    Examples that cannot be rendered are written to ``quarantine_path`` with their
    reason; the rest are collated and written under ``output_path`` as
    ``split=<name>/shard=<k>/``. The same seed gives the same rows.
    """
    validate_chat_examples(examples).write.mode("errorifexists").parquet(quarantine_path)
    rows = stored_layout(
        examples, tokenizer, num_shards, batch_size, accumulation, seed, shuffle,
        padding_side=padding_side,
    )
    write_batches(rows, output_path)
    return read_batches(spark, output_path)


def read_batches(spark: SparkSession, stored_path: str) -> DataFrame:
    return spark.read.parquet(stored_path).select(*COLLATED_COLUMNS)


def resume_batches(spark: SparkSession, stored_path: str, split: str, from_step: int) -> DataFrame:
    """The stored rows of ``split`` from optimizer step ``from_step`` on, as first written.

    Reads the stored run (no reshuffle), so values, shards and positions are identical
    to an uninterrupted run. The split is a partition folder and files are sorted by
    position, so the step filter prunes folders and row groups.
    """
    return (
        read_batches(spark, stored_path)
        .where((F.col("split") == split) & (F.col("step") >= from_step))
        .drop("split")
    )
