"""Preparing prompt batches that a fine-tuned model answers, to compare with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simprep.functions.chat import DEFAULT_TEMPLATE, ChatTemplate, flatten_content, render_chat
from simprep.operators.batches import pad_batches
from simprep.operators.chat import first_image
from simprep.operators.ordering import global_row_number
from simprep.operators.tokenize import CodePointTokenizer
from simprep.session import stage_table

GENERATION_COLUMNS = [
    "example_id", "batch_id", "prompt", "input_ids", "attention_mask", "image_bytes", "image_path", "answer",
]


def prompts_and_answers(examples: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """``split, example_id, prompt, answer``: each conversation cut at its last assistant turn.

    The prompt is the rendered text up to the point where that turn's own words begin, so
    prompt and answer together begin the example's full text; later turns are ignored.
    Conversations that cannot be rendered, or have no assistant turn, give no row.
    """
    turns = F.transform("messages", lambda m, i: F.when(m["role"] == "assistant", i))
    cut = examples.where(render_chat(F.col("messages"), template).isNotNull()).withColumn(
        "last", F.array_max(turns)
    )
    before = F.slice("messages", F.lit(1), F.col("last"))
    return cut.where(F.col("last").isNotNull()).select(
        "split",
        "example_id",
        F.concat(render_chat(before, template), F.lit(template.other_prefix)).alias("prompt"),
        flatten_content(F.get("messages", F.col("last"))["content"], template).alias("answer"),
    )


def prepare_generation_batches(
    spark: SparkSession,
    examples: DataFrame,
    output_path: str,
    tokenizer=None,
    batch_size: int = 8,
    padding_side: str = "left",
    template: ChatTemplate = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Write one row per example, batched in id order, and return the stored rows.

    Prompts are padded to their batch's longest, each with the example's first image and
    the expected answer. Images join in last, so only the final rows carry them.
    """
    tokenizer = tokenizer or CodePointTokenizer()
    prompts = prompts_and_answers(examples, template)
    tokens = stage_table(
        prompts.withColumn("input_ids", tokenizer.ids(F.col("prompt"))).withColumn(
            "n_tokens", F.size("input_ids")
        ),
        "prompts",
    )
    numbered = global_row_number(tokens.select("split", "example_id"), ["example_id"], ["split"], "number")
    batched = numbered.select(
        "split",
        "example_id",
        F.lit(0).alias("shard"),
        F.floor((F.col("number") - 1) / F.lit(batch_size)).cast("bigint").alias("batch_id"),
    )
    rows = pad_batches(batched, tokens, tokens.drop("n_tokens"), tokenizer.pad_id, side=padding_side)
    images = first_image(examples).select("split", "example_id", "image_bytes", "image_path")
    rows.join(images, ["split", "example_id"]).select(*GENERATION_COLUMNS).write.mode(
        "errorifexists"
    ).parquet(output_path)
    return spark.read.parquet(output_path)
