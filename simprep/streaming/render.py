"""Rendering chat examples as example files land.

The stream is deduplicated on ``example_id`` (state kept across micro-batches), so an
example delivered twice is rendered once. Images are never read. Each micro-batch writes its
rows, with the reason where one cannot be rendered, to a folder keyed by the batch id, so a
batch replayed after a failure does not repeat rows; restarting from the checkpoint
resumes after the last finished batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simprep.functions.chat import DEFAULT_TEMPLATE, ChatTemplate, render_chat
from simprep.operators.chat import unrenderable_reason
from simprep.sources.examples import EXAMPLE_SCHEMA
from simprep.streaming.common import run_available, write_batch_output


def start_render_stream(
    spark: SparkSession,
    landing_path: str,
    root: str,
    checkpoint_path: str,
    files_per_batch: int = 1,
    template: ChatTemplate = DEFAULT_TEMPLATE,
) -> None:
    """Render every example file landed so far (``availableNow``); rerun to pick up more."""
    examples = (
        spark.readStream.schema(EXAMPLE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_path)
        .select("example_id", "messages")
        .dropDuplicates(["example_id"])
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        rendered = batch.select(
            "example_id",
            render_chat(F.col("messages"), template).alias("text"),
            unrenderable_reason().alias("reason"),
        )
        write_batch_output(rendered, f"{root}/rendered/batch={batch_id:010d}")

    query = (
        examples.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def rendered_examples(spark: SparkSession, root: str) -> DataFrame:
    """``example_id, text`` of everything rendered so far."""
    return spark.read.parquet(f"{root}/rendered").select("example_id", "text")


def unrenderable_examples(spark: SparkSession, root: str) -> DataFrame:
    """``example_id, reason`` of the examples that could not be rendered so far."""
    stored = spark.read.parquet(f"{root}/rendered").select("example_id", "reason")
    return stored.where(F.col("reason").isNotNull())
