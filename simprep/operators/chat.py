"""Chat-example operators: validation, per-message text, rendering and image pairing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simprep.functions.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    count_markers,
    flatten_content,
    render_chat as render_expr,
)
from simprep.operators.similarity import earliest_similar, similar_classes


def unrenderable_reason() -> Column:
    """Why ``messages`` cannot be rendered, or null when they can.

    ``null_messages`` when the message list is null, else ``null_content`` when some
    message or its content is null. Empty lists, odd roles or part types, null texts and
    image mismatches render fine.
    """
    return F.when(F.col("messages").isNull(), F.lit("null_messages")).when(
        F.exists("messages", lambda m: m.isNull() | m["content"].isNull()),
        F.lit("null_content"),
    )


def validate_chat_examples(examples: DataFrame) -> DataFrame:
    """Examples that cannot be rendered, with ``reason`` (see ``unrenderable_reason``)."""
    keep = [c for c in ("split",) if c in examples.columns]
    return examples.select(*keep, "example_id", unrenderable_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def flatten_messages(examples: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """One row per message: ``msg_index`` (0-based), ``role`` and ``content_text``."""
    keep = [c for c in ("split",) if c in examples.columns]
    return examples.select(
        *keep, "example_id", F.posexplode("messages").alias("msg_index", "message")
    ).select(
        *keep,
        "example_id",
        F.col("msg_index").cast("int"),
        F.col("message.role").alias("role"),
        flatten_content(F.col("message.content"), template).alias("content_text"),
    )


def render_examples(examples: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """Add ``text``, the rendered training string (null when it cannot be rendered)."""
    return examples.withColumn("text", render_expr(F.col("messages"), template))


def near_duplicate_examples(
    examples: DataFrame, tau: float = 0.8, words: int = 3, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """``example_id, duplicate_of, sim``: examples that nearly repeat one with a smaller id.

    Texts are compared by the Jaccard similarity of their sets of ``words`` consecutive
    words; the preamble that all of them share is left out. ``duplicate_of`` is the smallest
    id at ``tau`` or above. Examples that cannot be rendered, or have no words, match nothing.
    """
    said = F.substring(F.col("text"), F.lit(len(template.preamble) + 1), F.length("text"))
    parts = F.filter(F.split(said, "[ \\t\\n\\r]+"), lambda w: w != "")
    shingles = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("parts") - (words - 1), F.lit(1))),
        lambda i: F.array_join(F.slice("parts", i, F.lit(words)), " "),
    )
    sets = (
        render_examples(examples, template)
        .where(F.col("text").isNotNull())
        .select("example_id", parts.alias("parts"))
        .where(F.size("parts") > 0)
        .select(F.col("example_id").alias("id"), F.array_sort(F.array_distinct(shingles)).alias("items"))
        .withColumn("n", F.size("items"))
    )
    return earliest_similar(similar_classes(sets, tau, group_col=None)).select(
        F.col("id").alias("example_id"), F.col("earliest").alias("duplicate_of"), "sim"
    )


def first_image(examples: DataFrame) -> DataFrame:
    """Add ``image_bytes`` and ``image_path`` of the first image; null with no images.

    Extra images are dropped while their markers stay in the text; bytes are passed
    through, never decoded.
    """
    image = F.get(F.col("images"), 0)
    return examples.withColumn("image_bytes", image["bytes"]).withColumn(
        "image_path", image["path"]
    )


def image_marker_mismatch(examples: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """Rendered examples whose number of image markers differs from their images."""
    keep = [c for c in ("split",) if c in examples.columns]
    rendered = render_examples(examples, template)
    n_images = F.when(F.col("images").isNull(), F.lit(0)).otherwise(F.size("images"))
    return (
        rendered.where(F.col("text").isNotNull())
        .select(
            *keep,
            "example_id",
            count_markers(F.col("text"), template.image_marker).alias("n_markers"),
            n_images.cast("int").alias("n_images"),
        )
        .where(F.col("n_markers") != F.col("n_images"))
    )


def rendered_length_quantiles(rendered: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per split: count, approximate p50/p90/p99 and exact maximum of text length.

    Length counts Unicode code points. ``percentile_approx`` merges bounded summaries
    across tasks; with ``accuracy`` 10,000 the rank error is at most 0.01% of the count.
    """
    length = F.char_length("text")
    q = F.percentile_approx(length, [0.5, 0.9, 0.99], accuracy)
    return (
        rendered.where(F.col("text").isNotNull())
        .groupBy("split")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"), F.max(length).cast("int").alias("max_len"))
        .select(
            "split",
            "n",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
            "max_len",
        )
    )
