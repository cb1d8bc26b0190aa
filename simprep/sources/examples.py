"""Chat examples: the declared nested schema, split readers and the turn-table adapter."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART = T.StructType(
    [T.StructField("type", T.StringType(), True), T.StructField("text", T.StringType(), True)]
)
MESSAGE = T.StructType(
    [
        T.StructField("role", T.StringType(), True),
        T.StructField("content", T.ArrayType(PART, True), True),
    ]
)
IMAGE = T.StructType(
    [T.StructField("bytes", T.BinaryType(), True), T.StructField("path", T.StringType(), True)]
)
EXAMPLE_SCHEMA = T.StructType(
    [
        T.StructField("example_id", T.LongType(), True),
        T.StructField("messages", T.ArrayType(MESSAGE, True), True),
        T.StructField("images", T.ArrayType(IMAGE, True), True),
    ]
)


def read_examples(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """One split of chat examples, read with the declared nested schema (no inference).

    ``fmt`` is ``parquet`` or ``json`` (one example per line).
    """
    reader = spark.read.schema(EXAMPLE_SCHEMA)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.json(path)
    raise ValueError(f"unknown example format {fmt!r}; use 'parquet' or 'json'")


def scan_example_splits(
    spark: SparkSession, paths: Mapping[str, str], fmt: str = "parquet"
) -> DataFrame:
    """The ready-made splits, each row tagged with its split name; nothing is dropped.

    ``paths`` maps a split name (``train``, ``eval``) to its location.
    """
    frames = [
        read_examples(spark, path, fmt).select(F.lit(split).alias("split"), "*")
        for split, path in paths.items()
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def number_examples(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """``split, position, messages, images`` of Parquet splits that carry no ids.

    ``position`` is the 0-based place in the split's stored order: files by name, then rows
    as they lie in the file. Each row knows its place in its own file, so only the row
    counts of the files are added up; examples are neither sorted nor moved, and any
    reading of the same files gives the same positions. The table of files is broadcast:
    Spark's driver already holds the list of files it reads.
    """
    schema = T.StructType([f for f in EXAMPLE_SCHEMA.fields if f.name != "example_id"])
    earlier = (
        Window.partitionBy("split").orderBy("name", "path").rowsBetween(Window.unboundedPreceding, -1)
    )
    frames = []
    for split, path in paths.items():
        stored = spark.read.schema(schema).parquet(path).select(
            F.lit(split).alias("split"),
            F.col("_metadata.file_name").alias("name"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.row_index").alias("row"),
            "messages",
            "images",
        )
        files = stored.groupBy("split", "name", "path").agg(F.count(F.lit(1)).alias("rows"))
        starts = files.select("path", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
        frames.append(
            stored.join(F.broadcast(starts), "path").select(
                "split", (F.col("start") + F.col("row")).alias("position"), "messages", "images"
            )
        )
    return reduce(DataFrame.unionByName, frames)


def conversations_to_examples(conversations: DataFrame) -> DataFrame:
    """Turn-per-row conversations into examples with one text part per turn, no images.

    Turns are ordered by ``turn`` (nulls last), then role, then text; repeated rows
    stay repeated. ``example_id`` is the conversation id.
    """
    key = F.struct(
        F.col("turn").isNull().alias("k0"),
        F.col("turn").alias("k1"),
        F.col("role").isNull().alias("k2"),
        F.col("role").alias("k3"),
        F.col("text").isNull().alias("k4"),
        F.col("text").alias("k5"),
    )
    grouped = conversations.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct(key.alias("key"), "role", "text"))).alias("turns")
    )
    messages = F.transform(
        "turns",
        lambda t: F.struct(
            t["role"].alias("role"),
            F.array(F.struct(F.lit("text").alias("type"), t["text"].alias("text"))).alias(
                "content"
            ),
        ),
    )
    return grouped.select(
        F.col("conv_id").cast("bigint").alias("example_id"),
        messages.cast(T.ArrayType(MESSAGE, True)).alias("messages"),
        F.array().cast(T.ArrayType(IMAGE, True)).alias("images"),
    )
