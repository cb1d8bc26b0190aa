"""Sharding examples over replicas, batching, padding and label masking.

Sharding follows the usual distributed-sampler rule: per split, the ``N`` examples are
put in a seeded order, the order is repeated from its start until the slot count
``M = ceil(N/W)*W`` is reached, and slot ``s`` goes to replica ``s mod W`` at position
``s div W``. Every replica gets ``M/W`` rows and the first ``M - N`` examples appear twice.

Sharding and batching work on ids only; token arrays and image bytes join in once at the
end, so the wide columns cross the network once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simprep.operators.ordering import global_row_number

IGNORE_INDEX = -100


def sampling_order(seed: int = 0, shuffle: bool = True, id_col: str = "example_id") -> Column:
    """What ``shard_examples`` sorts a split's examples by; each row tells its own."""
    return F.xxhash64(F.lit(seed), F.col(id_col)) if shuffle else F.col(id_col)


def shard_examples(
    examples: DataFrame,
    num_shards: int,
    seed: int = 0,
    shuffle: bool = True,
    split_col: str = "split",
    id_col: str = "example_id",
) -> DataFrame:
    """``split, shard, shard_pos, example_id, slot`` for every slot of every split.

    With ``shuffle`` the order is by a seeded 64-bit hash of the id (ties by id), a
    permutation that is the same on every run with the same seed; without it, ids
    ascending. The position in that order is a global row number computed slice by
    slice, and the per-split counts (one row per split) are broadcast.
    """
    if num_shards < 1:
        raise ValueError("num_shards must be at least 1")
    w = num_shards
    ids = examples.select(split_col, id_col).withColumn("_order", sampling_order(seed, shuffle, id_col))
    indexed = global_row_number(ids, ["_order", id_col], group_by=[split_col], name="_index")
    counts = examples.groupBy(split_col).agg(F.count(F.lit(1)).alias("_n"))
    slots_needed = F.ceil(F.col("_n") / F.lit(w)) * F.lit(w)
    return (
        indexed.join(F.broadcast(counts), split_col)
        .withColumn(
            "slot",
            F.explode(
                F.sequence(F.col("_index") - F.lit(1), (slots_needed - F.lit(1)).cast("bigint"), F.col("_n"))
            ),
        )
        .select(
            split_col,
            F.pmod(F.col("slot"), F.lit(w)).cast("int").alias("shard"),
            F.floor(F.col("slot") / F.lit(w)).cast("bigint").alias("shard_pos"),
            id_col,
            "slot",
            F.col("_n").alias("n_examples"),
        )
    )


def group_by_length(
    slots: DataFrame,
    lengths: DataFrame,
    num_shards: int,
    batch_size: int = 8,
    window_batches: int = 16,
    seed: int = 0,
    split_col: str = "split",
    id_col: str = "example_id",
) -> DataFrame:
    """Exchange examples between the slots of ``shard_examples`` so that batches hold similar lengths.

    A window is ``window_batches`` consecutive batches of every shard. Its examples stay in it,
    so with shuffled slots each window is a random sample of the split. They are sorted by
    ``n_tokens`` (from ``lengths``) and dealt to the window's batches, which come in a seeded
    random order: no two batches of a window overlap in length, yet long and short ones
    alternate. Every example is used as often as before.

    Returns ``split, shard, shard_pos, example_id, n_tokens``. A window is put together in one
    task; its ``num_shards * batch_size * window_batches`` narrow rows bound what that task holds.
    """
    per_window = num_shards * batch_size * window_batches
    batch = F.floor(F.col("shard_pos") / F.lit(batch_size))
    drawn = F.xxhash64(F.lit(seed), F.lit("batch"), F.col(split_col), F.col("shard"), batch)
    example = F.struct("n_tokens", F.col("slot").alias("at"), F.col(id_col).alias("id"))
    place = F.struct(drawn.alias("drawn"), "shard", "shard_pos")
    windows = (
        slots.join(lengths.select(split_col, id_col, "n_tokens"), [split_col, id_col])
        .groupBy(split_col, F.floor(F.col("slot") / F.lit(per_window)).alias("window"))
        .agg(
            F.array_sort(F.collect_list(example)).alias("example"),
            F.array_sort(F.collect_list(place)).alias("place"),
        )
    )
    dealt = windows.select(split_col, F.explode(F.arrays_zip("example", "place")).alias("row"))
    return dealt.select(
        split_col,
        F.col("row.place.shard").alias("shard"),
        F.col("row.place.shard_pos").alias("shard_pos"),
        F.col("row.example.id").alias(id_col),
        F.col("row.example.n_tokens").alias("n_tokens"),
    )


def assign_batches(slots: DataFrame, batch_size: int = 8, accumulation: int = 2) -> DataFrame:
    """Add ``batch_id``, ``pos_in_batch`` and ``step`` (``accumulation`` batches per step).

    A shard's last batch keeps its short size.
    """
    return (
        slots.withColumn("batch_id", F.floor(F.col("shard_pos") / F.lit(batch_size)).cast("bigint"))
        .withColumn("pos_in_batch", F.pmod(F.col("shard_pos"), F.lit(batch_size)).cast("int"))
        .withColumn("step", F.floor(F.col("batch_id") / F.lit(accumulation)).cast("bigint"))
    )


def mask_labels(ids, pad_id: int | None) -> "F.Column":
    """A copy of ``ids`` with every id equal to ``pad_id`` set to -100 (by value, no shift).

    With no pad id the copy is unchanged.
    """
    if pad_id is None:
        return F.transform(ids, lambda x: x)
    return F.transform(ids, lambda x: F.when(x == F.lit(pad_id), F.lit(IGNORE_INDEX)).otherwise(x))


def pad_batches(
    batched: DataFrame,
    lengths: DataFrame,
    tokens: DataFrame,
    pad_id: int,
    split_col: str = "split",
    id_col: str = "example_id",
    side: str = "right",
) -> DataFrame:
    """Pad each row's ``input_ids`` to its batch's longest and add ``attention_mask``.

    Training pads on the ``right``; generation pads on the ``left``, so that every prompt
    ends where the answer begins.

    ``batched`` holds slots with ``shard, batch_id``; ``lengths`` the token count
    ``n_tokens`` per example; ``tokens`` the ``input_ids`` (and any columns to carry).
    The batch maximum is found on the narrow slot rows; the wide rows join once.
    """
    if side not in ("left", "right"):
        raise ValueError(f"side must be 'left' or 'right', got {side!r}")

    def padded(real, fill):
        parts = [real, F.array_repeat(F.lit(fill), F.col("padded_len") - F.size("input_ids"))]
        return F.concat(*(parts if side == "right" else reversed(parts)))

    keys = [split_col, "shard", "batch_id"]
    sized = batched.join(lengths.select(split_col, id_col, "n_tokens"), [split_col, id_col])
    longest = sized.groupBy(*keys).agg(F.max("n_tokens").alias("padded_len"))
    rows = sized.join(longest, keys).join(tokens, [split_col, id_col])
    return rows.withColumn(
        "attention_mask", padded(F.array_repeat(F.lit(1), F.size("input_ids")), 0)
    ).withColumn("input_ids", padded(F.col("input_ids"), pad_id))


def padding_waste(
    batched: DataFrame, lengths: DataFrame, split_col: str = "split", id_col: str = "example_id"
) -> DataFrame:
    """Per batch: rows, padded length, real and pad tokens, and the padded share.

    Needs only the slots and each example's ``n_tokens``; nothing is padded for it.
    """
    return (
        batched.join(lengths.select(split_col, id_col, "n_tokens"), [split_col, id_col])
        .groupBy(split_col, "shard", "batch_id")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_examples"),
            F.max("n_tokens").cast("int").alias("padded_len"),
            F.sum("n_tokens").cast("bigint").alias("real_tokens"),
        )
        .withColumn(
            "pad_tokens",
            (F.col("n_examples") * F.col("padded_len")).cast("bigint") - F.col("real_tokens"),
        )
        .withColumn(
            "waste",
            F.col("pad_tokens").cast("double")
            / (F.col("n_examples") * F.col("padded_len")).cast("double"),
        )
    )


def shard_coverage(slots: DataFrame, split_col: str = "split", id_col: str = "example_id") -> DataFrame:
    """Per replica: rows, wrap-around repeats (slots past ``N``) and distinct examples."""
    return slots.groupBy(split_col, "shard").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("slot") >= F.col("n_examples"), 1)).alias("n_wrapped"),
        F.countDistinct(id_col).alias("n_distinct"),
    )
