"""Item sets ("baskets"), item frequencies, the rarest-first item dictionary and encoding."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from simprep.functions.parsing import present_item
from simprep.operators.ordering import global_row_number
from simprep.session import stage_table


def _usable_item(item: Column, dtype: T.DataType) -> Column:
    return present_item(item) if isinstance(dtype, T.StringType) else item


def build_baskets(
    lines: DataFrame,
    id_col: str = "id",
    item_col: str = "name",
    group_col: str | None = "year",
) -> DataFrame:
    """One row per (group, id): its distinct items sorted ascending, and their count ``n``.

    Null items, and empty strings for text items, are left out; a key whose items are
    all missing gets ``items = []`` and ``n = 0``. Strings sort by UTF-8 bytes and are
    compared exactly. Partial aggregation removes repeats before the shuffle, so a hot
    invoice costs at most one row per distinct item per map task.
    """
    keys = [group_col, id_col] if group_col else [id_col]
    item = _usable_item(F.col(item_col), lines.schema[item_col].dataType)
    return (
        lines.groupBy(*keys)
        .agg(F.array_sort(F.collect_set(item)).alias("items"))
        .withColumn("n", F.size("items").cast("int"))
    )


def item_frequencies(baskets: DataFrame, items_col: str = "items") -> DataFrame:
    """``item, freq``: how many baskets hold each item (not lines or units)."""
    return (
        baskets.select(F.explode(items_col).alias("item"))
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("freq"))
    )


def approx_item_frequencies(
    lines: DataFrame,
    id_col: str = "id",
    item_col: str = "name",
    group_col: str | None = "year",
    rsd: float = 0.01,
) -> DataFrame:
    """``item, approx_freq``: estimated baskets per item from a HyperLogLog++ sketch.

    Works straight on the lines: each map task merges a fixed-size sketch per item, so
    neither a distinct step nor the baskets are needed. ``rsd`` is the relative
    standard deviation of the estimate.
    """
    keys = [F.col(group_col), F.col(id_col)] if group_col else [F.col(id_col)]
    item = _usable_item(F.col(item_col), lines.schema[item_col].dataType)
    return (
        lines.select(item.alias("item"), F.xxhash64(*keys).alias("basket"))
        .where(F.col("item").isNotNull())
        .groupBy("item")
        .agg(F.approx_count_distinct("basket", rsd).alias("approx_freq"))
    )


def rank_items(frequencies: DataFrame) -> DataFrame:
    """``item, freq, rank``: unique ranks from 1, rarest first, ties broken by the item.

    The ranks equal a global ``row_number`` over ``(freq, item)`` but are computed
    slice by slice (see ``global_row_number``), so no task holds the whole dictionary.
    """
    return global_row_number(frequencies, ["freq", "item"], name="rank")


def top_items(frequencies: DataFrame, n_baskets: Column | int, k: int = 20) -> DataFrame:
    """The ``k`` items held by the most baskets, with their share of non-empty baskets.

    Ties at the boundary go to the smaller item. ``orderBy(...).limit(k)`` runs as a
    per-partition top-k followed by a merge of k rows per partition.
    """
    top = frequencies.orderBy(F.col("freq").desc(), F.col("item").asc()).limit(k)
    ordered = top.withColumn(
        "position",
        F.row_number().over(Window.orderBy(F.col("freq").desc(), F.col("item").asc())).cast("int"),
    )
    total = n_baskets if isinstance(n_baskets, Column) else F.lit(n_baskets)
    return ordered.select(
        "position", "item", "freq", (F.col("freq") / total.cast("double")).alias("share")
    )


def encode_baskets(
    baskets: DataFrame,
    ranks: DataFrame,
    id_col: str = "id",
    group_col: str | None = "year",
) -> DataFrame:
    """Replace each basket's items by their ranks, ascending (rarest first).

    Baskets with no items give no row. Spark broadcasts a small dictionary; a larger one is
    joined by shuffle, where adaptive execution splits the partition of a hot item.
    """
    keys = [group_col, id_col] if group_col else [id_col]
    exploded = baskets.select(*keys, F.explode("items").alias("item"))
    encoded = exploded.join(ranks.select("item", "rank"), "item")
    return (
        encoded
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_list("rank")).alias("tokens"))
        .withColumn("n", F.size("tokens").cast("int"))
    )


def item_pair_lift(baskets: DataFrame) -> DataFrame:
    """``item1, item2, freq1, freq2, n_both, lift`` of items bought together beyond chance.

    ``lift`` is the number of baskets with both items over the number that their
    frequencies predict; only pairs above 1 are kept, tested in whole numbers. Each basket
    lists its own pairs, which are counted before they are shuffled. Items are numbered in the
    order of their names and listed with their frequencies, so pairs are narrow and tested as
    soon as they are counted; only those kept get their names.
    """
    filled = stage_table(baskets.where(F.col("n") >= 1).select("items"), "filled-baskets")
    total = filled.count()
    frequencies = stage_table(item_frequencies(filled), "item-frequencies")
    numbers = stage_table(global_row_number(frequencies, ["item"], name="number"), "item-numbers")
    numbered = (
        filled.withColumn("basket", F.monotonically_increasing_id())
        .select("basket", F.explode("items").alias("item"))
        .join(numbers, "item")
        .groupBy("basket")
        .agg(F.array_sort(F.collect_list(F.struct("number", "freq"))).alias("items"))
    )
    one, two = ([F.col(f"item{k}.{c}").alias(f"{c}{k}") for c in ("number", "freq")] for k in (1, 2))
    both = (
        numbered.select("items", F.posexplode("items").alias("pos", "item1"))
        .select("item1", F.explode(F.slice("items", F.col("pos") + 2, F.size("items"))).alias("item2"))
        .groupBy(*one, *two)
        .agg(F.count(F.lit(1)).alias("n_both"))
    )
    whole = "decimal(38,0)"
    found, expected = F.col("n_both").cast(whole) * F.lit(total), F.col("freq1").cast(whole) * F.col("freq2")
    return (
        both.where(found > expected)
        .join(numbers.select(F.col("number").alias("number1"), F.col("item").alias("item1")), "number1")
        .join(numbers.select(F.col("number").alias("number2"), F.col("item").alias("item2")), "number2")
        .select(
            "item1",
            "item2",
            "freq1",
            "freq2",
            "n_both",
            (found.cast("double") / expected.cast("double")).alias("lift"),
        )
    )


def with_plain_form(names: DataFrame) -> DataFrame:
    """Add ``plain``: the ``item`` in composed form (NFC), without outer spaces, in upper case.

    Python composes the names that have letters beyond ASCII; the others are composed already.
    """

    @F.pandas_udf("string")
    def composed(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    ascii_only = F.col("item").rlike(r"^[\x00-\x7F]*\z")
    parts = [
        names.where(ascii_only).withColumn("plain", F.col("item")),
        names.where(~ascii_only).withColumn("plain", composed("item")),
    ]
    return parts[0].unionByName(parts[1]).withColumn("plain", F.upper(F.trim("plain")))


def item_name_variants(frequencies: DataFrame) -> DataFrame:
    """``item, plain, freq`` of names that differ only in case, outer spaces or Unicode form.

    Only names that share their plain form with another name are returned.
    """
    return (
        with_plain_form(frequencies)
        .withColumn("names", F.count(F.lit(1)).over(Window.partitionBy("plain")))
        .where(F.col("names") > 1)
        .select("item", "plain", "freq")
    )


def missing_items(pairs: DataFrame, baskets: DataFrame) -> DataFrame:
    """``id, item, n_partners, share``: what an invoice lacks and its partners hold.

    ``pairs`` has each similar pair ``id1, id2`` once; ``baskets`` has one set of ``items``
    per id. ``share`` is the part of the id's partners that hold the item. Each pair yields
    only the items that one side lacks, and these are counted before they are shuffled.

    An id may stand for several invoices with the same items. ``pairs`` then has their numbers,
    ``ids1`` and ``ids2``, and pairs such an id with itself if its invoices are similar.
    """
    if "ids1" not in pairs.columns:
        pairs = pairs.withColumns({"ids1": F.lit(1), "ids2": F.lit(1)})
    one, two = (
        baskets.select(F.col("id").alias(f"id{k}"), F.col("items").alias(f"items{k}")) for k in (1, 2)
    )
    sides = F.array(
        F.struct(F.col("id1").alias("id"), F.col("ids2").alias("ids"), F.array_except("items2", "items1").alias("lacks")),
        F.struct(F.col("id2").alias("id"), F.col("ids1").alias("ids"), F.array_except("items1", "items2").alias("lacks")),
    )
    lacking = pairs.where("id1 != id2").join(one, "id1").join(two, "id2").select(F.inline(sides))
    others = F.array(
        F.struct(F.col("id1").alias("id"), F.col("ids2").alias("ids")),
        F.struct(F.col("id2").alias("id"), F.col("ids1").alias("ids")),
    )
    own = F.array(F.struct(F.col("id1").alias("id"), (F.col("ids1") - 1).alias("ids")))
    partners = (
        pairs.where("id1 != id2").select(F.inline(others))
        .union(pairs.where("id1 = id2").select(F.inline(own)))
        .groupBy("id")
        .agg(F.sum("ids").alias("partners"))
    )
    return (
        lacking.select("id", "ids", F.explode("lacks").alias("item"))
        .groupBy("id", "item")
        .agg(F.sum("ids").alias("n_partners"))
        .join(partners, "id")
        .select("id", "item", "n_partners", (F.col("n_partners") / F.col("partners")).alias("share"))
    )


def basket_size_quantiles(
    baskets: DataFrame, group_col: str = "year", accuracy: int = 10_000
) -> DataFrame:
    """Per group: exact basket count and largest size, approximate p50/p90/p99 sizes.

    ``percentile_approx`` keeps a bounded summary per group and merges summaries across
    tasks; with ``accuracy`` 10,000 the rank error is at most 0.01% of the count.
    """
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return (
        baskets.where(F.col("n") >= 1)
        .groupBy(group_col)
        .agg(
            F.count(F.lit(1)).alias("n_baskets"),
            q.alias("q"),
            F.max("n").cast("int").alias("max_n"),
        )
        .select(
            group_col,
            "n_baskets",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
            "max_n",
        )
    )
