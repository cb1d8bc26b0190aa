"""Global positions over large tables without sending the table through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simprep.session import shuffle_partitions, stage_table


def global_row_number(
    df: DataFrame,
    order_by: Sequence[str | Column],
    group_by: Sequence[str] = (),
    name: str = "row_number",
    num_slices: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order_by`` order, per group.

    ``Window.orderBy`` with no partition would pull every row into one task. Instead the
    table is range-partitioned on the sort key, so each slice holds a contiguous run of
    it; rows are numbered inside their slice, and each slice adds the row count of all
    earlier slices of its group. The slices are stored once: their boundaries come from a
    sample, and rows and offsets must see the same ones. Only a group that began in an earlier
    slice has an offset, and a slice starts with at most one such group. The offsets are
    therefore never more than the slices and are broadcast.

    The columns in ``group_by`` must not be null. The sort key must be unique within a group
    for the numbering to be reproducible.
    """
    slices = num_slices or shuffle_partitions(df.sparkSession)
    group_cols = list(group_by)
    keys = [*[F.col(g) for g in group_cols], *[F.col(c) if isinstance(c, str) else c for c in order_by]]
    ranged = stage_table(
        df.repartitionByRange(slices, *keys).withColumn("_slice", F.spark_partition_id()), "slices"
    )
    in_slice = Window.partitionBy("_slice", *group_cols).orderBy(*keys)
    numbered = ranged.withColumn("_local", F.row_number().over(in_slice))
    sizes = numbered.groupBy("_slice", *group_cols).agg(F.max("_local").alias("_size"))
    before = (
        Window.partitionBy(*group_cols).orderBy("_slice")
        if group_cols
        else Window.orderBy("_slice")
    ).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_slice", *group_cols, F.sum("_size").over(before).alias("_offset")
    ).where(F.col("_offset") > 0)
    return (
        numbered.join(F.broadcast(offsets), ["_slice", *group_cols], "left")
        .withColumn(name, (F.coalesce("_offset", F.lit(0)) + F.col("_local")).cast("bigint"))
        .drop("_slice", "_local", "_offset")
    )
