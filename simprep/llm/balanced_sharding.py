"""Shards of near equal size that keep linked documents together.

Documents with equal texts are linked. Balanced label propagation moves them, round by
round, to the shard that already holds most of their group, as far as the shard's quota
allows. Every other document is free to move, and fills the shards up to equal sizes.

Members of a group are interchangeable, so the rounds work on *cells*: the members of a
group that fall into one of ``CELLS`` hash classes, with their total size. A group is at
most ``CELLS`` rows however many documents it has, and a group larger than a shard is
split between shards cell by cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simprep.session import stage_table

#: Hash classes of a group.
CELLS = 1_024
#: Steps in which the fill order is cut, and hash classes for numbering the slots.
LEVELS, SLOT_BUCKETS = 4_096, 4_096
#: Passes that even out the sizes, and the deviation from the mean that ends them.
PASSES, TOLERANCE = 8, 0.0005


def _unit(*values: Column | str) -> Column:
    """A number from 0 to below 1 that depends only on ``values``."""
    return F.pmod(F.xxhash64(*values), F.lit(1 << 32)) / float(1 << 32)


def _loads(cells: DataFrame, shards: int) -> list[int]:
    found = {r["shard"]: r["load"] for r in cells.groupBy("shard").agg(F.sum("bytes").alias("load")).collect()}
    return [found.get(s, 0) for s in range(shards)]


def _one_of(values: list[float], shard: str = "shard") -> Column:
    """The entry of ``values`` for the row's shard."""
    return F.get(F.array(*[F.lit(float(v)) for v in values]), F.col(shard))


def _granted(asked: dict[tuple[int, int], int], room: list[float]) -> list[float]:
    """The part of its requests that each shard can grant.

    ``asked`` has the bytes that want to go from one shard to another. What leaves a shard
    makes room in it, and what leaves depends on the other shards, so the parts start at all
    and are lowered until they fit together.
    """
    parts = [1.0] * len(room)
    for _ in range(200):
        for to in range(len(room)):
            wanted = sum(b for (_, t), b in asked.items() if t == to)
            leaving = sum(b * parts[t] for (s, t), b in asked.items() if s == to)
            if wanted:
                parts[to] = min(parts[to], (room[to] + leaving) / wanted)
    return parts


def propagate(linked: DataFrame, shards: int, quota: float, rounds: int) -> DataFrame:
    """Move cells of ``linked`` (``group, part, cell, bytes, shard``) towards their group.

    In a round every group names the open shard that holds most of it, and its cells in
    shards that hold less of it ask to move there. A shard lets in what its quota has room
    for once others have left; cells of one ``part`` are let in together. A shard that has to turn most of them away closes for a round, so a group that
    is too large for it gathers in another one next. Rounds end when no cell can gain.
    """
    closed: set[int] = set()
    for turn in range(rounds):
        room = [max(0.0, quota - load) for load in _loads(linked, shards)]
        held = linked.groupBy("group", "shard").agg(F.sum("bytes").alias("held"))
        is_open = ~F.col("shard").isin(*closed) if closed else F.lit(True)
        best = held.where(is_open).groupBy("group").agg(
            F.max(F.struct("held", F.xxhash64("group", "shard", F.lit(turn)).alias("tie"), "shard")).alias("best")
        )
        asking = (
            linked.join(held, ["group", "shard"])
            .join(best, "group", "left")
            .withColumn(
                "target",
                F.when(
                    F.struct("held", F.xxhash64("group", "shard", F.lit(turn)).alias("tie"), "shard") < F.col("best"),
                    F.col("best.shard"),
                ),
            )
            .select("group", "part", "cell", "bytes", "shard", "target")
            .checkpoint()
        )
        flows = asking.where("target is not null").groupBy("shard", "target").agg(F.sum("bytes").alias("bytes"))
        asked = {(r["shard"], r["target"]): r["bytes"] for r in flows.collect()}
        if not asked:
            return asking.drop("target")
        granted = _granted(asked, room)
        closed = {s for s, part in enumerate(granted) if part < 0.5}
        let_in = _one_of(granted, "target")
        moves = F.col("target").isNotNull() & (_unit("group", "part", F.lit(turn)) < let_in)
        linked = asking.withColumn("shard", F.when(moves, F.col("target")).otherwise(F.col("shard"))).drop("target")
    return linked


def even_out(cells: DataFrame, shards: int) -> DataFrame:
    """Move cells from shards above the mean size to shards below it.

    Unlinked cells (``linked`` = 0) go first, linked ones only where those are too few. The order within a shard is cut into levels
    whose running totals say how far to go, so no list of cells is ever sorted as a whole.
    """
    for turn in range(PASSES):
        cells = cells.checkpoint()
        loads = _loads(cells, shards)
        mean = sum(loads) / shards
        surplus = [max(0.0, load - mean) for load in loads]
        if max(surplus) <= TOLERANCE * mean:
            break
        free = _loads(cells.where("linked = 0"), shards)
        # Surpluses, laid end to end, fill the gaps of the other shards, laid end to end.
        gaps = [[s, mean - load] for s, load in enumerate(loads) if load < mean]
        cuts: list[tuple[int, float, int]] = []
        for shard, left in enumerate(surplus):
            sent = 0.0
            while left - sent > 1e-6 and gaps:
                part = min(left - sent, gaps[0][1])
                sent += part
                gaps[0][1] -= part
                cuts.append((shard, sent, gaps[0][0]))
                if gaps[0][1] <= 1e-6:
                    gaps.pop(0)
        # After the first pass a slice of each shard is enough, cut all the finer.
        share = [1.0 if turn == 0 else min(1.0, 16 * s / max(1.0, load)) for s, load in zip(surplus, loads, strict=True)]
        place = _unit("group", "part", F.lit(shards + turn)) / _one_of([max(s, 1e-9) for s in share])
        level = (F.col("linked") * LEVELS + F.floor(place * LEVELS)).cast("long")
        too_few = _one_of([float(f < s) for f, s in zip(free, surplus, strict=True)]) > 0
        movable = (place < 1) & (F.col("bytes") <= _one_of(surplus)) & ((F.col("linked") == 0) | too_few)
        levels = cells.where(movable).groupBy("shard", level.alias("level")).agg(F.sum("bytes").alias("bytes"))
        order = Window.partitionBy("shard").orderBy("level")
        ends = levels.withColumn("sum", F.sum("bytes").over(order)).agg(
            *[
                F.max(F.when((F.col("shard") == shard) & (F.col("sum") <= end), F.col("level"))).alias(f"c{i}")
                for i, (shard, end, _) in enumerate(cuts)
            ]
        ).first()
        target = F.col("shard")
        for i, (shard, _, to) in reversed(list(enumerate(cuts))):
            if ends[i] is not None:
                target = F.when((F.col("shard") == shard) & movable & (level <= ends[i]), F.lit(to)).otherwise(target)
        cells = cells.withColumn("shard", target)
    return cells


def shard_documents(
    documents: DataFrame,
    shards: int = 8,
    rounds: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """A shard and a slot for every row, with near equal bytes per shard.

    Returns the id, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``law``
    (``bytes``), ``shard`` from 0, ``slot`` (gapless from 0 within a shard) and
    ``grown_shard`` (null: another number of shards deals anew). Rows with equal texts share
    a shard unless their group is too large for one.

    A null text counts as an empty one. Repeated rows and null ids each get their own slot.
    Fewer rows than shards leave shards empty; no rows give an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stage_table(
        documents.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("group"),
            F.pmod(F.xxhash64(id_col), F.lit(CELLS)).cast("int").alias("cell"),
        ),
        "sizes",
    )
    cells = (
        rows.groupBy("group", "cell")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("members"))
        .withColumn("shard", F.floor(_unit("group", "cell") * shards).cast("int"))
    )
    groups = cells.groupBy("group").agg(
        (F.sum("members") > 1).cast("int").alias("linked"), F.sum("bytes").alias("whole")
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    # Small groups move as a whole, large ones cell by cell.
    part = F.when(F.col("whole") <= total / shards / CELLS, 0).otherwise(F.col("cell"))
    cells = cells.join(groups, "group").withColumn("part", part).drop("members", "whole").checkpoint()
    linked = propagate(cells.where("linked = 1").drop("linked"), shards, total / shards, rounds)
    placed = even_out(
        cells.where("linked = 0").unionByName(linked.withColumn("linked", F.lit(1))), shards
    ).select("group", "cell", "shard")

    bucket = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(SLOT_BUCKETS)).cast("int")
    dealt = stage_table(rows.join(placed, ["group", "cell"]).withColumn("bucket", bucket), "shards")
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # At most shards x SLOT_BUCKETS short rows.
    offsets = dealt.groupBy("shard", "bucket").count().select(
        "shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")
    )
    own = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("id", "group"))
    return (
        dealt.withColumn("own", own)
        .join(F.broadcast(offsets), ["shard", "bucket"])
        .select(
            F.col("id").alias(id_col),
            "size",
            "text_crc32",
            F.lit("bytes").alias("law"),
            "shard",
            (F.col("offset") + F.col("own") - 1).alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )
