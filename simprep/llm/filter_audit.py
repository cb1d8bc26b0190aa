"""Filter interaction audit: what every order of a few document filters removes at each step.

Which document a filter removes depends on the filters before it. A document enters only with
the mask of the filters that it fails. For each mask there is one big integer whose fields hold
what happens to such a document at every step of every order. Adding these integers counts all
outcomes of all orders at once; each field has 64 bits, so no sum runs over into the next one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Counts of a step: documents still there after it; removed by it; failing its filter but gone
#: before; failing no other filter; removed although good; removed and toxic.
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
FIELD_BYTES = 8
#: Parts whose sums a task holds before it passes them on.
PARTS_AT_ONCE = 1_000
#: Tasks that share the sums of one part.
SPREAD = 16

#: The text filters, by what makes a document fail.
TEXT_FILTERS = {
    "A": "fewer than 100 words",
    "B": "distinct words are under 80 % of all words",
    "C": "capital letters A to Z are over 10 % of all characters",
    "D": "has one of the characters # $ % & * |",
    "E": "repeats the text of a document with a smaller id",
}
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"


def step_counts(failed: int, filters: int, good: bool, toxic: bool) -> int:
    """The packed outcomes of one document over all steps of all orders.

    Bit ``f`` of ``failed`` is set if the document fails filter ``f``.
    """
    fields = []
    for order in permutations(range(filters)):
        there = True
        for step in order:
            fails = bool(failed >> step & 1)
            removed = there and fails
            fields += [
                there and not fails,
                removed,
                fails and not there,
                failed == 1 << step,
                removed and good,
                removed and toxic,
            ]
            there = there and not fails
    return int.from_bytes(np.array(fields, "<u8").tobytes(), "little")


def audit_orders(failures: DataFrame, filters: Sequence[str]) -> DataFrame:
    """``part, filter_order, step`` and the counts of each step, for all orders of ``filters``.

    ``failures`` has rows ``part, failed, good, toxic, n``: ``n`` documents of a part that fail
    the filters whose bits are set in ``failed``. ``shapley`` is what the step's filter removes
    over all orders together. Every part that has a row gets all steps, zeros included.
    """
    names = list(filters)
    orders = ["".join(order) for order in permutations(names)]
    width = len(orders) * len(names) * len(COUNTS) * FIELD_BYTES

    masks: dict[tuple[int, bool, bool], int] = {}

    def packed(rows: tuple) -> int:
        """The outcomes of one row of ``failures``; each mask is laid out once per task."""
        *mask, documents = rows
        if tuple(mask) not in masks:
            masks[tuple(mask)] = step_counts(mask[0], len(names), mask[1], mask[2])
        return masks[tuple(mask)] * documents

    def add(batches: Iterator[pa.RecordBatch], read: Callable[[pa.RecordBatch], Iterable[int]]) -> Iterator[pa.RecordBatch]:
        """One sum per part; a task with very many parts passes its sums on in between."""
        sums: dict[str, int] = {}
        for batch in batches:
            for part, number in zip(batch.column("part").to_pylist(), read(batch), strict=True):
                sums[part] = sums.get(part, 0) + number
            if len(sums) > PARTS_AT_ONCE:
                yield listed(sums)
                sums = {}
        if sums:
            yield listed(sums)

    def listed(sums: dict[str, int]) -> pa.RecordBatch:
        whole = [total.to_bytes(width, "little") for total in sums.values()]
        return pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array(whole, pa.binary())], names=["part", "counts"])

    def of_masks(batch: pa.RecordBatch) -> Iterable[int]:
        return map(packed, zip(*(batch.column(c).to_pylist() for c in ("failed", "good", "toxic", "n")), strict=True))

    def of_sums(rows: pa.RecordBatch | pa.Table) -> Iterable[int]:
        return (int.from_bytes(counts, "little") for counts in rows["counts"].to_pylist())

    steps = [(order, at + 1, name) for order in orders for at, name in enumerate(order)]
    of_filter = np.array([names.index(name) for _, _, name in steps])

    def unpack(rows: pa.Table) -> pa.Table:
        counts = np.frombuffer(sum(of_sums(rows)).to_bytes(width, "little"), "<i8").reshape(-1, len(COUNTS))
        removed = np.zeros(len(names), np.int64)
        np.add.at(removed, of_filter, counts[:, COUNTS.index("removed")])
        columns = {
            "part": pa.array([rows["part"][0].as_py()] * len(steps)),
            "filter_order": pa.array([order for order, _, _ in steps]),
            "step": pa.array([step for _, step, _ in steps], pa.int32()),
            **{name: pa.array(column) for name, column in zip(COUNTS, counts.T, strict=True)},
            "shapley": pa.array(removed[of_filter]),
        }
        return pa.table(columns)

    schema = "part string, counts binary"
    first = failures.mapInArrow(lambda batches: add(batches, of_masks), schema)
    # The sums of a large part come from all tasks: they are first added in several places.
    spread = first.repartition("part", F.pmod(F.crc32("counts"), F.lit(SPREAD)))
    second = spread.mapInArrow(lambda batches: add(batches, of_sums), schema)
    counts = ", ".join(f"{name} long" for name in (*COUNTS, "shapley"))
    return second.groupBy("part").applyInArrow(unpack, f"part string, filter_order string, step int, {counts}")


def text_failures(
    documents: DataFrame,
    labels: DataFrame,
    part_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``part, failed, good, toxic, n``: how many documents fail which of ``TEXT_FILTERS``.

    ``labels`` has ``quality`` and ``toxic`` for some of the ids; a document is good or toxic if
    one of its labels is 1. Copies are found over the whole table, whatever their part.

    A null text counts as empty and a null part as an empty string. Rows that repeat an id count
    each, and are no copies of each other. Null ids count as larger than all others.
    """
    rows = documents.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), F.col(text_col).alias("text")
    )

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            failed, digests = [], []
            for text, length in zip(texts.cast(pa.binary()), pc.utf8_length(texts).to_pylist(), strict=True):
                raw = text.as_py()
                words = raw.split()
                capitals = len(raw) - len(raw.translate(None, CAPITALS))
                symbols = len(raw) - len(raw.translate(None, SYMBOLS))
                tests = (
                    len(words) < 100,
                    100 * len(set(words)) < 80 * len(words),
                    100 * capitals > 10 * length,
                    symbols > 0,
                )
                failed.append(sum(fails << at for at, fails in enumerate(tests)))
                digests.append(hashlib.sha256(raw).digest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("part"), pa.array(digests, pa.binary()), pa.array(failed, pa.int32())],
                names=["id", "part", "digest", "failed"],
            )

    id_type = rows.schema["id"].dataType.simpleString()
    tested = rows.mapInArrow(test, f"id {id_type}, part string, digest binary, failed int")
    marks = (
        labels.select(F.col(id_col).alias("id"), "quality", "toxic")
        .groupBy("id")
        .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    )
    kinds = ["part", "failed", "good", "toxic"]
    marked = tested.join(marks, "id", "left").select(
        "id", "digest", "part", "failed", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    )
    # All copies of a text fail the same tests, so they are counted, not listed.
    place = F.struct(F.col("id").isNull().alias("unnamed"), F.col("id").alias("id"))
    copies = (
        marked.groupBy("id", "digest", *kinds)
        .agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("digest", *kinds)
        .agg(F.sum("rows").alias("rows"), F.min(place).alias("first"), F.min_by("rows", place).alias("at_first"))
    )
    original = F.min("first").over(Window.partitionBy("digest"))
    firsts = F.when(F.col("first") == F.col("original"), F.col("at_first")).otherwise(0)
    repeats = 1 << list(TEXT_FILTERS).index("E")
    split = F.array(
        F.struct(F.col("failed"), firsts.alias("n")),
        F.struct((F.col("failed") + repeats).alias("failed"), (F.col("rows") - firsts).alias("n")),
    )
    return (
        copies.withColumn("original", original)
        .select("part", "good", "toxic", F.inline(split))
        .where(F.col("n") > 0)
        .select("part", "failed", "good", "toxic", "n")
    )
