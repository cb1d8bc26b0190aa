"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in a few bits."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simprep.llm.vantage_points import build_tree, link_close, route
from simprep.operators.components import connected_components
from simprep.session import stage_table

HASH_SEED = 42
#: Fingerprints, at most about, that the driver reads to lay out the tree.
TREE_SAMPLE = 32_768
#: Fingerprints that should live in one shard, and sampled ones that a shard needs.
SHARD_ROWS = 4_096
SAMPLED_PER_SHARD = 8


def fingerprint(text: str, shingle_words: int) -> int:
    """Signed 64-bit SimHash: a bit is set if it is set in over half the shingle hashes.

    Only A to Z are lower-cased and words end at ASCII white space. Repeated shingles count
    each time. A text with fewer words is one shingle; without words the fingerprint is 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def simhash(documents: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """``id, fingerprint`` of every row; a null text counts as empty."""
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py() or "", shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(prints, pa.int64())], names=["id", "fingerprint"]
            )

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, fingerprint long")


def close_groups(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint, root`` for each distinct fingerprint that is linked to another one.

    The driver lays out a tree from a bounded sample. Every fingerprint then goes to the
    shard it lives in and to the shards across near boundaries, and each shard links all
    its pairs exactly. A shard reports its groups, not its pairs, so a dense cluster does
    not grow with the square of its size.
    """
    total = fingerprints.count()
    share = F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 32))
    sampled = fingerprints.where(share < F.lit(int(2**32 * min(1.0, TREE_SAMPLE / max(1, total)))))
    sample = np.array([r[0] for r in sampled.collect()], np.int64).view(np.uint64)
    shards = min(total / SHARD_ROWS, len(sample) / SAMPLED_PER_SHARD)
    tree, _ = build_tree(np.sort(sample), math.ceil(math.log2(max(1, shards))), max_bits)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column("fingerprint").to_numpy().view(np.uint64)
            at, shard, home = route(tree, prints, max_bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard, pa.int32()), pa.array(prints[at].view(np.int64)), pa.array(home)],
                names=["shard", "fingerprint", "home"],
            )

    def link(rows: pa.Table) -> pa.Table:
        prints = rows["fingerprint"].to_numpy().view(np.uint64)
        root = link_close(prints, rows["home"].to_numpy(), max_bits)
        linked = np.flatnonzero(root != np.arange(len(root)))
        signed = prints.view(np.int64)
        return pa.table({"a": signed[linked], "b": signed[root[linked]]})

    sent = fingerprints.mapInArrow(send, "shard int, fingerprint long, home boolean")
    links = sent.groupBy("shard").applyInArrow(link, "a long, b long")
    return connected_components(links, "a", "b").select(
        F.col("id").alias("fingerprint"), F.col("cluster_id").alias("root")
    )


def rooted_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint, first, root``: its smallest id, and one fingerprint for its whole component."""
    firsts = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = close_groups(prints.select("fingerprint").distinct(), max_bits)
    return firsts.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def simhash_components(
    documents: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row: the id, ``fingerprint`` and ``component_id``.

    Documents are linked when their fingerprints differ in ``max_bits`` bits or fewer, and
    ``component_id`` is the smallest id that can be reached over links, the row's own
    included. ``fingerprint`` has 16 lower-case hex digits.

    Null and empty texts have fingerprint zero and link like any other. Repeated rows stay
    and share a component. Null ids are never a ``component_id`` unless a component has no
    other. No rows give an empty result.
    """
    prints = stage_table(simhash(documents, shingle_words, id_col, text_col), "fingerprints")
    rooted = rooted_fingerprints(prints, max_bits)
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    members = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def keep_one_per_component(
    documents: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``documents`` without near-duplicates: of each component the smallest id stays.

    Rows come back with all their columns. Where rows repeat an id, each is judged by its own
    text: a row stays if its fingerprint is the one that its component keeps, and of several such
    rows the one whose text has the smallest hash. Rows with a null id cannot be named as a
    duplicate and all stay.

    Only ids and fingerprints are compared. Texts are read once more to leave the others out.
    """
    prints = stage_table(simhash(documents, shingle_words, id_col, text_col), "fingerprints")
    named = prints.where(F.col("id").isNotNull())
    kept = (
        rooted_fingerprints(named, max_bits)
        .groupBy("root")
        .agg(F.min(F.struct("first", "fingerprint")).alias("kept"))
        .select(F.col("kept.first").alias("id"), F.col("kept.fingerprint").alias("fingerprint"), F.lit(1).alias("stays"))
    )
    # An id needs a verdict unless it has one row and that row stays.
    verdicts = stage_table(
        named.join(kept, ["id", "fingerprint"], "left")
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("rows"), F.collect_set(F.when(F.col("stays") == 1, F.col("fingerprint"))).alias("stay"))
        .where((F.col("rows") > 1) | (F.size("stay") == 0))
        .select(F.col("id").alias("_id"), "stay"),
        "duplicate-verdicts",
    )
    single = documents.join(verdicts.select("_id"), F.col(id_col) == F.col("_id"), "left_anti")
    repeated = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.struct("*").alias("row")).join(
        verdicts.where(F.size("stay") > 0), F.col("id") == F.col("_id")
    )
    return single.unionByName(_one_of_each(repeated, shingle_words).select("row.*"))


def _one_of_each(rows: DataFrame, shingle_words: int) -> DataFrame:
    """Of ``id, text, stay, row`` one row for each id and each fingerprint in its ``stay``."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t or "", shingle_words) for t in texts], dtype="int64")

    return (
        rows.withColumn("fingerprint", prints("text"))
        .where(F.array_contains("stay", F.col("fingerprint")))
        .groupBy("id", "fingerprint")
        .agg(F.min_by("row", F.xxhash64("text")).alias("row"))
    )
