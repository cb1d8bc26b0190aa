"""Dense vectors packed into blocks, and a join of query blocks with candidate blocks.

A search of a stated query set against all rows is a matrix product. Rows are packed into
blocks of bounded size, every query block meets every candidate block once, and each
meeting ("tile") is one row of the joined table. Work is therefore spread over
``query blocks x candidate blocks`` tasks, no task holds more than two blocks, and no
per-pair rows are ever shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SCHEMA = "dim int, block long, ids binary, vectors binary"
HITS_SCHEMA = "query_row long, query_id long, vec_id long, score {score}"


@dataclass
class Tile:
    """One query block against one candidate block; vectors as float64 rows."""

    query_rows: np.ndarray
    query_ids: np.ndarray
    queries: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray


def usable(vector: Column) -> Column:
    """True for a vector that is not null or empty and holds only finite numbers."""
    finite = F.forall(
        vector,
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))),
    )
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def pack_blocks(vectors: DataFrame, rows_per_block: int) -> tuple[DataFrame, int]:
    """``vectors`` (``id, vector``) as packed blocks, and the number of block positions.

    Rows are dealt to blocks by a hash of their id, so blocks have near equal sizes.
    Vectors of different lengths never share a block.
    """
    blocks = max(1, -(-vectors.count() // rows_per_block))
    keyed = vectors.select(
        F.size("vector").alias("dim"),
        F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"),
        F.col("id").cast("long").alias("id"),
        F.col("vector").cast("array<double>").alias("vector"),
    )

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id").combine_chunks()
        flat = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        ids = rows["id"].to_numpy()
        return pa.table(
            {
                "dim": pa.array([rows["dim"][0].as_py()], pa.int32()),
                "block": pa.array([rows["block"][0].as_py()], pa.int64()),
                "ids": pa.array([ids.tobytes()], pa.binary()),
                "vectors": pa.array([flat.tobytes()], pa.binary()),
            }
        )

    return keyed.groupBy("dim", "block").applyInArrow(pack, BLOCK_SCHEMA), blocks


def _numbers(count: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))


def search_tiles(
    vectors: DataFrame,
    queries: DataFrame,
    search: Callable[[Iterator[Tile]], Iterator[tuple[np.ndarray, ...]]],
    score_type: str,
    k: int,
    query_block: int,
    candidate_block: int,
) -> DataFrame:
    """Run ``search`` over all tiles and keep the ``k`` best hits of each query row.

    ``search`` takes a task's tiles and yields arrays ``(query_row, query_id, vec_id,
    score)`` holding at least the ``k`` best candidates of each query it saw. Returns
    ``query_id, rank, vec_id, score``, higher scores first and ties to smaller ids.
    """
    left, left_blocks = pack_blocks(queries, query_block)
    right, right_blocks = pack_blocks(vectors, candidate_block)
    left = left.select(
        "dim",
        F.col("block").alias("query_block"),
        F.explode(_numbers(right_blocks)).alias("block"),
        F.col("ids").alias("query_ids"),
        F.col("vectors").alias("queries"),
    )
    right = right.withColumn("query_block", F.explode(_numbers(left_blocks)))
    tiles = left.join(right, ["dim", "query_block", "block"])
    schema = HITS_SCHEMA.format(score=score_type)
    names = ["query_row", "query_id", "vec_id", "score"]

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[Tile]:
        for batch in batches:
            for row in range(batch.num_rows):
                value = {n: batch.column(n)[row] for n in batch.schema.names}
                dim = value["dim"].as_py()
                query_ids = np.frombuffer(value["query_ids"].as_buffer(), np.int64)
                first = value["query_block"].as_py() << 32
                yield Tile(
                    first + np.arange(len(query_ids)),
                    query_ids,
                    np.frombuffer(value["queries"].as_buffer(), np.float64).reshape(-1, dim),
                    np.frombuffer(value["ids"].as_buffer(), np.int64),
                    np.frombuffer(value["vectors"].as_buffer(), np.float64).reshape(-1, dim),
                )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hits in search(unpacked(batches)):
            yield pa.RecordBatch.from_arrays([pa.array(h) for h in hits], names=names)

    hits = tiles.mapInArrow(run, schema)
    # Vectors of another length have their own query rows.
    best = Window.partitionBy("query_row", "query_id").orderBy(F.desc("score"), F.asc("vec_id"))
    return (
        hits.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
