"""Nearest neighbours by inner product from int8 product tiles with error bounds.

Both sides of a tile are rounded to int8 with one scale per row. The product of the
rounded matrices gives every score with a known largest error, so a pair whose upper bound
stays below the query's kth best lower bound can be dropped without looking at the
original numbers. The surviving pairs are scored again on the original vectors and pushed
onto the query's heap. Nothing is approximated in the result: recall is 1.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simprep.llm.vector_blocks import Tile, search_tiles, usable

#: Queries multiplied at once, which bounds the score matrix held in memory.
QUERY_SLICE = 256


def quantise(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """int8 rows and the scale of each: ``|row - scale * int8| <= scale / 2``."""
    scale = np.abs(rows).max(axis=1) / 127
    scale[scale == 0] = 1
    return np.rint(rows / scale[:, None]).astype(np.int8), scale


def tile_scores(
    a: np.ndarray, a_scale: np.ndarray, b: np.ndarray, b_scale: np.ndarray, b_norm: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of int8 rows and the largest error of each.

    ``b_norm`` is the sum of absolute components of the original rows of ``b``. Single
    precision holds the integer sums exactly up to 1,040 dimensions; longer vectors are
    multiplied in double precision.
    """
    kind = np.float32 if a.shape[1] <= 1_040 else np.float64
    product = (a.astype(kind) @ b.astype(kind).T).astype(np.float64)
    estimate = product * a_scale[:, None] * b_scale
    a_sum = np.abs(a.astype(np.float64)).sum(axis=1) * a_scale
    error = a_scale[:, None] / 2 * b_norm + a_sum[:, None] * (b_scale / 2)
    return estimate, error * 1.001


def _survivors(tile: Tile, k: int, floor: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the candidates that may be among its ``k`` best, with exact scores."""
    b, b_scale = quantise(tile.vectors)
    b_norm = np.abs(tile.vectors).sum(axis=1)
    for start in range(0, len(tile.queries), QUERY_SLICE):
        part = slice(start, start + QUERY_SLICE)
        a, a_scale = quantise(tile.queries[part])
        estimate, error = tile_scores(a, a_scale, b, b_scale, b_norm)
        low, high = estimate - error, estimate + error
        own = tile.query_ids[part][:, None] == tile.ids
        low[own] = high[own] = -np.inf
        bar = floor[part].copy()
        if len(tile.ids) >= k:
            bar = np.maximum(bar, np.partition(low, len(tile.ids) - k, axis=1)[:, len(tile.ids) - k])
        for i in range(len(a)):
            found = np.flatnonzero((high[i] >= bar[i]) & ~own[i])
            yield start + i, tile.ids[found], (tile.vectors[found] * tile.queries[start + i]).sum(axis=1)


def quantised_search(
    vectors: DataFrame,
    queries: Column,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    query_block: int = 4_096,
    candidate_block: int = 16_384,
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row, in double precision.

    ``queries`` is a condition on ``vectors`` that marks the query rows; candidates are all
    rows but those with the query's own id.

    Returns ``query_id, rank, vec_id, score`` with ranks from 1 and ties to smaller ids.
    Vectors that are null, empty, all zero, or hold a null or non-finite component take no
    part, and a query only meets vectors of its own length. A repeated id gives one result
    list per repeated query row and counts as many candidates. No rows give an empty result.
    """
    nonzero = F.exists(F.col(vector_col), lambda x: x != 0)
    rows = vectors.where(usable(F.col(vector_col)) & nonzero & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"),
        F.col(vector_col).alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("is_query"),
    )

    def search(tiles: Iterator[Tile]) -> Iterator[tuple[np.ndarray, ...]]:
        held: tuple[np.ndarray, np.ndarray] | None = None
        heaps: list[list[tuple[float, int]]] = []
        for tile in tiles:
            if held is None or not np.array_equal(held[0], tile.query_rows) or not np.array_equal(held[1], tile.query_ids):
                if held is not None:
                    yield _hits(held, heaps)
                held = (tile.query_rows.copy(), tile.query_ids.copy())
                heaps = [[] for _ in tile.query_ids]
            floor = np.array([h[0][0] if len(h) == k else -np.inf for h in heaps])
            for query, ids, scores in _survivors(tile, k, floor):
                heap = heaps[query]
                for score, vec_id in zip(scores.tolist(), ids.tolist(), strict=True):
                    if len(heap) < k:
                        heapq.heappush(heap, (score, -vec_id))
                    elif (score, -vec_id) > heap[0]:
                        heapq.heapreplace(heap, (score, -vec_id))
        if held is not None:
            yield _hits(held, heaps)

    return search_tiles(
        rows.select("id", "vector"),
        rows.where("is_query").select("id", "vector"),
        search,
        "double",
        k,
        query_block,
        candidate_block,
    )


def _hits(held: tuple[np.ndarray, np.ndarray], heaps: list[list[tuple[float, int]]]) -> tuple[np.ndarray, ...]:
    sizes = [len(h) for h in heaps]
    pairs = [pair for heap in heaps for pair in heap]
    return (
        np.repeat(held[0], sizes),
        np.repeat(held[1], sizes),
        np.array([-i for _, i in pairs], np.int64),
        np.array([s for s, _ in pairs], np.float64),
    )
