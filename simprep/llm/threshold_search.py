"""Exact top-k search by inner product with the threshold algorithm.

Every candidate block keeps one sorted list per dimension. A query walks all lists at once
from their best end, scores each row it meets for the first time, and stops as soon as the
score that an unmet row could still reach (the weighted sum of the values at the current
list positions) cannot beat its kth result. The answer is exact whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simprep.llm.vector_blocks import Tile, search_tiles, usable

FIRST_DEPTH = 32


def _top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best scores, ties to smaller ids."""
    if len(scores) > k:
        kth = np.partition(scores, len(scores) - k)[len(scores) - k]
        keep = np.flatnonzero(scores >= kth)
    else:
        keep = np.arange(len(scores))
    return keep[np.lexsort((ids[keep], -scores[keep]))][:k]


def threshold_top_k(
    query: np.ndarray,
    own: int,
    ids: np.ndarray,
    vectors: np.ndarray,
    order: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best rows for one query, ids equal to ``own`` left out.

    ``order[:, d]`` lists the rows by ascending value in dimension ``d``.
    """
    rows = len(ids)
    dims = np.flatnonzero(query)
    weights = query[dims]
    unmet = ids != own
    best_ids = np.empty(0, ids.dtype)
    best_scores = np.empty(0, vectors.dtype)
    if not len(dims):  # every score is zero
        found = _top(np.zeros(rows, vectors.dtype)[unmet], ids[unmet], k)
        return ids[unmet][found], np.zeros(len(found), vectors.dtype)
    rising = weights < 0  # such a dimension scores best at its smallest values
    start, depth = 0, min(FIRST_DEPTH, rows)
    while True:
        met = np.concatenate(
            [order[start:depth, dims[rising]].ravel(), order[rows - depth : rows - start, dims[~rising]].ravel()]
        )
        new = np.zeros(rows, bool)
        new[met] = True
        new = np.flatnonzero(new & unmet)
        unmet[new] = False
        all_ids = np.concatenate([best_ids, ids[new]])
        all_scores = np.concatenate([best_scores, vectors[new] @ query])
        keep = _top(all_scores, all_ids, k)
        best_ids, best_scores = all_ids[keep], all_scores[keep]
        if depth == rows or not unmet.any():
            return best_ids, best_scores
        edge = np.where(rising, order[depth - 1, dims], order[rows - depth, dims])
        bound = vectors[edge, dims] @ weights
        if len(best_ids) == k and best_scores[-1] > bound:  # an equal score could have a smaller id
            return best_ids, best_scores
        start, depth = depth, min(2 * depth, rows)


def threshold_search(
    vectors: DataFrame,
    queries: Column,
    k: int = 5,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    query_block: int = 4_096,
    candidate_block: int = 16_384,
) -> DataFrame:
    """The ``k`` rows with the highest integer inner product for each query row.

    Components become ``floor(scale * x)``. ``queries`` is a condition on ``vectors`` that
    marks the query rows; candidates are all rows but those with the query's own id.

    Returns ``query_id, rank, vec_id, score`` with ranks from 1 and ties to smaller ids.
    Vectors that are null, empty, or hold a null or non-finite component take no part, and
    a query only meets vectors of its own length. A repeated id gives one result list per
    repeated query row and counts as many candidates. No rows give an empty result.
    Scores are exact while they and all partial sums stay below 2**53.
    """
    rows = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"),
        F.transform(
            F.col(vector_col), lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("double")
        ).alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("is_query"),
    )

    def search(tiles: Iterator[Tile]) -> Iterator[tuple[np.ndarray, ...]]:
        for tile in tiles:
            order = np.argsort(tile.vectors, axis=0, kind="stable")
            found = [
                threshold_top_k(q, own, tile.ids, tile.vectors, order, k)
                for q, own in zip(tile.queries, tile.query_ids, strict=True)
            ]
            sizes = [len(ids) for ids, _ in found]
            yield (
                np.repeat(tile.query_rows, sizes),
                np.repeat(tile.query_ids, sizes),
                np.concatenate([ids for ids, _ in found]),
                np.concatenate([scores for _, scores in found]).astype(np.int64),
            )

    return search_tiles(
        rows.select("id", "vector"),
        rows.where("is_query").select("id", "vector"),
        search,
        "long",
        k,
        query_block,
        candidate_block,
    )
