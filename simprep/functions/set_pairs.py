"""Finding the similar pairs among a bounded number of small sets that lie in one table.

``simprep.operators.similarity`` deals the sets out to such tables, by the items they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Pairs that are compared at a time, and those of them whose items are.
COMPARED, SCORED = 1_000_000, 20_000
# Values of ``second`` for a set that is listed with all places after ``pos``, or with none.
ALL_PLACES, NO_PLACE = -1, -2


def _codes(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Small numbers that are equal where the values are."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.dictionary_encode().indices.to_numpy(zero_copy_only=False)


def _ranges(counts: np.ndarray) -> np.ndarray:
    """``0, 1, ... count - 1`` for each count, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def similar_rows(
    rows: pa.Table, tau: float, fraction: tuple[int, int], id_col: str, group_col: str | None, either: str | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers ``a`` and ``b`` and the score of each similar pair that belongs to this table.

    ``tokens`` holds a set in the order that all sets share and ``pos`` the place of the item it is
    listed under. Two sets meet at their first two common items, ``pos`` and ``second``, or at the
    first alone if one can suffice. So a pair is found once, however many items it shares. Sets of
    a long list have a ``piece`` and meet those of one other piece or their own (``left``,
    ``right``). With ``either`` one set of a pair must have that flag.
    """
    p, q = fraction
    n, pos, second = (rows[c].to_numpy().astype(np.int64) for c in ("n", "pos", "second"))
    width = int(n.max())
    held = np.arange(width) < n[:, None]
    sets = np.full((len(n), width), -1, np.int32)
    sets[held] = _codes(rows["tokens"].combine_chunks().flatten())
    others = np.where(held, sets, -2)
    bits = np.bitwise_or.reduce(np.where(held, np.uint64(1) << (sets % 64).astype(np.uint64), np.uint64(0)), axis=1)
    need = -(-p * np.arange(2 * width + 1) // (p + q))

    # One entry for each place at which a set can meet others.
    last = np.minimum(n + (-p * n // q) + 1, n - 1)
    places = np.where(second == ALL_PLACES, np.maximum(last - pos, 0), (second >= 0).astype(np.int64))
    alone = np.flatnonzero((second < 0) & (need[n + np.maximum(-(-p * n // q), 1)] <= 1))
    row = np.concatenate([np.repeat(np.arange(len(n)), places), alone])
    place = np.repeat(np.where(second == ALL_PLACES, pos + 1, second), places) + _ranges(places)
    place = np.concatenate([place, pos[alone]])
    single = np.arange(len(row)) >= len(row) - len(alone)
    items = int(sets.max()) + 2
    cut = "piece" in rows.column_names
    key = sets[row, pos[row]].astype(np.int64) * items + np.where(single, items - 1, sets[row, place])
    if cut:
        key += _codes(pa.array(rows["left"].to_numpy().astype(np.int64) << 32 | rows["right"].to_numpy()))[row].astype(np.int64) * items**2
    key = key * (width + 1) + n[row]
    order = np.argsort(key)
    key, row, place, single = key[order], row[order], place[order], single[order]

    size, bit = n[row], bits[row]
    rest = np.where(single, size - place, size - place + 1)
    names = _codes(rows[id_col])[row]
    groups = _codes(rows[group_col])[row] if group_col else None
    flags = rows[either].to_numpy(zero_copy_only=False)[row] if either else None
    piece, crossed = (rows["piece"].to_numpy()[row], (rows["left"].to_numpy() != rows["right"].to_numpy())[row]) if cut else (None, None)

    # Entries are sorted by size, so the partners of each that are not too large follow it.
    most = np.minimum(q * size // max(p, 1), width)
    partners = np.searchsorted(key, key - size + most, "right") - np.arange(len(key)) - 1
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for start, stop in _slices(partners):
        counts = partners[start:stop]
        a = np.repeat(np.arange(start, stop), counts)
        b = a + 1 + _ranges(counts)
        least = need[size[a] + size[b]]
        keep = (names[a] != names[b]) & (np.minimum(rest[a], rest[b]) >= least) & ((least <= 1) == single[a])
        if group_col:
            keep &= groups[a] != groups[b]
        if either:
            keep &= flags[a] | flags[b]
        if cut:
            keep &= (piece[a] != piece[b]) | ~crossed[a]
        a, b, least = a[keep], b[keep], least[keep]
        missing = [np.bitwise_count(bit[x] & ~bit[y]) for x, y in ((a, b), (b, a))]
        keep = np.minimum(size[a] - missing[0], size[b] - missing[1]) >= least
        a, b = a[keep], b[keep]
        by_size = np.argsort(size[b], kind="stable")
        for at in np.array_split(by_size, len(a) // SCORED + 1):
            x, y = a[at], b[at]
            if not len(x):
                continue
            one, two = sets[row[x], : size[x].max()], others[row[y], : size[y].max()]
            common = np.zeros(one.shape, bool)
            for k in range(two.shape[1]):
                common |= one == two[:, k : k + 1]
            overlap = common.sum(axis=1)
            first = (common & (np.arange(one.shape[1]) <= place[x][:, None])).sum(axis=1) == np.where(single[x], 1, 2)
            sim = overlap / (size[x] + size[y] - overlap)
            good = first & (sim >= tau)
            found.append((row[x[good]], row[y[good]], sim[good]))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _slices(counts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut a list into slices whose counts add up to about ``COMPARED``."""
    total = np.cumsum(counts)
    start = 0
    while start < len(counts):
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + COMPARED, "right")))
        yield start, stop
        start = stop
