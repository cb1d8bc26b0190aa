"""Pairs of 64-bit fingerprints within a few bits, found through vantage-point trees.

A tree node keeps a vantage point and a radius. Fingerprints within the radius live on the
inner side, the others on the outer side. By the triangle inequality two fingerprints that
differ in ``bits`` bits at most have distances to the vantage point that differ by ``bits``
at most, so only fingerprints near the boundary have to visit the other side as well.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Vantage points tried per node; the one with the fewest fingerprints at its boundary stays.
TRIED = 12
#: Fingerprints that are compared directly instead of being split further.
DIRECT = 512
#: Comparisons held in memory at once.
AT_ONCE = 1 << 22


@dataclass(frozen=True)
class Node:
    """A split; ``inner`` and ``outer`` are nodes or the numbers of shards."""

    point: np.uint64
    radius: int
    inner: Node | int
    outer: Node | int


def distance(fingerprints: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(fingerprints ^ point).astype(np.int16)


def best_split(fingerprints: np.ndarray, bits: int) -> tuple[np.uint64, int] | None:
    """The tried vantage point and radius with the least work on both sides, if any saves work."""
    tried = fingerprints[:: max(1, len(fingerprints) // TRIED)][:TRIED]
    best, least = None, 0.9
    for point in tried:
        away = distance(fingerprints, point)
        radius = int(np.partition(away, (len(away) - 1) // 2)[(len(away) - 1) // 2])
        inner = np.mean(away <= radius)
        near = np.mean((away > radius - bits) & (away <= radius + bits))
        work = inner**2 + (1 - inner) ** 2 + near / 2
        if work < least:
            best, least = (point, radius), work
    return best


def build_tree(sample: np.ndarray, depth: int, bits: int) -> tuple[Node | int, int]:
    """A tree over a sample of the fingerprints, and its number of shards."""
    shards = 0

    def grow(part: np.ndarray, depth: int) -> Node | int:
        nonlocal shards
        split = best_split(part, bits) if depth > 0 and len(part) > 1 else None
        if split is None:
            shards += 1
            return shards - 1
        inside = distance(part, split[0]) <= split[1]
        return Node(*split, grow(part[inside], depth - 1), grow(part[~inside], depth - 1))

    return grow(sample, depth), shards


def route(tree: Node | int, fingerprints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(position, shard, lives there)`` for every shard that a fingerprint lives in or visits.

    Of two close fingerprints on different sides, the inner one visits the outer side.
    """
    found: list[tuple[np.ndarray, int, np.ndarray]] = []

    def down(node: Node | int, at: np.ndarray, home: np.ndarray) -> None:
        if not len(at):
            return
        if not isinstance(node, Node):
            found.append((at, node, home))
            return
        away = distance(fingerprints[at], node.point)
        inner = np.where(home, away <= node.radius, away - bits <= node.radius)
        outer = away + bits > node.radius
        down(node.inner, at[inner], home[inner])
        down(node.outer, at[outer], home[outer] & (away[outer] > node.radius))

    down(tree, np.arange(len(fingerprints)), np.ones(len(fingerprints), bool))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)
    return (
        np.concatenate([at for at, _, _ in found]),
        np.repeat([shard for _, shard, _ in found], [len(at) for at, _, _ in found]),
        np.concatenate([home for _, _, home in found]),
    )


class Groups:
    """Linked positions, each group known by its smallest position."""

    def __init__(self, size: int) -> None:
        self.parent = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self._root(a), self._root(b)
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))

    def _root(self, at: np.ndarray) -> np.ndarray:
        while True:
            up = self.parent[at]
            if np.array_equal(up, at):
                return at
            at = up

    def roots(self) -> np.ndarray:
        return self._root(np.arange(len(self.parent)))


def link_close(fingerprints: np.ndarray, home: np.ndarray, bits: int) -> np.ndarray:
    """Group root of each position, linking every pair within ``bits`` that has a home side.

    Large parts are split by further vantage points, small ones compared directly.
    """
    groups = Groups(len(fingerprints))

    def search(homes: np.ndarray, visitors: np.ndarray) -> None:
        if not len(homes):
            return
        split = best_split(fingerprints[homes], bits) if len(homes) > DIRECT else None
        if split is None:
            both = np.concatenate([homes, visitors])
            step = max(1, AT_ONCE // len(both))
            for start in range(0, len(homes), step):
                part = homes[start : start + step]
                close = np.bitwise_count(fingerprints[part][:, None] ^ fingerprints[both]) <= bits
                a, b = np.nonzero(close)
                apart = part[a] != both[b]
                groups.link(part[a[apart]], both[b[apart]])
            return
        point, radius = split
        away, visiting = distance(fingerprints[homes], point), distance(fingerprints[visitors], point)
        inside = away <= radius
        search(homes[inside], visitors[visiting - bits <= radius])
        crossing = homes[inside & (away + bits > radius)]
        search(homes[~inside], np.concatenate([visitors[visiting + bits > radius], crossing]))

    search(np.flatnonzero(home), np.flatnonzero(~home))
    return groups.roots()
