"""MinHash near-dedup: documents whose sets of word shingles are nearly equal.

One hash function orders all shingles, and a document's sketch holds its ``k`` smallest hashes
(bottom-k). Equal sets count once from the start. The others are compared in four steps:

1. Retained hashes have inverted lists of the sketches that hold them. A single hash of a common
   phrase says little, so a list belongs to ``RUN`` neighbouring hashes. Similar sets share most
   hashes and therefore such runs as well; unrelated sets hardly ever do, however many there are.
2. Lists with the same smallest member are read together, as one cell. A sketch visits each
   of its cells once, however many lists led there.
3. In a cell, the smallest hashes of the union of two sketches estimate their similarity. Sets
   without any promising partner leave.
4. The others come back with all their shingles and are compared exactly. A cell reports a
   tree of links for each group it finds, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simprep.operators.components import connected_components
from simprep.session import stage_table

#: Hashes in a sketch.
SKETCH = 64
#: Neighbouring hashes that lead to one inverted list, at most.
RUN = 3
#: Chance that the sketches of two sets right at the threshold share too few hashes.
MISSED = 1e-7
#: Members of a cell that are compared in one task; larger cells are cut into blocks.
BLOCK = 4_096
#: Rows that travel to Python together, about.
GROUP_ROWS = 2_048
#: Most bits of the bitmap of wanted ids, and the bits that Spark gathers in one value.
BITMAP = 1 << 27
BITMAP_PART = 1 << 15


def _mixed(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: a bijection that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Ascending 64-bit hashes of the distinct shingles of ``width`` words.

    Only A to Z are lower-cased and words end at ASCII white space. A text with fewer words than
    a shingle is one shingle; without words there is none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    of_word = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for at in range(width):
        mixed = _mixed(mixed * np.uint64(0x9E3779B97F4A7C15) + of_word[at : at + len(mixed)])
    mixed.sort()
    return mixed[np.append(True, mixed[1:] != mixed[:-1])]


def least_shared(sketch: int, percent: int, missed: float = MISSED) -> int:
    """Shared hashes that two sketches have at the threshold, but for a chance of ``missed``."""
    p, below = percent / 100, 0.0
    for shared in range(sketch + 1):
        below += math.comb(sketch, shared) * p**shared * (1 - p) ** (sketch - shared)
        if below > missed:
            return max(1, shared)
    return sketch


def run_length(percent: int, sketch: int = SKETCH) -> tuple[int, int]:
    """``(run, small)``: neighbouring hashes that similar sketches have in common.

    Among the smallest hashes of a union, sets at the threshold share each with a chance of
    ``percent`` %. ``run`` is the longest run, up to ``RUN``, that is then missing with a chance
    of at most ``MISSED``. Unions of up to ``small`` shingles can be without one.
    """
    p = percent / 100

    def missing(run: int) -> float:
        ending = [1.0] + [0.0] * (run - 1)  # chance of no run yet, by the shared hashes at the end
        for _ in range(sketch):
            ending = [sum(ending) * (1 - p), *[chance * p for chance in ending[:-1]]]
        return sum(ending)

    run = max((r for r in range(1, RUN + 1) if missing(r) <= MISSED), default=1)
    small = [
        union
        for union in range(1, sketch + 1)
        for shared in range(-(-percent * union // 100), union)
        if shared <= (run - 1) * (union - shared + 1)
    ]
    return run, max(small, default=0)


def union_estimate(one: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(shared, union)`` among the smallest hashes of the union of ``one`` and each other sketch.

    Sketches are ascending rows, filled up with the largest value. ``union`` is at most the
    length of a sketch; below it, both sets are known completely and the counts are exact.
    """
    size, filler = len(one), np.iinfo(one.dtype).max
    both = np.sort(np.concatenate([np.broadcast_to(one, others.shape), others], axis=1), axis=1)
    real = both != filler
    repeated = np.zeros_like(real)
    repeated[:, 1:] = (both[:, 1:] == both[:, :-1]) & real[:, 1:]
    rank = np.cumsum(real & ~repeated, axis=1)
    return (repeated & (rank <= size)).sum(axis=1), np.minimum(rank[:, -1], size)


def promising(sketches: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets have a partner that may reach the threshold by size and union sketch."""
    found = np.zeros(len(sizes), bool)
    least = least_shared(sketches.shape[1], percent)
    for at in range(len(sizes)):
        if found[at]:
            continue
        near = _compatible(sizes, at, percent)
        near = near[near != at]
        for part in np.array_split(near, len(near) // BLOCK + 1):
            shared, union = union_estimate(sketches[at], sketches[part])
            full = union == sketches.shape[1]
            hit = part[np.where(full, shared >= least, 100 * shared >= percent * union)]
            found[hit] = True
            found[at] |= len(hit) > 0
    return found


def _compatible(sizes: np.ndarray, at: int, percent: int) -> np.ndarray:
    """Positions whose size allows the threshold with the set at ``at``."""
    small, large = np.minimum(sizes, sizes[at]), np.maximum(sizes, sizes[at])
    return np.flatnonzero(100 * small >= percent * large)


def exact_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all groups of sets whose exact similarity reaches the threshold.

    Each group grows from one member: sets that have joined it are not compared with each
    other any more, so a group of near copies costs little more than one pass over them.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    members = [place[end - size : end] for end, size in zip(ends, sizes, strict=True)]
    marked = np.zeros(len(values), bool)
    waiting = np.ones(len(sets), bool)
    links = []
    for first in range(len(sets)):
        if not waiting[first]:
            continue
        waiting[first] = False
        front = [first]
        while front:
            at = front.pop()
            near = np.flatnonzero(waiting)
            small, large = np.minimum(sizes[near], sizes[at]), np.maximum(sizes[near], sizes[at])
            near = near[100 * small >= percent * large]
            if not len(near):
                continue
            marked[members[at]] = True
            starts = np.cumsum(sizes[near]) - sizes[near]
            shared = np.add.reduceat(marked[np.concatenate([members[i] for i in near])], starts, dtype=np.int64)
            marked[members[at]] = False
            hit = near[100 * shared >= percent * (sizes[near] + sizes[at] - shared)]
            waiting[hit] = False
            front.extend(hit.tolist())
            links.extend((at, int(i)) for i in hit)
    return links


def _by_cell(rows: pa.Table) -> Iterator[tuple[np.ndarray, pa.Table]]:
    """Row positions of each cell in a group of whole cells."""
    keys = np.stack([rows[c].to_numpy() for c in ("cell", "i", "j")])
    order = np.lexsort(keys)
    change = np.flatnonzero((np.diff(keys[:, order]) != 0).any(axis=0)) + 1
    yield from np.split(order, change)


def shingle_sketches(documents: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """``id, n, key, sketch`` of every row: size, fingerprint and smallest hashes of its set."""
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_hashes(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64())),
                ],
                names=["id", "n", "key", "sketch"],
            )

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, n long, key binary, sketch array<long>")


def open_cells(sets: DataFrame, percent: int) -> DataFrame:
    """``cell, i, j, set`` of every cell that a set visits; cells with one member are left out.

    Large cells are cut into blocks ``i`` and ``j`` that meet pair by pair.
    """
    run, small = run_length(percent)
    starts = F.slice("sketch", F.lit(1), F.greatest(F.size("sketch") - (run - 1), F.lit(0)))
    runs = F.transform(starts, lambda h, at: F.xxhash64(h, *[F.get("sketch", at + k) for k in range(1, run)]))
    singles = F.when(F.col("n") <= small, F.col("sketch")).otherwise(F.array().cast("array<long>"))
    postings = sets.select("set", F.explode(F.concat(runs, singles)).alias("value"))
    lists = (
        postings.groupBy("value")
        .agg(F.count(F.lit(1)).alias("length"), F.min("set").alias("cell"))
        .where(F.col("length") > 1)
    )
    visits = stage_table(postings.join(lists, "value").select("cell", "set").distinct(), "cell-visits")
    sizes = visits.groupBy("cell").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > 1)
    blocks = F.ceil(F.col("members") / F.lit(BLOCK)).cast("int")
    own = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    return (
        visits.join(sizes.select("cell", blocks.alias("blocks")), "cell")
        .select("cell", "set", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("cell", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "set")
    )


def _run_cells(
    cells: DataFrame, sets: DataFrame, work: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Give the members of ``cells`` their columns in ``sets`` and apply ``work`` to whole cells.

    A call gets about ``GROUP_ROWS`` members, or those of one cell.
    """
    groups = max(1, cells.count() // GROUP_ROWS)
    group = F.pmod(F.xxhash64("cell", "i", "j"), F.lit(groups))
    return cells.join(sets, "set").withColumn("group", group).groupBy("group").applyInArrow(work, schema)


def similar_set_links(sets: DataFrame, documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``a, b``: links between distinct sets that join exactly the groups of similar ones.

    ``sets`` has ``set, key, n, sketch`` and ``first``, an id in ``documents`` (``id, text``).
    """

    def estimate(rows: pa.Table) -> pa.Table:
        sizes = rows["n"].to_numpy()
        sketches = np.full((len(rows), SKETCH), np.iinfo(np.uint32).max, np.uint32)
        held = np.minimum(sizes, SKETCH)
        flat = rows["leading"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        sketches[np.arange(SKETCH) < held[:, None]] = flat.view(np.uint32)
        keep = [at[promising(sketches[at], sizes[at], percent)] for at in _by_cell(rows)]
        return rows.take(np.concatenate(keep)).select(["cell", "i", "j", "set"])

    def verify(rows: pa.Table) -> pa.Table:
        names, hashes = rows["set"].to_numpy(), rows["hashes"]
        links = [
            (names[at[a]], names[at[b]])
            for at in _by_cell(rows)
            for a, b in exact_links([hashes[int(i)].values.to_numpy() for i in at], percent)
        ]
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    cells = stage_table(open_cells(sets, percent), "cells")
    # The leading half of each hash is enough for an estimate.
    leading = F.transform("sketch", lambda h: F.shiftright(h, 32).cast("int"))
    close = stage_table(
        _run_cells(cells, sets.select("set", "n", leading.alias("leading")), estimate, "cell long, i int, j int, set long"),
        "promising-sets",
    )
    wanted = stage_table(close.select("set").distinct().join(sets.select("set", "key", "first"), "set"), "wanted-sets")
    whole = whole_sets(documents, wanted.select("first"), shingle_words)
    full = stage_table(whole.join(wanted.select("set", "key"), "key").select("set", "hashes"), "shingle-sets")
    return _run_cells(close, full, verify, "a long, b long")


def whole_sets(documents: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """``key, hashes``: the complete sets of at least the ``documents`` whose id is ``wanted``.

    The texts are read again where they lie. A bitmap of the hashed ids tells each task which of
    them to look at; of a size that ``BITMAP`` bounds, it lets some others pass as well.
    """
    slots = BITMAP_PART
    while slots < min(BITMAP, 16 * wanted.count()):
        slots *= 2

    def slot(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(slots))

    parts = (
        wanted.select(slot("first").alias("slot"))
        .groupBy(F.floor(F.col("slot") / F.lit(BITMAP_PART)).alias("part"))
        .agg(F.bitmap_construct_agg(F.col("slot") % BITMAP_PART).alias("bits"))
    )
    bitmap = np.zeros(slots // 8, np.uint8)
    for part, bits in parts.collect():
        bitmap[part * len(bits) : (part + 1) * len(bits)] = np.frombuffer(bits, np.uint8)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("slot").to_numpy()
            texts = batch.column("text").filter(pa.array((bitmap[at >> 3] >> (at & 7) & 1).astype(bool)))
            sets = [shingle_hashes(t.as_py(), shingle_words) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                ],
                names=["key", "hashes"],
            )

    rows = documents.select(slot("id").alias("slot"), "text")
    return rows.mapInArrow(read, "key binary, hashes array<long>").dropDuplicates(["key"])


def minhash_components(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row: the id, ``n_shingles``, ``component_id`` and ``kept``.

    A document's set holds its distinct shingles of ``shingle_words`` words. Documents are
    linked when their intersection has at least ``percent`` % of the size of their union, and
    ``component_id`` is the smallest id that can be reached over links, the row's own included.
    ``kept`` marks the rows whose id that is. Every link is confirmed on the full sets; one
    right at the threshold goes unseen with a chance of ``MISSED``.

    A null text counts as empty. Texts without words have no shingles, link with nothing and are
    their own component. Repeated rows stay and share a component. Null ids are never a
    ``component_id`` unless a component has no other, and such rows are kept. No rows give an
    empty result.
    """
    prints = stage_table(shingle_sketches(documents, shingle_words, id_col, text_col), "sketches")
    sets = stage_table(
        prints.where(F.col("n") > 0)
        .groupBy("key")
        .agg(F.min("id").alias("first"), F.first("n").alias("n"), F.first("sketch").alias("sketch"))
        .withColumn("set", F.monotonically_increasing_id()),
        "distinct-sets",
    )
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    links = stage_table(similar_set_links(sets, texts, shingle_words, percent), "set-links")
    groups = connected_components(links, "a", "b").select(F.col("id").alias("set"), F.col("cluster_id").alias("root"))
    rooted = (
        sets.select("set", "key", "first")
        .join(groups, "set", "left")
        .withColumn("root", F.coalesce("root", "set"))
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    members = rooted.join(smallest, "root").select("key", "component_id")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    return (
        prints.select("id", "n", "key")
        .join(members, "key", "left")
        .select(
            F.col("id").alias(id_col),
            F.col("n").alias("n_shingles"),
            component.alias("component_id"),
            F.col("id").eqNullSafe(component).alias("kept"),
        )
    )
