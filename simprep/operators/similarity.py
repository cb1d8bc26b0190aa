"""Exact Jaccard threshold self-join over item sets, with prefix filtering.

Plan of ``similarity_join``:

1. Count the baskets holding each item and rank items rarest first (``baskets``).
2. Encode every basket as its ascending item ranks, so rare items come first, and keep each
   distinct set once.
3. List each set under the items of its prefix only: a pair reaching the threshold always shares
   an item within both prefixes.
4. Small sets, which most baskets are, go to these lists whole. There they meet by two shared items
   and are scored at once, so no candidate is shuffled (``small_set_pairs``).
5. The few large sets have narrow postings (``prefix_postings``), which are joined on the shared
   item. The length and positional filters and a bound from 64-bit signatures are join conditions
   (``candidate_pairs``). Each distinct candidate then fetches its two sets (``large_set_pairs``).
6. Ids with the same baskets form a class, and the join takes the baskets of each class once. Pairs
   of classes have their best score (``similar_classes``). Most classes have one id, so their pairs
   are the result already; only a caller who wants pairs of ids expands the others.

An item shared by a great many prefixes would put one long posting list into one task. Both
sides of such a list are cut into pieces, and every left piece meets every right piece in a cell
of its own (``long_lists``). Copies then grow with the root of the number of tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from simprep.functions.set_pairs import ALL_PLACES, NO_PLACE, similar_rows
from simprep.functions.setsim import (
    bitmap_overlap_bound,
    check_tau,
    token_bitmap,
    index_prefix_length,
    jaccard,
    prefix_length,
    required_overlap,
    sizes_compatible,
    tau_fraction,
)
from simprep.operators.baskets import encode_baskets, item_frequencies, rank_items
from simprep.session import shuffle_partitions, stage_table

# Cells per task that would hold all comparisons if every posting list were cut evenly.
CELLS_PER_TASK = 2
# An item in more prefixes than this is common: its baskets are listed by a second item too.
COMMON_ITEM = 50_000
# Largest basket that is sent whole to the lists of its items.
PAIRED_SIZE = 64
# Listed baskets that are compared in one call, unless a single list is longer.
TABLE_ROWS = 20_000
# Longest posting list that one task compares with itself.
LONG_LIST = 20_000
# Ids of one class that are expanded together.
ID_BLOCK = 512


def _keys(id_col: str, group_col: str | None) -> list[str]:
    return [group_col, id_col] if group_col else [id_col]


def prefix_postings(
    encoded: DataFrame,
    tau: float,
    id_col: str = "id",
    group_col: str | None = "year",
    index_side: bool = False,
    heads: bool = False,
    sets: bool = False,
) -> DataFrame:
    """One narrow row per basket and prefix position: ``pos`` (0-based) and ``token``.

    The prefix holds the ``prefix_length`` rarest tokens, or the shorter
    ``index_prefix_length`` with ``index_side`` (for the smaller set of each pair). Rows carry
    the size ``n`` and the signature ``sig_a`` if there is one.

    With ``heads`` a row also has ``head``, the tokens before its own, by which a join can tell
    whether two baskets have met before. With ``sets`` it has all ``tokens``, to score pairs where
    they meet. Both are for joins that find so many pairs that moving them would cost more.
    """
    p, q = tau_fraction(tau)
    carried = ["n", *[c for c in ("sig_a",) if c in encoded.columns], *(["tokens"] if sets else [])]
    length = (index_prefix_length if index_side else prefix_length)(F.col("n"), p, q)
    keys = [*_keys(id_col, group_col), *carried]
    postings = encoded.withColumn("prefix", F.slice("tokens", F.lit(1), length)).select(
        *keys, "prefix", F.posexplode("prefix").alias("pos", "token")
    )
    head = [F.slice("prefix", F.lit(1), F.col("pos")).alias("head")] if heads else []
    return postings.select(*keys, "pos", "token", *head)


def long_lists(postings: DataFrame, side: int | None = None) -> DataFrame:
    """``token, pieces`` for tokens with more than ``side`` postings.

    Comparing a list with itself costs the square of its length. By default ``side`` is the
    length whose square is an even share of that cost over all cells, so there are never more
    long lists than cells, and the table can be broadcast.
    """
    lengths = postings.groupBy("token").agg(F.count(F.lit(1)).alias("length"))
    if side is None:
        cost = lengths.agg(F.sum(F.col("length").cast("double") ** 2)).first()[0] or 0.0
        cells = CELLS_PER_TASK * shuffle_partitions(postings.sparkSession)
        side = max(1, math.ceil(math.sqrt(cost / cells)))
    return lengths.where(F.col("length") > side).select(
        "token", F.ceil(F.col("length") / F.lit(side)).cast("int").alias("pieces")
    )


def _side(df: DataFrame, suffix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{c}{suffix}") for c in df.columns])


def overlap_of(tokens1: Column, tokens2: Column) -> Column:
    return F.size(F.array_intersect(tokens1, tokens2)).cast("int")


def pair_conditions(
    tau: float,
    id_col: str = "id",
    group_col: str | None = "year",
    cross_group: bool = True,
    length_filter: bool = True,
    position_filter: bool = True,
    smaller_first: bool = False,
    ordered: bool = True,
    bitmaps: bool = False,
) -> Column:
    """The residual join condition between a left (``*1``) and right (``*2``) posting.

    * ids in order (each unordered pair once) and, with a group, different groups; with
      ``smaller_first`` the left side is instead the smaller set, by (n, group, id), and
      with ``ordered=False`` any two different ids (both orientations) are kept;
    * length filter: sizes close enough to reach the threshold;
    * positional filter: enough items left from the shared one on;
    * ``bitmaps``: enough common bits in the signatures (column ``sig_a``; see
      ``with_bitmaps``).

    A pair is kept if it passes at any of its shared prefix items.
    """
    p, q = tau_fraction(tau)
    c = F.col
    n1, n2 = c("n1"), c("n2")
    i1, i2 = c(f"{id_col}1"), c(f"{id_col}2")
    if smaller_first or not ordered:
        cond = i1 != i2
    else:
        cond = i1 < i2
    if group_col and cross_group:
        cond = cond & (c(f"{group_col}1") != c(f"{group_col}2"))
    if smaller_first:
        # left is the smaller set, ties broken by (group, id): a strict total order
        tie = i1 < i2
        if group_col:
            g1, g2 = c(f"{group_col}1"), c(f"{group_col}2")
            tie = (g1 < g2) | ((g1 == g2) & tie)
        cond = cond & ((n1 < n2) | ((n1 == n2) & tie))
    if length_filter:
        cond = cond & sizes_compatible(n1, n2, p, q)
    if position_filter:
        cond = cond & (
            F.least(n1 - c("pos1"), n2 - c("pos2")) >= required_overlap(n1, n2, p, q)
        )
    if bitmaps:
        bound = bitmap_overlap_bound(c("sig_a1"), c("sig_a2"), n1, n2)
        cond = cond & (bound >= required_overlap(n1, n2, p, q))
    return cond


def candidate_pairs(
    postings: DataFrame,
    tau: float,
    id_col: str = "id",
    group_col: str | None = "year",
    long: DataFrame | None = None,
    cross_group: bool = True,
    length_filter: bool = True,
    position_filter: bool = True,
    index_postings: DataFrame | None = None,
    bitmaps: bool = False,
) -> DataFrame:
    """Basket pairs sharing a prefix token and passing the filters, once per pair.

    Columns are the keys and ``n`` with suffix ``1`` (smaller id) and ``2``. ``long`` (from
    ``long_lists``) names the tokens whose lists are cut.

    With ``index_postings`` (short prefixes, see ``prefix_postings(index_side=True)``)
    the smaller set of each pair joins through its short prefix and the larger through
    ``postings``; the result is then re-oriented so ``id1 < id2``.

    A pair that passes at some shared token also passes at the first one. So postings with a
    ``head`` give each pair there alone, and the pairs need no shuffle to drop repeats. Whole
    sets in the postings (``tokens``) are kept with the pairs.
    """
    smaller_first = index_postings is not None
    left = index_postings if smaller_first else postings
    cond = pair_conditions(
        tau, id_col, group_col, cross_group, length_filter, position_filter, smaller_first,
        bitmaps=bitmaps,
    )
    once = "head" in postings.columns
    if once:
        cond = cond & ~F.arrays_overlap("head1", "head2")
    kept = [*_keys(id_col, group_col), "n", *[c for c in ("tokens",) if c in postings.columns]]
    columns = [f"{c}{k}" for k in (1, 2) for c in kept]
    joined = grid_self_join(left, postings, cond, id_col, group_col, long).select(*columns)
    if smaller_first:
        joined = _orient_sides(joined, id_col)
    return joined if once else joined.distinct()


def grid_self_join(
    left: DataFrame,
    right: DataFrame,
    condition: Column,
    id_col: str = "id",
    group_col: str | None = "year",
    long: DataFrame | None = None,
) -> DataFrame:
    """Join ``left`` (suffix ``1``) to ``right`` (suffix ``2``) on ``token`` and ``condition``.

    Without ``long`` this is a plain equi-join. With it, both sides of a long posting list are
    cut into ``pieces`` by a hash of the row key. A left row is copied to the cells of its row
    of the grid and a right row to those of its column, so every pair meets exactly once.
    """
    keys = ["token"]
    if long is not None:
        keys.append("cell")
        own = F.pmod(F.xxhash64(*_keys(id_col, group_col)), F.col("pieces")).cast("int")
        other = F.explode(F.sequence(F.lit(0), F.col("pieces") - F.lit(1)))

        def spread(side: DataFrame, cell: Column) -> DataFrame:
            cut = side.join(F.broadcast(long), "token", "left").withColumn("pieces", F.coalesce("pieces", F.lit(1)))
            return (
                cut.withColumn("own", own)
                .withColumn("other", other)
                .withColumn("cell", cell)
                .drop("own", "other", "pieces")
            )

        left = spread(left, F.col("own") * F.col("pieces") + F.col("other"))
        right = spread(right, F.col("other") * F.col("pieces") + F.col("own"))
    # The join's work grows with the square of a posting list, not with its input
    # size, so its partition count is fixed here rather than left to adaptive
    # coalescing, which would shrink a small input to a few tasks.
    parts = shuffle_partitions(left.sparkSession)
    a = _side(left, "1").repartition(parts, *[f"{k}1" for k in keys])
    b = _side(right, "2").repartition(parts, *[f"{k}2" for k in keys])
    for key in keys:
        condition = (F.col(f"{key}1") == F.col(f"{key}2")) & condition
    return a.join(b, condition, "inner").drop("cell1", "cell2")


def _orient_sides(pairs: DataFrame, id_col: str) -> DataFrame:
    """Swap every ``*1``/``*2`` column pair where ``id1 > id2``; ``sim`` stays."""
    swap = F.col(f"{id_col}1") > F.col(f"{id_col}2")
    out = []
    for c in pairs.columns:
        if c == "sim":
            out.append(F.col(c))
            continue
        other = f"{c[:-1]}{'2' if c.endswith('1') else '1'}"
        out.append(F.when(swap, F.col(other)).otherwise(F.col(c)).alias(c))
    return pairs.select(*out)


def fetch_tokens(
    pairs: DataFrame, encoded: DataFrame, id_col: str = "id", group_col: str | None = "year", carried: Sequence[str] = ()
) -> DataFrame:
    """Add ``tokens1`` and ``tokens2``, the complete sets of each candidate pair, and the ``carried`` columns."""
    keys = _keys(id_col, group_col)
    for k in ("1", "2"):
        pairs = pairs.join(_side(encoded.select(*keys, "tokens", *carried), k), [f"{key}{k}" for key in keys])
    return pairs


def score_pairs(candidates: DataFrame) -> DataFrame:
    """Add ``overlap``, ``union_size`` and ``sim`` from the two full token lists."""
    overlap = overlap_of(F.col("tokens1"), F.col("tokens2"))
    return (
        candidates.withColumn("overlap", overlap)
        .withColumn("union_size", (F.col("n1") + F.col("n2") - F.col("overlap")).cast("int"))
        .withColumn("sim", jaccard(F.col("overlap"), F.col("n1"), F.col("n2")))
    )


def filter_threshold(scored: DataFrame, tau: float) -> DataFrame:
    """Keep pairs with ``sim >= tau`` (inclusive, compared as doubles)."""
    return scored.where(F.col("sim") >= F.lit(float(tau)))


def orient_pairs(pairs: DataFrame, id_col: str = "id", group_col: str | None = "year") -> DataFrame:
    """Put the numerically smaller id in the ``1`` columns, whichever side found it."""
    i1, i2 = F.col(f"{id_col}1"), F.col(f"{id_col}2")
    swap = i1 > i2
    out = pairs
    names = [id_col] + ([group_col] if group_col else [])
    for name in names:
        c1, c2 = F.col(f"{name}1"), F.col(f"{name}2")
        out = out.withColumn(f"_{name}1", F.when(swap, c2).otherwise(c1)).withColumn(
            f"_{name}2", F.when(swap, c1).otherwise(c2)
        )
    for name in names:
        out = out.drop(f"{name}1", f"{name}2").withColumnRenamed(
            f"_{name}1", f"{name}1"
        ).withColumnRenamed(f"_{name}2", f"{name}2")
    return out


def dedup_pairs(pairs: DataFrame, id_col: str = "id") -> DataFrame:
    """One row per id pair with its best score (an id may qualify via several groups)."""
    return pairs.groupBy(f"{id_col}1", f"{id_col}2").agg(F.max("sim").alias("sim"))


def with_bitmaps(encoded: DataFrame, by_value: bool = True) -> DataFrame:
    """Add ``sig_a``, the 64-bit token signature used by the verification bound.

    With ``by_value`` (integer ranks) bit ``rank mod 64`` is set, which is exact for a
    vocabulary of at most 64 items; otherwise a hashed bit per token.
    """
    return encoded.withColumn("sig_a", token_bitmap(F.col("tokens"), by_value))


def small_set_pairs(
    encoded: DataFrame,
    tau: float,
    id_col: str = "id",
    group_col: str | None = "year",
    side: int = COMMON_ITEM,
    carried: Sequence[str] = (),
    either: str | None = None,
) -> DataFrame:
    """Scored pairs at or above ``tau`` of sets with up to ``PAIRED_SIZE`` items.

    Every set goes to the lists of its prefix items whole, so pairs are scored where they meet and
    only similar ones leave the task. A ``COMMON_ITEM`` has a list for each second item instead,
    and lists longer than ``side`` are cut into pieces that meet two by two. With ``either`` one
    set of each pair must have that flag.
    """
    fraction = p, q = tau_fraction(tau)
    keys = _keys(id_col, group_col)
    kept = [*keys, "n", *carried]
    n, pos, length = F.col("n"), F.col("pos"), F.col("length")
    small = encoded.where(n <= PAIRED_SIZE).dropna(subset=keys)
    listed = small.select(*kept, "tokens", prefix_length(n, p, q).alias("length")).select(
        "*", F.posexplode(F.slice("tokens", F.lit(1), length)).alias("pos", "item")
    )
    lengths = stage_table(listed.groupBy("item").agg(F.count(F.lit(1)).alias("listed")), "list-lengths")
    common = lengths.where(F.col("listed") > min(side, COMMON_ITEM)).select("item", F.lit(True).alias("common"))
    total, longest = lengths.agg(F.sum("listed"), F.max("listed")).first()

    # Two common items of a pair lie within the prefix and one place more.
    last = F.least(length, n - 1)
    alone = F.when(F.lit(p) * (n + F.greatest(F.ceil(F.lit(p) * n / F.lit(q)), F.lit(1))) <= F.lit(p + q), F.array(F.lit(NO_PLACE)))
    places = F.concat(F.when(pos < last, F.sequence(pos + 1, last)).otherwise(F.array().cast("array<int>")), F.coalesce(alone, F.array().cast("array<int>")))
    rows = (
        listed.join(F.broadcast(common), "item", "left")
        .withColumn("second", F.explode(F.when(F.col("common"), places).otherwise(F.array(F.lit(ALL_PLACES)))))
        .withColumn("token", F.xxhash64("item", F.when(F.col("second") >= 0, F.get("tokens", F.col("second")))))
    )
    dealt = ["token"]
    if (longest or 0) > min(side, COMMON_ITEM):
        long = stage_table(long_lists(rows.where(F.col("second") != ALL_PLACES), side), "long-lists")
        pieces = F.coalesce("pieces", F.lit(1))
        rows = (
            rows.join(F.broadcast(long), "token", "left")
            .withColumn("piece", F.pmod(F.xxhash64(*keys), pieces).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), pieces - 1)))
            .withColumn("left", F.least("piece", "other"))
            .withColumn("right", F.greatest("piece", "other"))
        )
        dealt += ["left", "right"]
    parts = shuffle_partitions(encoded.sparkSession)
    tables = max(2 * parts, (total or 0) // TABLE_ROWS)
    columns = [*kept, "tokens", "pos", "second", *(["piece", "left", "right"] if len(dealt) > 1 else [])]
    schema = T.StructType([T.StructField(f"{c}{k}", encoded.schema[c].dataType) for k in (1, 2) for c in kept])

    def score(table: pa.Table) -> pa.Table:
        a, b, sim = similar_rows(table, tau, fraction, id_col, group_col, either)
        sides = [table.select(kept).take(pa.array(side)) for side in (a, b)]
        return pa.table([*sides[0].columns, *sides[1].columns, pa.array(sim)], names=[*schema.names, "sim"])

    pairs = (
        rows.select(F.pmod(F.xxhash64(*dealt), F.lit(tables)).alias("table"), *columns)
        .repartition(parts, "table")
        .groupBy("table")
        .applyInArrow(score, T.StructType([*schema.fields, T.StructField("sim", T.DoubleType())]))
    )
    return _orient_sides(pairs, id_col)


def large_set_pairs(
    encoded: DataFrame,
    tau: float,
    id_col: str = "id",
    group_col: str | None = "year",
    side: int = LONG_LIST,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Scored pairs at or above ``tau`` whose larger set has more than ``PAIRED_SIZE`` items.

    Such sets have long prefixes, so their postings do not carry them; candidates fetch them.
    """
    p, q = tau_fraction(tau)
    n = F.col("n")
    # A set with fewer items has no such partner.
    encoded = encoded.where(F.lit(q) * n.cast("bigint") >= F.lit(p * (PAIRED_SIZE + 1)))
    if "sig_a" not in encoded.columns:
        encoded = with_bitmaps(encoded, by_value=isinstance(encoded.schema["tokens"].dataType.elementType, (T.LongType, T.IntegerType)))
    postings = prefix_postings(encoded.where(n > PAIRED_SIZE), tau, id_col, group_col)
    smaller = prefix_postings(encoded, tau, id_col, group_col, index_side=True)
    long = stage_table(long_lists(smaller.select("token").union(postings.select("token")), side), "long-lists")
    candidates = candidate_pairs(
        postings, tau, id_col, group_col, long=None if long.isEmpty() else long, index_postings=smaller, bitmaps=True
    )
    return filter_threshold(score_pairs(fetch_tokens(candidates, encoded, id_col, group_col, carried)), tau)


def similar_basket_pairs(
    encoded: DataFrame,
    tau: float,
    id_col: str = "id",
    group_col: str | None = "year",
    side: int | None = None,
    carried: Sequence[str] = (),
    either: str | None = None,
) -> DataFrame:
    """Scored basket pairs at or above ``tau``, one row per basket pair, with the ``carried`` columns of both.

    With ``either``, a carried flag, only pairs in which it is set for one of the two baskets.
    """
    tau = check_tau(tau)
    small = small_set_pairs(encoded, tau, id_col, group_col, side or COMMON_ITEM, carried, either)
    large = large_set_pairs(encoded, tau, id_col, group_col, side or LONG_LIST, carried)
    if either:
        large = large.where(F.col(f"{either}1") | F.col(f"{either}2"))
    pairs = small.unionByName(large.select(*small.columns))
    if tau > 1:
        pairs = pairs.where(F.lit(False))
    return pairs


def encode_for_join(
    baskets: DataFrame,
    id_col: str = "id",
    group_col: str | None = "year",
    stage: bool = True,
) -> DataFrame:
    """Rank the items and encode the baskets, staging each step under the shared folder.

    The baskets feed the frequencies, the range sampling of the ranking and the
    encoding, so they are written once instead of recomputed three times. Staging also
    fixes the rank order once for both sides of the self-join and cuts the lineage
    before the join.
    """
    if stage:
        baskets = stage_table(baskets, "baskets")
    frequencies = item_frequencies(baskets)
    if stage:
        frequencies = stage_table(frequencies, "item-frequencies")
    ranks = rank_items(frequencies)
    if stage:
        ranks = stage_table(ranks, "item-ranks")
    encoded = with_bitmaps(encode_baskets(baskets, ranks, id_col, group_col))
    if stage:
        encoded = stage_table(encoded, "encoded-baskets")
    return encoded


@dataclass
class SimilarClasses:
    """Ids with the same baskets as classes, and the pairs of classes that reach a threshold.

    A ``class`` is named by its smallest id. ``members`` has ``class, id`` for classes of several
    ids. ``pairs`` has ``class1 <= class2`` with ``ids1`` and ``ids2``, their numbers of ids, and
    ``sim``, the best score of any two of their ids. A class is paired with itself if it has
    several ids and they are similar.
    """

    members: DataFrame
    pairs: DataFrame


def id_classes(
    baskets: DataFrame, columns: Sequence[str], id_col: str = "id", group_col: str | None = "year"
) -> tuple[DataFrame, DataFrame]:
    """``class, ids, profile`` of ids with the same baskets, and ``class, id`` of those with several ids.

    A profile lists the ``group`` and ``columns`` of each basket of an id.
    """
    group = F.col(group_col) if group_col else F.lit(0)
    profiles = stage_table(
        baskets.groupBy(F.col(id_col).alias("id")).agg(
            F.array_sort(F.collect_list(F.struct(group.alias("group"), *columns))).alias("profile")
        ),
        "id-profiles",
    )
    classes = stage_table(
        profiles.groupBy("profile").agg(F.count(F.lit(1)).alias("ids"), F.min("id").alias("class")), "id-classes"
    )
    members = profiles.join(classes.where(F.col("ids") > 1).select("profile", "class"), "profile").select("class", "id")
    return classes, members


def similar_classes(
    baskets: DataFrame,
    tau: float,
    id_col: str = "id",
    group_col: str | None = "year",
    stage: bool = True,
    side: int | None = None,
) -> SimilarClasses:
    """The result of ``similarity_join`` by classes of ids, without listing pairs of ids."""
    tau = check_tau(tau)
    encoded = encode_for_join(baskets, id_col, group_col, stage)
    classes, members = id_classes(encoded, ["tokens", "n", "sig_a"], id_col, group_col)
    held = classes.select("class", "ids", (F.size("profile") > 1).alias("several"), F.inline("profile"))
    group = "group" if group_col else None
    found = similar_basket_pairs(held, tau, "class", group, side, carried=["ids", "several"]).select(
        "class1", "class2", "ids1", "ids2", "sim", (F.col("several1") | F.col("several2")).alias("repeats")
    )
    found = stage_table(found, "class-pairs")
    # Only ids with several baskets can be found together more than once.
    again = found.where("repeats").groupBy("class1", "class2", "ids1", "ids2").agg(F.max("sim").alias("sim"))
    within = classes.where(F.col("ids") > 1).select("class", "ids", "profile", F.inline("profile"))
    within = within.select("class", "ids", *[F.col(c).alias(f"{c}1") for c in ("group", "tokens", "n")], F.inline("profile"))
    sim = jaccard(overlap_of(F.col("tokens1"), F.col("tokens")), F.col("n1"), F.col("n"))
    alike = within.where((F.col("group1") != F.col("group")) | F.lit(group_col is None)).groupBy("class", "ids").agg(F.max(sim).alias("sim"))
    alike = alike.where((F.col("sim") >= F.lit(tau)) & F.lit(tau <= 1))
    pairs = (
        found.where("not repeats")
        .drop("repeats")
        .union(again)
        .union(alike.select("class", "class", "ids", "ids", "sim"))
    )
    return SimilarClasses(members, pairs)


def classes_of_sets(
    pairs: DataFrame, baskets: DataFrame, tau: float, id_col: str = "id", group_col: str | None = "year"
) -> SimilarClasses:
    """Turn similar pairs of distinct sets into similar classes of ids.

    ``pairs`` has each ``set1, set2, sim`` once and ``baskets`` the ``set`` of each basket.
    Baskets with the same set pair at 1.0.
    """
    classes, members = id_classes(baskets, ["set"], id_col, group_col)
    held = classes.select("class", "ids", F.inline("profile"))
    same = held.select(F.col("set").alias("set1"), F.col("set").alias("set2"), F.lit(1.0).alias("sim")).distinct()
    cond = (F.col("class1") != F.col("class2")) | (F.col("ids1") > 1)
    if group_col:
        cond = cond & (F.col("group1") != F.col("group2"))
    found = (
        pairs.union(same.where(F.lit(tau <= 1)))
        .join(_side(held, "1"), "set1")
        .join(_side(held, "2"), "set2")
        .where(cond)
        .select("class1", "class2", "ids1", "ids2", "sim")
    )
    best = _orient_sides(found, "class").groupBy("class1", "class2", "ids1", "ids2").agg(F.max("sim").alias("sim"))
    return SimilarClasses(members, best)


def similarity_join(
    baskets: DataFrame,
    tau: float,
    id_col: str = "id",
    group_col: str | None = "year",
    stage: bool = True,
    side: int | None = None,
) -> DataFrame:
    """Every id pair ``id1 < id2`` with baskets in different groups at Jaccard >= tau.

    ``sim`` is the best score over the pair's cross-group basket pairs. With
    ``group_col=None`` baskets are keyed by id alone and any two ids may pair. Empty
    baskets match nothing; ``tau`` above 1 gives no rows; ``tau <= 0`` is rejected.
    """
    return expand_classes(similar_classes(baskets, tau, id_col, group_col, stage, side), id_col)


def expand_classes(similar: SimilarClasses, id_col: str = "id") -> DataFrame:
    """All pairs of ids of the similar classes, each once.

    Classes of one id are that pair already. The ids of other classes are gathered in blocks, and
    every two blocks are expanded by themselves, so a very common basket is spread over many tasks.
    """
    single = (F.col("ids1") == 1) & (F.col("ids2") == 1)
    plain = similar.pairs.where(single).select(F.col("class1").alias(f"{id_col}1"), F.col("class2").alias(f"{id_col}2"), "sim")

    def blocks(ids: str) -> Column:
        return F.ceil(F.col(ids) / F.lit(ID_BLOCK)).cast("int")

    sizes = similar.members.groupBy("class").agg(F.count(F.lit(1)).alias("ids"))
    gathered = (
        similar.members.join(sizes, "class")
        .groupBy("class", F.pmod(F.xxhash64("id"), blocks("ids")).cast("int").alias("block"))
        .agg(F.collect_list("id").alias("ids"))
    )
    pairs = similar.pairs.where(~single).select("class1", "class2", "sim", *[blocks(f"ids{k}").alias(f"blocks{k}") for k in (1, 2)], "ids1", "ids2")
    for k in ("1", "2"):
        pairs = pairs.withColumn(f"block{k}", F.explode(F.sequence(F.lit(0), F.col(f"blocks{k}") - 1)))
    pairs = pairs.select("class1", "block1", "class2", "block2", "sim")
    parts = shuffle_partitions(similar.pairs.sparkSession)
    for k in ("1", "2"):
        keys = [f"class{k}", f"block{k}"]
        pairs = pairs.repartition(parts, *keys).join(_side(gathered, k).repartition(parts, *keys), keys, "left")
    i1, i2 = F.col("i1"), F.col("i2")
    own = [F.coalesce(f"ids{k}", F.array(f"class{k}")).alias(f"ids{k}") for k in (1, 2)]
    expanded = (
        pairs.select("class1", "class2", "sim", *own)
        .select("class1", "class2", "sim", "ids2", F.explode("ids1").alias("i1"))
        .select("class1", "class2", "sim", "i1", F.explode("ids2").alias("i2"))
        .where((F.col("class1") != F.col("class2")) | (i1 < i2))
        .select(F.least(i1, i2).alias(f"{id_col}1"), F.greatest(i1, i2).alias(f"{id_col}2"), "sim")
    )
    return plain.union(expanded)


def count_pairs(similar: SimilarClasses, thresholds: Sequence[float]) -> DataFrame:
    """``tau, n_pairs``: pairs of ids that reach each threshold, counted from class sizes."""
    ids1, ids2 = F.col("ids1"), F.col("ids2")
    number = F.when(F.col("class1") == F.col("class2"), F.shiftright(ids1 * (ids1 - 1), 1)).otherwise(ids1 * ids2)
    reached = [
        F.struct(F.lit(float(t)).alias("tau"), F.coalesce(F.sum(F.when(F.col("sim") >= t, number)), F.lit(0)).alias("n_pairs"))
        for t in thresholds
    ]
    return similar.pairs.agg(F.array(*reached).alias("rows")).select(F.inline("rows"))


def cluster_links(similar: SimilarClasses) -> DataFrame:
    """``id1, id2``: links that join exactly the ids that similar pairs join.

    Every id of a class is similar to every id of a partner class. So each pair of classes
    needs one link, and each id one to the smallest of its class.
    """
    sides = F.array(*[F.struct(F.col(f"class{k}").alias("class"), F.col(f"ids{k}").alias("ids")) for k in (1, 2)])
    linked = similar.pairs.select(F.inline(sides)).where(F.col("ids") > 1).select("class").distinct()
    within = similar.members.join(linked, "class")
    return similar.pairs.select(F.col("class1").alias("id1"), F.col("class2").alias("id2")).union(within.select("class", "id"))


def earliest_similar(similar: SimilarClasses) -> DataFrame:
    """``id, earliest, sim``: for each id the smallest id below it that it is similar to."""
    one, two = ((F.col(f"class{k}"), F.col(f"ids{k}")) for k in (1, 2))
    both = F.array(*[
        F.struct(a[0].alias("class"), a[1].alias("ids"), b[0].alias("partner"), "sim") for a, b in ((one, two), (two, one))
    ])
    found = F.struct(F.col("partner").alias("id"), "sim")
    own = F.col("class") == F.col("partner")
    best = (
        similar.pairs.select(F.inline(both))
        .groupBy("class", "ids")
        .agg(F.min(F.when(own, found)).alias("own"), F.min(F.when(~own, found)).alias("other"))
    )
    several = F.col("ids") > 1
    each = best.where(~several).withColumn("id", F.col("class")).union(
        best.where(several).join(similar.members, "class")
    )
    inside = F.when(F.col("own.id") != F.col("id"), F.col("own"))
    return (
        each.select("id", F.least(inside, "other").alias("found"))
        .where(F.col("found.id") < F.col("id"))
        .select("id", F.col("found.id").alias("earliest"), "found.sim")
    )
