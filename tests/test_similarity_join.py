import math
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from simprep.functions.setsim import index_prefix_length, min_overlap, prefix_length, tau_fraction
from simprep.operators import similarity as S
from simprep.operators.components import connected_components
from tests.helpers import baskets_df, brute_force_pairs, pairs_of

SAMPLE = [
    (2010, 1, ["A", "B", "C"]),
    (2010, 2, ["A", "C", "DD"]),
    (2011, 3, ["A", "B", "C", "DD"]),
]


def test_sample_pairs(spark):
    got = pairs_of(S.similarity_join(baskets_df(spark, SAMPLE), 0.5))
    assert got == {(1, 3): 0.75, (2, 3): 0.75}


def test_threshold_is_inclusive(spark):
    df = baskets_df(spark, SAMPLE)
    assert pairs_of(S.similarity_join(df, 0.75)) == {(1, 3): 0.75, (2, 3): 0.75}
    assert pairs_of(S.similarity_join(df, 0.76)) == {}


def test_same_year_pair_excluded_even_at_threshold(spark):
    # ids 1 and 2 score exactly 0.5 but share a year
    got = pairs_of(S.similarity_join(baskets_df(spark, SAMPLE), 0.5))
    assert (1, 2) not in got


def test_id_in_two_years_keeps_best_score(spark):
    baskets = [(2010, 1, ["A", "B"]), (2011, 1, ["A", "B", "C"]), (2012, 2, ["A", "B", "C"])]
    assert pairs_of(S.similarity_join(baskets_df(spark, baskets), 0.5)) == {(1, 2): 1.0}


def test_float_boundary_pair_is_kept(spark):
    big = [f"i{k}" for k in range(25)]
    baskets = [(2010, 1, big), (2011, 2, big[:7])]
    assert pairs_of(S.similarity_join(baskets_df(spark, baskets), 0.28)) == {(1, 2): 7 / 25}


@pytest.mark.parametrize("tau", [0.0, -1.0, float("nan"), float("inf")])
def test_invalid_tau_rejected(spark, tau):
    with pytest.raises(ValueError):
        S.similarity_join(baskets_df(spark, SAMPLE), tau)


def test_tau_above_one_gives_nothing(spark):
    assert pairs_of(S.similarity_join(baskets_df(spark, SAMPLE), 1.5)) == {}


def test_empty_basket_matches_nothing(spark):
    baskets = SAMPLE + [(2012, 4, [])]
    assert pairs_of(S.similarity_join(baskets_df(spark, baskets), 0.5)) == {
        (1, 3): 0.75,
        (2, 3): 0.75,
    }


def test_names_compared_exactly(spark):
    baskets = [(2010, 1, ["A"]), (2011, 2, ["a"]), (2012, 3, ["A "])]
    assert pairs_of(S.similarity_join(baskets_df(spark, baskets), 0.5)) == {}


def test_long_fraction_score(spark):
    baskets = [(2010, 1, ["A", "B"]), (2011, 2, ["A", "B", "C"])]
    assert pairs_of(S.similarity_join(baskets_df(spark, baskets), 0.5)) == {(1, 2): 2 / 3}


def test_no_group_pairs_any_ids(spark):
    baskets = [(0, 1, ["A", "B"]), (0, 2, ["A", "B"]), (0, 3, ["C"])]
    df = baskets_df(spark, baskets).drop("year")
    got = pairs_of(S.similarity_join(df, 0.5, group_col=None))
    assert got == {(1, 2): 1.0}


def test_cut_lists_give_same_pairs(spark):
    # one item in every basket: with a tiny side every list is cut into many pieces
    baskets = [(2000 + i % 3, i, ["HOT", f"x{i % 5}", f"y{i % 7}"]) for i in range(60)]
    df = baskets_df(spark, baskets)
    assert pairs_of(S.similarity_join(df, 0.5, side=10**9)) == brute_force_pairs(baskets, 0.5)
    assert pairs_of(S.similarity_join(df, 0.5, side=2)) == brute_force_pairs(baskets, 0.5)


@pytest.mark.parametrize("tau, side", [(0.3, None), (0.5, None), (0.5, 3), (0.8, None)])
def test_common_items_lose_no_pair(spark, monkeypatch, tau, side):
    """Nearly every item is common here, and baskets stand on both sides of the largest paired size."""
    monkeypatch.setattr(S, "COMMON_ITEM", 2)
    monkeypatch.setattr(S, "PAIRED_SIZE", 6)
    draw = random.Random(5)
    baskets = [(2000 + i % 3, i, draw.sample("ABCDEFGHIJKLMN", draw.choice([1, 2, 3, 4, 6, 9, 12]))) for i in range(150)]
    assert pairs_of(S.similarity_join(baskets_df(spark, baskets), tau, side=side)) == brute_force_pairs(baskets, tau)


def test_a_common_item_alone_brings_no_baskets_together(spark, monkeypatch):
    """1,000 baskets share one item of their prefix and nothing else."""
    met = []
    join = S.grid_self_join

    def counted(left, right, condition, *rest):
        met.append(join(left, right, F.lit(True), *rest).where("id1 != id2").count())
        return join(left, right, condition, *rest)

    monkeypatch.setattr(S, "grid_self_join", counted)
    own = [F.col("id") * 3 + k for k in (2, 3, 4)]
    encoded = spark.range(1000).select("id", F.array(F.lit(1).cast("long"), *own).alias("tokens"), F.lit(4).alias("n"))
    assert S.similar_basket_pairs(encoded, 0.5, group_col=None).count() == 0
    assert met == [0]


def test_small_baskets_are_scored_where_they_meet(spark, monkeypatch):
    """Baskets of nine items share five or six: many candidates, none of which is shuffled."""
    fetched = []
    fetch = S.fetch_tokens

    def counted(pairs, *rest):
        fetched.append(pairs.count())
        return fetch(pairs, *rest)

    monkeypatch.setattr(S, "fetch_tokens", counted)
    draw = random.Random(3)
    baskets = [(2010 + i % 3, i, draw.sample("ABCDEFGHIJKLMN", 9)) for i in range(80)]
    assert pairs_of(S.similarity_join(baskets_df(spark, baskets), 0.5)) == brute_force_pairs(baskets, 0.5)
    assert fetched == [0]


def test_very_large_baskets_are_compared(spark):
    items = [f"i{k}" for k in range(3000)]
    baskets = [(2010, 1, items), (2011, 2, items[:2400]), (2012, 3, items[:60]), (2013, 4, items[:70])]
    assert pairs_of(S.similarity_join(baskets_df(spark, baskets), 0.5)) == {(1, 2): 0.8, (3, 4): 60 / 70}


def test_few_copies_at_many_partitions(spark):
    """A third of all baskets hold one item; copies grow with the root of 2,000 tasks, not with it."""
    baskets = spark.range(30_000).select(
        "id", F.array((F.col("id") % 9_000) + 100, F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") + 10_000)).alias("tokens")
    )
    postings = S.prefix_postings(baskets.withColumn("n", F.lit(2)), 0.3, group_col=None)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2000")
    try:
        pieces = {r.token: r.pieces for r in S.long_lists(postings).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert pieces[1] > 10
    lengths = postings.groupBy("token").count().collect()
    copies = sum(r["count"] * pieces.get(r.token, 1) for r in lengths) / postings.count()
    assert copies < 12


def test_equal_baskets_are_expanded_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(S, "ID_BLOCK", 4)
    baskets = [(2000 + i % 2, i, ["A", "B"]) for i in range(30)] + [(2005, i, ["A", "B", "C"]) for i in range(25, 40)]
    assert pairs_of(S.similarity_join(baskets_df(spark, baskets), 0.5)) == brute_force_pairs(baskets, 0.5)


def test_pairs_of_single_ids_need_no_expansion(spark):
    similar = S.similar_classes(baskets_df(spark, SAMPLE), 0.5)
    assert similar.members.count() == 0
    assert sorted(tuple(r) for r in similar.pairs.select("class1", "class2", "ids1", "ids2", "sim").collect()) == [
        (1, 3, 1, 1, 0.75), (2, 3, 1, 1, 0.75),
    ]


def test_counts_and_clusters_without_listing_equal_baskets(spark):
    """100,000 equal baskets over two years form 2.5 billion pairs."""
    baskets = spark.range(100_000).select(
        (2010 + F.col("id") % 2).cast("int").alias("year"), "id", F.array(F.lit("A"), F.lit("B")).alias("items"), F.lit(2).alias("n")
    )
    similar = S.similar_classes(baskets, 0.8)
    assert [tuple(r) for r in S.count_pairs(similar, [0.8, 1.0]).collect()] == [(0.8, 2_500_000_000), (1.0, 2_500_000_000)]
    clusters = connected_components(S.cluster_links(similar)).groupBy("cluster_id").count().collect()
    assert [tuple(r) for r in clusters] == [(0, 100_000)]


def test_result_independent_of_partitioning(spark):
    baskets = [(2000 + i % 4, i, [f"i{(i * 7 + k) % 13}" for k in range(1 + i % 5)]) for i in range(80)]
    df = baskets_df(spark, baskets)
    one = pairs_of(S.similarity_join(df.coalesce(1), 0.4))
    seven = pairs_of(S.similarity_join(df.repartition(7), 0.4))
    assert one == seven == brute_force_pairs(baskets, 0.4)


def test_join_plan_has_no_python_or_cross_product(spark):
    df = baskets_df(spark, SAMPLE)
    plan = S.similarity_join(df, 0.5)._jdf.queryExecution().executedPlan().toString()
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan


def components(links):
    """The groups of ids that ``links`` join."""
    groups = set()
    for link in links:
        touched = {g for g in groups if g & link}
        groups = (groups - touched) | {frozenset(link).union(*touched)}
    return groups


basket_lists = st.lists(
    st.tuples(
        st.integers(2000, 2002),
        st.integers(1, 25),
        st.lists(st.sampled_from(list("ABCDEFGHIJ")), min_size=0, max_size=7),
    ),
    min_size=0,
    max_size=25,
    unique_by=lambda b: (b[0], b[1]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(baskets=basket_lists, tau=st.sampled_from([0.2, 0.25, 1 / 3, 0.4, 0.5, 2 / 3, 0.75, 0.8, 1.0]))
def test_matches_brute_force(spark, baskets, tau):
    similar = S.similar_classes(baskets_df(spark, baskets), tau)
    expected = brute_force_pairs(baskets, tau)
    assert pairs_of(S.expand_classes(similar)) == expected
    assert S.count_pairs(similar, [tau]).first().n_pairs == len(expected)
    earliest = {}
    for (one, two), sim in expected.items():
        earliest[two] = min(earliest.get(two, (one, sim)), (one, sim))
    assert {r.id: (r.earliest, r.sim) for r in S.earliest_similar(similar).collect()} == earliest
    linked = {frozenset((r.id1, r.id2)) for r in S.cluster_links(similar).collect()} - {frozenset((i,)) for i in range(26)}
    assert components(linked) == components(map(frozenset, expected))


def test_integer_bounds(spark):
    rows = spark.range(1, 400).select(F.col("id").cast("int").alias("n"))
    for tau in (0.28, 0.5, 0.8, 1.0):
        p, q = tau_fraction(tau)
        assert p / q < tau
        got = rows.select(
            "n",
            prefix_length(F.col("n"), p, q).alias("probe"),
            index_prefix_length(F.col("n"), p, q).alias("idx"),
        ).collect()
        for r in got:
            classic = r.n - math.ceil(tau * r.n) + 1
            assert r.probe >= min(classic, r.n)
            assert 0 <= r.idx <= r.probe <= r.n


def test_min_overlap_matches_double_test(spark):
    sizes = spark.range(1, 120).select(F.col("id").cast("int").alias("n1")).crossJoin(
        spark.range(1, 120).select(F.col("id").cast("int").alias("n2"))
    )
    for tau in (0.28, 1 / 3, 0.5, 0.9):
        for r in sizes.select("n1", "n2", min_overlap(F.col("n1"), F.col("n2"), tau).alias("m")).collect():
            u = r.n1 + r.n2
            assert r.m == next(o for o in range(u) if o / (u - o) >= tau)
