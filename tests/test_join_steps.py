"""The steps of the similarity join against values worked out by hand."""

import pytest

from simprep.operators import similarity as S
from simprep.operators.baskets import item_frequencies, rank_items
from simprep.plans import log_queries as L
from tests.helpers import baskets_df

SAMPLE = [(2010, 1, ["A", "B", "C"]), (2010, 2, ["A", "C", "DD"]), (2011, 3, ["A", "B", "C", "DD"])]


def test_ranks_encoding_and_prefixes(spark):
    baskets = baskets_df(spark, SAMPLE)
    ranks = {r.item: (r.freq, r["rank"]) for r in rank_items(item_frequencies(baskets)).collect()}
    assert ranks == {"B": (2, 1), "DD": (2, 2), "A": (3, 3), "C": (3, 4)}
    encoded = S.encode_for_join(baskets)
    assert {r.id: r.tokens for r in encoded.collect()} == {1: [1, 3, 4], 2: [2, 3, 4], 3: [1, 2, 3, 4]}
    postings = S.prefix_postings(encoded, 0.5).collect()
    assert sorted((r.id, r.pos, r.token) for r in postings) == [
        (1, 0, 1), (1, 1, 3), (2, 0, 2), (2, 1, 3), (3, 0, 1), (3, 1, 2), (3, 2, 3),
    ]


def test_candidates_of_the_sample_need_three_shared_items(spark):
    encoded = S.encode_for_join(baskets_df(spark, SAMPLE))
    candidates = S.candidate_pairs(S.prefix_postings(encoded, 0.5), 0.5)
    scored = S.score_pairs(S.fetch_tokens(candidates, encoded)).collect()
    # Invoices 1 and 2 share two of four items, but are of one year.
    assert sorted((r.id1, r.id2, r.overlap, r.union_size, r.sim) for r in scored) == [
        (1, 3, 3, 4, 0.75), (2, 3, 3, 4, 0.75),
    ]


@pytest.mark.parametrize(
    "tokens1, tokens2, length_filter, position_filter, kept",
    [
        ([1, 2, 3, 4], [1], True, False, False),  # sizes 4 and 1 reach 0.25 at most
        ([1, 2, 3, 4], [1], False, False, True),
        ([1, 2, 7, 8], [3, 4, 7, 9], True, True, False),  # two items are left from 7 on, three are needed
        ([1, 2, 7, 8], [3, 4, 7, 9], True, False, True),
        ([1, 5, 6], [2, 5, 7], True, True, True),  # two are left, two are needed
    ],
)
def test_filters(spark, tokens1, tokens2, length_filter, position_filter, kept):
    rows = [(2010, 1, tokens1, len(tokens1)), (2011, 2, tokens2, len(tokens2))]
    encoded = spark.createDataFrame(rows, "year int, id long, tokens array<long>, n int")
    pairs = S.candidate_pairs(
        S.prefix_postings(encoded, 0.5), 0.5, length_filter=length_filter, position_filter=position_filter
    )
    assert pairs.count() == int(kept)


@pytest.mark.parametrize("query", [L.candidate_pairs, L.length_filtered_pairs, L.cross_group_pairs, L.position_filtered_pairs, L.scored_pairs])
def test_candidates_are_not_shuffled_to_drop_repeats(spark, monkeypatch, query):
    baskets = [(2010 + i % 3, i, [f"i{(i * 7 + k * k) % 11}" for k in range(1 + i % 6)]) for i in range(60)]
    encoded = S.encode_for_join(baskets_df(spark, baskets))
    monkeypatch.setattr(L, "encoded_baskets", lambda spark, data_dir: encoded)
    pairs = query(spark, "unused")
    above_join = pairs._jdf.queryExecution().optimizedPlan().toString().split("Join Inner")[0]
    assert "Aggregate" not in above_join
    found = [(r.year1, r.id1, r.year2, r.id2) for r in pairs.collect()]
    plain = S.candidate_pairs(S.prefix_postings(encoded, 0.5), 0.5, length_filter=False)
    assert sorted(found) == sorted((r.year1, r.id1, r.year2, r.id2) for r in plain.collect())
