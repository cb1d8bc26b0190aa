import numpy as np
import pytest
from pyspark.sql import functions as F

from simprep.llm.quantised_search import quantised_search
from simprep.llm.threshold_search import threshold_search

NAN, INF = float("nan"), float("inf")


def brute_force(rows, is_query, k, prepare):
    result = {}
    usable = [(i, prepare(np.array(v, float))) for i, v in rows]
    for query, q in usable:
        if is_query(query):
            scored = sorted((-float((q * v).sum()), i) for i, v in usable if i != query)
            result[query] = [(rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return result


def collected(df):
    found = {}
    for r in df.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, float(r.score)))
    return found


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=8).astype(np.float32).tolist()) for i in range(300)]
    rows += [(300 + i, rows[i % 3][1]) for i in range(40)]  # ties
    return rows


@pytest.mark.parametrize(
    ("search", "prepare"), [(threshold_search, lambda v: np.floor(256 * v)), (quantised_search, lambda v: v)]
)
def test_equals_brute_force_over_many_blocks(spark, vectors, search, prepare):
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    found = search(df, F.col("vec_id") % 7 == 0, k=6, query_block=16, candidate_block=50)
    assert collected(found) == brute_force(vectors, lambda i: i % 7 == 0, 6, prepare)


@pytest.mark.parametrize("search", [threshold_search, quantised_search])
def test_odd_vectors_take_no_part(spark, search):
    rows = [(0, [1.0, 2.0]), (1, None), (2, [1.0, None]), (3, [NAN, 1.0]), (4, [INF, 1.0]), (5, []), (6, [1.0, 1.0]), (7, [1.0])]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<double>, id int, vector string")
    found = collected(search(df, F.col("vec_id") == 0))
    assert [i for _, i, _ in found[0]] == [6]
    assert search(df.where("vec_id < 0"), F.lit(True)).count() == 0


def test_zero_vectors_only_score_in_the_integer_search(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 0.0])], "vec_id long, embedding array<double>")
    assert threshold_search(df, F.lit(True)).count() == 2
    assert quantised_search(df, F.lit(True)).count() == 0
