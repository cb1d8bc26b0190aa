"""Small brute-force implementations used to check the Spark jobs."""

from __future__ import annotations

from pyspark.sql import types as T

BASKET_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("id", T.LongType()),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("n", T.IntegerType()),
    ]
)


def baskets_df(spark, baskets):
    """``baskets`` as ``[(year, id, [items])]``; items are deduplicated and sorted."""
    rows = [(y, i, sorted(set(items)), len(set(items))) for y, i, items in baskets]
    return spark.createDataFrame(rows, BASKET_SCHEMA)


def brute_force_pairs(baskets, tau, cross_group=True):
    """Every id pair with some basket pair at Jaccard >= tau, best score kept."""
    sets = [(y, i, set(items)) for y, i, items in baskets]
    best = {}
    for y1, i1, s1 in sets:
        for y2, i2, s2 in sets:
            if i1 >= i2 or not s1 or not s2:
                continue
            if cross_group and y1 == y2:
                continue
            sim = len(s1 & s2) / len(s1 | s2)
            if sim >= tau:
                best[(i1, i2)] = max(best.get((i1, i2), 0.0), sim)
    return best


def pairs_of(df):
    return {(r.id1, r.id2): r.sim for r in df.collect()}
