import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from simprep.functions.parsing import parse_year, record_id
from simprep.operators import baskets as B
from simprep.operators import transactions as T
from simprep.operators.ordering import global_row_number
from simprep.sources.transactions import LANDED_SCHEMA, orders_to_transaction_log
from tests.helpers import baskets_df


def test_parse_year_cases(spark):
    texts = [
        "13/1/2010  9:26:00 AM", "5/1/09 13:25", "2010-12-01 08:26:00", "InvoiceDate",
        "1/2/2011", " 1/2/2011", "1/2/20x1 1:00", "1/2/99999999999 1:00", None,
    ]
    got = spark.createDataFrame([(t,) for t in texts], "d string").select(
        "d", parse_year(F.col("d")).alias("y")
    ).collect()
    assert [r.y for r in got] == [2010, 9, None, None, 2011, None, None, None, None]


def test_record_id_cases(spark):
    ids = ["536365", "0512345", "C536379", "InvoiceNo", "", None, "1" * 18, "1" * 19, "12a"]
    got = spark.createDataFrame([(i,) for i in ids], "r string").select(record_id(F.col("r")).alias("id")).collect()
    assert [r.id for r in got] == [536365, 512345, None, None, None, None, int("1" * 18), None, None]


def landed(spark, rows):
    ts = dt.datetime(2011, 1, 2, tzinfo=dt.timezone.utc)
    full = [(*r, "f.csv", k + 1, ts) for k, r in enumerate(rows)]
    return spark.createDataFrame(full, LANDED_SCHEMA)


def test_project_and_quarantine(spark):
    rows = [
        ("1", "A", 1, "1/1/2010 1:00", 1.0),
        ("C2", "A", -1, "1/1/2010 1:00", 1.0),
        (None, "A", 1, "1/1/2010 1:00", 1.0),
        ("3", "B", 1, None, 1.0),
        ("C4", "B", 1, "2010-01-01 01:00:00", 1.0),
    ]
    log = landed(spark, rows)
    assert [tuple(r) for r in T.project_transactions(log).collect()] == [(1, 2010, "A")]
    reasons = {r.record_id: r.reason for r in T.quarantine_bad_lines(log).collect()}
    assert reasons == {"C2": "bad_id", None: "bad_id", "3": "bad_date", "C4": "bad_id"}


def test_late_lines_use_utc_year(spark):
    rows = [("1", "A", 1, "31/12/2010 23:00", 1.0), ("2", "A", 1, "1/1/11 1:00", 1.0)]
    got = {r.year: (r.n_lines, r.n_late) for r in T.late_line_counts(landed(spark, rows)).collect()}
    assert got == {2010: (1, 1), 11: (1, 1)}


def test_baskets_and_frequencies(spark):
    lines = spark.createDataFrame(
        [(1, 2010, "B"), (1, 2010, "A"), (1, 2010, "A"), (1, 2010, None), (1, 2010, ""),
         (2, 2010, None), (1, 2011, "A"), (3, 2011, "É"), (3, 2011, "Z")],
        "id bigint, year int, name string",
    )
    baskets = {(r.year, r.id): (r.items, r.n) for r in B.build_baskets(lines).collect()}
    assert baskets == {
        (2010, 1): (["A", "B"], 2),
        (2010, 2): ([], 0),
        (2011, 1): (["A"], 1),
        (2011, 3): (["Z", "É"], 2),  # UTF-8 byte order
    }
    freqs = {r.item: r.freq for r in B.item_frequencies(B.build_baskets(lines)).collect()}
    assert freqs == {"A": 2, "B": 1, "Z": 1, "É": 1}


def test_global_row_number_equals_plain_window(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 17).alias("freq"), F.sha2(F.col("id").cast("string"), 256).alias("item")
    )
    ours = global_row_number(df.repartition(13), ["freq", "item"], name="rank", num_slices=9)
    plain = df.withColumn("rank", F.row_number().over(Window.orderBy("freq", "item")))
    assert {tuple(r) for r in ours.collect()} == {tuple(r) for r in plain.collect()}


def test_global_row_number_per_group(spark):
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, "eval").otherwise("train").alias("split"), F.col("id").alias("k")
    )
    ours = global_row_number(df, ["k"], group_by=["split"], name="i", num_slices=5)
    plain = df.withColumn("i", F.row_number().over(Window.partitionBy("split").orderBy("k")))
    assert {tuple(r) for r in ours.collect()} == {tuple(r) for r in plain.collect()}


def test_ranks_rarest_first_ties_by_item(spark):
    freqs = spark.createDataFrame([("C", 3), ("B", 2), ("DD", 2), ("A", 3)], "item string, freq bigint")
    got = {r.item: r.rank for r in B.rank_items(freqs).collect()}
    assert got == {"B": 1, "DD": 2, "A": 3, "C": 4}


def test_top_items_ties_and_share(spark):
    freqs = spark.createDataFrame([("a", 5), ("b", 5), ("c", 1)], "item string, freq bigint")
    got = [tuple(r) for r in B.top_items(freqs, 10, k=2).orderBy("position").collect()]
    assert got == [(1, "a", 5, 0.5), (2, "b", 5, 0.5)]


def test_orders_export_format(spark):
    lineitem = spark.createDataFrame(
        [(1, 7, 3.9, 10.5), (1, None, 1.0, 2.0), (2, 8, 1.0, 1.0)],
        "l_orderkey bigint, l_partkey bigint, l_quantity double, l_extendedprice double",
    )
    orders = spark.createDataFrame(
        [(1, dt.datetime(1996, 1, 5, 0, 0, 0)), (3, dt.datetime(1996, 1, 5, 13, 5, 9))],
        "o_orderkey bigint, o_orderdate timestamp_ntz",
    )
    got = sorted((tuple(r) for r in orders_to_transaction_log(lineitem, orders).collect()), key=repr)
    assert got == sorted(
        [("1", "7", 3, "5/1/1996  12:00:00 AM", 10.5), ("1", None, 1, "5/1/1996  12:00:00 AM", 2.0)],
        key=repr,
    )


def test_encoding_by_broadcast_and_by_shuffle(spark):
    lines = spark.createDataFrame(
        [(i, 2000 + i % 3, name) for i in range(40) for name in ("HOT", f"x{i % 6}", f"y{i % 11}")],
        "id bigint, year int, name string",
    )
    baskets = B.build_baskets(lines)
    ranks = B.rank_items(B.item_frequencies(baskets))
    rank = {r.item: r["rank"] for r in ranks.collect()}
    expected = {
        (r.year, r.id, tuple(sorted(rank[i] for i in r["items"])), r.n) for r in baskets.collect()
    }
    for hint in ("broadcast", "merge"):
        encoded = B.encode_baskets(baskets, ranks.hint(hint)).collect()
        assert {(r.year, r.id, tuple(r.tokens), r.n) for r in encoded} == expected and len(expected) == 40


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_row_numbers_of_a_large_table_with_other_columns(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        df = spark.range(1_000_000).select(F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), 9).alias("other"))
        rows = global_row_number(df, ["k"], name="n").agg(F.countDistinct("n"), F.min("n"), F.max("n")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(rows) == (1_000_000, 1, 1_000_000)


def test_ids_and_years_hold_only_digits(spark):
    row = spark.createDataFrame([("123\n", "1/2/2010\n"), ("123", "1/2/2010")], "a string, b string")
    got = row.select(record_id(F.col("a")), parse_year(F.col("b"))).collect()
    assert [tuple(r) for r in got] == [(None, None), (123, 2010)]


def test_project_error_mode_names_the_line(spark):
    log = landed(spark, [("1", "A", 1, "1/1/2010 1:00", 1.0), ("C9", "A", 1, "1/1/2010 1:00", 1.0)])
    with pytest.raises(Exception, match="C9"):
        T.project_transactions(log, on_bad="error").collect()


def test_item_pairs_are_counted_by_number(spark):
    baskets = baskets_df(spark, [(2010, 1, ["b", "a"]), (2010, 2, ["a", "b", "é"]), (2011, 2, ["Z"]), (2011, 3, [])])
    lift = B.item_pair_lift(baskets)
    # Names in the rows that are shuffled to count pairs would make up most of their size.
    plan = lift._jdf.queryExecution().optimizedPlan().toString()
    counted = next(line for line in plan.splitlines() if "Aggregate" in line and "n_both" in line)
    assert "number1" in counted and "item1" not in counted.split("[")[1]
    assert sorted(tuple(r) for r in lift.collect()) == [
        ("a", "b", 2, 2, 2, 1.5), ("a", "é", 2, 1, 1, 1.5), ("b", "é", 2, 1, 1, 1.5),
    ]


def test_missing_items_count_all_invoices_that_an_id_stands_for(spark):
    """Three similar invoices hold A and B, two others A and C."""
    pairs = spark.createDataFrame([(1, 2, 3, 2), (1, 1, 3, 3)], "id1 long, id2 long, ids1 long, ids2 long")
    baskets = spark.createDataFrame([(1, ["A", "B"]), (2, ["A", "C"])], "id long, items array<string>")
    assert sorted(tuple(r) for r in B.missing_items(pairs, baskets).collect()) == [(1, "C", 2, 0.5), (2, "B", 3, 1.0)]
