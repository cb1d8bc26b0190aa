"""Repaired logs: worked dates, names by use, and files that read back the same."""

from pyspark.sql import functions as F

from simprep.operators.repair import repair_date, repair_log
from simprep.sources.transactions import TRANSACTION_SCHEMA, scan_transactions_csv, write_transactions_csv

DATES = {
    "5/1/2010 13:25": "5/1/2010  1:25:00 PM",
    "05/01/10 0:07": "5/1/2010  12:07:00 AM",
    "29/2/12 12:00": "29/2/2012  12:00:00 PM",
    "2011-10-09 00:00:59": "9/10/2011  12:00:59 AM",
    "2011-10-09 23:59:01": "9/10/2011  11:59:01 PM",
}
# no such day or time, other layouts, and text that is already repaired
KEPT = ["29/2/2011 12:00", "1/13/2010 8:00", "1/2/2010 24:00", "1/2/2010 8:60", "1/2/010 8:00", "2011-2-3 01:00:00",
        "1/2/2010 8:00\n", "١/2/2010 8:00", "5/1/2010  1:25:00 PM", "", "date", None]


def test_dates(spark):
    df = spark.createDataFrame([(d,) for d in [*DATES, *KEPT]], "d string")
    got = {r.d: r.new for r in df.select("d", repair_date(F.col("d")).alias("new")).collect()}
    assert got == DATES | {d: d for d in KEPT}


def test_names_follow_the_most_lines_and_files_read_back(spark, scratch):
    # Made-up lines: spellings of one item, a tie, decomposed letters, blanks and odd characters.
    names = {"Mug": 2, " MUG ": 3, "mug": 1, "b": 1, "B": 1, "Cafe\u0301": 1, "Caf\u00e9": 2, "  ": 1, "": 1,
             None: 2, 'say "hi", you': 1, "red  mug": 1}
    expected = {"Mug": " MUG ", "mug": " MUG ", "b": "B", "Cafe\u0301": "Caf\u00e9", "  ": ""}
    lines = [(f"{k}", n, 1, "1/2/10 8:00", 2.5) for k, n in enumerate(names) for _ in range(names[n])]
    log = spark.createDataFrame(lines, TRANSACTION_SCHEMA)
    repaired = repair_log(log)

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    want = [(i, expected.get(n, n), q, "1/2/2010  8:00:00 AM", p) for i, n, q, _, p in lines]
    assert rows(repaired) == sorted(want, key=repr)
    assert rows(repair_log(repaired)) == rows(repaired)
    write_transactions_csv(repaired, f"{scratch}/out")
    # read back, an empty name is a missing one
    delivered = repaired.withColumn("name", F.nullif("name", F.lit("")))
    assert rows(scan_transactions_csv(spark, f"{scratch}/out")) == rows(delivered)
    assert repair_log(log.limit(0)).count() == 0
