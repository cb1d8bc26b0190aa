"""Rewriting a purchase-line log: dates in one layout, and one name for each item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simprep.operators.baskets import with_plain_form

DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2}) ([01]?[0-9]|2[0-3]):([0-5][0-9])\z"
YEAR_FIRST = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"


def repair_date(text: Column) -> Column:
    """``5/1/10 13:25`` and ``2010-01-05 13:25:00`` as ``5/1/2010  1:25:00 PM``.

    Two-digit years are in this century. Days that do not exist, other layouts and null stay as
    they are.
    """
    parts = F.split(
        F.when(text.rlike(DAY_FIRST), F.regexp_replace(text, DAY_FIRST, "$3/$2/$1/$4/$5/00")).when(
            text.rlike(YEAR_FIRST), F.regexp_replace(text, YEAR_FIRST, "$1/$2/$3/$4/$5/$6")
        ),
        "/",
    )
    year = F.when(F.length(parts[0]) == 2, F.concat(F.lit("20"), parts[0])).otherwise(parts[0])
    month, day, hour = (parts[k].cast("int") for k in (1, 2, 3))
    rewritten = F.concat(
        F.concat_ws("/", day.cast("string"), month.cast("string"), year),
        F.lit("  "),
        F.concat_ws(":", (F.pmod(hour + 11, F.lit(12)) + 1).cast("string"), parts[4], parts[5]),
        F.when(hour < 12, " AM").otherwise(" PM"),
    )
    exists = F.concat_ws("-", year, parts[1], parts[2]).try_cast("date").isNotNull()
    return F.when(parts.isNotNull() & exists, rewritten).otherwise(text)


def name_repairs(log: DataFrame) -> DataFrame:
    """``name, repaired`` for the names to replace: those written less often than a variant.

    Variants differ only in case, outer spaces or Unicode form. The one on the most lines
    stays (ties: the first in byte order). A name of spaces only becomes empty.
    """
    counts = log.where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("lines"))
    by_use = Window.partitionBy("plain").orderBy(F.desc("lines"), "item")
    kept = F.when(F.col("plain") == "", F.lit("")).otherwise(F.first("item").over(by_use))
    return (
        with_plain_form(counts.withColumnRenamed("name", "item"))
        .select(F.col("item").alias("name"), kept.alias("repaired"))
        .where(F.col("name") != F.col("repaired"))
    )


def repair_log(log: DataFrame) -> DataFrame:
    """Every line of ``log`` with its date and item name repaired; a second repair changes nothing."""
    return (
        log.join(name_repairs(log), "name", "left")
        .withColumn("name", F.coalesce("repaired", "name"))
        .withColumn("date_text", repair_date(F.col("date_text")))
        .select(*log.columns)
    )
