"""Validating and projecting raw purchase lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simprep.functions.parsing import parse_year, record_id, utc_year

BAD_ID = "bad_id"
BAD_DATE = "bad_date"


def with_line_keys(log: DataFrame) -> DataFrame:
    """Add ``id`` (bigint) and ``year`` (int), each null when unreadable."""
    return log.withColumn("id", record_id(F.col("record_id"))).withColumn(
        "year", parse_year(F.col("date_text"))
    )


def project_transactions(log: DataFrame, on_bad: str = "drop") -> DataFrame:
    """Valid lines as ``id, year, name``; quantity and price are dropped.

    A line is valid when its id is 1 to 18 digits and its date has a digit year field.
    ``on_bad='drop'`` skips the others (see ``quarantine_bad_lines`` to keep them);
    ``on_bad='error'`` fails the job on the first one, naming it.
    """
    keyed = with_line_keys(log)
    if on_bad == "error":
        keyed = keyed.withColumn(
            "id",
            F.when(
                F.col("id").isNull() | F.col("year").isNull(),
                F.raise_error(
                    F.concat(
                        F.lit("unreadable log line: record_id="),
                        F.coalesce(F.col("record_id"), F.lit("NULL")),
                        F.lit(", date_text="),
                        F.coalesce(F.col("date_text"), F.lit("NULL")),
                    )
                ).cast("bigint"),
            ).otherwise(F.col("id")),
        )
    elif on_bad != "drop":
        raise ValueError(f"on_bad must be 'drop' or 'error', got {on_bad!r}")
    return keyed.where(F.col("id").isNotNull() & F.col("year").isNotNull()).select(
        "id", "year", "name"
    )


def quarantine_bad_lines(log: DataFrame) -> DataFrame:
    """Lines whose id or date cannot be read, unchanged, plus ``reason``.

    ``bad_id`` wins when both are bad. Good lines give no row.
    """
    keyed = with_line_keys(log)
    reason = F.when(F.col("id").isNull(), F.lit(BAD_ID)).when(
        F.col("year").isNull(), F.lit(BAD_DATE)
    )
    return (
        keyed.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*log.columns, "reason")
    )


def date_years(log: DataFrame) -> DataFrame:
    """Each distinct non-null date text with the year read from it (null if unreadable)."""
    return (
        log.select("date_text")
        .where(F.col("date_text").isNotNull())
        .distinct()
        .withColumn("year", parse_year(F.col("date_text")))
    )


def late_line_counts(landed: DataFrame) -> DataFrame:
    """Per invoice year: valid lines, and those landed in a later calendar year (UTC).

    Repeated lines count each time. A two-digit year is compared as written.
    """
    keyed = with_line_keys(landed).where(F.col("id").isNotNull() & F.col("year").isNotNull())
    late = utc_year(F.col("ingested_at")) > F.col("year")
    return keyed.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(late, F.lit(1))).alias("n_late"),
    )


def multi_year_ids(lines: DataFrame, id_col: str = "id", group_col: str = "year") -> DataFrame:
    """Ids whose valid lines fall in two or more years, with the first and last year.

    Lines are reduced to distinct (id, year) first, so a hot id costs one row per year.
    """
    return (
        lines.select(id_col, group_col)
        .distinct()
        .groupBy(id_col)
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_years"),
            F.min(group_col).alias("first_year"),
            F.max(group_col).alias("last_year"),
        )
        .where(F.col("n_years") >= 2)
    )
