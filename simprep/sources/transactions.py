"""The purchase-line log: five positional CSV fields, read with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The five delivered fields, in file order. All are nullable; nothing is inferred.
TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("date_text", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
    ]
)
TRANSACTION_FIELDS = [f.name for f in TRANSACTION_SCHEMA.fields]

# Columns the landing loader stamps on each line after the five delivered fields.
LANDED_SCHEMA = T.StructType(
    TRANSACTION_SCHEMA.fields
    + [
        T.StructField("src_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("ingested_at", T.TimestampType(), True),
    ]
)


def scan_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless five-field CSV deliveries, one row per delivered line.

    Header lines, repeats and malformed values are kept as delivered; a header line
    simply becomes a row whose id and date cannot be read later on.
    """
    return (
        spark.read.schema(TRANSACTION_SCHEMA)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def write_transactions_csv(log: DataFrame, path: str) -> None:
    """Write the five fields as headerless CSV files that ``scan_transactions_csv`` reads back.

    Empty texts are read back as null; the join treats both as missing.
    """
    (
        log.select(*TRANSACTION_FIELDS)
        .write.mode("errorifexists")
        .option("header", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def scan_landed_log(spark: SparkSession, path: str, with_landing: bool = False) -> DataFrame:
    """Read the landed log (Parquet) with the declared schema.

    Only the five delivered fields are read unless ``with_landing`` asks for the
    loader's ``src_file``, ``line_no`` and ``ingested_at`` as well; the Parquet scan
    then reads just those columns.
    """
    schema = LANDED_SCHEMA if with_landing else TRANSACTION_SCHEMA
    return spark.read.schema(schema).parquet(path)


def scan_transactions(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """The five-field log from CSV deliveries or from the landed Parquet table."""
    if fmt == "csv":
        return scan_transactions_csv(spark, path)
    if fmt == "parquet":
        return scan_landed_log(spark, path)
    raise ValueError(f"unknown log format {fmt!r}; use 'csv' or 'parquet'")


def orders_to_transaction_log(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """Export order lines in the five-field layout the similarity job reads.

    One row per line item that has an order (repeats kept). The date prints as
    ``d/M/yyyy`` then two spaces and a 12-hour ``h:mm:ss AM`` time.
    """
    joined = lineitem.select(
        "l_orderkey", "l_partkey", "l_quantity", "l_extendedprice"
    ).join(
        orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_orderdate"),
        "l_orderkey",
    )
    return joined.select(
        F.col("l_orderkey").cast("string").alias("record_id"),
        F.col("l_partkey").cast("string").alias("name"),
        F.col("l_quantity").cast("int").alias("quantity"),
        F.date_format("o_orderdate", "d/M/yyyy  h:mm:ss a").alias("date_text"),
        F.col("l_extendedprice").cast("double").alias("price"),
    )
