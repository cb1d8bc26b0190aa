"""Reading the named tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simprep.sources.transactions import scan_landed_log


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def transaction_log(spark: SparkSession, data_dir: str, with_landing: bool = False) -> DataFrame:
    """The landed purchase-line log ``txn_lines`` with its declared schema."""
    return scan_landed_log(spark, table_path(data_dir, "txn_lines"), with_landing)


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, year, item`` from lineitem joined to orders: order key, order year, part key.

    Lines without an order or with a null order date are dropped.
    """
    lineitem = read_table(spark, data_dir, "lineitem").select(
        F.col("l_orderkey").alias("id"), F.col("l_partkey").alias("item")
    )
    orders = read_table(spark, data_dir, "orders").select(
        F.col("o_orderkey").alias("id"), F.year("o_orderdate").alias("year")
    )
    return lineitem.join(orders.where(F.col("year").isNotNull()), "id")
