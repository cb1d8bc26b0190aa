"""Session-level helpers: the shared scratch folder and staging tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Jobs write staging tables, quarantines and checkpoints below it. It is read from
    the session; callers that run locally set it themselves before calling in.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor can reach"
        )
    return found.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/simprep/{label}-{uuid.uuid4().hex}"


def stage_table(df: DataFrame, label: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    This cuts the lineage at an expensive step (tokenising, joining) so later stages
    and recomputation after an executor loss start from stored data, and later reads
    get column pruning and filter pushdown.
    """
    spark = df.sparkSession
    path = fresh_path(spark, label)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
