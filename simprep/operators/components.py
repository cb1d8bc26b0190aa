"""Connected components of a pair graph, by min-label propagation with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Copies of each label's own row in the jump, so that one giant component is shared out.
SALTS = 16


def connected_components(edges: DataFrame, src: str = "id1", dst: str = "id2") -> DataFrame:
    """``id, cluster_id``: each node of ``edges`` with the smallest node of its component.

    Every round, each node takes the smallest label among itself and its neighbours,
    then jumps to its label's label, which roughly halves path lengths, so rounds grow
    with the logarithm of the diameter. Labels only decrease and stay inside the
    component; at the fixed point they are constant on a component and equal its
    smallest node. Each round's labels are checkpointed (``spark.checkpoint.dir``), so
    lineage stays short and a lost executor recomputes one round at most.

    Nodes of one component share a label, so the jump joins on a salted label.
    """
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))
    )
    links = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    links = links.checkpoint(eager=True)
    labels = (
        links.groupBy("a")
        .agg(F.least(F.min("b"), F.col("a")).alias("label"))
        .withColumnRenamed("a", "id")
        .checkpoint(eager=True)
    )
    while True:
        neighbour_min = (
            links.join(labels.select(F.col("id").alias("b"), F.col("label").alias("nl")), "b")
            .groupBy("a")
            .agg(F.min("nl").alias("nl"))
        )
        spread = labels.join(neighbour_min, labels["id"] == neighbour_min["a"]).select(
            "id", F.col("label").alias("old"), F.least("label", "nl").alias("label")
        )
        jumps = labels.where(F.col("label") != F.col("id")).select(
            F.col("id").alias("label"),
            F.col("label").alias("next"),
            F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"),
        )
        moved = (
            spread.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int"))
            .join(jumps, ["label", "salt"], "left")
            .select("id", "old", F.least("label", F.coalesce("next", "label")).alias("label"))
            .checkpoint(eager=True)
        )
        settled = moved.where(F.col("label") != F.col("old")).isEmpty()
        labels = moved.select("id", "label")
        if settled:
            return labels.select("id", F.col("label").alias("cluster_id"))
