"""Turns raw documents into training input: clean, deduplicated, without secrets, mixed, encoded.

Each stage reads all rows that its predecessor kept, and its result is stored as Parquet in
the shared folder before the next one starts. An interrupted stage therefore never repeats
the work of the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from simprep.llm.piece_encoding import encode_pieces
from simprep.llm.queries import piece_model
from simprep.llm.secret_scan import redact_secrets
from simprep.llm.simhash_dedup import keep_one_per_component
from simprep.llm.source_mixing import sample_mixture
from simprep.llm.toxicity import reject_toxic, train_toxicity_model
from simprep.plans.tables import read_table
from simprep.session import stage_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learned from all labels does not find toxic."""
    return reject_toxic(docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints differ in 2 bits or fewer."""
    return keep_one_per_component(docs, shingle_words=3, max_bits=2)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets replaced by a placeholder."""
    return redact_secrets(docs, false_discoveries=0.05)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A calibrated draw of 95 % of the tokens that lifts small sources, languages and topics."""
    return sample_mixture(docs, temper=0.9, share=0.95)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return encode_pieces(docs, piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name)
    return docs
