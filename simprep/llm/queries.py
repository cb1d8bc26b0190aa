"""The corpus operators with production settings, each over its whole table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simprep.llm.balanced_sharding import shard_documents
from simprep.llm.filter_audit import TEXT_FILTERS, audit_orders, text_failures
from simprep.llm.language_id import identify_languages
from simprep.llm.merge_counting import count_tokens
from simprep.llm.minhash_dedup import minhash_components
from simprep.llm.piece_encoding import decode_pieces, encode_pieces
from simprep.llm.quantised_search import quantised_search
from simprep.llm.secret_scan import scan_secrets
from simprep.llm.simhash_dedup import simhash_components
from simprep.llm.source_mixing import mix_sources
from simprep.llm.threshold_search import threshold_search
from simprep.llm.toxicity import score_toxicity, train_toxicity_model
from simprep.plans.tables import read_table


def piece_model() -> str:
    """The 32,000-piece BPE model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def in_fold(fold: int, folds: int) -> Column:
    """Documents of one fold: the CRC-32 of their id, written as text, leaves ``fold``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold


def highest_integer_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best integer inner products of every 50th vector, against all vectors."""
    return threshold_search(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every 20th vector, against all vectors."""
    return quantised_search(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and which documents exceed 4,096."""
    return count_tokens(read_table(spark, data_dir, "documents"), piece_model(), max_tokens=4_096)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash over 3-word shingles, documents linked at 2 or fewer differing bits."""
    return simhash_components(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)


def overlapping_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose sets of 2-word shingles have a Jaccard similarity of 0.8 or more."""
    return minhash_components(read_table(spark, data_dir, "documents"), shingle_words=2, percent=80)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove per language, at each step of each of their orders."""
    documents, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    return audit_orders(text_failures(documents, labels), TEXT_FILTERS)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: fixed patterns, and tokens that pass as random."""
    return scan_secrets(read_table(spark, data_dir, "documents"), false_discoveries=0.05)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in one of 8 shards of equal size, equal texts together."""
    return shard_documents(read_table(spark, data_dir, "documents"), shards=8)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calibrated draw of documents over sources, languages and topics."""
    return mix_sources(read_table(spark, data_dir, "documents"), temper=0.8, share=0.8)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and the text that they decode to."""
    return decode_pieces(encode_pieces(read_table(spark, data_dir, "documents"), piece_model()), piece_model())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    return identify_languages(read_table(spark, data_dir, "documents"), held_out=in_fold(2, 4))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of four of five folds."""
    documents, held_out = read_table(spark, data_dir, "documents"), in_fold(0, 5)
    labels = read_table(spark, data_dir, "labels")
    model = train_toxicity_model(documents, labels.where(~held_out))
    return score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
