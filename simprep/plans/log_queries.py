"""Queries over the purchase-line log, each a function of ``(spark, data_dir)``.

``data_dir`` holds one Parquet dataset per table; the log is ``txn_lines``. Lines are
valid when the invoice id is 1 to 18 digits and the date has a digit year field; a
basket is the set of distinct non-empty item names of one (year, invoice). Unless
stated otherwise the threshold is 0.5.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simprep.functions.setsim import required_overlap as overlap_bound
from simprep.functions.setsim import prefix_length as prefix_bound
from simprep.functions.setsim import tau_fraction
from simprep.operators import baskets as B
from simprep.operators import similarity as S
from simprep.operators import transactions as T
from simprep.operators.components import connected_components
from simprep.operators.minhash import minhash_similarity_join as minhash_join
from simprep.operators.ordering import global_row_number
from simprep.operators.repair import repair_log
from simprep.plans.similarity_job import similarity_job as run_similarity_job
from simprep.plans.tables import table_path, transaction_log
from simprep.plans.upsert import apply_pair_changes, pair_changes
from simprep.session import fresh_path, stage_table
from simprep.sources import text
from simprep.sources.transactions import write_transactions_csv

TAU = 0.5


# ---- lines -------------------------------------------------------------------------


def scan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line with its five fields as delivered (headers and repeats too)."""
    return transaction_log(spark, data_dir)


def valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, year, name`` for each readable line, repeats kept."""
    return T.project_transactions(transaction_log(spark, data_dir), on_bad="drop")


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable lines with their reason, written to a quarantine table and read back."""
    bad = T.quarantine_bad_lines(transaction_log(spark, data_dir, with_landing=True))
    path = fresh_path(spark, "quarantine")
    bad.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def date_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct date text with the year read from it."""
    return T.date_years(transaction_log(spark, data_dir))


def late_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per invoice year, valid lines and those landed after the year ended (UTC)."""
    return T.late_line_counts(transaction_log(spark, data_dir, with_landing=True))


def multi_year_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices whose lines span several years, so they form several baskets."""
    return T.multi_year_ids(valid_lines(spark, data_dir))


# ---- baskets and the item dictionary -------------------------------------------------


def log_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """``year, id, items, n`` per (year, invoice), empty baskets included."""
    return B.build_baskets(valid_lines(spark, data_dir))


def item_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.item_frequencies(log_baskets(spark, data_dir))


def approx_item_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.approx_item_frequencies(valid_lines(spark, data_dir))


def rank_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.rank_items(item_frequencies(spark, data_dir))


def encoded_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """``year, id, tokens, n``: non-empty baskets as ascending item ranks."""
    return S.encode_for_join(log_baskets(spark, data_dir)).select("year", "id", "tokens", "n")


def top_items_by_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 items in most baskets, with their share of non-empty baskets."""
    baskets = log_baskets(spark, data_dir)
    non_empty = baskets.where(F.col("n") >= 1).count()
    return B.top_items(B.item_frequencies(baskets), non_empty, k=20)


def basket_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.basket_size_quantiles(log_baskets(spark, data_dir))


# ---- the join, step by step ------------------------------------------------------------


def prefix_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    p, q = tau_fraction(TAU)
    return encoded_baskets(spark, data_dir).select(
        "year", "id", "n", prefix_bound(F.col("n"), p, q).alias("prefix_len")
    )


def prefix_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.prefix_postings(encoded_baskets(spark, data_dir), TAU).select(
        "year", "id", "n", "pos", "token"
    )


def required_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two present basket sizes ``n1 <= n2``, the overlap they need at 0.5.

    The distinct sizes are few (at most the largest basket), so they are gathered into
    one sorted array and each size is paired with the sizes not below it.
    """
    p, q = tau_fraction(TAU)
    sizes = encoded_baskets(spark, data_dir).select(F.col("n").alias("n1")).distinct()
    all_sizes = sizes.agg(F.array_sort(F.collect_list("n1")).alias("sizes"))
    pairs = sizes.crossJoin(F.broadcast(all_sizes)).select(
        "n1", F.explode(F.filter("sizes", lambda x: x >= F.col("n1"))).alias("n2")
    )
    return pairs.select(
        "n1", "n2", overlap_bound(F.col("n1"), F.col("n2"), p, q).alias("overlap")
    )


def _symmetric_candidates(
    spark: SparkSession, data_dir: str, length_filter: bool = True, position_filter: bool = True
) -> DataFrame:
    return _candidates(encoded_baskets(spark, data_dir), length_filter, position_filter)


def _candidates(
    encoded: DataFrame, length_filter: bool = True, position_filter: bool = True, sets: bool = False
) -> DataFrame:
    postings = S.prefix_postings(encoded, TAU, heads=True, sets=sets)
    return S.candidate_pairs(
        postings,
        TAU,
        long=S.long_lists(postings),
        length_filter=length_filter,
        position_filter=position_filter,
    )


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-year basket pairs sharing a prefix item that pass length and position tests."""
    return _symmetric_candidates(spark, data_dir).select(
        "year1", "id1", "n1", "year2", "id2", "n2"
    )


def cross_group_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _symmetric_candidates(spark, data_dir).select("year1", "id1", "year2", "id2")


def length_filtered_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return candidate_pairs(spark, data_dir)


def position_filtered_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _symmetric_candidates(spark, data_dir, length_filter=False).select(
        "year1", "id1", "n1", "year2", "id2", "n2"
    )


def scored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate pair with its overlap, union size and Jaccard score."""
    return S.score_pairs(_candidates(encoded_baskets(spark, data_dir), sets=True)).select(
        "year1", "id1", "year2", "id2", "overlap", "union_size", "sim"
    )


def threshold_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _basket_pairs(spark, data_dir).select("year1", "id1", "year2", "id2", "sim")


def _basket_pairs(spark: SparkSession, data_dir: str, tau: float = TAU) -> DataFrame:
    return S.similar_basket_pairs(encoded_baskets(spark, data_dir), tau)


def oriented_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.orient_pairs(_basket_pairs(spark, data_dir)).select(
        "id1", "year1", "id2", "year2", "sim"
    )


def similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-year invoice pairs at Jaccard >= 0.5, best score per id pair."""
    return S.similarity_join(log_baskets(spark, data_dir), TAU)


def similarity_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice pairs at Jaccard >= 0.5 over all their lines, years ignored."""
    baskets = B.build_baskets(valid_lines(spark, data_dir), group_col=None)
    return S.similarity_join(baskets, TAU, group_col=None)


# ---- output -----------------------------------------------------------------------------


def sorted_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined pairs with ``seq``, their position in numeric (id1, id2) order."""
    return global_row_number(similarity_join(spark, data_dir), ["id1", "id2"], name="seq").select(
        "seq", "id1", "id2", "sim"
    )


def formatted_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.format_pairs(similarity_join(spark, data_dir))


def written_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pair lines as text part files, then read them back in order."""
    path = fresh_path(spark, "pairs-text")
    text.write_pairs_text(similarity_join(spark, data_dir), path)
    return text.read_text_lines(spark, path)


def similarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole job on the landed log and return the written lines."""
    out = fresh_path(spark, "similarity-job")
    report = run_similarity_job(
        spark,
        table_path(data_dir, "txn_lines"),
        out,
        TAU,
        fmt="parquet",
        on_bad="drop",
        quarantine_path=fresh_path(spark, "similarity-job-quarantine"),
    )
    return text.read_text_lines(spark, report.output_path).orderBy("seq").select("value")


# ---- analyses built on the join -----------------------------------------------------------


def pair_counts_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair counts at 0.3, 0.5, 0.8 and 1.0 from one join at the lowest threshold.

    An id pair qualifies at ``t`` exactly when its best score reaches ``t``, so one
    join at 0.3 answers every higher threshold.
    """
    thresholds = [0.3, 0.5, 0.8, 1.0]
    return S.count_pairs(S.similar_classes(log_baskets(spark, data_dir), min(thresholds)), thresholds)


def similar_pairs_with_shared_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each joined pair with the years of its best basket pair and the items they share.

    Among equal best scores the smallest ``year1``, then ``year2``, is taken. The item
    names come from joining the two chosen baskets back in, for result rows only.
    """
    baskets = stage_table(log_baskets(spark, data_dir), "baskets")
    encoded = S.encode_for_join(baskets)
    pairs = S.similar_basket_pairs(encoded, TAU)
    best = pairs.groupBy("id1", "id2").agg(
        F.min_by(
            F.struct("sim", "year1", "year2"),
            F.struct((-F.col("sim")).alias("k"), F.col("year1"), F.col("year2")),
        ).alias("best")
    ).select("id1", "id2", "best.year1", "best.year2", "best.sim")
    left = baskets.select(F.col("year").alias("year1"), F.col("id").alias("id1"), F.col("items").alias("items1"))
    right = baskets.select(F.col("year").alias("year2"), F.col("id").alias("id2"), F.col("items").alias("items2"))
    joined = best.join(left, ["year1", "id1"]).join(right, ["year2", "id2"])
    shared = F.array_sort(F.array_intersect("items1", "items2"))
    return joined.select(
        "id1", "id2", "year1", "year2", "sim",
        F.size(shared).cast("int").alias("n_shared"), shared.alias("shared"),
    )


def similarity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of near-repeat invoices: components of the pair graph at 0.8."""
    similar = S.similar_classes(log_baskets(spark, data_dir), 0.8)
    return connected_components(S.cluster_links(similar), "id1", "id2")


def item_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item pairs that share more baskets than their frequencies predict."""
    return B.item_pair_lift(log_baskets(spark, data_dir))


def item_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item names that the join tells apart although they are written nearly alike."""
    return B.item_name_variants(stage_table(item_frequencies(spark, data_dir), "item-frequencies"))


def repair_transaction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with readable dates and one name per item, also written as CSV deliveries."""
    log = stage_table(transaction_log(spark, data_dir), "log-lines")
    repaired = stage_table(repair_log(log), "repaired-log")
    write_transactions_csv(repaired, fresh_path(spark, "repaired-deliveries"))
    return repaired


def suggest_missing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that an invoice lacks and similar invoices of other years hold.

    Invoices with the same baskets lack the same items, so these are found once for all of them.
    """
    similar = S.similar_classes(log_baskets(spark, data_dir), TAU)
    pairs = similar.pairs.select(F.col("class1").alias("id1"), F.col("class2").alias("id2"), "ids1", "ids2")
    missing = B.missing_items(stage_table(pairs, "pairs"), B.build_baskets(valid_lines(spark, data_dir), group_col=None))
    members = similar.members.select(F.col("class").alias("id"), F.col("id").alias("member"))
    return missing.join(members, "id", "left").select(F.coalesce("member", "id").alias("id"), "item", "n_partners", "share")


def year_to_year_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two years, the later year's baskets that repeat one of the earlier year."""
    encoded = encoded_baskets(spark, data_dir)
    pairs = S.similar_basket_pairs(encoded, TAU)
    first_is_later = F.col("year1") > F.col("year2")
    repeats = (
        pairs.select(
            F.least("year1", "year2").alias("year1"),
            F.greatest("year1", "year2").alias("year2"),
            F.when(first_is_later, F.col("id1")).otherwise(F.col("id2")).alias("id"),
        )
        .distinct()
        .groupBy("year1", "year2")
        .agg(F.count(F.lit(1)).alias("n_repeats"))
    )
    sizes = encoded.groupBy("year").agg(F.count(F.lit(1)).alias("n_baskets"))
    years = sizes.agg(F.collect_list("year").alias("years"))
    earlier = sizes.select(F.col("year").alias("year2"), "n_baskets", F.lit(1).alias("one")).join(
        years.withColumn("one", F.lit(1)), "one"
    )
    return (
        earlier.select("year2", "n_baskets", F.explode("years").alias("year1"))
        .where(F.col("year1") < F.col("year2"))
        .join(repeats, ["year1", "year2"], "left")
        .select(
            "year1",
            "year2",
            "n_baskets",
            F.coalesce("n_repeats", F.lit(0)).cast("bigint").alias("n_repeats"),
            (F.coalesce("n_repeats", F.lit(0)) / F.col("n_baskets")).alias("share"),
        )
    )


def minhash_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-year pairs found by MinHash banding; exact scores, approximate recall."""
    return minhash_join(log_baskets(spark, data_dir), TAU)


# The pair table is first built from lines landed before this instant.
UPSERT_CUTOFF = dt.datetime(2012, 7, 1, tzinfo=dt.timezone.utc)


def similarity_pairs_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes from the pair table of earlier lines to the one of all lines, applied.

    The pair table of lines landed before the cutoff is stored; the join over all
    lines is compared with it, the changes are written, and the stored table is
    upserted with them (the result equals the join over all lines).
    """
    landed = transaction_log(spark, data_dir, with_landing=True)
    early = landed.where(F.col("ingested_at") < F.lit(UPSERT_CUTOFF))

    def join_of(log: DataFrame) -> DataFrame:
        lines = T.project_transactions(log, on_bad="drop")
        return S.similarity_join(B.build_baskets(lines), TAU)

    table = fresh_path(spark, "pair-table")
    join_of(early).write.mode("errorifexists").parquet(f"{table}/v1")
    stored = spark.read.parquet(f"{table}/v1")
    current = join_of(landed)
    changes_path = f"{table}/changes-v2"
    pair_changes(stored, current).write.mode("errorifexists").parquet(changes_path)
    changes = spark.read.parquet(changes_path)
    apply_pair_changes(stored, changes).write.mode("errorifexists").parquet(f"{table}/v2")
    return changes
