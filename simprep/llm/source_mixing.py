"""Sampling a corpus to target shares of its sources, languages and topics.

Iterative proportional fitting ("raking") scales the token weights of the corpus until
their sums match the targets of each margin in turn. It runs on the cells of the corpus, one
row per combination of margin values, so its cost does not depend on the number of
documents. A cell's weight never exceeds its tokens; the ratio of the two is the probability
with which its documents are drawn.

Topics are learned from the words of all documents. A word that tells of a topic comes back
within a text: held by its first half, it is far likelier in the second. The words for which
this holds most name the topics of a language, and a text belongs to the most telling of them
that it holds. Topics are balanced within their language, so both margins can be met at once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simprep.session import stage_table

#: Topic of the texts that hold no topic word.
OTHER_TOPIC = "other"
#: Words in both halves of a larger part of a language's texts belong to the language, not to a topic.
COMMON = 0.1
#: Stands for a null margin value.
UNKNOWN = "(unknown)"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is named."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _of_halves(text: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of an array with the words (runs of letters, lower-case) of both halves of a text."""

    def halves(words: Column) -> Column:
        middle = F.ceil(F.size(words) / 2).cast("int")
        return _let(F.array(F.slice(words, F.lit(1), middle), F.slice(words, middle + 1, F.size(words))), use)

    return _let(F.split(F.lower(text), r"[^\p{L}\p{M}]+"), halves)


def topic_words(texts: DataFrame, topics: int) -> DataFrame:
    """``language, listed``: up to ``topics`` words for each language, the most telling first.

    ``texts`` has ``language`` and ``text``. Words are chosen by what their presence in one
    half of a text says about the other half, summed over all texts, and listed by what it
    says in a single text.
    """

    def first_half(halves: Column) -> Column:
        """Its distinct words, those that come back in the second half in front."""
        return _let(
            F.array_intersect(halves[0], halves[1]),
            lambda again: F.struct(F.size(again).alias("n"), F.concat(again, F.array_except(halves[0], again)).alias("words")),
        )

    held = (
        texts.select("language", _of_halves(F.col("text"), first_half).alias("half"))
        .select("language", F.col("half.n").alias("n_again"), F.posexplode("half.words"))
        .groupBy("language", F.col("col").alias("word"))
        .agg(F.count("*").alias("first"), F.count_if(F.col("pos") < F.col("n_again")).alias("both"))
        .where("both > 1 and length(word) > 1")
    )
    sizes = texts.groupBy("language").agg(F.count("*").alias("texts"))
    lift = F.log(F.col("texts") * F.col("both") / F.col("first") / F.col("first"))
    best = Window.partitionBy("language").orderBy(F.desc(F.col("both") * F.col("lift")), "word")
    return (
        held.join(F.broadcast(sizes), "language")
        .where(F.col("both") <= COMMON * F.col("texts"))
        .withColumn("lift", lift)
        .where("lift > 0")
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= topics)
        .groupBy("language")
        .agg(F.array_sort(F.collect_list(F.struct((-F.col("lift")).alias("order"), "word")))["word"].alias("listed"))
    )


def topic_of(text: Column, listed: Column) -> Column:
    """The first listed word in both halves of a text, else the first in any place."""

    def found(held: Column) -> Column:
        anywhere = F.array_intersect(listed, F.concat(held[0], held[1]))
        return F.coalesce(F.get(F.array_intersect(held[0], held[1]), F.lit(0)), F.get(anywhere, F.lit(0)))

    held = _of_halves(text, lambda halves: _let(F.transform(halves, lambda half: F.array_intersect(listed, half)), found))
    return F.coalesce(held, F.lit(OTHER_TOPIC))


def tempered_targets(cells: DataFrame, margin: str, temper: float, budget: float) -> DataFrame:
    """``margin, target``: shares in proportion to ``tokens ** temper``, ``budget`` in all.

    A temper below 1 lifts small values.
    """
    there = cells.groupBy(margin).agg(F.sum("tokens").cast("double").alias("there"))
    return _shared_out(there.withColumn("wish", F.pow("there", F.lit(temper))), margin, budget)


def stated_targets(cells: DataFrame, margin: str, weights: DataFrame, budget: float) -> DataFrame:
    """``margin, target``: shares in proportion to the ``weight`` of each ``value``, ``budget`` in all.

    A value without a weight gets nothing. Weights of a repeated value add up.
    """
    there = cells.groupBy(margin).agg(F.sum("tokens").cast("double").alias("there"))
    wishes = weights.groupBy(F.coalesce(F.col("value").cast("string"), F.lit(UNKNOWN)).alias(margin)).agg(
        F.sum("weight").cast("double").alias("wish")
    )
    return _shared_out(there.join(wishes, margin, "left").fillna(0.0, ["wish"]), margin, budget)


def _shared_out(sums: DataFrame, margin: str, budget: float) -> DataFrame:
    """``budget`` dealt in proportion to ``wish``.

    No target exceeds the tokens ``there``; what a value cannot give is shared among the others.
    """
    sums = sums.checkpoint()
    scale = 0.0
    while True:
        used_up = F.col("wish") * scale >= F.col("there")
        given, wished = sums.agg(
            F.sum(F.when(used_up, F.col("there")).otherwise(0.0)), F.sum(F.when(~used_up, F.col("wish")))
        ).first()
        if not wished or (budget - given) / wished <= scale * (1 + 1e-9):
            return sums.select(margin, F.least("there", F.col("wish") * scale).alias("target"))
        scale = (budget - given) / wished


def targets_within(cells: DataFrame, margin: str, outer: str, outer_targets: DataFrame, temper: float) -> DataFrame:
    """``margin, target`` like ``tempered_targets``, with the target of each ``outer`` value as budget.

    Each value of ``margin`` occurs with one value of ``outer`` only.
    """
    up = Window.partitionBy(outer).orderBy("there", margin)
    before, rest = up.rowsBetween(Window.unboundedPreceding, -1), up.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("target") - F.coalesce(F.sum("there").over(before), F.lit(0.0))
    # Small values run out first. The scale rises with each one that does and falls afterwards.
    return (
        cells.groupBy(outer, margin)
        .agg(F.sum("tokens").cast("double").alias("there"))
        .join(outer_targets, outer)
        .withColumn("wish", F.pow("there", F.lit(temper)))
        .withColumn("scale", F.try_divide(left, F.sum("wish").over(rest)))
        .withColumn("scale", F.coalesce(F.max("scale").over(Window.partitionBy(outer)), F.lit(0.0)))
        .select(margin, F.least("there", F.col("wish") * F.col("scale")).alias("target"))
    )


def rake(
    cells: DataFrame, targets: Mapping[str, DataFrame], tolerance: float = 0.001, max_sweeps: int = 12
) -> DataFrame:
    """``cells`` (margin columns and ``tokens``) with the fitted ``weight`` and each margin's fit.

    ``<margin>_fit`` is the part of its target that the cell's value reached; 1 is an exact fit,
    and null stands for a target of 0.

    ``targets`` has a table ``margin, target`` for each margin. A sweep scales the weights to
    every margin once. Sweeps end when no margin sum was off by more than ``tolerance`` of its
    target, or after ``max_sweeps``: targets that contradict each other have no exact fit.
    """
    weighted = cells.withColumn("weight", F.col("tokens").cast("double"))
    for margin, target in targets.items():
        weighted = weighted.join(target.withColumnRenamed("target", f"{margin}_target"), margin, "left")
    weighted = weighted.checkpoint()
    for _ in range(max_sweeps):
        swept = weighted.withColumn("off", F.lit(0.0))
        for margin in targets:
            goal, reached = F.coalesce(f"{margin}_target", F.lit(0.0)), F.sum("weight").over(Window.partitionBy(margin))
            swept = swept.withColumn("factor", F.when(reached > 0, goal / reached).otherwise(1.0))
            swept = swept.withColumn("weight", F.least(F.col("tokens").cast("double"), F.col("weight") * F.col("factor")))
            swept = swept.withColumn("off", F.greatest("off", F.abs(F.col("factor") - 1)))
        swept = swept.checkpoint()
        weighted = swept.drop("factor", "off")
        if (swept.agg(F.max("off")).first()[0] or 0.0) <= tolerance:
            break
    fits = [
        F.try_divide(F.sum("weight").over(Window.partitionBy(m)), F.col(f"{m}_target")).alias(f"{m}_fit") for m in targets
    ]
    return weighted.select(*cells.columns, "weight", *fits)


def _described(
    documents: DataFrame, topics: int, id_col: str, text_col: str, source_col: str, language_col: str, topic_col: str | None
) -> DataFrame:
    """Every row as ``row`` with its id, margin values and number of words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    language = F.coalesce(F.col(language_col).cast("string"), F.lit(UNKNOWN))
    given = F.lit(None) if topic_col is None else F.coalesce(F.col(topic_col).cast("string"), F.lit(UNKNOWN))
    rows = documents.select(
        F.struct("*").alias("row"),
        F.col(id_col).alias("id"),
        F.coalesce(F.col(source_col).cast("string"), F.lit(UNKNOWN)).alias("source"),
        language.alias("language"),
        given.alias("topic"),
        text.alias("text"),
    )
    tokens = F.regexp_count("text", F.lit(r"\S+")).cast("long").alias("tokens")
    if topic_col is not None:
        return rows.select("row", "id", "source", "language", "topic", tokens)
    # Stored, the words are counted once for all that reads them.
    listed = stage_table(topic_words(documents.select(language.alias("language"), text.alias("text")), topics), "topics")
    return rows.join(F.broadcast(listed), "language", "left").select(
        "row",
        "id",
        "source",
        "language",
        F.concat_ws("/", "language", topic_of(F.col("text"), F.col("listed"))).alias("topic"),
        tokens,
    )


def _drawn(
    documents: DataFrame,
    whole: bool,
    temper: float,
    share: float,
    seed: int,
    topics: int,
    id_col: str,
    text_col: str,
    source_col: str,
    language_col: str,
    topic_col: str | None,
    weights: Mapping[str, DataFrame] | None,
) -> DataFrame:
    margins = ["source", "language", "topic"]
    rows = _described(documents, topics, id_col, text_col, source_col, language_col, topic_col)
    # Stored, since the texts are needed only once for the margin values.
    rows = stage_table(rows if whole else rows.drop("row"), "described")
    cells = rows.groupBy(*margins).agg(F.sum("tokens").alias("tokens")).checkpoint()
    budget = share * float(cells.agg(F.sum("tokens")).first()[0] or 0)
    weights = weights or {}
    if unknown := set(weights) - set(margins):
        raise ValueError(f"weights name no margin: {sorted(unknown)}; there are {margins}")

    def target(margin: str) -> DataFrame:
        if margin in weights:
            return stated_targets(cells, margin, weights[margin], budget)
        return tempered_targets(cells, margin, temper, budget)

    targets = {m: target(m) for m in ("source", "language")}
    if topic_col is None and "topic" not in weights:
        targets["topic"] = targets_within(cells, "topic", "language", targets["language"], temper)
    else:
        targets["topic"] = target("topic")
    fitted = rake(cells, targets)
    # Stored, the cells have a known size, by which Spark chooses the join with the documents.
    fitted = stage_table(
        fitted.select(
            *margins,
            F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(0.0).alias("probability"),
            *[f"{m}_fit" for m in margins],
        ),
        "mixture",
    )
    draw = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 32)) / float(1 << 32)
    return rows.join(fitted, margins).select(
        "*", (F.col("tokens") * F.col("probability")).alias("weight"), (draw < F.col("probability")).alias("selected")
    )


def mix_sources(
    documents: DataFrame,
    temper: float = 0.8,
    share: float = 0.8,
    seed: int = 0,
    topics: int = 32,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    language_col: str = "lang",
    topic_col: str | None = None,
    weights: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Draw documents so that sources, languages and topics reach their target token shares.

    ``weights`` states targets: for ``source``, ``language`` or ``topic`` a table ``value, weight``
    whose weights count in proportion; values it leaves out are not drawn. A margin without a
    table gets tempered shares. ``topic_col`` names a column with topics; without one they are
    learned.

    The drawn documents hold about ``share`` of all tokens (words). Returns one row per input
    row: the id, ``source``, ``language``, ``topic``, ``tokens``, ``weight`` (expected tokens
    in the sample), ``probability``, ``selected``, and ``source_fit``, ``language_fit`` and
    ``topic_fit``: the part of its target that the row's source, language and topic reached. It
    stays off 1 where targets contradict each other. The draw depends only on id and seed.
    ``topics`` is the number of topics learned for each language; a topic is written as
    ``language/word``.

    Null sources and languages form a value of their own. Null and empty texts have no
    tokens and share the probability of their cell, which is 0 if the cell has no tokens.
    Repeated rows are drawn together. No rows give an empty result.
    """
    drawn = _drawn(documents, False, temper, share, seed, topics, id_col, text_col, source_col, language_col, topic_col, weights)
    return drawn.select(
        F.col("id").alias(id_col), "source", "language", "topic", "tokens", "weight", "probability", "selected",
        "source_fit", "language_fit", "topic_fit",
    )


def sample_mixture(
    documents: DataFrame,
    temper: float = 0.8,
    share: float = 0.8,
    seed: int = 0,
    topics: int = 32,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    language_col: str = "lang",
    topic_col: str | None = None,
    weights: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """The rows of ``documents`` that ``mix_sources`` selects, with all their columns."""
    drawn = _drawn(documents, True, temper, share, seed, topics, id_col, text_col, source_col, language_col, topic_col, weights)
    return drawn.where("selected").select("row.*")
