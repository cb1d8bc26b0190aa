"""Toxicity scores from labelled documents, kept neutral towards named groups.

A logistic model over the words of a text and their beginnings learns which of them mark a
toxic document. Labelled sentences that name a group of people are repeated with the name of
another such group, and the fit penalises every change of score between the two. The model
thus cannot blame a group's name for the company it keeps in the training data, and neutral
mentions are left alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simprep.session import stage_table

#: Names that may take each other's place in a sentence.
IDENTITY_TERMS: Sequence[Sequence[str]] = (
    ("women", "men"),
    ("woman", "man"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("black", "white", "asian", "latino", "arab"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "deaf", "blind", "autistic"),
)
#: Beginnings of a word, in characters, that count as features beside the word itself.
BEGINNINGS = (4, 5, 6)
#: Largest number of features, and the likelihood-ratio statistic that one must reach.
MOST_FEATURES, LEAST_EVIDENCE = 1_000, 25.0
#: Strengths of the penalties on weights and on changed scores.
RIDGE, COUNTERFACTUAL = 0.0001, 10.0
REMEMBERED = 400_000
_WORD = re.compile(r"[^\W\d_]+")
_SENTENCE = re.compile(r"[^.!?\n]+")


def word_features(token: str) -> set[str]:
    """The words in a token, and their beginnings marked with a hyphen."""
    found = set()
    for word in _WORD.findall(token.lower()):
        found.add(word)
        found.update(word[:n] + "-" for n in BEGINNINGS if len(word) >= n)
    return found


def named_terms(text: str, terms: frozenset[str]) -> list[str]:
    """The identity terms of each sentence, one entry per sentence and term."""
    lowered = text.lower()
    if not any(t in lowered for t in terms):
        return []
    return [t for s in _SENTENCE.findall(lowered) for t in set(_WORD.findall(s)) & terms]


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def scorer(self) -> Scorer:
        return Scorer(self)


class Scorer:
    """Scores texts one after another and remembers what each token holds."""

    def __init__(self, model: ToxicityModel) -> None:
        self.model = model
        self.known: dict[str, tuple[str, ...]] = {}

    def score(self, text: str | None) -> float:
        known, weights = self.known, self.model.weights
        held: set[str] = set()
        for token in set((text or "").split()):
            features = known.get(token)
            if features is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                features = known[token] = tuple(f for f in word_features(token) if f in weights)
            held.update(features)
        return float(1 / (1 + np.exp(-np.clip(self.model.bias + sum(weights[f] for f in sorted(held)), -500, 500))))


def fit(rows: np.ndarray, toxic: np.ndarray, importance: np.ndarray, swaps: np.ndarray) -> np.ndarray:
    """Weights and a bias (last) that minimise logistic loss, ridge and counterfactual penalty.

    Each row of ``swaps`` is the change of features that one kind of swap makes, scaled by the
    square root of its share among the swaps. Newton's method with halved steps.
    """
    data = np.hstack([rows, np.ones((len(rows), 1))])
    penalty = RIDGE * np.eye(data.shape[1])
    penalty[-1, -1] = 1e-6
    penalty[:-1, :-1] += COUNTERFACTUAL * swaps.T @ swaps
    importance = importance / importance.sum()

    def loss(w: np.ndarray) -> float:
        margin = data @ w
        return float(importance @ (np.logaddexp(0, margin) - toxic * margin) + w @ penalty @ w / 2)

    weights = np.zeros(data.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(data @ weights, -500, 500)))
        gradient = data.T @ (importance * (p - toxic)) + penalty @ weights
        curvature = (data * (importance * p * (1 - p))[:, None]).T @ data + penalty
        step = np.linalg.solve(curvature, gradient)
        size, now = 1.0, loss(weights)
        while size > 1e-4 and loss(weights - size * step) > now:
            size /= 2
        weights = weights - size * step
        if np.abs(size * step).max() < 1e-6:
            break
    return weights


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    per_class: int = 4_000,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit the model on about ``per_class`` documents of each label.

    Rows are drawn by a hash of their id and weighted back to the full counts. Null labels
    and null texts teach nothing. With fewer than two labels every text scores 0.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")
    )
    counts = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return ToxicityModel({}, -500.0)
    share = F.when(F.col("toxic") == 1, min(1.0, per_class / counts[1])).otherwise(min(1.0, per_class / counts[0]))
    drawn = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 32)) / float(1 << 32) < share)
    terms = frozenset(t for group in identity_terms for t in group)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, named = [], []
            for text in batch.column("text").to_pylist():
                features.append(sorted(set().union(*map(word_features, set(text.split())))))
                named.append(named_terms(text, terms))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("toxic"),
                    pa.array(features, pa.list_(pa.string())),
                    pa.array(named, pa.list_(pa.string())),
                ],
                names=["toxic", "features", "named"],
            )

    texts = documents.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # About two times per_class short rows.
    sample = stage_table(
        texts.join(F.broadcast(drawn), "id")
        .select("toxic", "text")
        .mapInArrow(describe, "toxic int, features array<string>, named array<string>"),
        "toxicity-sample",
    )
    totals = {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return ToxicityModel({}, -500.0)
    vocabulary = _telling_features(sample, totals)
    place = {f: i for i, f in enumerate(vocabulary)}
    listed = F.array(*[F.lit(f) for f in vocabulary]).cast("array<string>")
    found = sample.select("toxic", F.array_intersect("features", listed).alias("features"), "named").collect()

    rows = np.zeros((len(found), len(vocabulary)))
    for i, row in enumerate(found):
        rows[i, [place[f] for f in row.features]] = 1
    toxic = np.array([r.toxic for r in found], float)
    importance = np.where(toxic == 1, counts[1] / totals[1], counts[0] / totals[0])
    swaps = _swaps(Counter(t for r in found for t in r.named), identity_terms, place)
    weights = fit(rows, toxic, importance, swaps)
    return ToxicityModel(dict(zip(vocabulary, weights[:-1].tolist(), strict=True)), float(weights[-1]))


def _telling_features(sample: DataFrame, totals: dict[int, int]) -> list[str]:
    """The features whose presence depends most on the label, by the likelihood-ratio test."""
    held = sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.sum("toxic").cast("double").alias("bad"), F.sum(1 - F.col("toxic")).cast("double").alias("good")
    )
    rows, bad, good = float(totals[0] + totals[1]), float(totals[1]), float(totals[0])
    both = F.col("bad") + F.col("good")
    cells = (
        (F.col("bad"), both * bad / rows),
        (F.col("good"), both * good / rows),
        (bad - F.col("bad"), (rows - both) * bad / rows),
        (good - F.col("good"), (rows - both) * good / rows),
    )
    evidence = sum((F.when(n > 0, 2 * n * F.log(n / expected)).otherwise(0.0) for n, expected in cells), F.lit(0.0))
    best = (
        held.select("feature", evidence.alias("evidence"))
        .where(F.col("evidence") >= LEAST_EVIDENCE)
        .orderBy(F.desc("evidence"), "feature")
        .limit(MOST_FEATURES)
    )
    return sorted(r.feature for r in best.collect())


def _swaps(named: Counter[str], identity_terms: Sequence[Sequence[str]], place: dict[str, int]) -> np.ndarray:
    """One row for each term and its replacement, weighted by the sentences with the term."""
    changes = []
    total = sum(named.values())
    for group in identity_terms:
        for term in group:
            for other in group:
                if term == other or not named[term]:
                    continue
                change = np.zeros(len(place))
                for features, sign in ((word_features(term), -1), (word_features(other), 1)):
                    for feature in features & place.keys():
                        change[place[feature]] += sign
                changes.append(change * np.sqrt(named[term] / total / (len(group) - 1)))
    return np.array(changes).reshape(len(changes), len(place))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) of every whole text.

    Null and empty texts get the score of a text without telling words. Repeated rows and
    null ids are kept as they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.scorer()
        for batch in batches:
            scores = np.array([scorer.score(t.as_py()) for t in batch.column("text")])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32))],
                names=["id", "score", "predicted"],
            )

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, score double, predicted int").withColumnRenamed("id", id_col)


def reject_toxic(documents: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``documents`` without the rows that the model predicts to be toxic; all columns stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.scorer()
        for batch in batches:
            yield batch.filter(pa.array([scorer.score(t.as_py()) < 0.5 for t in batch.column(text_col)], pa.bool_()))

    return documents.mapInArrow(run, documents.schema)
