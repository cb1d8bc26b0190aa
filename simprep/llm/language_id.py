"""Language identification in two steps: the language family, then the language within it.

Texts become hashed counts of one to three characters. Linear support vector machines
separate every pair of families, and within each family every pair of languages, so close
relatives are told apart by a model that has seen nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ISO 639-1 codes by family. A language that is not listed is a family of its own.
FAMILIES: Mapping[str, Sequence[str]] = {
    "germanic": ("en", "de", "nl", "af", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ca", "gl", "ro"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl", "mk"),
    "baltic": ("lt", "lv"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz"),
    "semitic": ("ar", "he", "mt", "am"),
    "indic": ("hi", "bn", "ur", "mr", "pa", "gu", "ne"),
}
UNDETERMINED = "und"
FEATURES = 2_048
EPOCHS, COST = 25, 10.0


def features(text: str) -> np.ndarray:
    """Unit vector of hashed character 1- to 3-grams and a constant; case and signs do not matter."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    # Everything below "a" and the signs between "z" and the accented letters read as a space.
    codes = np.where((codes < 97) | ((codes > 122) & (codes < 0xAA)), 32, codes)
    codes = np.concatenate([[32], codes, [32]]).astype(np.uint64)
    counts = np.zeros(FEATURES)
    gram = np.zeros(len(codes), np.uint64)
    for length in (1, 2, 3):
        gram = gram[: len(codes) - length + 1] * np.uint64(0x110000) + codes[length - 1 :] + np.uint64(1)
        bucket = (gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(53)
        counts += np.bincount(bucket.astype(np.int64), minlength=FEATURES)
    counts = np.sqrt(counts)
    return np.append(counts / np.linalg.norm(counts), 1.0).astype(np.float32)


def train_svm(rows: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Weights of a linear SVM with squared hinge loss, by dual coordinate descent."""
    signs = np.where(positive, 1.0, -1.0)
    slack = 1 / (2 * COST)
    norms = (rows.astype(np.float64) ** 2).sum(axis=1) + slack
    alpha = np.zeros(len(rows))
    weights = np.zeros(rows.shape[1])
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            gradient = signs[i] * (rows[i] @ weights) - 1 + slack * alpha[i]
            new = max(alpha[i] - gradient / norms[i], 0.0)
            if new != alpha[i]:
                weights += (new - alpha[i]) * signs[i] * rows[i]
                alpha[i] = new
    return weights


@dataclass(frozen=True)
class OneVersusOne:
    """A duel for every pair of ``names``; the name with the best worst duel wins."""

    names: list[str]
    weights: np.ndarray

    def decide(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the winner and its worst margin, for each row."""
        worst = np.full((len(rows), len(self.names)), np.inf)
        margins = rows @ self.weights.T
        for duel, (a, b) in enumerate(combinations(range(len(self.names)), 2)):
            worst[:, a] = np.minimum(worst[:, a], margins[:, duel])
            worst[:, b] = np.minimum(worst[:, b], -margins[:, duel])
        winner = worst.argmax(axis=1)
        return winner, worst[np.arange(len(rows)), winner]


def one_versus_one(rows: np.ndarray, names: np.ndarray) -> OneVersusOne:
    listed = sorted(set(names.tolist()))
    weights = []
    for a, b in combinations(listed, 2):
        either = (names == a) | (names == b)
        weights.append(train_svm(rows[either], names[either] == a))
    return OneVersusOne(listed, np.array(weights).reshape(len(weights), rows.shape[1]))


@dataclass(frozen=True)
class LanguageModel:
    families: OneVersusOne
    languages: dict[str, OneVersusOne]

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and a score from 0 to 1."""
        found, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        at = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        if not at or not self.families.names:
            return found, scores
        rows = np.array([features(texts[i]) for i in at])
        family, margin = self.families.decide(rows)
        for number, name in enumerate(self.families.names):
            own = np.flatnonzero(family == number)
            if not len(own):
                continue
            duels = self.languages[name]
            language, inner = duels.decide(rows[own])
            # An only child has no duel to lose.
            score = 1 / (1 + np.exp(-2 * np.clip(np.minimum(margin[own], inner), -30, 30)))
            for i, which, value in zip(own, language, score, strict=True):
                found[at[i]] = duels.names[which]
                scores[at[i]] = value
        return found, scores


def train_language_model(
    documents: DataFrame,
    per_language: int = 800,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
) -> LanguageModel:
    """Fit the model on about ``per_language`` labelled rows of each language.

    Rows are drawn by a hash of their id. Null labels and texts without letters teach nothing.
    """
    labelled = documents.where(F.col(language_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(language_col).count().collect()}
    share = F.lit(0.0)
    for language, count in sorted(counts.items()):
        share = F.when(F.col(language_col) == language, min(1.0, per_language / count)).otherwise(share)
    drawn = labelled.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 32)) / float(1 << 32) < share)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            at = [i for i, t in enumerate(texts) if any(map(str.isalpha, t))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("language").take(pa.array(at, pa.int64())),
                    pa.array([features(texts[i]).tobytes() for i in at], pa.binary()),
                ],
                names=["language", "features"],
            )

    sample = drawn.select(F.col(language_col).alias("language"), F.col(text_col).alias("text"))
    rows = sorted(sample.mapInArrow(run, "language string, features binary").collect())
    names = np.array([r.language for r in rows], object)
    matrix = np.array([np.frombuffer(r.features, np.float32) for r in rows]).reshape(len(rows), FEATURES + 1)
    family_of = {code: family for family, codes in families.items() for code in codes}
    family = np.array([family_of.get(n, n) for n in names], object)
    return LanguageModel(
        one_versus_one(matrix, family),
        {f: one_versus_one(matrix[family == f], names[family == f]) for f in set(family.tolist())},
    )


def identify_languages(
    documents: DataFrame,
    held_out: Column,
    per_language: int = 800,
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
) -> DataFrame:
    """The language of every whole text, learned from the labelled rows that are not ``held_out``.

    Returns one row per input row: the id, ``held_out``, ``lang_pred`` and ``score`` from 0 to
    1. Null texts, texts without a letter, and all texts if nothing could be learned get
    ``und`` and 0. Repeated rows and null ids are kept as they are.
    """
    model = train_language_model(
        documents.where(~held_out), per_language, id_col=id_col, text_col=text_col, language_col=language_col
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = model.predict(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("held_out"), pa.array(found, pa.string()), pa.array(scores)],
                names=["id", "held_out", "lang_pred", "score"],
            )

    rows = documents.select(F.col(id_col).alias("id"), held_out.alias("held_out"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, held_out boolean, lang_pred string, score double").withColumnRenamed(
        "id", id_col
    )
