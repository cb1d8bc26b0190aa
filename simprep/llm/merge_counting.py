"""Subword token counts by merging batches of pre-tokens held as ragged arrays.

Byte-pair encoding joins, again and again, the adjacent pair of symbols that comes first in
the vocabulary's merge order. Here all distinct pre-tokens of a batch lie end to end in one
array of symbols, and every pass joins the lowest-ranked pair of each of them at once.
Pre-tokens without a joinable pair leave the batch with their number of symbols.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simprep.llm.piece_vocabulary import MARK, PieceVocabulary, load_vocabulary

NO_PAIR = np.iinfo(np.int32).max
#: Pre-tokens whose counts a task remembers before it starts afresh.
REMEMBERED = 400_000
#: Characters of text whose new pre-tokens are merged together.
CHARS_AT_ONCE = 4_000_000
_RUNS = re.compile(" ( *[^ ]*)")


def pretokens(text: str) -> list[str]:
    """Parts of ``text`` that never merge with each other.

    No piece has a space after another character, so a part begins at each run of spaces.
    The first space of a part is left out; SentencePiece puts one before the text.
    """
    if not text:
        return []
    text = text.replace(MARK, " ")
    if "  " in text or text[0] == " " or text[-1] == " ":
        return _RUNS.findall(" " + text)
    return text.split(" ")


class MergeTable:
    """Pair lookups and the merge passes for one vocabulary."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        known = {p: i for i, p in enumerate(vocabulary.pieces) if vocabulary.rank[i] >= 0}
        if any(MARK in p.lstrip(MARK) for p in known):
            raise ValueError("the vocabulary has pieces that span words")
        characters = {c for p in known for c in p} - known.keys()
        symbols = known | {c: len(vocabulary.pieces) + i for i, c in enumerate(sorted(characters))}
        #: One more symbol stands for all characters outside the vocabulary.
        self.size = len(vocabulary.pieces) + len(characters) + 1
        self.of_character = np.full(0x110000, self.size - 1, np.int32)
        for piece, symbol in symbols.items():
            if len(piece) == 1:
                self.of_character[ord(piece)] = symbol
        self.of_character[ord(" ")] = self.of_character[ord(MARK)]
        pairs = {
            symbols[p[:cut]] * self.size + symbols[p[cut:]]: i
            for p, i in known.items()
            for cut in range(1, len(p))
            if p[:cut] in symbols and p[cut:] in symbols
        }
        self.keys = np.array(sorted(pairs), np.int64)
        self.joined = np.array([pairs[k] for k in self.keys.tolist()], np.int32)
        self.ranks = vocabulary.rank[self.joined]
        # A character without a piece of its own falls back to one token per UTF-8 byte.
        code = np.arange(0x110000)
        width = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
        self.extra = np.where(self.of_character < len(vocabulary.pieces), 0, width - 1).astype(np.int32)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and joined symbol of each pair; ``NO_PAIR`` where the pair does not join."""
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        hit = self.keys[at] == key
        return np.where(hit, self.ranks[at], NO_PAIR), self.joined[at]

    def count(self, words: list[str]) -> np.ndarray:
        """Number of tokens of each pre-token."""
        if not words:
            return np.empty(0, np.int64)
        code = np.frombuffer((" " + " ".join(words)).encode("utf-32-le", "surrogatepass"), np.uint32)
        length = np.fromiter(map(len, words), np.int64, len(words)) + 1
        start = np.cumsum(length) - length
        total = np.add.reduceat(self.extra[code], start, dtype=np.int64)
        symbol = self.of_character[code]
        last = np.zeros(len(symbol), bool)
        last[start + length - 1] = True
        rank, into = self.look_up(symbol, np.append(symbol[1:], 0))
        rank[last] = NO_PAIR
        word = np.arange(len(words))
        while len(word):
            best = np.minimum.reduceat(rank, start)
            done = best == NO_PAIR
            total[word[done]] += length[done]
            if done.any():
                keep = np.repeat(~done, length)
                symbol, rank, into, last = symbol[keep], rank[keep], into[keep], last[keep]
                word, length, best = word[~done], length[~done], best[~done]
                if not len(word):
                    break
                start = np.cumsum(length) - length
            at = self._joins(symbol, rank, into, last, best, length)
            symbol[at] = into[at]
            last[at] = last[at + 1]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            number = np.cumsum(keep) - 1
            length = np.add.reduceat(keep, start, dtype=np.int64)
            start = np.cumsum(length) - length
            symbol, rank, into, last = symbol[keep], rank[keep], into[keep], last[keep]
            at = number[at]
            before = at[at > 0] - 1
            stale = np.concatenate([at, before[~last[before]]])
            after = np.minimum(stale + 1, len(symbol) - 1)
            rank[stale], into[stale] = self.look_up(symbol[stale], symbol[after])
            rank[stale[last[stale]]] = NO_PAIR
        return total

    def _joins(
        self, symbol: np.ndarray, rank: np.ndarray, into: np.ndarray, last: np.ndarray, best: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        """Positions whose pair is joined in this pass: the lowest rank of each sequence.

        Pairs are joined from the left. If joining one makes a new pair that comes no later
        in the merge order, that pair has to be looked at before the rest of the sequence,
        so the rest waits for the next pass.
        """
        at = np.flatnonzero(rank == np.repeat(best, length))
        run = np.cumsum(np.append(True, np.diff(at) != 1)) - 1
        first = np.flatnonzero(np.append(True, np.diff(run) != 0))
        at = at[(np.arange(len(at)) - first[run]) % 2 == 0]
        own = rank[at]
        before, after = np.maximum(at - 1, 0), np.minimum(at + 2, len(symbol) - 1)
        left = symbol[before]
        follows = np.flatnonzero(np.diff(at) == 2) + 1
        left[follows] = into[at[follows - 1]]
        sooner = (self.look_up(left, into[at])[0] <= own) & (at > 0) & ~last[before]
        sooner |= (self.look_up(into[at], symbol[after])[0] <= own) & ~last[at + 1]
        if not sooner.any():
            return at
        sequence = np.repeat(np.arange(len(length)), length)[at]
        earlier = np.cumsum(sooner) - sooner
        first = np.searchsorted(sequence, sequence)
        return at[earlier == earlier[first]]


def count_tokens(
    documents: DataFrame,
    model_file: str,
    max_tokens: int = 4_096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokens of every whole text as the SentencePiece BPE model in ``model_file`` counts them.

    No begin, end or other special tokens are added, and their strings inside a text are
    ordinary text. Returns one row per input row: the id, ``n_bytes`` (UTF-8), ``n_tokens``
    and ``over_limit`` (more than ``max_tokens``). A null text counts as empty: 0 tokens.
    Each row is counted by itself, so repeated rows and null ids are kept as they are.
    """
    vocabulary = load_vocabulary(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = MergeTable(vocabulary)
        known: dict[str, int] = {}
        for batch in batches:
            counts: list[int] = []
            texts = batch.column("text")
            row = 0
            while row < len(texts):
                parts, chars, new = [], 0, set()
                while row < len(texts) and chars < CHARS_AT_ONCE:
                    text = texts[row].as_py() or ""
                    parts.append(pretokens(text))
                    new.update(parts[-1])
                    chars += len(text)
                    row += 1
                if len(known) + len(new) > REMEMBERED:
                    known = {}
                fresh = sorted(new - known.keys())
                known.update(zip(fresh, table.count(fresh).tolist(), strict=True))
                counts.extend(sum(map(known.__getitem__, p)) for p in parts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                names=["id", "n_bytes", "n_tokens"],
            )

    rows = documents.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text_col).alias("text"),
    )
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, n_bytes long, n_tokens long").select(
        F.col("id").alias(id_col),
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > max_tokens).alias("over_limit"),
    )
