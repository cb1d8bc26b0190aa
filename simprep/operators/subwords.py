"""Counting subword tokens with a vocabulary that comes as a table of ranked pieces."""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Functions that run in tasks travel with the job, so executors need no copy of this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACE = "▁"
# Each of these is one token wherever it stands in a text.
MARKERS = "<image>|</s>"
#: A larger table is refused, since every task holds the vocabulary.
MAX_PIECES = 2_000_000


def merged_length(word: str, ranks: dict[str, int]) -> int:
    """Tokens of one word: neighbours that form a piece are joined, lowest rank first, then leftmost.

    A part that is no piece in the end counts its UTF-8 bytes.
    """
    parts = list(word)
    after = list(range(1, len(parts) + 1))
    before = list(range(-1, len(parts) - 1))
    waiting: list[tuple[int, int, str]] = []

    def offer(left: int) -> None:
        if left >= 0 and after[left] < len(parts):
            joined = parts[left] + parts[after[left]]
            if joined in ranks:
                heapq.heappush(waiting, (ranks[joined], left, joined))

    for i in range(len(parts)):
        offer(i)
    while waiting:
        _, left, joined = heapq.heappop(waiting)
        right = after[left]
        if not parts[left] or right >= len(parts) or parts[left] + parts[right] != joined:
            continue  # one of the two has been joined elsewhere since
        parts[left], parts[right] = joined, ""
        after[left] = after[right]
        if after[left] < len(parts):
            before[after[left]] = left
        offer(before[left])
        offer(left)
    return sum(1 if part in ranks else len(part.encode()) for part in parts if part)


def count_subwords(text: Column, pieces: DataFrame) -> Column:
    """The number of subword tokens in ``text`` (bigint); null for a null text.

    ``pieces`` has the columns ``piece, kind, merge_rank``; those of kind ``text`` are used,
    a repeated piece with its lowest rank. Spark cuts the texts into words; Python only
    merges words, and each task remembers the frequent ones.
    """
    usable = pieces.where(F.col("kind") == "text").groupBy("piece").agg(F.min("merge_rank").alias("rank"))
    rows = usable.limit(MAX_PIECES + 1).collect()
    if len(rows) > MAX_PIECES:
        raise ValueError(f"the vocabulary has more than {MAX_PIECES} pieces")
    ranks = {row.piece: row.rank for row in rows}

    def count_words(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        length = lru_cache(maxsize=200_000)(lambda word: merged_length(word, ranks))
        for words in batches:
            yield words.map(lambda ws: None if ws is None else sum(map(length, ws))).astype("Int64")

    stretches = F.filter(F.split(text, MARKERS), lambda s: s != "")
    marked = F.transform(stretches, lambda s: F.concat(F.lit(SPACE), F.replace(s, F.lit(" "), F.lit(SPACE))))
    words = F.regexp_extract_all(F.array_join(marked, ""), F.lit(f"{SPACE}[^{SPACE}]*"), 0)
    return F.pandas_udf(count_words, "bigint")(words) + F.regexp_count(text, F.lit(MARKERS))
