"""SentencePiece encoding by a shared-prefix Viterbi search, and decoding.

The distinct marked words of a batch are sorted, which lays them out as a trie in
depth-first order. The search keeps one forward state per character of the current word: the
last piece of the best segmentation up to there. The next word takes over the states of
the prefix that it shares with its predecessor and only continues from there.

In a byte-pair vocabulary a segmentation is allowed only if merging would really produce it.
That can be told from neighbouring pieces alone: two pieces may follow each other if no
merge across their border would have come before the merges that built them. Transitions
that break this rule score minus infinity and all others zero. Merging has one outcome, so
every prefix has one path that scores zero: the one that the SentencePiece library returns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from simprep.llm.merge_counting import CHARS_AT_ONCE, REMEMBERED, pretokens
from simprep.llm.piece_vocabulary import MARK, PieceVocabulary, load_vocabulary

NEVER = 1 << 30
#: Piece ids that are decoded together.
IDS_AT_ONCE = 1 << 20


class WordEncoder:
    """Encodes sorted batches of marked words with one vocabulary."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        self.pieces = vocabulary.pieces
        self.byte_ids = vocabulary.byte_ids
        self.ranks = vocabulary.rank.tolist()
        self.ids = {p: i for i, p in enumerate(vocabulary.pieces) if self.ranks[i] >= 0}
        self.longest = max(map(len, self.ids))
        #: The last merge of each piece: its two parts.
        self.parts: dict[int, tuple[int, int]] = {}
        for piece, i in list(self.ids.items()):
            if len(piece) > 1:
                parts = self._last_merge(piece)
                if parts is None:
                    del self.ids[piece]  # merging never builds it
                else:
                    self.parts[i] = parts
        self.allowed: dict[tuple[int, int], bool] = {}

    def _last_merge(self, piece: str) -> tuple[int, int] | None:
        symbols = list(piece)
        while len(symbols) > 1:
            found = [
                (self.ranks[i], at)
                for at in range(len(symbols) - 1)
                if (i := self.ids.get(symbols[at] + symbols[at + 1])) is not None
            ]
            if not found:
                return None
            at = min(found)[1]
            if len(symbols) == 2:
                left, right = self.ids.get(symbols[0]), self.ids.get(symbols[1])
                return None if left is None or right is None else (left, right)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return None

    def _edges(self, piece: int, side: int) -> list[tuple[int, int]]:
        """Symbols at one border of ``piece`` while it is built, each with the merge rank that ends it."""
        edges, until = [], NEVER
        while True:
            edges.append((piece, until))
            if piece not in self.parts:
                return edges[::-1]
            until = self.ranks[piece]
            piece = self.parts[piece][side]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging the text of both pieces gives exactly these two pieces."""
        key = (left, right)
        known = self.allowed.get(key)
        if known is None:
            known = self.allowed[key] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        lefts, rights = self._edges(left, 1), self._edges(right, 0)
        a = b = 0
        while True:
            (x, x_until), (y, y_until) = lefts[a], rights[b]
            joined = self.ids.get(self.pieces[x] + self.pieces[y])
            if joined is not None:
                rank = self.ranks[joined]
                # Of equal ranks the leftmost merge comes first.
                if rank < x_until and rank <= y_until:
                    return False
            if x_until == y_until == NEVER:
                return True
            if x_until <= y_until:
                a += 1
            else:
                b += 1

    def encode(self, words: list[str]) -> Iterator[np.ndarray]:
        """Piece ids of each word of a sorted list."""
        ids, allowed, longest = self.ids, self.allowed, self.longest
        # Per prefix length: last piece (-1: none, -2: bytes of an unknown character) and its start.
        states: list[tuple[int, int]] = [(-1, 0)]
        before = ""
        for word in words:
            shared = 0
            for x, y in zip(before, word, strict=False):
                if x != y:
                    break
                shared += 1
            del states[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - longest if end > longest else 0, end):
                    piece = ids.get(word[start:end])
                    if piece is None:
                        continue
                    last = states[start][0]
                    if last < 0 or allowed.get((last, piece)) or self.may_follow(last, piece):
                        states.append((piece, start))
                        break
                else:
                    states.append((-2, end - 1))
            yield self._path(word, states)
            before = word

    def _path(self, word: str, states: list[tuple[int, int]]) -> np.ndarray:
        path: list[int] = []
        end = len(word)
        while end:
            piece, start = states[end]
            if piece >= 0:
                path.append(piece)
            else:
                path.extend(self.byte_ids[b] for b in reversed(word[start:end].encode("utf-8", "surrogatepass")))
            end = start
        return np.array(path[::-1], np.int32)


def encode_pieces(
    documents: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id and ``token_ids`` of every whole text, as the SentencePiece BPE model gives them.

    No begin, end or other special tokens are added. A null text gives null ids, an empty one
    an empty list. Repeated rows and null ids are kept as they are.
    """
    vocabulary = load_vocabulary(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(vocabulary)
        known: dict[str, bytes] = {}
        for batch in batches:
            texts = batch.column("text")
            row = 0
            while row < len(texts):
                first, parts, chars, new = row, [], 0, set()
                while row < len(texts) and chars < CHARS_AT_ONCE:
                    text = texts[row].as_py()
                    parts.append(None if text is None else pretokens(text))
                    new.update(parts[-1] or ())
                    chars += len(text or "")
                    row += 1
                if len(known) + len(new) > REMEMBERED:
                    known = {}
                fresh = sorted(new - known.keys())
                marked = [MARK + w.replace(" ", MARK) for w in fresh]
                order = sorted(range(len(marked)), key=marked.__getitem__)
                for at, path in zip(order, encoder.encode([marked[i] for i in order]), strict=True):
                    known[fresh[at]] = path.tobytes()
                packed = [None if p is None else b"".join(map(known.__getitem__, p)) for p in parts]
                lengths = [0 if p is None else len(p) // 4 for p in packed]
                ids = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32)),
                    pa.array(np.frombuffer(b"".join(p or b"" for p in packed), np.int32)),
                    mask=pa.array([p is None for p in packed]),
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, row - first), ids], names=["id", "token_ids"]
                )

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, token_ids array<int>").withColumnRenamed("id", id_col)


def decode_pieces(tokens: DataFrame, model_file: str, tokens_col: str = "token_ids") -> DataFrame:
    """``tokens`` with the ``text`` of every row of piece ids; the exact inverse of ``encode_pieces``.

    The mark character reads as a space. Null ids give a null text, an empty list an empty
    one. Bytes that form no valid UTF-8 become replacement characters, and control pieces
    have no text.
    """
    vocabulary = load_vocabulary(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = [
            p.replace(MARK, " ").encode() if r >= 0 else b""
            for p, r in zip(vocabulary.pieces, vocabulary.rank.tolist(), strict=True)
        ]
        for byte, i in enumerate(vocabulary.byte_ids):
            written[i] = bytes([byte])
        pieces = pa.array(written, pa.large_binary())
        for batch in batches:
            lists = batch.column(tokens_col)
            ends = lists.offsets.to_numpy()
            row = 0
            while row < len(lists):
                # As many rows as have IDS_AT_ONCE ids together, but at least one.
                after = max(row + 1, int(np.searchsorted(ends, ends[row] + IDS_AT_ONCE, "right")) - 1)
                joined = pieces.take(lists.values.slice(ends[row], ends[after] - ends[row]))
                _, offsets, data = joined.buffers()
                at = np.frombuffer(offsets, np.int64, len(joined) + 1)[ends[row : after + 1] - ends[row]].tolist()
                data = memoryview(data or b"")
                texts = [
                    bytes(data[a:b]).removeprefix(b" ").decode("utf-8", "replace") if there else None
                    for a, b, there in zip(at, at[1:], lists.slice(row, after - row).is_valid().to_pylist(), strict=False)
                ]
                part = batch.slice(row, after - row)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, "text"])
                row = after

    rows = tokens.drop("text")
    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("text", StringType())]))
