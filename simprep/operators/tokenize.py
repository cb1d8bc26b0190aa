"""Tokenizers for rendered text.

A tokenizer turns a text column into ``array<int>`` ids: the begin-of-sequence id, then
the text with each ``<image>`` and ``</s>`` as one special id. The jobs take any object with
``ids``, ``count``, ``decode`` and ``pad_id``; the one here is a stand-in of Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column

from simprep.functions.tokens import (
    BOS_ID,
    EOS_ID,
    IMAGE_ID,
    PAD_ID,
    code_point_count,
    code_point_ids,
    decode_code_points,
)


class CodePointTokenizer:
    """One id per character; markers as special ids. Needs no vocabulary."""

    pad_id = PAD_ID
    special_ids = (BOS_ID, EOS_ID, IMAGE_ID, PAD_ID)

    def ids(self, text: Column) -> Column:
        return code_point_ids(text)

    def count(self, text: Column) -> Column:
        return code_point_count(text)

    def decode(self, ids: Column) -> Column:
        return decode_code_points(ids, self.special_ids)
