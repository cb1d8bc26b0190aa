"""Stand-in token ids: one id per character, with the special markers as single ids.

These need no vocabulary and run as Spark expressions, so whole pipelines can be checked
end to end. A real vocabulary is plugged in through ``simprep.operators.tokenize``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ids of the special tokens in the stand-in vocabulary (and of the SentencePiece
# vocabulary used with it): begin and end of sequence, image marker, padding.
BOS_ID = 1
EOS_ID = 2
IMAGE_ID = 32000
PAD_ID = 32001
SPECIAL_IDS = (BOS_ID, EOS_ID, IMAGE_ID, PAD_ID)

# Either marker, else exactly one character (a whole code point, line breaks included).
PIECE_PATTERN = r"<image>|</s>|(?s)."


def code_point_ids(text: Column) -> Column:
    """``[1]`` then, left to right, 32000 per ``<image>``, 2 per ``</s>``, else the code point."""
    pieces = F.regexp_extract_all(text, F.lit(PIECE_PATTERN), 0)
    ids = F.transform(
        pieces,
        lambda p: F.when(p == "<image>", F.lit(IMAGE_ID))
        .when(p == "</s>", F.lit(EOS_ID))
        .otherwise(F.ascii(p)),
    )
    return F.concat(F.array(F.lit(BOS_ID)), ids).cast("array<int>")


def code_point_count(text: Column) -> Column:
    """Length of ``code_point_ids(text)`` without building it."""
    return (
        F.lit(1)
        + F.char_length(text)
        - F.lit(len("<image>") - 1) * F.regexp_count(text, F.lit("<image>"))
        - F.lit(len("</s>") - 1) * F.regexp_count(text, F.lit("</s>"))
    ).cast("int")


def decode_code_points(ids: Column, special_ids: tuple[int, ...] = SPECIAL_IDS) -> Column:
    """Text of the non-special ids, each read as a Unicode code point.

    Each id becomes four big-endian UTF-32 bytes; the byte string is decoded in one go.
    """
    kept = F.filter(ids, lambda x: ~x.isin(*special_ids))
    hex_points = F.transform(kept, lambda x: F.lpad(F.hex(x), 8, "0"))
    return F.decode(F.unhex(F.array_join(hex_points, "")), "UTF-32")
