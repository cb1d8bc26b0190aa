"""Reading invoice ids, years and item names from the raw purchase-line fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An invoice number is 1 to 18 ASCII digits; anything else (a "C" cancellation prefix,
# a header word, null) is not a readable id. Eighteen digits always fit in a bigint.
RECORD_ID_PATTERN = r"^[0-9]{1,18}\z"
# The year is the third "/"-separated field of the text before the first space.
YEAR_PATTERN = r"^[^ /]*/[^ /]*/([0-9]+)(?=[ /]|\z)"


def record_id(text: Column) -> Column:
    """The integer invoice id, or null when the text is not 1 to 18 digits.

    Leading zeros are ignored, so ``0512345`` and ``512345`` are the same invoice.
    """
    return F.when(text.rlike(RECORD_ID_PATTERN), text.cast("bigint"))


def parse_year(date_text: Column) -> Column:
    """The invoice year as written, or null when that field is missing or not digits.

    Day, month and century are not checked: ``13/1/2010  9:26:00 AM`` gives 2010 and
    ``5/1/09 13:25`` gives 9. An ISO date or a header word gives null.
    """
    return F.regexp_extract(date_text, YEAR_PATTERN, 1).try_cast("int")


def present_item(item: Column) -> Column:
    """The item name when it is neither null nor empty, else null. Compared as is."""
    return F.when(item.isNotNull() & (item != F.lit("")), item)


def utc_year(ts: Column) -> Column:
    """Calendar year of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.year(F.date_from_unix_date(days))
