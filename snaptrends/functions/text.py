"""Parsing and text rules shared by extraction, validation and display."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from snaptrends.schemas import MAX_TEXT

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1

# A counter is an optional sign followed by ASCII digits and nothing else.
STRICT_INT_PATTERN = r"\A[+-]?[0-9]+\z"
# The first double-quoted src attribute inside embed markup.
EMBED_SRC_PATTERN = r'src="([^"]+)"'


def _int_or_null(decimal_col: Column) -> Column:
    return F.when(decimal_col.between(INT_MIN, INT_MAX), decimal_col.cast("int"))


def strict_int(text: Column) -> Column:
    """Counter parsing: sign and digits give the integer, any other text gives 0.

    Values outside 32 bits give NULL, which callers treat as a rejected row.
    """
    digits = F.regexp_replace(text, r"^\+", "")
    value = digits.try_cast("decimal(38,0)")
    return (F.when(text.isNull() | ~text.rlike(STRICT_INT_PATTERN), F.lit(0))
            .otherwise(_int_or_null(value)))


def digits_int(text: Column) -> Column:
    """Metadata number parsing: every non-digit is dropped, empty gives 0.

    ``"7.5"`` -> 75, ``"12,345"`` -> 12345, ``"N/A"`` -> 0, ``"-5"`` -> 5.  Values beyond
    32 bits give NULL (a rejected record).
    """
    digits = F.regexp_replace(F.coalesce(text, F.lit("")), "[^0-9]", "")
    return F.when(digits == "", F.lit(0)).otherwise(_int_or_null(digits.try_cast("decimal(38,0)")))


def unwrap_embed(text: Column) -> Column:
    """Replace embed markup with its first double-quoted ``src``; other text passes unchanged."""
    return F.coalesce(F.nullif(F.regexp_extract(text, EMBED_SRC_PATTERN, 1), F.lit("")), text)


def text_too_long(text: Column, limit: int = MAX_TEXT) -> Column:
    """True when the text exceeds ``limit`` characters once trailing spaces are cut."""
    return F.coalesce(F.char_length(F.rtrim(text)) > limit, F.lit(False))


def fit_text(text: Column, limit: int = MAX_TEXT) -> Column:
    """Store-side fitting of text: spaces beyond ``limit`` characters are cut.

    Text that is still too long is left as is (see :func:`text_too_long`).
    """
    return F.when((F.char_length(text) > limit) & ~text_too_long(text, limit),
                  F.substring(text, 1, limit)).otherwise(text)


def padded_catalog_id(title_id: Column) -> Column:
    """Catalogue id as text padded with zeros to at least 7 digits (123 -> ``0000123``)."""
    return F.when(title_id.isNotNull(), F.format_string("%07d", title_id))


def ntz_literal(value: dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal that does not depend on the session or Python time zone."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")
