"""Splitting delimited text inside Spark expressions, with validity checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field: quoted text, in which a quote is doubled, or text without commas or quotes. The
# possessive repeats (*+) never step back, so a line of any length needs no stack.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
WELL_FORMED_CSV = rf"^{_FIELD}(?:,{_FIELD})*+$"
INTEGER = r"^-?[0-9]+$"
DECIMAL = r"^-?[0-9]+(?:\.[0-9]+)?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def csv_fields(line: Column) -> Column:
    """Fields of a well-formed CSV line, split on commas outside quotes; outer quotes go, doubled ones become one.

    Only meaningful when ``line`` matches ``WELL_FORMED_CSV``; a trailing comma
    yields a final empty field.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(rf",({_FIELD})"), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"'), F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def is_integer(text: Column) -> Column:
    """True for an optionally signed run of digits that fits a 32-bit integer."""
    return F.coalesce(text.rlike(INTEGER) & text.try_cast("int").isNotNull(), F.lit(False))


def is_decimal_or_empty(text: Column) -> Column:
    return F.coalesce((text == "") | text.rlike(DECIMAL), F.lit(False))


def number_or_null(text: Column) -> Column:
    """A decimal text as double; the empty text is null."""
    return F.when(text != "", text.try_cast("double"))


def real_date(text: Column) -> Column:
    """A yyyy-MM-dd text that names a real calendar day, as a date (else null)."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))
