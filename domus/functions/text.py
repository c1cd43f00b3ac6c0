"""Reading values that arrive as text (files, messages, request parameters)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from domus.schemas import TIMESTAMP_TEXT_FORMAT

# An optional sign and digits, with white space around them.
_INTEGER = r"^\s*([+-]?[0-9]+)\s*$"
# A plain decimal number (no thousands separators, no exponent), with white space around it.
_NUMBER = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$"
# Spark's text of a finite double: sign, digits before and after the point, exponent.
_DOUBLE = r"^(-?)([0-9]+)\.([0-9]+)(?:E(-?[0-9]+))?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_text(c: str | Column, kind: str = "int") -> Column:
    """The integer a text denotes, ignoring surrounding white space, else null.

    ``'72.5'``, ``'two'``, empty text and values out of range give null.
    """
    digits = F.regexp_extract(_col(c), _INTEGER, 1)
    return F.when(digits != "", digits.try_cast(kind))


def number_text(c: str | Column) -> Column:
    """The double a plain decimal text denotes, ignoring surrounding white space, else null.

    Thousands separators (``'1,200,000'``), words (``'POA'``) and empty text give null.
    """
    digits = F.regexp_extract(_col(c), _NUMBER, 1)
    return F.when(digits != "", digits.try_cast("double"))


def id_param(c: str | Column) -> Column:
    """A request's id parameter as a BIGINT when its trimmed text is an integer, else null."""
    return integer_text(c, "bigint")


def yes_flag(c: str | Column) -> Column:
    """True exactly when the text is ``'Yes'``; anything else, null included, is false."""
    return _col(c).eqNullSafe(F.lit("Yes"))


def yes_no_flag(c: str | Column) -> Column:
    """Three-valued reading: ``'Yes'`` true, ``'No'`` false, anything else null."""
    c = _col(c)
    return F.when(c == "Yes", F.lit(True)).when(c == "No", F.lit(False))


def boolean_text(c: str | Column) -> Column:
    """``true``/``false`` in any case (white space ignored) as a boolean, else null."""
    t = F.lower(F.trim(_col(c)))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def timestamp_text(c: str | Column) -> Column:
    """A timestamp rendered as ``yyyy-MM-dd HH:mm:ss``; null stays null."""
    return F.date_format(_col(c), TIMESTAMP_TEXT_FORMAT)


def parse_timestamp_text(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as TIMESTAMP_NTZ, null when it does not parse."""
    return F.try_to_timestamp(_col(c), F.lit(TIMESTAMP_TEXT_FORMAT)).cast("timestamp_ntz")


def decimal_text(c: str | Column) -> Column:
    """A double as plain decimal text with at least one decimal: ``1450000.0``, never ``1.45E6``.

    The digits are those of the shortest text that reads back as the same double; an
    exponent only moves the point. Null, infinite and undefined numbers give null.
    """
    text = _col(c).cast("string")
    part = lambda i: F.regexp_extract(text, _DOUBLE, i)
    digits = F.concat(part(2), F.regexp_replace(part(3), r"^0$", ""))
    exponent = F.coalesce(F.nullif(part(4), F.lit("")).cast("int"), F.lit(0))
    whole = exponent + 1  # digits before the point
    large = F.concat(
        F.substring(F.concat(digits, F.repeat(F.lit("0"), whole)), F.lit(1), whole),
        F.lit("."),
        F.coalesce(F.nullif(F.substring(digits, whole + 1, F.length(digits)), F.lit("")), F.lit("0")),
    )
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -whole), digits)
    moved = F.concat(part(1), F.when(exponent > 0, large).otherwise(small))
    return F.when(text.rlike(_DOUBLE), F.when(part(4) == "", text).otherwise(moved))


def json_fields(text: str | Column) -> Column:
    """The top-level keys of a text that is one JSON object from start to end, else null.

    Only a single value makes two array elements with a number after it and also with one before it:
    with anything behind the object, one of the two arrays ends early or is an error.
    """
    c = F.col(text) if isinstance(text, str) else text
    first = F.json_array_length(F.concat(F.lit("["), c, F.lit(",0]"))) == 2
    last = F.json_array_length(F.concat(F.lit("[0,"), c, F.lit("]"))) == 2
    return F.when(first & last, F.json_object_keys(c))
