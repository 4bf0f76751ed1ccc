"""Parsers from export text to typed columns.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation. Text that does not read as the target type becomes NULL;
none of them raises, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.sources.schema import MEASURE_TYPE

# Integer text: optional sign and digits, optionally a dot and dropped digits,
# white space allowed around it. Group 1 is the integer part.
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"

# Number text, white space allowed around it: decimal or exponent form
# (group 1), or NaN / Infinity in any case (group 2).
NUMBER_TEXT = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
NUMBER_OR_SPECIAL_TEXT = (
    r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?(?i:nan|inf|infinity))\s*$"
)

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_TEXT = r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _extract(c: Column | str, pattern: str) -> Column:
    """Group 1 of a full-text match, or empty text when the text does not match (one regex pass).

    Empty text casts to NULL, so it needs no check of its own. The short
    expression matters: the code generated for typing all columns of a ticket
    must stay below 8000 bytes a method, or the JVM interprets it instead of
    compiling it.
    """
    return F.regexp_extract(_col(c), pattern, 1)


def lenient_int(c: Column | str, data_type: T.DataType | str = "int") -> Column:
    """Reads integer text; a fractional tail is dropped, anything else is NULL.

    ``'12.7'`` gives 12, ``'1e2'`` and ``'.5'`` give NULL, and a value out of
    the type's range is NULL.
    """
    return _extract(c, INTEGER_TEXT).try_cast(data_type)


def lenient_double(c: Column | str) -> Column:
    """Reads number text as a double; NaN and Infinity are kept, junk is NULL."""
    return _extract(c, NUMBER_OR_SPECIAL_TEXT).try_cast("double")


def lenient_decimal(c: Column | str, data_type: T.DecimalType = MEASURE_TYPE) -> Column:
    """Reads number text as an exact decimal, rounded half up; NULL unless finite."""
    return _extract(c, NUMBER_TEXT).try_cast(data_type)


def lenient_date(c: Column | str) -> Column:
    """Reads ``yyyy-MM-dd`` text naming a real day; every other text is NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def valid_time(c: Column | str) -> Column:
    """Keeps ``HH:mm`` text with hour 00-23 and minute 00-59, else NULL."""
    c = _col(c)
    return F.when(c.rlike(TIME_TEXT), c)
