"""Column expressions that turn spreadsheet text into typed values.

Scouts type numbers into cells, so the raw text holds things like ``' 12'``,
``'7.0'``, ``'n/a'``, ``'NaN'`` or ``'6 3'``.  The rules here are strict and
engine independent: a value is a number only when its trimmed text is a
plain decimal literal (optionally signed, optionally with an exponent).
``NaN``, infinities, empty text and anything else become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a plain decimal literal may contain; white space is trimmed first.
NUMBER_CHARS = "0123456789+-.eE"
WHITE_SPACE = " \t\n\r\f\u000b"

# Day zero of spreadsheet day serials.
SERIAL_EPOCH = "1899-12-30"
# Serials of 0001-01-01 and 9999-12-31.
FIRST_SERIAL, LAST_SERIAL = -693593, 2958465

# Largest magnitude accepted as a whole number (fits a 32-bit int).
_INT_LIMIT = 2147483647


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: str | Column) -> Column:
    """Text to double; NULL unless the trimmed text is a plain decimal literal.

    The text may only hold digits, signs, a point, an exponent marker and
    white space, so ``NaN``, ``Infinity`` and type suffixes are rejected
    before ``try_cast`` checks the syntax.  The cast itself trims outer white
    space and rejects inner white space and empty text, so no separate trim
    is needed.  The input is referenced only twice: filters that Catalyst
    pushes below the projection inline this expression, and filters do not
    share common subexpressions.
    """
    text = _col(c)
    plain = F.length(F.translate(text, NUMBER_CHARS + WHITE_SPACE, "")) == 0
    return F.when(plain, text.try_cast("double"))


def whole_number(value: Column) -> Column:
    """A parsed double to int when it is whole and fits, else NULL."""
    return F.when((value == F.floor(value)) & (F.abs(value) <= _INT_LIMIT),
                  value.cast("int"))


def parse_whole(c: str | Column) -> Column:
    """Text to int when it is a whole number (``'7.0'`` is 7), else NULL."""
    return whole_number(parse_number(c))


def serial_to_date(c: str | Column) -> Column:
    """Spreadsheet day serial text to a date; the fraction of a day is dropped
    (towards zero, so ``-0.5`` is day 0).

    Numbers that lead outside the years 1 to 9999 are no dates and give NULL.
    """
    value = parse_number(c)
    return F.when((value > FIRST_SERIAL - 1) & (value < LAST_SERIAL + 1),
                  F.date_add(F.lit(SERIAL_EPOCH).cast("date"), value.cast("int")))


def normalize_serve_type(c: str | Column, merge_from: str = "Cut Spin",
                         merge_into: str = "Spin") -> Column:
    """Underscores become spaces, then one label is merged into another.

    The merge key is compared after the underscore rewrite, so both
    ``'Cut_Spin'`` and ``'Cut Spin'`` end up as ``'Spin'``.  Case and other
    white space are kept; NULL stays NULL.
    """
    spaced = F.replace(_col(c), F.lit("_"), F.lit(" "))
    return F.when(spaced == merge_from, F.lit(merge_into)).otherwise(spaced)


def not_in(c: str | Column, values) -> Column:
    """NOT IN that keeps NULL rows (a NULL is never one of the values)."""
    return ~F.coalesce(_col(c).isin(list(values)), F.lit(False))


def parse_flag(c: str | Column, true_text: str = "TRUE",
               false_text: str = "FALSE") -> Column:
    """Exact ``'TRUE'`` / ``'FALSE'`` text to boolean; anything else NULL."""
    col = _col(c)
    return F.when(col == true_text, F.lit(True)).when(col == false_text, F.lit(False))
