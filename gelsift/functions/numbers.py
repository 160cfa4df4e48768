"""Parsing of typed-in numeric cells and integer material ids, as Spark column expressions.

A cell is a number when, after trimming white space, it is an optional sign, digits with an
optional decimal point (at least one digit), and an optional exponent; or ``inf``/``infinity``
in any case with an optional sign. Everything else (``NaN``, ``1,000``, ``12,5``, ``5%``,
``0x1p3``, ``1d``, ``1f``, empty) is null. Spark's own cast is stricter in ANSI mode and more
lenient otherwise (it accepts ``1d`` and ``NaN``), so the pattern guards it.

The functions taking ``text`` expect text that is already trimmed (see ``trimmed``); callers
project the trimmed text once and parse from that column, which keeps the regular
expressions from being evaluated again for every use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|(?i)^[+-]?inf(inity)?$"
# Plain decimal (no exponent): its integer digits are the truncated value, exactly.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
WHITE_SPACE = " \t\n\r\x0b\x0c"

# Doubles in [-2**63, 2**63) truncate into a signed 64-bit integer.
_TWO_POW_63 = 9.223372036854775808e18


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The cell as text without leading or trailing white space."""
    return F.btrim(_col(c).cast("string"), F.lit(WHITE_SPACE))


def number_from_trimmed(text: Column | str) -> Column:
    """Trimmed text to double; anything that is not a number becomes null."""
    t = _col(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def number(c: Column | str) -> Column:
    """Typed-in text to double; unparseable text and NaN become null."""
    return number_from_trimmed(trimmed(c))


def nan_to_null(c: Column | str) -> Column:
    col = _col(c)
    return F.when(~F.isnan(col), col)


def number_of(df_type: str, c: str) -> Column:
    """``number`` for a column whose Spark type is known: text is parsed, doubles lose NaN."""
    if df_type == "string":
        return number(c)
    return nan_to_null(F.col(c).cast("double"))


def _truncate(d: Column) -> Column:
    """Double to 64-bit integer toward zero; null when non-finite or out of range."""
    return F.when((d >= -_TWO_POW_63) & (d < _TWO_POW_63), d.cast("long"))


def key_from_trimmed(text: Column | str) -> Column:
    """Material id from trimmed text: ``number`` truncated toward zero into 64 bits.

    Plain decimals take their integer digits as text, so ids above 2**53 stay exact; exponent
    forms go through the double value. Infinite or out-of-range values are missing.
    """
    t = _col(text)
    whole = F.substring_index(t, ".", 1)
    plain = F.when(whole.isin("", "+", "-"), F.lit(0).cast("long")).otherwise(
        whole.try_cast("long")
    )
    return F.when(t.rlike(PLAIN_DECIMAL_PATTERN), plain).otherwise(
        _truncate(number_from_trimmed(t))
    )


def key(c: Column | str) -> Column:
    return key_from_trimmed(trimmed(c))


def key_of(df_type: str, c: str) -> Column:
    """``key`` for a column of known type; integer columns are used as they are."""
    if df_type in ("bigint", "int", "smallint", "tinyint"):
        return F.col(c).cast("long")
    if df_type in ("double", "float"):
        return _truncate(nan_to_null(F.col(c).cast("double")))
    return key(c)
