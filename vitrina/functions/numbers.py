"""Number rules: compact dashboard text and coercion of loosely typed input."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WIDE = T.DecimalType(38, 6)


def compact_number(x: Column) -> Column:
    """Dashboard text of a number.

    From one billion the value is divided by 1e9 and shown with one decimal
    and ``B``; from one million by 1e6 with ``M``; from one thousand by 1e3
    with ``K``; below that with no decimals.  The unit is picked before
    rounding (999999 gives ``1,000.0K``), rounding is half away from zero,
    thousands are grouped with commas, negatives are never shortened and
    NULL gives ``0``.
    """
    v = x.cast(_WIDE)

    def scaled(div: int, suffix: str) -> Column:
        r = F.round(v / F.lit(Decimal(div)), 1)
        return F.concat(F.format_number(r, 1), F.lit(suffix))

    return (
        F.when(v.isNull(), F.lit("0"))
        .when(v >= F.lit(Decimal(1_000_000_000)), scaled(1_000_000_000, "B"))
        .when(v >= F.lit(Decimal(1_000_000)), scaled(1_000_000, "M"))
        .when(v >= F.lit(Decimal(1_000)), scaled(1_000, "K"))
        .otherwise(F.format_number(F.round(v, 0), 0))
    )


# Numeric text as the shop's is_numeric() accepts it: optional surrounding
# white space, a sign, digits with an optional fraction, an optional exponent.
NUMERIC_RE = r"^[ \t\n\r\x0B\f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\x0B\f]*$"
_LEADING_INT_RE = r"^[ \t\n\r\x0B\f]*([+-]?[0-9]+)"


def is_numeric_text(c: Column) -> Column:
    return F.coalesce(c.rlike(NUMERIC_RE), F.lit(False))


def _as_decimal(c: Column) -> Column:
    return F.trim(c).try_cast(T.DecimalType(38, 10))


def leading_int(c: Column) -> Column:
    """Integer value of text the way a bare integer cast reads it.

    The leading integer of the text (after white space and a sign); 0 when
    the text has none, is NULL or is too large for the column.  ``'12abc'`` gives 12, ``'abc'`` gives 0,
    ``'12.7'`` gives 12.
    """
    digits = F.regexp_extract(c, _LEADING_INT_RE, 1)
    return F.coalesce(F.when(digits != "", digits).try_cast(T.LongType()), F.lit(0).cast("bigint"))


def int_or_null(c: Column) -> Column:
    """Integer of numeric text (fraction truncated); NULL for blank or non-numeric."""
    return F.when(is_numeric_text(c), _as_decimal(c).try_cast(T.LongType()))


def money_or_null(c: Column) -> Column:
    """DECIMAL(18,2) of numeric text, rounded half up; NULL for blank or non-numeric."""
    return F.when(is_numeric_text(c), _as_decimal(c).try_cast(T.DecimalType(18, 2)))


def rate_or_null(c: Column) -> Column:
    """DECIMAL(18,6) of numeric text; NULL for blank or non-numeric."""
    return F.when(is_numeric_text(c), _as_decimal(c).try_cast(T.DecimalType(18, 6)))


def clamp_0_100(c: Column) -> Column:
    """Force a value into 0..100, keeping NULL as NULL (``least`` alone would give 100)."""
    return F.when(c.isNotNull(), F.greatest(F.lit(0), F.least(F.lit(100), c)))


_LEADING_NUM_RE = r"^[ \t\n\r\x0B\f]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)"


def leading_number(c: Column, scale: int = 2, precision: int = 18) -> Column:
    """Decimal value of text the way a bare float cast reads it.

    The leading number of the text (sign, digits, fraction, exponent); 0 when
    the text has none, is NULL or is too large for the column.  Rounded half up to ``scale`` decimals.
    """
    text = F.regexp_extract(c, _LEADING_NUM_RE, 1)
    value = F.when(text != "", text).try_cast(T.DecimalType(38, 10))
    kind = T.DecimalType(precision, scale)
    return F.coalesce(value.try_cast(kind), F.lit(0).cast(kind))
