"""Text rules: trimming, blank tests and LIKE patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped by the shop's trim(): space, tab, newline, carriage
# return, NUL and vertical tab.
_TRIM_CLASS = r"[ \t\n\r\x00\x0B]"


def trim_ws(c: Column) -> Column:
    """Trim spaces, tabs, line breaks, NUL and vertical tabs from both ends."""
    return F.regexp_replace(c, rf"^{_TRIM_CLASS}+|{_TRIM_CLASS}+$", "")


def blank_to_null(c: Column) -> Column:
    """NULL for NULL or empty text, else the text unchanged."""
    return F.when(c != F.lit(""), c)


def trimmed_or_null(c: Column) -> Column:
    """Trimmed text, NULL when NULL or blank."""
    return blank_to_null(trim_ws(c))


def is_blank(c: Column) -> Column:
    """True for NULL or text that is empty after trimming."""
    return F.coalesce(trim_ws(c) == F.lit(""), F.lit(True))


def falsy_text(c: Column) -> Column:
    """True where a loosely typed value counts as false: NULL, '' or '0'."""
    return F.coalesce(c.isin("", "0"), F.lit(True))


def like_contains(pattern: Column) -> Column:
    """Turn a search phrase into a LIKE pattern ``%phrase%``.

    ``%`` and ``_`` inside the phrase stay live wildcards; a backslash is
    made literal so that it never acts as Spark's escape character.
    """
    literal_backslash = F.regexp_replace(pattern, r"\\", r"\\\\")
    return F.concat(F.lit("%"), literal_backslash, F.lit("%"))


def has_wildcard(phrase: Column) -> Column:
    return F.coalesce(phrase.contains("%") | phrase.contains("_"), F.lit(False))


def ilike_contains(value: Column, phrase: Column) -> Column:
    """Case-insensitive containment with wildcards; NULL value never matches.

    A phrase without ``%`` or ``_`` is a plain substring test on lower-cased
    text; only phrases with wildcards go through LIKE, whose pattern is
    compiled per distinct phrase.
    """
    plain = F.instr(F.lower(value), F.lower(phrase)) > 0
    return F.coalesce(F.when(has_wildcard(phrase), F.ilike(value, like_contains(phrase))).otherwise(plain),
                      F.lit(False))


def equals_ci(a: Column, b: Column) -> Column:
    """Equality ignoring letter case (accents and spaces still matter)."""
    return F.lower(a) == F.lower(b)
