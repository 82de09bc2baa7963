"""Text helpers for the DuckDB statements that state what some jobs return.

The statements run over the same tables, registered as views under their
names, and serve as an independent check of the Spark plans.
"""

from __future__ import annotations


def compact_sql(x: str) -> str:
    """DuckDB text of the dashboard's compact number format, in exact
    integer arithmetic on cents (half away from zero)."""
    cents = f"CAST(round(CAST({x} AS DECIMAL(38,2)) * 100) AS HUGEINT)"

    def scaled(div_cents: int, suffix: str) -> str:
        tenths = f"(({cents} + {div_cents // 20}) // {div_cents // 10})"
        return (f"format('{{:,}}', CAST({tenths} // 10 AS BIGINT)) || '.' || "
                f"CAST({tenths} % 10 AS VARCHAR) || '{suffix}'")

    units = f"(sign({cents}) * ((abs({cents}) + 50) // 100))"
    return (
        f"CASE WHEN {x} IS NULL THEN '0' "
        f"WHEN {x} >= 1000000000 THEN {scaled(100_000_000_000, 'B')} "
        f"WHEN {x} >= 1000000 THEN {scaled(100_000_000, 'M')} "
        f"WHEN {x} >= 1000 THEN {scaled(100_000, 'K')} "
        f"ELSE format('{{:,}}', CAST({units} AS BIGINT)) END"
    )


def param_sql(name: str, source: str = "query_string") -> str:
    """DuckDB text of the last ``name`` pair's decoded value in url-encoded ``source`` (NULL when absent)."""
    pattern = f"^(?:.*&)?{name}(=[^&]*)?(?:&.*)?$"
    present = f"regexp_matches(coalesce({source}, ''), '{pattern}')"
    raw = f"regexp_replace(regexp_extract({source}, '{pattern}', 1), '^=', '')"
    return f"(CASE WHEN {present} THEN url_decode(replace({raw}, '+', ' ')) END)"


def leading_int_sql(text: str) -> str:
    """DuckDB text of the leading integer of ``text`` (0 when none)."""
    return f"coalesce(TRY_CAST(nullif(regexp_extract({text}, '^\\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0)"


def trim_sql(text: str) -> str:
    """DuckDB text of ``text`` trimmed of spaces, tabs, line breaks and vertical tabs."""
    return f"regexp_replace({text}, '^[ \\t\\n\\r\\x0B]+|[ \\t\\n\\r\\x0B]+$', '', 'g')"
