"""The cleaning rules written as DuckDB SQL expressions.

Tests check each Spark job against an independent SQL statement over the same
raw tables.  These builders spell the date, amount and label rules in DuckDB
SQL with the same patterns the Spark expressions use.
"""

from __future__ import annotations

from saaslens.functions.dates import CANONICAL, DOTTED_DATE, SLASHED_DATE
from saaslens.functions.numbers import NUMBER_TEXT
from saaslens.functions.text import SURROUNDING_BLANKS


def _q(pattern: str) -> str:
    return "'" + pattern.replace("'", "''") + "'"


def strip_sql(x: str) -> str:
    return f"regexp_replace(CAST({x} AS VARCHAR), {_q(SURROUNDING_BLANKS)}, '', 'g')"


def label_sql(x: str, missing: str = "unknown") -> str:
    return f"upper({strip_sql(f'coalesce(CAST({x} AS VARCHAR), {_q(missing)})')})"


def _canonical_sql(x: str) -> str:
    t = strip_sql(x)
    t = f"regexp_replace({t}, {_q(DOTTED_DATE)}, '\\3-\\2-\\1')"
    return f"regexp_replace({t}, {_q(SLASHED_DATE)}, '\\1-\\2-\\3')"


def timestamp_sql(x: str) -> str:
    """The date rule: text to a UTC TIMESTAMP (DuckDB's zone-less timestamp)."""
    t = _canonical_sql(x)
    local = (
        f"try_strptime(substr({t}, 1, 10) || ' ' || "
        f"coalesce(nullif(substr({t}, 12, 8), ''), '00:00:00'), '%Y-%m-%d %H:%M:%S')"
    )
    offset = (
        f"(CASE WHEN length({t}) = 25 THEN "
        f"(CASE WHEN substr({t}, 20, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({t}, 21, 2) AS INTEGER) * 60 + CAST(substr({t}, 24, 2) AS INTEGER)) "
        f"ELSE 0 END)"
    )
    return (
        f"(CASE WHEN regexp_full_match({t}, {_q(CANONICAL)}) "
        f"THEN {local} - to_minutes({offset}) END)"
    )


def date_sql(x: str) -> str:
    return f"CAST({timestamp_sql(x)} AS DATE)"


def amount_sql(x: str) -> str:
    s = strip_sql(x)
    return (
        f"(CASE WHEN regexp_full_match({s}, {_q(NUMBER_TEXT)}) "
        f"THEN TRY_CAST({s} AS DECIMAL(18,2)) END)"
    )


def ratio_sql(n: str, d: str) -> str:
    return f"(CAST({n} AS DOUBLE) / nullif(CAST({d} AS DOUBLE), 0))"
