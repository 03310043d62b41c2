"""The date rule: raw date text to a UTC ``TIMESTAMP_NTZ``.

Raw exports mix several spellings of a date.  A value parses if, after the
surrounding white space is removed, it is a real calendar date written

* ``YYYY-MM-DD``, optionally followed by a space or ``T`` and ``HH:MM:SS``
  (hours 00-23), optionally followed by an offset ``+HH:MM`` / ``-HH:MM``;
* ``DD.MM.YYYY``;
* ``YYYY/MM/DD``.

A value with an offset is converted to UTC, a value without one is taken as
UTC and a missing time is midnight.  Everything else (impossible days such as
``2025-02-30``, ``0000-00-00``, junk words, empty strings, NULL) becomes NULL
and the row stays.  Every row is parsed on its own, so the result never
depends on neighbouring rows or on how the data is partitioned.

The rule is built from JVM expressions only (a character-set trim, ordered
``rlike`` layout checks, fixed-position rearrangement and the string to
``timestamp_ntz`` cast), so no Python runs and the result does not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from saaslens.functions.text import strip_blank

# Day-first dotted dates and slashed dates, rewritten to YYYY-MM-DD.
DOTTED_DATE = r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4})$"
SLASHED_DATE = r"^([0-9]{4})/([0-9]{2})/([0-9]{2})$"
# The canonical layout: date, optional time, optional offset after the time.
CANONICAL = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([+-]([01][0-9]|2[0-3]):[0-5][0-9])?)?$"
)

# What Spark's own cast reads as it stands; most values are written so.
PLAIN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _from_stripped(t: Column) -> Column:
    iso = t.rlike(CANONICAL)
    local = (
        F.when(iso, F.substring(t, 1, 19).try_cast("timestamp_ntz"))
        .when(
            t.rlike(DOTTED_DATE),
            F.concat(F.substring(t, 7, 4), F.lit("-"), F.substring(t, 4, 2), F.lit("-"), F.substring(t, 1, 2))
            .try_cast("timestamp_ntz"),
        )
        .when(t.rlike(SLASHED_DATE), F.translate(t, "/", "-").try_cast("timestamp_ntz"))
    )
    offset_minutes = F.when(
        iso & (F.length(t) == 25),
        (F.substring(t, 21, 2).try_cast("int") * 60 + F.substring(t, 24, 2).try_cast("int"))
        * F.when(F.substring(t, 20, 1) == "-", F.lit(-1)).otherwise(F.lit(1)),
    ).otherwise(F.lit(0))
    return F.timestamp_add("MINUTE", -offset_minutes, local)


def parse_timestamp(col: Column | str) -> Column:
    """Parse raw date text by the date rule; unparseable text gives NULL.

    A plain ISO value, the common case, is matched once and cast.  Any other is
    stripped and matched against the three layouts in order; the matching
    layout is rearranged by fixed positions and goes through Spark's own
    string to ``timestamp_ntz`` cast, which rejects impossible calendar days.

    The stripped text is bound once per value (the single element of a
    one-element array, passed to a lambda).  Catalyst copies a derived column
    into every pushed-down filter that uses it, and filters get no common
    subexpression elimination; binding keeps each copy small and each value
    stripped once.  Measured at 600k events: 3x faster than the inlined form
    in filter-heavy plans, at a small cost in plain projections.
    """
    text = (F.col(col) if isinstance(col, str) else col).cast("string")
    other = F.transform(F.array(strip_blank(text)), _from_stripped)[0]
    return F.when(text.rlike(PLAIN), text.try_cast("timestamp_ntz")).otherwise(other)


def utc_wallclock(col: Column | str) -> Column:
    """An instant (``TIMESTAMP``) as its UTC wall-clock ``TIMESTAMP_NTZ``.

    Independent of ``spark.sql.session.timeZone``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), _epoch())


def epoch_micros(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a UTC ``TIMESTAMP_NTZ``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("MICROSECOND", _epoch(), c)
