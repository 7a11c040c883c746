"""Strict parsers for the text leaves producers send.

Each parser returns NULL both for a NULL input and for text that fails, so
callers pair it with ``fails(raw, parsed)`` to tell the two apart.  A bad
value never aborts the job; the staging step sets such rows aside.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns end in \z: a dollar sign would also match before a final newline.
# ISO-8601 instant as producers write it: date, 'T', time, optional fraction,
# then 'Z' or a +HH:MM / -HH:MM offset.
ISO_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"
# Whole number with an optional leading minus; nothing else.
INT_PATTERN = r"^-?[0-9]+\z"
# Calendar date.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_wallclock(raw: Column) -> Column:
    """The wall-clock time as written, offset dropped, to milliseconds.

    ``2025-10-03T09:05:09.123-05:00`` becomes ``2025-10-03 09:05:09.123``
    as a ``timestamp_ntz``; text of another shape, or an impossible date,
    gives NULL.
    """
    fraction = F.regexp_extract(raw, r"^.{19}(\.[0-9]+)", 1)
    wall = F.concat(F.substring(raw, 1, 10), F.lit(" "), F.substring(raw, 12, 8),
                    F.substring(fraction, 1, 4))
    return F.when(raw.rlike(ISO_TIME_PATTERN), wall.try_cast("timestamp_ntz"))


def parse_int_strict(raw: Column) -> Column:
    """An optional minus and digits as an int; anything else gives NULL."""
    return F.when(raw.rlike(INT_PATTERN), raw.try_cast("int"))


def parse_bool_strict(raw: Column) -> Column:
    """``true`` / ``false`` in any letter case; anything else gives NULL."""
    lowered = F.lower(raw)
    return (F.when(lowered == "true", F.lit(True))
            .when(lowered == "false", F.lit(False)))


def parse_date_strict(raw: Column) -> Column:
    """``yyyy-MM-dd`` as a date; empty, malformed or impossible gives NULL."""
    return F.when(raw.rlike(DATE_PATTERN), raw.try_cast("date"))


def fails(raw: Column, parsed: Column) -> Column:
    """True when a value was sent but could not be parsed."""
    return raw.isNotNull() & parsed.isNull()
