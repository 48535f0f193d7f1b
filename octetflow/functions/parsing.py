"""Tolerant and strict parsing of raw text into typed columns.

Raw telemetry arrives as text. Cleaning must never drop a row because one value is
bad, so the tolerant parsers return NULL for anything that is not a well-formed
value of the target type. All parsing stays in built-in expressions, so it runs
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of decimal digits, and nothing else: "$" would let a final line break through.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# The same, optionally followed by a fraction made only of zeros ("123.0").
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.0*)?\z"
# Calendar date and clock time, optional fraction, optional zone offset or Z.
TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
ZONED_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
# The same date and time in whole seconds and without an offset, as collectors write it.
PLAIN_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_integer(c: str | Column, type_name: str = "bigint") -> Column:
    """Text to an integer type; NULL unless it is an optionally signed decimal integer that fits."""
    c = _col(c)
    # A cast skips white space and control characters at both ends. Comparing the ends costs a fraction of a pattern.
    last = F.substring(c, -1, 1)
    bare = (c >= "+") & (c < ":") & (last >= "0") & (last < ":")
    return F.when(bare, c.try_cast(type_name))


def utc_timestamp(c: str | Column) -> Column:
    """Text to TIMESTAMP, reading text without an offset as UTC.

    Text with an offset (or Z) is converted to the same instant; anything else,
    including impossible dates, becomes NULL. The session time zone plays no part.
    """
    c = _col(c)
    zoned = c.rlike(ZONED_PATTERN)
    # Looking up a zone for each value costs several times as much as counting the seconds since 1970.
    since_1970 = c.try_cast("timestamp_ntz") - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    plain = F.timestamp_seconds(since_1970.cast("interval second").cast("bigint"))
    return F.when(c.rlike(PLAIN_TIMESTAMP_PATTERN), plain).when(
        c.rlike(TIMESTAMP_PATTERN),
        F.when(zoned, c.try_cast("timestamp")).otherwise(F.concat(c, F.lit("Z")).try_cast("timestamp")),
    )


def whole_number(c: str | Column, type_name: str = "bigint") -> Column:
    """Text such as '123' or '123.0' to an integer type; NULL for anything else.

    Used where an exporter wrote integer columns through a float type.
    """
    c = _col(c)
    digits = F.regexp_replace(c, r"\.0*$", "")
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN), digits.try_cast(type_name))


def null_tokens(c: str | Column, tokens: tuple[str, ...] = ("", "NULL")) -> Column:
    """NULL when the text equals one of the tokens, else the text itself."""
    c = _col(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def normalised_status(c: str | Column) -> Column:
    """admin_status trimmed of spaces and lower-cased, for up/down comparisons."""
    return F.lower(F.trim(_col(c)))


def utc_day(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    hour_us = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / hour_us) * hour_us)


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Seconds from ``earlier`` to ``later`` as a double, fractions kept."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1e6)
