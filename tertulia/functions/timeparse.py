"""Parsing of the service's time text.

The service emits times as ISO-8601 text in several shapes. A text is *good*
when it is ``yyyy-MM-dd``, then ``T`` or one space, ``HH:mm:ss``, an optional
fraction and an optional ``Z`` or ``+HH:mm``/``-HH:mm`` offset; without an
offset it is UTC. Anything else (``N/A``, ``31/12/2023 10:00``, an impossible
date such as Feb 30, hour 24) is *bad*, and NULL or empty text is *missing*.

For a good text two readings are kept:

* the UTC **instant** (the offset applied), used for ``created_at`` columns;
* the **wall clock** as written (the offset ignored), which gives the
  warehouse's ``created_day`` and ``created_hour`` partition columns.

Everything is a built-in expression, so parsing stays inside whole-stage
code generation and does not depend on the session time zone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Shape of a good time text (digits are ASCII only).
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


@dataclass(frozen=True)
class ParsedTime:
    """Column expressions describing one parsed time text."""

    state: Column  # 'missing', 'bad' or 'ok'
    instant: Column  # UTC instant, NULL unless ok
    wall_day: Column  # date as written, NULL unless ok
    wall_hour: Column  # hour as written, NULL unless ok


def parse_time(text: Column) -> ParsedTime:
    """Parse time text into its state, UTC instant and wall-clock day and hour.

    Each output embeds a single copy of the parse: an impossible date or time
    makes the cast return NULL, so no separate validity test is needed, which
    keeps the generated code small.
    """
    shaped = F.coalesce(text.rlike(ISO_TIME_PATTERN), F.lit(False))
    # Without an offset the cast would read the text in the session's time zone.
    zoned = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    instant = F.when(shaped, F.when(zoned, text).otherwise(F.concat(text, F.lit("Z"))).try_cast("timestamp"))
    wall = F.when(shaped, F.substring(text, 1, 19).try_cast("timestamp_ntz"))
    state = (
        F.when(text.isNull() | (text == ""), F.lit("missing"))
        .when(instant.isNull(), F.lit("bad"))
        .otherwise(F.lit("ok"))
    )
    return ParsedTime(state=state, instant=instant, wall_day=F.to_date(wall), wall_hour=F.hour(wall))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The UTC hour of day (0-23) of an instant, whatever the session time zone."""
    return F.pmod(F.floor(F.unix_micros(ts) / _MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_text(ts: Column) -> Column:
    """ISO-8601 text of an instant in UTC with microseconds, whatever the session time zone."""
    micros = F.unix_micros(ts)
    day = F.date_from_unix_date(F.floor(micros / _MICROS_PER_DAY).cast("int"))
    of_day = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    h = F.floor(of_day / _MICROS_PER_HOUR)
    m = F.floor(F.pmod(of_day, F.lit(_MICROS_PER_HOUR)) / 60_000_000)
    sec = F.floor(F.pmod(of_day, F.lit(60_000_000)) / 1_000_000)
    us = F.pmod(of_day, F.lit(1_000_000))
    return F.when(ts.isNotNull(), F.format_string(
        "%sT%02d:%02d:%02d.%06dZ", F.date_format(day, "yyyy-MM-dd"), h, m, sec, us))
