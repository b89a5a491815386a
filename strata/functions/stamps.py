"""Numeric and time expressions used by the models."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 text without zone, with six fraction digits, as written by the users load.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def round_money(c: Column) -> Column:
    """Round to 2 places, half away from zero."""
    return F.round(c, 2)


def stamp(now: _dt.datetime) -> Column:
    """The run time as a timestamp literal, one value for every row of a run."""
    return F.lit(now).cast("timestamp")


def iso_text(now: _dt.datetime) -> str:
    """The run time as ISO-8601 text in UTC, without zone, with microseconds."""
    utc = now.astimezone(_dt.timezone.utc) if now.tzinfo else now
    return utc.strftime("%Y-%m-%dT%H:%M:%S.%f")


def iso_column(c: Column) -> Column:
    """A timestamp column as ISO-8601 text in the session (UTC) zone."""
    return F.date_format(c, ISO_MICROS)


def parse_iso_ntz(c: Column) -> Column:
    """ISO text, with or without a fraction of a second, as a zone-less timestamp."""
    return c.cast("timestamp_ntz")


def parse_order_date(c: Column) -> Column:
    """Text ``yyyy-MM-dd`` or ``yyyy-MM-dd 00:00:00`` as a date; NULL stays NULL, other text fails."""
    known = c.isNull() | c.rlike(r"^\d{4}-\d{2}-\d{2}( 00:00:00)?$")
    wrong = F.raise_error(F.concat(F.lit("not an order date: "), c)).cast("date")
    return F.when(known, F.to_date(F.substring(c, 1, 10), "yyyy-MM-dd")).otherwise(wrong)
