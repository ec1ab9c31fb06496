"""Times given as ISO text or epoch numbers, always read as UTC instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 instant with a zone: Z or a numeric offset, optional fraction.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_instant(c) -> Column:
    """ISO 8601 text with ``Z`` or an offset to a timestamp; anything else null."""
    text = _col(c)
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def parse_event_ts(c) -> Column:
    """Event time as ISO text with a zone, or digits meaning epoch milliseconds."""
    text = _col(c)
    return F.when(text.rlike(r"^[0-9]+$"), F.timestamp_millis(text.try_cast("long"))).otherwise(
        parse_iso_instant(text)
    )


def event_ts_format(c) -> Column:
    """Which form an event time has: ``iso``, ``epoch_ms`` or ``invalid``."""
    text = _col(c)
    return (
        F.when(text.rlike(r"^[0-9]+$") & text.try_cast("long").isNotNull(), F.lit("epoch_ms"))
        .when(parse_iso_instant(text).isNotNull(), F.lit("iso"))
        .otherwise(F.lit("invalid"))
    )


def micros_to_ts(c) -> Column:
    """Epoch microseconds to a timestamp."""
    return F.timestamp_micros(_col(c))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp (the session zone is UTC)."""
    return F.to_date(_col(ts))


def hours_between(later, earlier, places: int = 2) -> Column:
    """Hours from ``earlier`` to ``later`` as a rounded double."""
    secs = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.round(secs.cast("double") / F.lit(3_600_000_000.0), places)
