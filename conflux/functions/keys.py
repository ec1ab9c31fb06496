"""Key clean-up: SKUs, status values, digit-only identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses the order system may hold.
ORDER_STATUSES = ["pending", "confirmed", "processing", "shipped", "delivered", "cancelled", "refunded", "failed"]
# Currencies the shop trades in.
CURRENCIES = ["GBP", "EUR", "USD"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalize_sku(c) -> Column:
    """Canonical SKU: trimmed, upper-cased, a trailing ``_OLD`` removed.

    Empty values and ``UNKNOWN`` (any case) become null, so they never join.
    """
    upper = F.upper(strip(c))
    base = F.regexp_replace(upper, "_OLD$", "")
    return F.when((base == "") | (base == "UNKNOWN"), F.lit(None).cast("string")).otherwise(base)


def is_old_sku(c) -> Column:
    """True when the trimmed, upper-cased SKU carries the retired ``_OLD`` suffix."""
    return F.upper(strip(c)).endswith("_OLD")


def fold_status(c, allowed: list[str] = ORDER_STATUSES) -> Column:
    """Status trimmed and lower-cased, null when outside the allowed domain."""
    folded = F.lower(strip(c))
    return F.when(folded.isin(allowed), folded)


def fold_currency(c, allowed: list[str] = CURRENCIES) -> Column:
    """Currency trimmed and upper-cased, null when outside the allowed set."""
    folded = F.upper(strip(c))
    return F.when(folded.isin(allowed), folded)


def digits_to_long(c) -> Column:
    """A text made only of digits read as a long; anything else is null."""
    text = _col(c)
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("long"))
