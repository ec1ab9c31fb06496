"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation and never calls back into Python.
"""

from conflux.functions.keys import (
    is_old_sku,
    normalize_sku,
    strip,
    digits_to_long,
)
from conflux.functions.money import pounds_text_to_pence, price_text_to_pence
from conflux.functions.times import (
    parse_event_ts,
    parse_iso_instant,
    utc_date,
    micros_to_ts,
)

__all__ = [
    "digits_to_long",
    "is_old_sku",
    "micros_to_ts",
    "normalize_sku",
    "parse_event_ts",
    "parse_iso_instant",
    "pounds_text_to_pence",
    "price_text_to_pence",
    "strip",
    "utc_date",
]
