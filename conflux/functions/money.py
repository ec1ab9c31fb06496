"""Money given as text: pence, or pounds with an optional pound sign."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pounds_text_to_pence(text) -> Column:
    """A decimal number of pounds (already stripped of signs) to pence, half up.

    Exact decimal arithmetic: no float rounding can move a half penny.
    """
    t = _col(text)
    pounds = F.when(t.rlike(_DECIMAL), t.try_cast("decimal(30,8)"))
    return F.round(pounds * F.lit(100), 0).cast("long")


def price_text_to_pence(text, allow_pound_sign: bool = True) -> Column:
    """Price text to pence: all digits is already pence, a decimal number is pounds.

    ``1299`` -> 1299 pence, ``12.99`` or ``£12.99`` -> 1299 pence; any other
    text gives null.
    """
    t = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    body = F.regexp_replace(t, "^£", "") if allow_pound_sign else t
    return (
        F.when(t.rlike(r"^[0-9]+$"), t.try_cast("long"))
        .when(body.rlike(r"^([0-9]+\.[0-9]*|\.[0-9]+)$"), pounds_text_to_pence(body))
    )
