"""Column expressions on small hand-made rows, odd spellings included."""

import datetime as dt

from pyspark.sql import functions as F

from conflux.functions.keys import digits_to_long, fold_status, is_old_sku, normalize_sku
from conflux.functions.money import price_text_to_pence
from conflux.functions.times import event_ts_format, parse_event_ts, parse_iso_instant
from conflux.plans.orders import EMAIL_PATTERN


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_sku(spark):
    raw = ["SKU-00042", " sku-00042 ", "SKU-00042_OLD", "sku-00042_old\t", "UNKNOWN", " unknown ", "", None, "SKU-1_OLD_OLD"]
    got = one_col(spark, raw, normalize_sku)
    assert got == ["SKU-00042", "SKU-00042", "SKU-00042", "SKU-00042", None, None, None, None, "SKU-1_OLD"]
    assert one_col(spark, ["x_old", "X", None], is_old_sku) == [True, False, None]


def test_normalize_sku_ignores_case_and_spaces(spark):
    base = ["SKU-00008", "sku-00008_OLD", "Sku-00123"]
    variants = [v.lower() for v in base] + [f"  {v.upper()} " for v in base]
    got = one_col(spark, base + variants, normalize_sku)
    assert got[:3] * 2 == got[3:]


def test_status_folding(spark):
    assert one_col(spark, [" Shipped", "DELIVERED", "UNKNOWN", None, "done"], fold_status) == [
        "shipped", "delivered", None, None, None]


def test_price_text(spark):
    raw = ["1299", "12.99", "£12.99", " 12.5 ", "12.345", "POA", "", None, "-1", "1,299"]
    assert one_col(spark, raw, price_text_to_pence) == [1299, 1299, 1299, 1250, 1235, None, None, None, None, None]
    assert one_col(spark, ["£12.99"], lambda c: price_text_to_pence(c, allow_pound_sign=False)) == [None]


def test_digits_only(spark):
    assert one_col(spark, ["5001", "ORD-5001", "", "(not set)", None, " 5001"], digits_to_long) == [
        5001, None, None, None, None, None]


def test_event_times(spark):
    raw = ["2025-09-01T10:00:00Z", "2025-09-01T11:00:00+01:00", "1756720800000", "2025-09-01", "soon", None,
           "2025-09-01T10:00:00.250Z"]
    got = one_col(spark, raw, parse_event_ts)
    ten = dt.datetime(2025, 9, 1, 10, 0)
    assert got[:3] == [ten, ten, ten]
    assert got[3:6] == [None, None, None]
    assert got[6] == ten + dt.timedelta(milliseconds=250)
    assert one_col(spark, raw, event_ts_format) == ["iso", "iso", "epoch_ms", "invalid", "invalid", "invalid", "iso"]
    assert one_col(spark, ["2025-09-01T10:00:00", "2099-01-01T00:00:00Z"], parse_iso_instant) == [
        None, dt.datetime(2099, 1, 1)]


def test_email_pattern(spark):
    # Addresses made up for the test.
    raw = ["a.b@example.co.uk", "user@", "@nodomain", "user@domain", "invalid-email", "x y@example.com", "u@e.c0m"]
    got = one_col(spark, raw, lambda c: c.rlike(EMAIL_PATTERN))
    assert got == [True, False, False, False, False, False, False]
