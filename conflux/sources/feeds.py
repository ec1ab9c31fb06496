"""Declared schemas of the feeds and readers that turn landed files into records.

Every feed gets a declared ``StructType``: inference would make a projection
fail whenever one batch happens to lack a field, and it costs an extra pass.
JSON envelopes are decoded with ``from_json`` on the executors, one task per
file partition; nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EMAIL_EVENT = struct(
    ("message_id", S), ("event_type", S), ("ses_message_id", S), ("sender", S), ("recipient", S),
    ("subject", S), ("sent_at", S), ("ses_region", S), ("order_id", L), ("customer_id", L),
    ("delivery_status", S), ("delivered_at", S), ("sending_account_id", S), ("configuration_set", S),
    ("engagement", struct(("opened", B), ("clicked", B), ("unsubscribed", B))),
    ("bounce", struct(("bounce_type", S), ("bounce_subtype", S), ("bounced_at", S), ("status", S))),
    ("complaint", struct(("complaint_type", S), ("complained_at", S), ("feedback_id", S))),
)

SUPPORT_RECORD = struct(
    ("record_type", S), ("review_id", S), ("ticket_id", S), ("order_id", L), ("customer_id", L),
    ("product_sku", S), ("rating", I), ("title", S), ("body", S), ("verified_purchase", B),
    ("helpful_votes", I), ("created_at", S), ("_source", S), ("category", S), ("status", S),
    ("priority", S), ("subject", S), ("channel", S), ("agent_id", S), ("resolved_at", S),
)

IMAGE_EVENT = struct(
    ("event_id", S), ("event_type", S), ("event_time", S), ("event_source", S), ("s3_bucket", S),
    ("s3_key", S), ("s3_etag", S), ("s3_size_bytes", L), ("s3_content_type", S), ("product_sku", S),
    ("image_position", S), ("upload_source", S), ("uploaded_by", S), ("image_format", S),
    ("colour_space", S), ("dpi", L), ("has_alpha", B), ("has_white_background", B),
    ("compression_ratio", D), ("thumbnail_key", S), ("processing_status", S), ("processing_error", S),
    ("width_px", L), ("height_px", L),
)

COMPETITOR_PRICE = struct(
    ("record_id", S), ("scraped_at", S), ("competitor_id", S), ("competitor_name", S),
    ("competitor_domain", S), ("product_sku", S), ("competitor_sku", S), ("product_title", S),
    ("price_pence", S), ("our_price_pence", L), ("availability", S), ("url", S), ("promo_active", B),
    ("promo_text", S), ("rating", D), ("review_count", L), ("currency", S), ("_source", S),
)

INVOICE = struct(
    ("invoice_number", S), ("order_id", L), ("invoice_date", S), ("due_date", S), ("status", S),
    ("subtotal_pence", L), ("tax_pence", L), ("total_pence", L), ("currency", S), ("gl_account", S),
    ("cost_centre", S), ("vendor_id", S), ("vendor_name", S), ("payment_terms", S), ("_source", S),
    ("_format", S),
)

PARTNER_SALE = struct(
    ("partner_id", S), ("partner_name", S), ("partner_type", S), ("sale_id", S), ("product_sku", S),
    ("sale_amount_gbp", D), ("commission_gbp", D), ("currency", S), ("sale_status", S), ("channel", S),
    ("customer_email", S), ("sale_date", S), ("created_at", S), ("updated_at", S), ("click_id", S),
    ("campaign_id", S), ("is_first_purchase", B),
)

APP_LOG = struct(
    ("log_id", S), ("timestamp", S), ("timestamp_ms", L), ("log_level", S), ("source", S),
    ("message", S), ("request_id", S), ("http_method", S), ("http_status", L), ("latency_ms", L),
)

# Array field holding the records of each envelope feed.
ENVELOPE_ARRAY = {
    "email_events": ("events", EMAIL_EVENT),
    "image_events": ("events", IMAGE_EVENT),
    "reviews_tickets": ("records", SUPPORT_RECORD),
    "competitor_prices": ("records", COMPETITOR_PRICE),
    "erp_invoices": ("invoices", INVOICE),
}

JSON_OPTIONS = {"mode": "PERMISSIVE"}


def envelope_schema(array_field: str, record: T.StructType) -> T.StructType:
    return struct(("count", L), (array_field, T.ArrayType(record)))


def decode_envelope(files: DataFrame, array_field: str, record: T.StructType) -> DataFrame:
    """Decode each file's JSON envelope into ``env`` (null when it does not parse)."""
    return files.withColumn("env", F.from_json("content", envelope_schema(array_field, record), JSON_OPTIONS))


def explode_records(files: DataFrame, array_field: str, record: T.StructType, keep: list[str] | None = None) -> DataFrame:
    """One row per record of each envelope; a null or empty array gives no rows.

    The result has the record's fields at top level plus the ``keep`` file
    columns (path, modified_at by default).
    """
    keep = keep if keep is not None else ["path", "modified_at"]
    decoded = decode_envelope(files, array_field, record)
    exploded = decoded.select(*keep, F.explode(F.col(f"env.{array_field}")).alias("r"))
    return exploded.select(*keep, "r.*")


def feed_records(files: DataFrame, source: str, keep: list[str] | None = None) -> DataFrame:
    """Records of one envelope feed (files already filtered to that source)."""
    array_field, record = ENVELOPE_ARRAY[source]
    return explode_records(files, array_field, record, keep)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Built on ``max_by`` in a hash aggregate, so a hot key is combined on the
    map side before the shuffle instead of landing whole in one task.
    """
    cols = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), ordering).alias("_w"))
    return agg.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in cols])


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One record per business key, the copy from the latest file version winning."""
    return latest_per_key(df, [key], ["modified_at", "path"])
