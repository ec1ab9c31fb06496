"""Bronze projections: explode envelopes and lift nested fields to flat columns.

Each flattener is one ``select`` over declared struct fields, so Catalyst
prunes every nested field the projection does not use down to the scan.
Values are copied, not cleaned: cleaning belongs to the silver jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _has_field(schema: T.DataType, path: list[str]) -> bool:
    for name in path:
        if isinstance(schema, T.ArrayType):
            schema = schema.elementType
        if not isinstance(schema, T.StructType) or name not in schema.fieldNames():
            return False
        schema = schema[name].dataType
    return True


def select_optional(df: DataFrame, path: str, dtype: str | T.DataType) -> Column:
    """The nested field ``path`` when the schema has it, else a typed null.

    Lets one projection serve batches whose inferred schema lacks a field.
    """
    if _has_field(df.schema, path.split(".")):
        return F.col(path).cast(dtype)
    return F.lit(None).cast(dtype)


def explode_envelope(df: DataFrame, array_col: str, keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``array_col``; null or empty arrays give no rows."""
    keep = keep or []
    return df.select(*keep, F.explode(array_col).alias("r")).select(*keep, "r.*")


CHARGE_COLUMNS = [
    "payment_intent_id", "amount", "amount_captured", "amount_refunded", "currency", "status", "captured",
    "description", "created", "created_at", "customer_id", "order_id", "failure_code", "failure_message",
    "livemode", "paid", "billing_email", "billing_name", "billing_city", "billing_country", "billing_postcode",
    "dispute_id", "dispute_amount", "dispute_reason",
]


def flatten_charges(files: DataFrame, extra: bool = False) -> DataFrame:
    """Processor charges, one row per element of each hourly file's ``charges``.

    ``extra`` also keeps the charge id and the file it came from, which the
    reconciliation jobs need to pick one copy of a re-fetched charge.
    """
    keep = ["file_path", "modified_at"] if extra else []
    c = files.select(*keep, F.explode("charges").alias("c"))
    cols = [
        F.col("c.payment_intent_id").alias("payment_intent_id"),
        F.col("c.amount").alias("amount"),
        F.col("c.amount_captured").alias("amount_captured"),
        F.col("c.amount_refunded").alias("amount_refunded"),
        F.col("c.currency").alias("currency"),
        F.col("c.status").alias("status"),
        F.col("c.captured").alias("captured"),
        F.col("c.description").alias("description"),
        F.col("c.created").alias("created"),
        F.col("c.created_at").alias("created_at"),
        F.col("c.metadata.customer_id").alias("customer_id"),
        F.col("c.metadata.order_id").alias("order_id"),
        F.col("c.failure_code").alias("failure_code"),
        F.col("c.failure_message").alias("failure_message"),
        F.col("c.livemode").alias("livemode"),
        F.col("c.paid").alias("paid"),
        F.col("c.billing_details.email").alias("billing_email"),
        F.col("c.billing_details.name").alias("billing_name"),
        F.col("c.billing_details.address.city").alias("billing_city"),
        F.col("c.billing_details.address.country").alias("billing_country"),
        F.col("c.billing_details.address.postal_code").alias("billing_postcode"),
        F.col("c.dispute.id").alias("dispute_id"),
        F.col("c.dispute.amount").alias("dispute_amount"),
        F.col("c.dispute.reason").alias("dispute_reason"),
    ]
    if extra:
        cols = [F.col("c.id").alias("charge_id"), *cols, F.col("file_path"), F.col("modified_at")]
    return c.select(*cols)


def flatten_shipments(df: DataFrame) -> DataFrame:
    """Shipment snapshots with the delivery city and country lifted."""
    return df.select(
        "shipment_id", "order_id", "carrier", "service", "source", "created_at", "shipped_at", "delivered_at",
        "estimated_delivery", "label_url",
        F.col("shipping_address.city").alias("shipping_city"),
        F.col("shipping_address.country").alias("shipping_country"),
    )


def flatten_web_events(df: DataFrame) -> DataFrame:
    """Web analytics events with device, geo, traffic and lifetime value lifted.

    ``event_params`` stays an array; ``pivot_event_params`` turns it into columns.
    """
    return df.select(
        "event_name", "event_date", "event_timestamp", "event_value_in_usd", "event_bundle_sequence_id",
        "platform", "stream_id", "user_id", "user_pseudo_id",
        F.col("device.browser").alias("device_browser"),
        F.col("device.category").alias("device_category"),
        F.col("device.language").alias("device_language"),
        F.col("device.operating_system").alias("device_os"),
        F.col("geo.city").alias("geo_city"),
        F.col("geo.country").alias("geo_country"),
        F.col("traffic_source.medium").alias("traffic_medium"),
        F.col("traffic_source.source").alias("traffic_source"),
        F.col("user_ltv.revenue").alias("user_ltv_revenue"),
        F.col("user_ltv.currency").alias("user_ltv_currency"),
        "event_params",
    )


def flatten_email_events(records: DataFrame) -> DataFrame:
    """Email events with bounce, complaint and engagement lifted; times stay text."""
    return records.select(
        "message_id", "event_type", "sent_at", "delivered_at", "delivery_status", "customer_id", "order_id",
        "recipient", "sender", "subject", "ses_message_id", "ses_region", "sending_account_id",
        "configuration_set",
        F.col("bounce.bounce_type").alias("bounce_type"),
        F.col("bounce.bounce_subtype").alias("bounce_subtype"),
        F.col("bounce.bounced_at").alias("bounced_at"),
        F.col("bounce.status").alias("bounce_status"),
        F.col("complaint.complaint_type").alias("complaint_type"),
        F.col("complaint.complained_at").alias("complained_at"),
        F.col("complaint.feedback_id").alias("complaint_feedback_id"),
        F.col("engagement.clicked").alias("clicked"),
        F.col("engagement.opened").alias("opened"),
        F.col("engagement.unsubscribed").alias("unsubscribed"),
    )


def flatten_support_records(records: DataFrame) -> DataFrame:
    """Reviews and tickets in one shape: ids become ``record_id``, a subject becomes ``title``."""
    is_review = F.col("record_type") == "review"
    return records.select(
        F.coalesce("review_id", "ticket_id").alias("record_id"),
        "record_type", "order_id", "customer_id",
        F.col("product_sku"),
        F.col("rating"),
        F.when(is_review, F.col("title")).otherwise(F.coalesce("subject", "title")).alias("title"),
        "body", "helpful_votes", "verified_purchase", "status", "priority", "category", "channel", "agent_id",
        "created_at", "resolved_at",
        F.col("_source").alias("source"),
    ).select(
        "record_id", "record_type", "order_id", "customer_id", "product_sku", "rating", "title", "body",
        "helpful_votes", "verified_purchase", "status", "priority", "category", "channel", "agent_id",
        "created_at", "resolved_at", "source",
    )


def flatten_image_events(records: DataFrame) -> DataFrame:
    """Image processing events; absent size fields arrive as nulls."""
    return records.select(
        "event_id", "event_type", "event_source", "event_time", "product_sku", "image_format",
        "image_position", "colour_space",
        select_optional(records, "dpi", "long").alias("dpi"),
        select_optional(records, "height_px", "long").alias("height_px"),
        select_optional(records, "width_px", "long").alias("width_px"),
        select_optional(records, "compression_ratio", "double").alias("compression_ratio"),
        "has_alpha", "has_white_background",
    )


def flatten_competitor_prices(records: DataFrame) -> DataFrame:
    """Competitor price scrapes; price text and scrape time are kept as given."""
    return records.select(
        "product_sku", "product_title", "our_price_pence", "competitor_id", "competitor_name",
        "competitor_domain", "competitor_sku", "price_pence", "currency", "availability", "promo_active",
        "scraped_at", F.col("_source").alias("source"),
    )


INVOICE_COLUMNS = [
    "invoice_number", "order_id", "invoice_date", "due_date", "status", "currency", "subtotal_pence",
    "tax_pence", "total_pence", "cost_centre", "gl_account", "payment_terms", "vendor_id", "vendor_name",
    "source", "format",
]


def conform_invoices(records: DataFrame, file_format: Column, keep: list[str] | tuple = ()) -> DataFrame:
    """Typed invoice columns; ``format`` is the real file format, not the ``_format`` field.

    ``keep`` names extra columns (such as the source file) passed through first.
    """
    return records.select(
        *keep,
        F.col("invoice_number").cast("string").alias("invoice_number"),
        F.col("order_id").try_cast("long").alias("order_id"),
        F.try_to_date(F.col("invoice_date").cast("string"), "yyyy-MM-dd").alias("invoice_date"),
        F.try_to_date(F.col("due_date").cast("string"), "yyyy-MM-dd").alias("due_date"),
        F.col("status").cast("string").alias("status"),
        F.col("currency").cast("string").alias("currency"),
        F.col("subtotal_pence").try_cast("long").alias("subtotal_pence"),
        F.col("tax_pence").try_cast("long").alias("tax_pence"),
        F.col("total_pence").try_cast("long").alias("total_pence"),
        F.col("cost_centre").cast("string").alias("cost_centre"),
        F.col("gl_account").cast("string").alias("gl_account"),
        F.col("payment_terms").cast("string").alias("payment_terms"),
        F.col("vendor_id").cast("string").alias("vendor_id"),
        F.col("vendor_name").cast("string").alias("vendor_name"),
        F.col("_source").cast("string").alias("source"),
        file_format.alias("format"),
    )


PARTNER_SALE_COLUMNS = [
    "partner_id", "partner_name", "partner_type", "sale_id", "product_sku", "sale_amount_gbp",
    "commission_gbp", "currency", "sale_status", "channel", "customer_email", "sale_date", "created_at",
    "updated_at", "click_id", "campaign_id", "is_first_purchase",
]


def flatten_storefront_products(envelopes: DataFrame) -> DataFrame:
    """Storefront products from GraphQL ``edges[].node``: id, handle, type, status and source."""
    return envelopes.select(F.explode("edges").alias("edge")).select(
        F.col("edge.node.id").alias("shopify_id"),
        F.col("edge.node.handle").alias("handle"),
        F.col("edge.node.productType").alias("product_type"),
        F.col("edge.node.status").alias("status"),
        F.col("edge.node._source").alias("source"),
    )


def flatten_discounts(envelopes: DataFrame) -> DataFrame:
    """Storefront discount codes from GraphQL ``edges[].node``."""
    return envelopes.select(F.explode("edges").alias("edge")).select(
        F.col("edge.node.id").alias("shopify_id"),
        F.col("edge.node.title").alias("title"),
        F.col("edge.node.code").alias("code"),
        F.col("edge.node.status").alias("status"),
        F.col("edge.node.percentage_off").alias("percentage_off"),
        F.col("edge.node.usage_count").alias("usage_count"),
        F.col("edge.node.applies_once_per_customer").alias("applies_once_per_customer"),
        F.col("edge.node.created_at").alias("created_at"),
        F.col("edge.node._source").alias("source"),
    )
