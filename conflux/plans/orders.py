"""Relational order data: conformance, checks, totals and customer profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conflux.functions.keys import CURRENCIES, ORDER_STATUSES, fold_currency, fold_status, is_old_sku, normalize_sku, strip
from conflux.functions.times import hours_between, parse_iso_instant
from conflux.operators.quality import (
    order_line_rules,
    rejection_rate,
    rule_counts,
    split_table,
    uniqueness_violations,
    with_reasons,
)
from conflux.session import job, scratch_dir
from conflux.sources.feeds import feed_records
from conflux.sources.tables import landed, read_table

# Exchange rates to pounds used when the caller supplies none.
DEFAULT_GBP_RATES = {"GBP": "1", "EUR": "0.85", "USD": "0.79"}
# Totals the order system writes when it has no real value.
SENTINEL_LOW, SENTINEL_HIGH = 0, 999_999_999


@job
def normalize_status(spark: SparkSession, root: str) -> DataFrame:
    """Order status folded to lower case and checked against the allowed domain."""
    orders = read_table(spark, root, "shop_orders")
    status = fold_status("order_status")
    return orders.select("order_id", F.col("order_status").alias("raw_status"), status.alias("status"),
                         status.isNotNull().alias("valid"))


NORMALIZE_STATUS_SQL = """
select order_id, order_status as raw_status,
       case when lower(trim(order_status)) in ('pending','confirmed','processing','shipped','delivered','cancelled','refunded','failed')
            then lower(trim(order_status)) end as status,
       lower(trim(order_status)) in ('pending','confirmed','processing','shipped','delivered','cancelled','refunded','failed') is true as valid
from shop_orders
"""


def convert_to_gbp(df: DataFrame, rates: dict[str, str], amount: str = "total_amount_pence") -> DataFrame:
    """Adds ``total_gbp_pence``: the amount times the currency's rate, half away from zero.

    Rates are a literal map inside the expression (no join), and the product
    is exact decimal arithmetic.
    """
    rate_map = F.create_map(*[x for k, v in rates.items() for x in (F.lit(k), F.lit(v).cast("decimal(18,8)"))])
    currency = F.upper(strip("currency"))
    rate = F.element_at(rate_map, currency)
    gbp = F.round(F.col(amount).cast("decimal(20,0)") * rate, 0).cast("long")
    return df.withColumn("currency", currency).withColumn("total_gbp_pence", gbp)


@job
def normalize_currency(spark: SparkSession, root: str, rates: dict[str, str] | None = None) -> DataFrame:
    """Order totals in euros and dollars converted to pounds with caller-supplied rates."""
    orders = read_table(spark, root, "shop_orders").select("order_id", "currency", "total_amount_pence")
    return convert_to_gbp(orders, rates or DEFAULT_GBP_RATES).select(
        "order_id", "currency", "total_amount_pence", "total_gbp_pence"
    )


def order_contract_rules():
    total = F.col("total_amount_pence")
    return [
        ("required:order_id", F.col("order_id").isNull()),
        ("required:customer_id", F.col("customer_id").isNull()),
        ("required:order_status", F.col("order_status").isNull()),
        ("required:total_amount_pence", total.isNull()),
        ("required:currency", F.col("currency").isNull()),
        ("required:created_at", F.col("created_at").isNull()),
        ("domain:order_status", F.col("order_status").isNotNull() & ~F.col("order_status").isin(ORDER_STATUSES)),
        ("domain:currency", F.col("currency").isNotNull() & ~F.col("currency").isin(CURRENCIES)),
        ("range:total_amount_pence", total.isNotNull() & ((total <= SENTINEL_LOW) | (total >= SENTINEL_HIGH))),
        ("range:shipping_amount_pence", F.col("shipping_amount_pence") < 0),
    ]


@job
def check_contract(spark: SparkSession, root: str) -> DataFrame:
    """Violations per rule of the orders contract: required, domain, range and unique."""
    orders = read_table(spark, root, "shop_orders")
    return rule_counts(orders, order_contract_rules()).unionByName(
        uniqueness_violations(orders, "order_id", "unique:order_id")
    )


def line_totals(lines: DataFrame) -> DataFrame:
    """Per order: line count and sum of (unit price - discount) x quantity.

    Lines without a unit price are skipped in the sum; a missing discount is 0.
    """
    value = (F.col("unit_price_pence") - F.coalesce("discount_pence", F.lit(0))) * F.col("quantity")
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("unit_price_pence").isNotNull(), value)).alias("lines_value"),
    )


@job
def order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each order's total recomputed from its lines and shipping, beside the stored total."""
    orders = read_table(spark, root, "shop_orders").select("order_id", "shipping_amount_pence", "total_amount_pence")
    lines = line_totals(read_table(spark, root, "order_lines").where(F.col("order_id").isNotNull()))
    j = orders.join(lines, "order_id", "left")
    computed = F.coalesce("shipping_amount_pence", F.lit(0)) + F.coalesce("lines_value", F.lit(0))
    return j.select(
        "order_id",
        F.coalesce("lines", F.lit(0)).alias("lines"),
        computed.cast("long").alias("computed_total_pence"),
        F.col("total_amount_pence").alias("stored_total_pence"),
        (computed == F.col("total_amount_pence")).alias("matches"),
    )


ORDER_TOTALS_SQL = """
with l as (
  select order_id, count(*) as lines,
         sum(case when unit_price_pence is not null
                  then (unit_price_pence - coalesce(discount_pence, 0)) * quantity end) as v
  from order_lines where order_id is not null group by order_id)
select o.order_id, coalesce(l.lines, 0) as lines,
       (coalesce(o.shipping_amount_pence, 0) + coalesce(l.v, 0))::bigint as computed_total_pence,
       o.total_amount_pence as stored_total_pence,
       (coalesce(o.shipping_amount_pence, 0) + coalesce(l.v, 0)) = o.total_amount_pence as matches
from shop_orders o left join l using (order_id)
"""


@job
def silver_orders(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Conformed orders: valid rows and, with their reasons, quarantined ones, dealt into two folders by one write.

    Each run overwrites both, so a rerun replaces rather than duplicates.
    """
    lake = lake or scratch_dir(spark, "silver")
    orders = read_table(spark, root, "shop_orders")
    lines = line_totals(read_table(spark, root, "order_lines").where(F.col("order_id").isNotNull()))
    total = F.col("total_amount_pence")
    conformed = orders.join(lines, "order_id", "left").select(
        "order_id", "customer_id",
        fold_status("order_status").alias("status"),
        fold_currency("currency").alias("currency"),
        "total_amount_pence",
        (F.coalesce("shipping_amount_pence", F.lit(0)) + F.coalesce("lines_value", F.lit(0))).cast("long").alias("lines_total_pence"),
        "created_at",
    )
    rules = [
        ("missing_customer", F.col("customer_id").isNull()),
        ("bad_status", F.col("status").isNull()),
        ("bad_currency", F.col("currency").isNull()),
        ("bad_total", total.isNull() | (total <= SENTINEL_LOW) | (total >= SENTINEL_HIGH)),
    ]
    tagged = with_reasons(conformed, rules).select(
        "order_id", "customer_id", "status", "currency", "total_amount_pence", "lines_total_pence",
        (F.col("lines_total_pence") == total).alias("totals_match"),
        F.col("is_good").alias("valid"), "created_at", "reasons",
    )
    return split_table(tagged, "valid", f"{lake}/silver_orders").select(*(c for c in tagged.columns if c != "reasons"))


@job
def surrogate_key(spark: SparkSession, root: str) -> DataFrame:
    """Stable shipment ids per order: 'SHIP-' and 12 hex digits of MD5(order_id '_' day)."""
    orders = read_table(spark, root, "shop_orders")
    raw = F.concat_ws("_", F.col("order_id").cast("string"), F.date_format("created_at", "yyyy-MM-dd"))
    return orders.select("order_id", F.concat(F.lit("SHIP-"), F.substring(F.md5(raw), 1, 12)).alias("shipment_key"))


SURROGATE_KEY_SQL = """
select order_id,
       'SHIP-' || substr(md5(order_id::varchar || '_' || strftime(created_at at time zone 'UTC', '%Y-%m-%d')), 1, 12) as shipment_key
from shop_orders
"""

# Status columns profiled by ``value_distribution``.
STATUS_COLUMNS = [
    ("shop_orders", "order_status"),
    ("payments", "payment_status"),
    ("shop_customers", "account_status"),
]


@job
def value_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each stored value of the status columns (case kept, null its own value)."""
    parts = []
    for table, column in STATUS_COLUMNS:
        counts = read_table(spark, root, table).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(counts.withColumn("column_name", F.lit(f"{table}.{column}")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # One row per distinct value: the per-column total is a window over a tiny table.
    total = F.sum("n").over(Window.partitionBy("column_name"))
    return out.select("column_name", "value", "n", F.round(F.col("n") / total, 6).alias("share"))


VALUE_DISTRIBUTION_SQL = """
with v as (
  select 'shop_orders.order_status' as column_name, order_status as value, count(*) as n from shop_orders group by all
  union all select 'payments.payment_status', payment_status, count(*) from payments group by all
  union all select 'shop_customers.account_status', account_status, count(*) from shop_customers group by all)
select column_name, value, n, round(n / sum(n) over (partition by column_name), 6) as share from v
"""


@job
def filter_entities(spark: SparkSession, root: str) -> DataFrame:
    """Keys later joins may use: active customers, shipped or delivered orders, usable payments."""
    customers = read_table(spark, root, "shop_customers").where(F.lower(strip("account_status")) == "active")
    orders = read_table(spark, root, "shop_orders").where(F.lower(strip("order_status")).isin("shipped", "delivered"))
    payments = read_table(spark, root, "payments").where(
        (F.col("amount_pence") > 0) & F.col("payment_intent_id").isNotNull()
    )
    return (
        customers.select(F.lit("customer").alias("entity"), F.col("customer_id").cast("long").alias("id"))
        .unionByName(orders.select(F.lit("order").alias("entity"), F.col("order_id").cast("long").alias("id")))
        .unionByName(payments.select(F.lit("payment").alias("entity"), F.col("payment_id").cast("long").alias("id")))
    )


@job
def order_payment_status(spark: SparkSession, root: str) -> DataFrame:
    """Joined orders and payments counted by raw order status and payment status.

    Payments are pre-aggregated per (order, status) before the join.
    """
    orders = read_table(spark, root, "shop_orders").select("order_id", "order_status")
    pays = (
        read_table(spark, root, "payments")
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id", "payment_status")
        .agg(F.count(F.lit(1)).alias("k"))
    )
    j = orders.join(pays, "order_id", "inner")
    return (
        j.groupBy("order_status", "payment_status")
        .agg(F.sum("k").alias("n"))
        .orderBy(F.col("n").desc(), F.col("order_status").asc_nulls_last(), F.col("payment_status").asc_nulls_last())
    )


ORDER_PAYMENT_STATUS_SQL = """
select o.order_status, p.payment_status, count(*) as n
from shop_orders o join payments p on o.order_id = p.order_id
group by all order by n desc, order_status asc nulls last, payment_status asc nulls last
"""

# Child-to-parent references checked by ``find_orphans``.
REFERENCES = [
    ("order_lines", "order_id", "shop_orders", "order_id"),
    ("payments", "order_id", "shop_orders", "order_id"),
    ("shipments", "order_id", "shop_orders", "order_id"),
    ("order_events", "order_id", "shop_orders", "order_id"),
    ("shop_orders", "customer_id", "shop_customers", "customer_id"),
]


def orphan_stats(child: DataFrame, key: str, parent_keys: DataFrame, relation: str) -> DataFrame:
    """Broken references of one relation; child keys are aggregated before the join."""
    per_key = child.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    parents = parent_keys.select(F.col(parent_keys.columns[0]).alias("k")).distinct().withColumn("_p", F.lit(True))
    j = per_key.join(parents, "k", "left")
    orphan = F.col("k").isNotNull() & F.col("_p").isNull()
    stats = j.agg(
        F.lit(relation).alias("relation"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count_if(orphan).alias("distinct_orphan_keys"),
    )
    denom = F.col("child_rows") - F.col("null_keys")
    return stats.withColumn(
        "orphan_rate", F.when(denom > 0, F.round(F.col("orphan_rows") / denom, 6))
    )


@job
def find_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Broken references and their rate for each child-to-parent key; null keys counted apart."""
    out = None
    for child, ckey, parent, pkey in REFERENCES:
        stats = orphan_stats(
            read_table(spark, root, child).select(ckey), ckey,
            read_table(spark, root, parent).select(pkey), f"{child}.{ckey}",
        )
        out = stats if out is None else out.unionByName(stats)
    return out


@job
def customer_360(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per customer: orders, revenue, failed payments, tickets, emails opened."""
    customers = read_table(spark, root, "shop_customers").select("customer_id")
    orders = read_table(spark, root, "shop_orders").select(
        "order_id", "customer_id", "order_status", "total_amount_pence", "created_at"
    )
    status = F.lower(strip("order_status"))
    total = F.col("total_amount_pence")
    counted = status.isin("shipped", "delivered") & (total > SENTINEL_LOW) & (total < SENTINEL_HIGH)
    per_customer = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.when(counted, total)).alias("revenue_pence"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
    )
    failed = (
        read_table(spark, root, "payments")
        .where(F.lower(strip("payment_status")) == "failed")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("f"))
    )
    failed_per_customer = (
        failed.join(orders.select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id")
        .agg(F.sum("f").alias("failed_payments"))
    )
    support = feed_records(landed(spark, root, "reviews_tickets", distinct=False), "reviews_tickets")
    tickets = (
        support.where((F.col("record_type") == "ticket") & F.col("ticket_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct("ticket_id").alias("tickets"))
    )
    emails = feed_records(landed(spark, root, "email_events", distinct=False), "email_events")
    opened = (
        emails.where(F.col("engagement.opened") & F.col("message_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct("message_id").alias("emails_opened"))
    )
    j = (
        customers.join(per_customer, "customer_id", "left")
        .join(failed_per_customer, "customer_id", "left")
        .join(tickets, "customer_id", "left")
        .join(opened, "customer_id", "left")
    )
    zero = F.lit(0).cast("long")
    return j.select(
        "customer_id",
        F.coalesce("orders", zero).alias("orders"),
        F.coalesce("revenue_pence", zero).alias("revenue_pence"),
        "first_order_at", "last_order_at",
        F.coalesce("failed_payments", zero).alias("failed_payments"),
        F.coalesce("tickets", zero).alias("tickets"),
        F.coalesce("emails_opened", zero).alias("emails_opened"),
    )


@job
def order_fulfilment_sla(spark: SparkSession, root: str) -> DataFrame:
    """Hours from order to first shipment and first delivery, with a 48-hour shipping flag."""
    ships = (
        read_table(spark, root, "shipments")
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min(parse_iso_instant("shipped_at")).alias("shipped_at"),
            F.min(parse_iso_instant("delivered_at")).alias("delivered_at"),
        )
        .where(F.col("shipped_at").isNotNull())
    )
    orders = read_table(spark, root, "shop_orders").select("order_id", "channel", "created_at")
    j = orders.join(ships, "order_id", "inner")
    to_ship = hours_between("shipped_at", "created_at")
    return j.select(
        "order_id", "channel",
        to_ship.alias("hours_to_ship"),
        hours_between("delivered_at", "created_at").alias("hours_to_deliver"),
        (to_ship <= 48).alias("shipped_within_48h"),
    )


@job
def sample_keys(spark: SparkSession, root: str, n: int = 100, seed: str = "42") -> DataFrame:
    """Repeatable sample of active customers: the n smallest MD5(seed ':' id) hashes.

    ``orderBy`` + ``limit`` runs as a per-partition top-n and a small merge.
    """
    customers = read_table(spark, root, "shop_customers").where(F.lower(strip("account_status")) == "active")
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col("customer_id").cast("string")))
    return customers.select("customer_id", "email", h.alias("sample_hash")).orderBy("sample_hash").limit(n)


SAMPLE_KEYS_SQL = """
select customer_id, email, md5('42:' || customer_id::varchar) as sample_hash
from shop_customers where lower(trim(account_status)) = 'active'
order by sample_hash limit 100
"""

# A well-formed address: one '@', a local part without spaces, and a domain
# of two or more labels whose last label is at least two letters.
EMAIL_PATTERN = r"^[^@\s]+@([a-z0-9-]+\.)+[a-z]{2,}$"


@job
def validate_emails(spark: SparkSession, root: str) -> DataFrame:
    """Flags malformed customer email addresses, including ones a bare '@' test passes."""
    customers = read_table(spark, root, "shop_customers").select("customer_id", "email")
    normalized = F.lower(strip("email"))
    missing = normalized.isNull() | (normalized == "")
    valid = ~missing & normalized.rlike(EMAIL_PATTERN)
    return customers.select(
        "customer_id", "email", normalized.alias("normalized"), valid.alias("is_valid"),
        F.when(missing, "missing").when(~valid, "malformed").alias("reason"),
    )


@job
def normalize_sku_report(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct stored SKU spelling with its canonical form, retired flag and line count."""
    lines = read_table(spark, root, "order_lines")
    per_value = lines.groupBy(F.col("product_sku").alias("raw_sku")).agg(F.count(F.lit(1)).alias("lines"))
    return per_value.select(
        "raw_sku", normalize_sku("raw_sku").alias("normalized"),
        F.coalesce(is_old_sku("raw_sku"), F.lit(False)).alias("is_old"), "lines",
    )


def catalog_prices(spark: SparkSession, root: str) -> DataFrame:
    """Catalog price per SKU from its latest extract: digit-only text above zero, else none."""
    from conflux.sources.feeds import latest_per_key

    cat = read_table(spark, root, "catalog_products").select("product_sku", "_id", "extracted_at", "base_price_pence")
    latest = latest_per_key(cat, ["product_sku"], ["extracted_at", "_id"])
    text = strip("base_price_pence")
    price = F.when(text.rlike(r"^[0-9]+$"), text.try_cast("long"))
    return latest.select("product_sku", F.when(price > 0, price).alias("catalog_price_pence"))


@job
def lookup_price(spark: SparkSession, root: str, default_price_pence: int | None = None) -> DataFrame:
    """Adds the catalog price to each order line by SKU, with a caller-supplied fallback.

    The catalog side is one row per SKU; adaptive execution broadcasts it
    when its measured size is under the broadcast threshold.
    """
    lines = read_table(spark, root, "order_lines").select("item_id", normalize_sku("product_sku").alias("product_sku"))
    prices = catalog_prices(spark, root).where(F.col("catalog_price_pence").isNotNull())
    j = lines.join(prices, "product_sku", "left")
    default = F.lit(default_price_pence).cast("long")
    return j.select(
        "item_id", "product_sku",
        F.coalesce("catalog_price_pence", default).alias("catalog_price_pence"),
        F.when(F.col("catalog_price_pence").isNotNull(), "catalog").otherwise("default").alias("price_source"),
    )


@job
def quarantine_order_lines(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Order lines split into good and rejected rows; rejected rows carry every reason.

    One write deals good rows and rejected rows, which carry their load time,
    into two folders of the checked table; together they are the input.
    """
    lake = lake or scratch_dir(spark, "quarantine")
    tagged = with_reasons(read_table(spark, root, "order_lines"), order_line_rules())
    return split_table(tagged, "is_good", f"{lake}/order_lines_checked").select("item_id", "is_good", "reasons")


@job
def quality_score(spark: SparkSession, root: str, threshold: float = 0.05) -> DataFrame:
    """Rejection rate of order lines per load day, with an alert above the threshold."""
    tagged = with_reasons(read_table(spark, root, "order_lines"), order_line_rules())
    return rejection_rate(tagged, [F.to_date("created_at").alias("load_date")], threshold).select(
        "load_date", "rows", "rejected", "rejection_rate", "alert"
    )


@job
def approx_top_skus(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of counted order lines.

    Counts are exact: a per-SKU hash aggregate is combined map-side, so the
    hot product costs one partial row per task.  The share needs the total,
    one number summed over the per-SKU counts.
    """
    sku = normalize_sku("product_sku")
    per_sku = read_table(spark, root, "order_lines").select(sku.alias("product_sku")).where(
        F.col("product_sku").isNotNull()
    ).groupBy("product_sku").agg(F.count(F.lit(1)).alias("lines"))
    total = per_sku.agg(F.sum("lines")).first()[0] or 0
    return per_sku.where(F.col("lines") >= min_share * total)


# ---------------------------------------------------------------- reference SQL (DuckDB) used by the tests

_NORM_SKU_SQL = "(case when regexp_replace(upper(trim({c})), '_OLD$', '') in ('', 'UNKNOWN') then null else regexp_replace(upper(trim({c})), '_OLD$', '') end)"

NORMALIZE_CURRENCY_SQL = """
select order_id, upper(trim(currency)) as currency, total_amount_pence,
       round(total_amount_pence::decimal(20,0) * (case upper(trim(currency)) when 'GBP' then 1 when 'EUR' then 0.85
             when 'USD' then 0.79 end)::decimal(18,8), 0)::bigint as total_gbp_pence
from shop_orders
"""

CHECK_CONTRACT_SQL = """
select 'required:order_id' as rule, count(*) as rows_checked, count(*) filter (where order_id is null) as violations from shop_orders
union all select 'required:customer_id', count(*), count(*) filter (where customer_id is null) from shop_orders
union all select 'required:order_status', count(*), count(*) filter (where order_status is null) from shop_orders
union all select 'required:total_amount_pence', count(*), count(*) filter (where total_amount_pence is null) from shop_orders
union all select 'required:currency', count(*), count(*) filter (where currency is null) from shop_orders
union all select 'required:created_at', count(*), count(*) filter (where created_at is null) from shop_orders
union all select 'domain:order_status', count(*), count(*) filter (where order_status not in
  ('pending','confirmed','processing','shipped','delivered','cancelled','refunded','failed')) from shop_orders
union all select 'domain:currency', count(*), count(*) filter (where currency not in ('GBP','EUR','USD')) from shop_orders
union all select 'range:total_amount_pence', count(*), count(*) filter (where total_amount_pence <= 0 or total_amount_pence >= 999999999) from shop_orders
union all select 'range:shipping_amount_pence', count(*), count(*) filter (where shipping_amount_pence < 0) from shop_orders
union all select 'unique:order_id', count(*), count(*) filter (where n > 1) from (select count(*) over (partition by order_id) as n from shop_orders)
"""

FILTER_ENTITIES_SQL = """
select 'customer' as entity, customer_id::bigint as id from shop_customers where lower(trim(account_status)) = 'active'
union all select 'order', order_id from shop_orders where lower(trim(order_status)) in ('shipped', 'delivered')
union all select 'payment', payment_id from payments where amount_pence > 0 and payment_intent_id is not null
"""

FIND_ORPHANS_SQL = " union all ".join(
    f"""select relation, child_rows, null_keys, orphan_rows, distinct_orphan_keys,
           round(orphan_rows / nullif(child_rows - null_keys, 0), 6) as orphan_rate
    from (select '{c}.{k}' as relation, count(*) as child_rows, count(*) filter (where c.{k} is null) as null_keys,
                 count(*) filter (where c.{k} is not null and p.k is null) as orphan_rows,
                 count(distinct case when c.{k} is not null and p.k is null then c.{k} end) as distinct_orphan_keys
          from {c} c left join (select distinct {pk} as k from {p}) p on c.{k} = p.k)"""
    for c, k, p, pk in [
        ("order_lines", "order_id", "shop_orders", "order_id"),
        ("payments", "order_id", "shop_orders", "order_id"),
        ("shipments", "order_id", "shop_orders", "order_id"),
        ("order_events", "order_id", "shop_orders", "order_id"),
        ("shop_orders", "customer_id", "shop_customers", "customer_id"),
    ]
)

ORDER_FULFILMENT_SLA_SQL = """
with s as (select order_id, min(try_cast(shipped_at as timestamptz)) as sh, min(try_cast(delivered_at as timestamptz)) as de
           from shipments where order_id is not null group by order_id)
select o.order_id, o.channel, round(epoch(s.sh - o.created_at) / 3600, 2) as hours_to_ship,
       round(epoch(s.de - o.created_at) / 3600, 2) as hours_to_deliver,
       round(epoch(s.sh - o.created_at) / 3600, 2) <= 48 as shipped_within_48h
from shop_orders o join s using (order_id) where s.sh is not null
"""

VALIDATE_EMAILS_SQL = r"""
select customer_id, email, lower(trim(email)) as normalized,
       coalesce(trim(email) <> '' and regexp_full_match(lower(trim(email)), '[^@\s]+@([a-z0-9-]+\.)+[a-z]{2,}'), false) as is_valid,
       case when email is null or trim(email) = '' then 'missing'
            when not regexp_full_match(lower(trim(email)), '[^@\s]+@([a-z0-9-]+\.)+[a-z]{2,}') then 'malformed' end as reason
from shop_customers
"""

NORMALIZE_SKU_SQL = f"""
select product_sku as raw_sku, {_NORM_SKU_SQL.format(c='product_sku')} as normalized,
       coalesce(ends_with(upper(trim(product_sku)), '_OLD'), false) as is_old, count(*) as lines
from order_lines group by product_sku
"""

LOOKUP_PRICE_SQL = f"""
with cat as (select product_sku, base_price_pence from (select *, row_number() over
                 (partition by product_sku order by extracted_at desc, _id desc) as rn from catalog_products) where rn = 1),
     p as (select product_sku, case when regexp_full_match(trim(base_price_pence), '[0-9]+')
                                     and try_cast(trim(base_price_pence) as bigint) > 0
                                    then try_cast(trim(base_price_pence) as bigint) end as price from cat),
     l as (select item_id, {_NORM_SKU_SQL.format(c='product_sku')} as product_sku from order_lines)
select l.item_id, l.product_sku, p.price as catalog_price_pence,
       case when p.price is not null then 'catalog' else 'default' end as price_source
from l left join p on l.product_sku = p.product_sku
"""

_LINE_REASONS_SQL = f"""
select item_id, created_at, list_filter([
    case when order_id is null then 'missing_order' end,
    case when {_NORM_SKU_SQL.format(c='product_sku')} is null then 'bad_sku' end,
    case when quantity is null or quantity <= 0 or quantity >= 999 then 'bad_quantity' end,
    case when unit_price_pence is null or unit_price_pence <= 0 or unit_price_pence >= 999999999 then 'bad_price' end
  ], lambda x: x is not null) as reasons
from order_lines
"""

QUARANTINE_SQL = f"select item_id, len(reasons) = 0 as is_good, reasons from ({_LINE_REASONS_SQL})"

QUALITY_SCORE_SQL = f"""
select created_at::date as load_date, count(*) as rows, count(*) filter (where len(reasons) > 0) as rejected,
       round(count(*) filter (where len(reasons) > 0) / count(*), 6) as rejection_rate,
       round(count(*) filter (where len(reasons) > 0) / count(*), 6) > 0.05 as alert
from ({_LINE_REASONS_SQL}) group by 1
"""

SILVER_ORDERS_SQL = """
with l as (select order_id, sum(case when unit_price_pence is not null
                                    then (unit_price_pence - coalesce(discount_pence, 0)) * quantity end) as v
           from order_lines where order_id is not null group by order_id),
     c as (select o.order_id, o.customer_id,
                  case when lower(trim(order_status)) in ('pending','confirmed','processing','shipped','delivered','cancelled','refunded','failed')
                       then lower(trim(order_status)) end as status,
                  case when upper(trim(currency)) in ('GBP','EUR','USD') then upper(trim(currency)) end as currency,
                  o.total_amount_pence, (coalesce(o.shipping_amount_pence, 0) + coalesce(l.v, 0))::bigint as lines_total_pence,
                  o.created_at
           from shop_orders o left join l using (order_id))
select order_id, customer_id, status, currency, total_amount_pence, lines_total_pence,
       lines_total_pence = total_amount_pence as totals_match,
       customer_id is not null and status is not null and currency is not null
         and coalesce(total_amount_pence > 0 and total_amount_pence < 999999999, false) as valid,
       created_at
from c
"""

CUSTOMER_360_SQL = """
with o as (select customer_id, count(*) as orders,
                  sum(total_amount_pence) filter (where lower(trim(order_status)) in ('shipped', 'delivered')
                                                    and total_amount_pence > 0 and total_amount_pence < 999999999) as revenue_pence,
                  min(created_at) as first_order_at, max(created_at) as last_order_at
           from shop_orders where customer_id is not null group by customer_id),
     f as (select o.customer_id, count(*) as failed_payments from payments p join shop_orders o using (order_id)
           where lower(trim(p.payment_status)) = 'failed' group by o.customer_id),
     t as (select r.customer_id, count(distinct r.ticket_id) as tickets
           from (select unnest(from_json(content, '{"records": [{"record_type": "VARCHAR", "ticket_id": "VARCHAR", "customer_id": "BIGINT"}]}').records) as r
                 from landed_files where source = 'reviews_tickets' and json_valid(content))
           where r.record_type = 'ticket' and r.ticket_id is not null group by r.customer_id),
     e as (select e.customer_id, count(distinct e.message_id) as emails_opened
           from (select unnest(from_json(content, '{"events": [{"message_id": "VARCHAR", "customer_id": "BIGINT", "engagement": {"opened": "BOOLEAN"}}]}').events) as e
                 from landed_files where source = 'email_events' and json_valid(content))
           where e.engagement.opened and e.message_id is not null group by e.customer_id)
select c.customer_id, coalesce(o.orders, 0) as orders, coalesce(o.revenue_pence, 0)::bigint as revenue_pence,
       o.first_order_at, o.last_order_at, coalesce(f.failed_payments, 0) as failed_payments,
       coalesce(t.tickets, 0) as tickets, coalesce(e.emails_opened, 0) as emails_opened
from shop_customers c left join o using (customer_id) left join f using (customer_id)
     left join t using (customer_id) left join e using (customer_id)
"""
