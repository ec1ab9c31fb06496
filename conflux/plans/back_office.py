"""Jobs for buyers, finance, merchandising and data protection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conflux.functions.keys import digits_to_long, normalize_sku, strip
from conflux.functions.money import pounds_text_to_pence
from conflux.operators.asof import asof_join
from conflux.operators.delimited import supplier_rows
from conflux.operators.incremental import read_replaced, replace_table
from conflux.plans.catalog import VARIANTS, latest_products, quoted_price_to_pence
from conflux.plans.changes import current_inventory
from conflux.plans.marts import sales_lines
from conflux.plans.orders import DEFAULT_GBP_RATES, SENTINEL_HIGH
from conflux.plans.support import invoice_rows
from conflux.session import job, save_and_read, scratch_dir
from conflux.sources.feeds import feed_records, latest_per_key, one_per_key
from conflux.sources.tables import landed, read_table

#: A quantity or stock number from here on is a placeholder.
MOST_UNITS = 999
#: Longer than any catalog history: a cost stays valid until the next extract.
ANY_AGE_SECONDS = 200 * 366 * 86_400


@job
def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """For each week's new customers, how many order again in every later week.

    Weeks without a returning customer have a row too, up to the last week with an order.
    """
    status = F.lower(strip("order_status"))
    orders = read_table(spark, root, "shop_orders").where(F.col("customer_id").isNotNull() & (status.isNull() | ~status.isin("cancelled", "failed")))
    weeks = orders.groupBy("customer_id", F.date_trunc("week", "created_at").cast("date").alias("week")).agg(F.lit(1).alias("one"))
    first = weeks.groupBy("customer_id").agg(F.min("week").alias("cohort_week"))
    active = weeks.join(first, "customer_id").groupBy("cohort_week", "week").agg(F.count("*").alias("active"))
    # From here on there is one row for two weeks at most, however many customers there are.
    active = save_and_read(active, "cohorts")
    cohorts = active.withColumn("last", F.max("week").over(Window.partitionBy(F.lit(0)))).where("week = cohort_week")
    later = F.explode(F.sequence(F.lit(0), (F.date_diff("last", "cohort_week") / 7).cast("int"))).alias("weeks_later")
    grid = cohorts.select("cohort_week", F.col("active").alias("customers"), later)
    found = active.select("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later"), "active")
    cells = grid.join(found, ["cohort_week", "weeks_later"], "left").withColumn("active", F.coalesce("active", F.lit(0).cast("long")))
    return cells.select("cohort_week", "weeks_later", "customers", "active", (F.col("active") / F.col("customers")).alias("retention"))


def cost_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sold lines with the category and the cost of their product at the time of the order.

    ``products`` has product_sku, extracted_at, _id, category and
    cost_price_pence.  An order older than the first extract takes its cost from that one.
    """
    extracts = latest_per_key(products.where(F.col("product_sku").isNotNull()), ["product_sku", "extracted_at"], ["_id"])
    extracts = save_and_read(extracts.select("product_sku", "extracted_at", "_id", "category", "cost_price_pence"), "costs")
    own = F.struct("category", "cost_price_pence")
    first = extracts.groupBy("product_sku").agg(F.min_by(own, "extracted_at").alias("first"))
    matched = asof_join(lines, extracts, ["product_sku"], "created_at", "extracted_at", ANY_AGE_SECONDS, inclusive=True, right_tiebreak="_id")
    then = F.when(F.col("match").isNotNull(), F.struct("match.category", "match.cost_price_pence")).otherwise(F.col("first"))
    return matched.join(first, "product_sku", "left").withColumn("product", then).select(*lines.columns, "product.*")


@job
def gross_profit(spark: SparkSession, root: str, mart: str | None = None, rates: dict[str, str] | None = None) -> DataFrame:
    """Earnings per month and category less what the goods cost when they were sold, as a table that each run replaces."""
    lines = sales_lines(spark, root, rates or DEFAULT_GBP_RATES).where(F.col("quantity") < MOST_UNITS)
    products = read_table(spark, root, "catalog_products").withColumn("product_sku", normalize_sku("product_sku"))
    sold = cost_sales(lines, products).withColumn("cost", (F.col("cost_price_pence") * F.col("quantity")).cast("decimal(20,0)"))
    costed = F.col("cost").isNotNull()
    total = lambda value: F.coalesce(F.round(F.sum(value), 0), F.lit(0)).cast("long")
    profit = sold.groupBy(F.trunc("created_at", "month").alias("month"), "category").agg(
        total(F.when(costed, F.col("pence"))).alias("sales_pence"),
        total(F.col("cost")).alias("cost_pence"),
        total(F.when(costed, F.col("pence") - F.col("cost"))).alias("profit_pence"),
        total(F.when(~costed, F.col("pence"))).alias("uncosted_pence"),
    )
    mart = mart or scratch_dir(spark, "gross_profit")
    replace_table(profit, mart)
    return read_replaced(spark, mart)


def cheapest_offers(low: DataFrame, lines: DataFrame) -> DataFrame:
    """A purchase order for each row of ``low``: the cheapest supplier whose stock covers the quantity, or none.

    ``lines`` are the data lines of supplier files.  Of each supplier only the
    latest file that names a product counts for it, also where that file has no usable offer.
    """
    bare = lambda c: F.regexp_replace(c, r"\s+", "")
    stock = digits_to_long(bare("stock_qty"))
    offers = lines.select(
        "supplier_id", normalize_sku("product_sku").alias("product_sku"), "modified_at",
        pounds_text_to_pence(F.regexp_replace(bare("unit_cost_gbp"), "[£,]", "")).alias("cost"), stock.alias("stock"),
    ).where(F.col("product_sku").isNotNull() & F.col("supplier_id").isNotNull())
    latest = offers.groupBy("supplier_id", "product_sku").agg(F.max("modified_at").alias("modified_at"))
    usable = offers.where((F.col("cost") > 0) & (F.col("stock") < MOST_UNITS)).join(latest, ["supplier_id", "product_sku", "modified_at"])
    wanted = low.select("inventory_id", normalize_sku("product_sku").alias("product_sku"), "reorder_quantity")
    able = wanted.join(usable, "product_sku").where(F.col("stock") >= F.col("reorder_quantity"))
    best = able.groupBy("inventory_id").agg(F.min(F.struct("cost", "supplier_id")).alias("best"))
    quantity = F.col("reorder_quantity").cast("long")
    return low.join(best, "inventory_id", "left").select(
        "inventory_id", "product_sku", "warehouse_id", quantity.alias("quantity"), "best.supplier_id",
        F.col("best.cost").alias("unit_cost_pence"), (F.col("best.cost") * quantity).alias("total_pence"),
    )


@job
def purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    """Purchase orders for all warehouse rows at or below their reorder threshold."""
    stock = F.col("quantity_available").cast("long") + F.col("quantity_on_order")
    low = save_and_read(current_inventory(spark, root).where(stock <= F.col("reorder_threshold")), "low-stock")
    return cheapest_offers(low, supplier_rows(landed(spark, root, "supplier_files")))


@job
def product_360(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per catalog product: stock, sales, reviews and the lowest competitor price."""
    none = F.lit(0).cast("long")
    stock = F.aggregate(F.from_json("variants", VARIANTS), none, lambda n, v: n + F.coalesce(v.stock, none))
    products = latest_products(spark, root).select("product_sku", "name", "category", F.coalesce(stock, none).alias("stock"))
    price = F.col("unit_price_pence")
    lines = read_table(spark, root, "order_lines").where((F.col("quantity") > 0) & (price > 0) & (price < SENTINEL_HIGH))
    sold = lines.groupBy(normalize_sku("product_sku").alias("product_sku")).agg(
        F.sum("quantity").cast("long").alias("units_sold"),
        F.sum((price - F.coalesce("discount_pence", none)) * F.col("quantity")).cast("long").alias("revenue_pence"),
    )
    records = feed_records(landed(spark, root, "reviews_tickets", distinct=False), "reviews_tickets")
    reviews = records.where("review_id is not null").select("review_id", "path", "modified_at", "product_sku", "rating")
    rated = one_per_key(reviews, "review_id").groupBy(normalize_sku("product_sku").alias("product_sku")).agg(
        F.count("*").alias("reviews"), F.avg("rating").alias("avg_rating")
    )
    # A lowest price is the same however often a file is listed.
    quoted = feed_records(landed(spark, root, "competitor_prices", distinct=False), "competitor_prices")
    quoted = quoted.select(normalize_sku("product_sku").alias("product_sku"), quoted_price_to_pence("price_pence").alias("pence")).where("pence > 0")
    lowest = quoted.groupBy("product_sku").agg(F.min("pence").alias("lowest_competitor_pence"))
    for part in (sold, rated, lowest):
        products = products.join(part, "product_sku", "left")
    return products.fillna(0, ["units_sold", "revenue_pence", "reviews"])


#: Days that a forecast covers, periods of that length that are looked at, and how many of them are forecast to compare models.
FORECAST_DAYS, FORECAST_PERIODS, FORECAST_TRIALS = 14, 13, 4
#: Models: the mean of so many periods, times a factor below 1 since most products sell less than their mean.
MODELS = [(k, share) for k in (1, 2, 3, 4, 6, 9) for share in (1.0, 0.9, 0.8, 0.7)]


def forecast_units(sales: DataFrame, last: dt.date) -> DataFrame:
    """``product_sku`` and ``units``: the expected sales of the 14 days after ``last``, learned from the days up to it.

    ``sales`` has product_sku, day and units.  Every model forecasts the latest
    periods from those before them, and the one with the smallest sum of
    errors over all products makes the forecast.
    """
    period = F.floor(F.date_diff(F.lit(last), F.col("day")) / FORECAST_DAYS)
    known = sales.where(F.col("day") <= F.lit(last)).withColumn("period", period)
    full = F.floor((F.date_diff(F.lit(last), F.min("day")) + 1) / FORECAST_DAYS)
    periods = min(known.agg(full).first()[0] or 1, FORECAST_PERIODS)
    units = [F.coalesce(F.sum(F.when(F.col("period") == i, F.col("units"))), F.lit(0)).alias(f"p{i}") for i in range(periods)]
    history = save_and_read(known.groupBy("product_sku").agg(*units), "demand")

    def expect(first: int, k: int, share: float) -> Column:
        return sum((F.col(f"p{i}") for i in range(first, first + k)), F.lit(0)) * F.lit(share / k)

    trials = max(1, min(FORECAST_TRIALS, periods // 2))
    models = [(k, share) for k, share in MODELS if trials + k <= periods]
    best = (1, 1.0)
    if models:
        errors = [F.sum(sum((F.abs(F.col(f"p{i}") - expect(i + 1, k, share)) for i in range(trials)), F.lit(0.0))) for k, share in models]
        sums = history.agg(*(e.alias(f"e{i}") for i, e in enumerate(errors))).first()
        best = min(zip(models, sums), key=lambda found: found[1] or 0)[0]
    return history.select("product_sku", expect(0, *best).cast("double").alias("units"))


@job
def forecast_demand(spark: SparkSession, root: str) -> DataFrame:
    """Each product's expected units in the next two weeks, beside a forecast of the last two weeks and what they brought.

    Products that had not been sold before a period are expected to sell nothing in it.
    """
    lines = read_table(spark, root, "order_lines").where((F.col("quantity") > 0) & (F.col("quantity") < MOST_UNITS))
    sku = normalize_sku("product_sku").alias("product_sku")
    sales = lines.groupBy(sku, F.col("created_at").cast("date").alias("day")).agg(F.sum("quantity").cast("long").alias("units"))
    sales = save_and_read(sales.where("product_sku is not null"), "daily-sales")
    last = sales.agg(F.max("day")).first()[0] or dt.date(1970, 1, 1)
    before = last - dt.timedelta(days=FORECAST_DAYS)
    tested = F.when(F.col("day") > F.lit(before), F.col("units")).otherwise(0)
    result = sales.groupBy("product_sku").agg(F.sum(tested).alias("actual_units"))
    for name, end in (("forecast_units", before), ("next_units", last)):
        result = result.join(forecast_units(sales, end).withColumnRenamed("units", name), "product_sku", "left")
    return result.fillna(0.0, ["forecast_units", "next_units"])


#: The systems an order passes through, in that order.
TRACE_SOURCES = ["orders", "events", "payments", "charges", "shipments", "invoices"]


@job
def order_trace(spark: SparkSession, root: str) -> DataFrame:
    """Every order with what six systems hold of it, and the systems that lack it."""

    def records(df: DataFrame, source: str, order_id: Column, record: Column) -> DataFrame:
        return df.select(order_id.alias("order_id"), F.lit(source).alias("source"), record.alias("record"))

    charges = read_table(spark, root, "charge_files").select(F.explode("charges").alias("c")).select("c.id", "c.metadata.order_id")
    exports = invoice_rows(landed(spark, root, "erp_invoices", distinct=False))
    found = records(read_table(spark, root, "order_events"), "events", F.col("order_id"), F.col("message_id"))
    found = found.union(records(charges, "charges", digits_to_long(strip("order_id")), F.col("id")))
    found = found.union(records(read_table(spark, root, "shipments"), "shipments", F.col("order_id"), F.col("shipment_id")))
    found = found.union(records(exports, "invoices", F.col("order_id"), F.col("invoice_number")))
    # Messages delivered again, files read twice and repeated fetches are one record.
    found = found.where("order_id is not null and record is not null").distinct().withColumn("n", F.lit(1).cast("long"))
    paid = F.when(F.lower(strip("payment_status")) == "succeeded", F.col("amount_pence"))
    payments = read_table(spark, root, "payments").where("order_id is not null")
    payments = payments.select("order_id", F.lit("payments").alias("source"), F.lit(1).cast("long").alias("n"), paid.alias("paid"))
    orders = read_table(spark, root, "shop_orders").where("order_id is not null")
    orders = orders.select("order_id", F.lit("orders").alias("source"), F.lit(1).cast("long").alias("n"), F.col("total_amount_pence").alias("total"))
    every = found.drop("record").unionByName(payments, allowMissingColumns=True).unionByName(orders, allowMissingColumns=True)
    counts = [F.count_if(F.col("source") == s).alias(s) for s in TRACE_SOURCES]
    traced = every.groupBy("order_id").agg(*counts, F.max("total").alias("order_total_pence"), F.coalesce(F.sum("paid"), F.lit(0)).cast("long").alias("paid_pence"))
    missing = F.concat_ws(",", *(F.when(F.col(s) == 0, s) for s in TRACE_SOURCES))
    return traced.select(
        "order_id", (F.col("orders") > 0).alias("in_orders"), *TRACE_SOURCES[1:], "order_total_pence", "paid_pence", missing.alias("missing_in")
    )


#: Personal data by table; those of charges stand in the billing details.
CUSTOMER_DATA = ["email", "first_name", "last_name", "phone", "city", "postcode"]
ORDER_DATA = ["shipping_address", "shipping_city", "shipping_postcode", "notes"]
CHARGE_DATA = ["name", "email", "address.line1", "address.city", "address.postal_code"]


def _held(values: list[Column]) -> Column:
    return sum((v.isNotNull().cast("long") for v in values), F.lit(0).cast("long"))


def erase_accounts(customers: DataFrame, orders: DataFrame, files: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """The three tables without the personal data of closed accounts, and what that removes for whom.

    All other values, all rows and the order of charges in a file stay.  On
    tables that were erased before, the report is empty.
    """
    closed = customers.where(F.lower(strip("account_status")) == "closed").select(F.col("customer_id").alias("closed")).distinct()
    closed = save_and_read(closed, "closed")

    def erase(df: DataFrame, fields: list[str]) -> tuple[DataFrame, DataFrame]:
        marked = df.join(closed, F.col("customer_id") == F.col("closed"), "left")
        kept = [F.when(F.col("closed").isNull(), F.col(c)).alias(c) if c in fields else F.col(c) for c in df.columns]
        return marked.select(*kept), marked.where("closed is not null").select("customer_id", _held([F.col(c) for c in fields]).alias("held"))

    file = ["file_path", "modified_at"]
    entries = files.select(*file, F.posexplode("charges").alias("at", "charge"))
    held = _held([F.col(f"charge.billing_details.{c}") for c in CHARGE_DATA]).alias("held")
    entries = entries.select(*file, "at", digits_to_long(strip("charge.metadata.customer_id")).alias("customer_id"), held)
    entries = save_and_read(entries.where("held > 0").join(closed, F.col("customer_id") == F.col("closed")).drop("closed"), "closed-charges")
    places = entries.groupBy(*file).agg(F.collect_set("at").alias("places"))

    def without_data(charge: Column, at: Column) -> Column:
        bare = charge
        for c in CHARGE_DATA:
            bare = bare.withField(f"billing_details.{c}", F.lit(None).cast("string"))
        return F.when(F.array_contains("places", at), bare).otherwise(charge)

    cleaned = F.when(F.col("places").isNull(), F.col("charges")).otherwise(F.transform("charges", without_data)).alias("charges")
    clean_files = files.join(places, file, "left").select(*(cleaned if c == "charges" else F.col(c) for c in files.columns))
    clean_customers, in_customers = erase(customers, CUSTOMER_DATA)
    clean_orders, in_orders = erase(orders, ORDER_DATA)
    found = {"customers": in_customers, "orders": in_orders, "charges": entries.select("customer_id", "held")}
    report = None
    for source, rows in found.items():
        part = rows.where("held > 0").groupBy("customer_id").agg(F.count("*").alias("records"), F.sum("held").alias("values_removed"))
        part = part.select("customer_id", F.lit(source).alias("source"), "records", "values_removed")
        report = part if report is None else report.union(part)
    return {"customers": clean_customers, "orders": clean_orders, "charges": clean_files}, report


@job
def erase_closed_accounts(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Writes the tables without the personal data of closed accounts, and returns the report.

    Each table is replaced as a whole, so a stop leaves the old or the new one.
    """
    tables, report = erase_accounts(*(read_table(spark, root, t) for t in ("shop_customers", "shop_orders", "charge_files")))
    lake = lake or scratch_dir(spark, "erased")
    report = save_and_read(report, "erased-report")
    for name, table in tables.items():
        replace_table(table, f"{lake}/{name}")
    return report


# ---------------------------------------------------------------- reference SQL (DuckDB) used by the tests

_SKU_SQL = "nullif(nullif(regexp_replace(upper(trim({c})), '_OLD$', ''), ''), 'UNKNOWN')"

COHORT_RETENTION_SQL = """
with w as (select distinct customer_id, date_trunc('week', created_at)::date as week from shop_orders
           where customer_id is not null and coalesce(lower(trim(order_status)), '') not in ('cancelled', 'failed')),
     c as (select customer_id, min(week) as cohort_week from w group by 1),
     s as (select cohort_week, count(*) as customers from c group by 1),
     g as (select *, unnest(range(0, ((select max(week) from w) - cohort_week) // 7 + 1)) as weeks_later from s)
select g.cohort_week, g.weeks_later::int as weeks_later, g.customers, count(w.customer_id) as active, count(w.customer_id) / g.customers as retention
from g join c using (cohort_week) left join w on w.customer_id = c.customer_id and w.week = g.cohort_week + (7 * g.weeks_later)::int
group by g.cohort_week, g.weeks_later, g.customers
"""

GROSS_PROFIT_SQL = f"""
with p as (select {_SKU_SQL.format(c='product_sku')} as sku, extracted_at, _id, category, cost_price_pence as cost from catalog_products),
     s as (select l.item_id, date_trunc('month', o.created_at)::date as month, o.created_at, {_SKU_SQL.format(c='l.product_sku')} as sku, l.quantity,
                  (l.unit_price_pence - coalesce(l.discount_pence, 0)) * l.quantity
                  * case upper(trim(o.currency)) when 'GBP' then 1.00 when 'EUR' then 0.85 else 0.79 end::decimal(8,2) as pence,
                  row_number() over () as line
           from order_lines l join shop_orders o using (order_id)
           where l.quantity > 0 and l.quantity < 999 and l.unit_price_pence > 0 and l.unit_price_pence < 999999999
             and lower(trim(o.order_status)) in ('shipped', 'delivered') and upper(trim(o.currency)) in ('GBP', 'EUR', 'USD')),
     m as (select s.*, p.category, p.cost * s.quantity as cost, row_number() over (partition by line order by
                  case when p.extracted_at <= s.created_at then 0 else 1 end,
                  case when p.extracted_at <= s.created_at then -epoch_us(p.extracted_at) else epoch_us(p.extracted_at) end, p._id desc) as k
           from s left join p using (sku))
select month, category, coalesce(round(sum(pence) filter (cost is not null), 0), 0)::bigint as sales_pence, coalesce(sum(cost), 0)::bigint as cost_pence,
       coalesce(round(sum(pence - cost) filter (cost is not null), 0), 0)::bigint as profit_pence,
       coalesce(round(sum(pence) filter (cost is null), 0), 0)::bigint as uncosted_pence
from m where k = 1 group by month, category
"""

ERASE_CLOSED_ACCOUNTS_SQL = """
with k as (select distinct customer_id from shop_customers where lower(trim(account_status)) = 'closed'),
     c as (select unnest(charges) as c from charge_files),
     v as (select customer_id, 'customers' as source, (email is not null)::int + (first_name is not null)::int + (last_name is not null)::int
                  + (phone is not null)::int + (city is not null)::int + (postcode is not null)::int as held from shop_customers
           union all
           select customer_id, 'orders', (shipping_address is not null)::int + (shipping_city is not null)::int
                  + (shipping_postcode is not null)::int + (notes is not null)::int from shop_orders
           union all
           select case when regexp_full_match(trim(c.metadata.customer_id), '[0-9]+') then try_cast(trim(c.metadata.customer_id) as bigint) end, 'charges',
                  (c.billing_details.name is not null)::int + (c.billing_details.email is not null)::int + (c.billing_details.address.line1 is not null)::int
                  + (c.billing_details.address.city is not null)::int + (c.billing_details.address.postal_code is not null)::int from c)
select customer_id, source, count(*) as records, sum(held)::bigint as values_removed from v join k using (customer_id) where held > 0 group by all
"""

PRODUCT_360_SQL = f"""
with p as (select * from (select *, row_number() over (partition by product_sku order by extracted_at desc, _id desc) as rn from catalog_products) where rn = 1),
     s as (select {_SKU_SQL.format(c='product_sku')} as sku, sum(quantity)::bigint as units,
                  sum((unit_price_pence - coalesce(discount_pence, 0)) * quantity)::bigint as revenue
           from order_lines where quantity > 0 and unit_price_pence > 0 and unit_price_pence < 999999999 group by 1),
     r as (select {_SKU_SQL.format(c='r.product_sku')} as sku, count(*) as reviews, avg(r.rating) as rating from (
             select distinct on (r.review_id) r from (
               select path, modified_at, unnest(from_json(content, '{{"records": [{{"record_type": "VARCHAR", "review_id": "VARCHAR",
                      "product_sku": "VARCHAR", "rating": "INTEGER"}}]}}').records) as r
               from landed_files where source = 'reviews_tickets' and json_valid(content))
             where r.review_id is not null order by r.review_id, modified_at desc, path desc) group by 1),
     q as (select {_SKU_SQL.format(c='r.product_sku')} as sku, trim(r.price_pence) as t from (
             select unnest(from_json(content, '{{"records": [{{"product_sku": "VARCHAR", "price_pence": "VARCHAR"}}]}}').records) as r
             from landed_files where source = 'competitor_prices' and json_valid(content))),
     c as (select sku, min(pence) as lowest from (
             select sku, case when regexp_full_match(t, '[0-9]+') then try_cast(t as bigint)
                              when regexp_full_match(t, '£?([0-9]+\\.[0-9]*|\\.[0-9]+)')
                              then round(try_cast(replace(t, '£', '') as decimal(30, 8)) * 100, 0)::bigint end as pence from q) where pence > 0 group by 1)
select p.product_sku, p.name, p.category,
       coalesce(list_sum(list_transform(case when json_valid(variants) and json_type(variants) = 'ARRAY' then from_json(variants, '[{{"stock": "BIGINT"}}]') end,
                                        lambda v: coalesce(v.stock, 0))), 0)::bigint as stock,
       coalesce(units, 0) as units_sold, coalesce(revenue, 0) as revenue_pence, coalesce(reviews, 0) as reviews, r.rating as avg_rating,
       lowest as lowest_competitor_pence
from p left join s on s.sku = p.product_sku left join r on r.sku = p.product_sku left join c on c.sku = p.product_sku
"""

ORDER_TRACE_SQL = """
with c as (select unnest(charges) as c from charge_files),
     i as (select unnest(from_json(content, '{"invoices": [{"invoice_number": "VARCHAR", "order_id": "BIGINT"}]}').invoices) as i
           from landed_files where source = 'erp_invoices' and format = 'json' and json_valid(content)),
     x as (select unnest(regexp_extract_all(content, '(?s)<Invoice>.*?</Invoice>')) as x from landed_files where source = 'erp_invoices' and format = 'xml'),
     r as (select order_id, 'events' as s, message_id as id from order_events
           union select case when regexp_full_match(trim(c.metadata.order_id), '[0-9]+') then try_cast(trim(c.metadata.order_id) as bigint) end, 'charges', c.id from c
           union select order_id, 'shipments', shipment_id from shipments
           union select i.order_id, 'invoices', i.invoice_number from i
           union select try_cast(regexp_extract(x, '<order_id>([^<]*)<', 1) as bigint), 'invoices', nullif(regexp_extract(x, '<invoice_number>([^<]*)<', 1), '') from x),
     a as (select order_id, s, null as total, null as paid from r where id is not null
           union all select order_id, 'orders', total_amount_pence, null from shop_orders
           union all select order_id, 'payments', null, case when lower(trim(payment_status)) = 'succeeded' then amount_pence end from payments),
     g as (select order_id, count(*) filter (s = 'orders') as orders, count(*) filter (s = 'events') as events, count(*) filter (s = 'payments') as payments,
                  count(*) filter (s = 'charges') as charges, count(*) filter (s = 'shipments') as shipments, count(*) filter (s = 'invoices') as invoices,
                  max(total) as order_total_pence, coalesce(sum(paid), 0)::bigint as paid_pence from a where order_id is not null group by 1)
select order_id, orders > 0 as in_orders, events, payments, charges, shipments, invoices, order_total_pence, paid_pence,
       concat_ws(',', case when orders = 0 then 'orders' end, case when events = 0 then 'events' end, case when payments = 0 then 'payments' end,
                 case when charges = 0 then 'charges' end, case when shipments = 0 then 'shipments' end, case when invoices = 0 then 'invoices' end) as missing_in
from g
"""
