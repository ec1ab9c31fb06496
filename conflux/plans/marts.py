"""Gold tables for dashboards, partners and the shop's recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conflux.functions.keys import CURRENCIES, normalize_sku, strip
from conflux.operators.history import with_rows_before
from conflux.operators.incremental import read_replaced, replace_table
from conflux.plans.orders import DEFAULT_GBP_RATES, SENTINEL_HIGH
from conflux.session import job, save_and_read, scratch_dir
from conflux.sources.feeds import latest_per_key
from conflux.sources.files import scan_avro, scan_parquet_files, union_feeds
from conflux.sources.tables import read_table

#: Statuses of an order that count as a sale.
SOLD = ["shipped", "delivered"]
#: A partner's amount from here on is a placeholder.
MOST_GBP = 999_999.99


def sales_lines(spark: SparkSession, root: str, rates: dict[str, str]) -> DataFrame:
    """Sold order lines: order_id, created_at, channel, product_sku, quantity and the exact amount in pence."""
    currency = F.upper(strip("currency"))
    orders = read_table(spark, root, "shop_orders").where(F.lower(strip("order_status")).isin(SOLD) & currency.isin(CURRENCIES))
    lines = read_table(spark, root, "order_lines").where((F.col("quantity") > 0) & (F.col("unit_price_pence") > 0) & (F.col("unit_price_pence") < SENTINEL_HIGH))
    rate = F.element_at(F.create_map(*(x for k, v in rates.items() for x in (F.lit(k), F.lit(v).cast("decimal(8,6)")))), F.col("currency"))
    amount = (F.col("unit_price_pence") - F.coalesce("discount_pence", F.lit(0))) * F.col("quantity")
    sold = lines.select("order_id", normalize_sku("product_sku").alias("product_sku"), "quantity", amount.cast("decimal(20,0)").alias("amount"))
    sold = sold.join(orders.select("order_id", "created_at", "channel", currency.alias("currency")), "order_id")
    return sold.withColumn("pence", F.col("amount") * rate).drop("amount", "currency")


def summarize_sales(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Sales per month, category and channel, per month and in all, in one pass over the lines.

    ``categories`` has product_sku and category, one row per product.
    """
    sold = lines.join(categories, "product_sku", "left").withColumn("month", F.trunc("created_at", "month"))
    # One row per order and category first, so that counting orders moves no single lines.
    sold = sold.groupBy("order_id", "month", "category", "channel").agg(F.sum("quantity").alias("units"), F.sum("pence").alias("pence"))
    m, c, ch = F.col("month"), F.col("category"), F.col("channel")
    sums = sold.groupingSets([[m, c, ch], [m], []], m, c, ch).agg(
        F.grouping_id().alias("_summed"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("units").cast("long").alias("units"),
        F.round(F.sum("pence"), 0).cast("long").alias("sales_pence"),
    )
    level = F.when(F.col("_summed") == 0, "detail").when(F.col("_summed") == 3, "month").otherwise("total")
    return sums.where("orders > 0").select(level.alias("level"), "month", "category", "channel", "orders", "units", "sales_pence")


@job
def sales_mart(spark: SparkSession, root: str, mart: str | None = None, rates: dict[str, str] | None = None) -> DataFrame:
    """Sales in pounds per month, product category and channel, with subtotals, as a table that each run replaces."""
    products = latest_per_key(
        read_table(spark, root, "catalog_products").select(normalize_sku("product_sku").alias("product_sku"), "category", "extracted_at", "_id"),
        ["product_sku"], ["extracted_at", "_id"],
    ).select("product_sku", "category")
    mart = mart or scratch_dir(spark, "sales_mart")
    replace_table(summarize_sales(sales_lines(spark, root, rates or DEFAULT_GBP_RATES), products), mart)
    return read_replaced(spark, mart)


def settle_partners(sales: DataFrame) -> DataFrame:
    """Each partner's month: all sales, confirmed ones with a usable amount, their value and the commission owed.

    ``sales`` has the columns of a partner's file and ``delivered_at``.  A sale
    that was delivered again counts as the latest delivery has it.
    """
    columns = ["partner_id", "sale_date", "sale_status", "sale_amount_gbp", "commission_gbp"]
    once = latest_per_key(sales.where(F.col("sale_id").isNotNull()).select("sale_id", *columns, "delivered_at"), ["sale_id"], ["delivered_at", *columns])
    amount = F.col("sale_amount_gbp")
    settled = F.coalesce((F.col("sale_status") == "confirmed") & (amount > 0) & (amount < MOST_GBP), F.lit(False))
    pence = lambda c: F.coalesce(F.sum(F.when(settled, F.round(F.col(c) * 100))), F.lit(0)).cast("long")
    month = F.trunc(F.col("sale_date").try_cast("date"), "month")
    return once.groupBy("partner_id", month.alias("month")).agg(
        F.count("*").alias("sales"), F.count_if(settled).alias("settled_sales"),
        pence("sale_amount_gbp").alias("settled_pence"), pence("commission_gbp").alias("commission_pence"),
    )


def partner_commission(spark: SparkSession, delivered: str) -> DataFrame:
    """The settlement of all partner files below the folder ``delivered``, Avro and Parquet alike."""
    sales = [scan(spark, delivered, f"*.{kind}") for kind, scan in (("avro", scan_avro), ("parquet", scan_parquet_files))]
    return settle_partners(union_feeds(*sales))


def related_products(baskets: DataFrame, orders_back: int = 5, keep: int = 50) -> DataFrame:
    """The ``keep`` products most related to each: ``sku``, ``other`` and ``weight``.

    ``baskets`` has customer_id, order_id, at and sku, each product of an order
    once.  Products are related when they share an order or follow each other
    within ``orders_back`` orders of a customer, relative to how often each is
    bought.  So an account that many people share relates what was bought at
    about the same time, and not everything with everything.
    """
    orders = baskets.select("customer_id", "order_id", "at").distinct()
    orders = with_rows_before(orders, "customer_id", ["at", "order_id"], F.date_trunc("day", "at"), orders_back, "order_id")
    near = orders.select("order_id", F.explode(F.array_append("before", F.col("order_id"))).alias("near"))
    own = baskets.select("order_id", "sku")
    met = own.join(near, "order_id").join(own.toDF("near", "other"), "near").where("sku <> other").groupBy("sku", "other").count()
    met = met.unionByName(met.select(F.col("other").alias("sku"), F.col("sku").alias("other"), "count")).groupBy("sku", "other").agg(F.sum("count").alias("met"))
    bought = save_and_read(own.groupBy("sku").agg(F.count("*").alias("n")), "bought")
    met = met.join(bought, "sku").join(bought.toDF("other", "m"), "other").select("sku", "other", (F.col("met") / F.sqrt(F.col("n") * F.col("m"))).alias("weight"))
    place = F.row_number().over(Window.partitionBy("sku").orderBy(F.desc("weight"), "other"))
    return met.withColumn("_k", place).where(F.col("_k") <= keep).drop("_k")


def recommend(baskets: DataFrame, n: int = 10) -> DataFrame:
    """``n`` products for each customer that they have not bought: customer_id, rank, product_sku and score.

    A product scores the sum of its relations to what the customer bought.
    Where too few are related, the most bought products follow, with scores
    below 0.  Of those, as many as the customer owns and ``n`` more are looked
    at, which leaves ``n`` new ones if the shop has them.
    """
    owned = save_and_read(baskets.select("customer_id", "sku").distinct(), "owned")
    related = owned.join(save_and_read(related_products(baskets), "related"), "sku")
    related = related.select("customer_id", F.col("other").alias("sku"), "weight")
    # One row for each product: the catalog fits one task.
    place = F.row_number().over(Window.orderBy(F.desc("n"), "sku"))
    popular = save_and_read(owned.groupBy("sku").agg(F.count("*").alias("n")).select("sku", place.alias("place")), "popular")
    asked = owned.groupBy("customer_id").agg(F.count("*").alias("n")).select("customer_id", F.explode(F.sequence(F.lit(1), F.col("n").cast("int") + n)).alias("place"))
    rest = asked.join(popular, "place").select("customer_id", "sku", "place")
    # Relations are by far the most rows here, so they are summed and merged with the popular products in one step.
    score = F.coalesce(F.sum("weight"), -F.max("place").cast("double")).alias("score")
    both = related.unionByName(rest, allowMissingColumns=True).groupBy("customer_id", "sku").agg(score).join(owned, ["customer_id", "sku"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "sku"))
    return both.withColumn("rank", rank).where(F.col("rank") <= n).select("customer_id", "rank", F.col("sku").alias("product_sku"), "score")


@job
def recommend_products(spark: SparkSession, root: str) -> DataFrame:
    """Ten products for every customer, learned from what was bought together and one after the other."""
    lines = read_table(spark, root, "order_lines").where("quantity > 0").select("order_id", normalize_sku("product_sku").alias("sku")).where("sku is not null")
    orders = read_table(spark, root, "shop_orders").where("customer_id is not null").select("customer_id", "order_id", F.col("created_at").alias("at"))
    return recommend(save_and_read(lines.distinct().join(orders, "order_id"), "baskets"))


# ---------------------------------------------------------------- reference SQL (DuckDB) used by the tests

_SKU_SQL = "nullif(nullif(regexp_replace(upper(trim({c})), '_OLD$', ''), ''), 'UNKNOWN')"

SALES_MART_SQL = f"""
with p as (select distinct on (sku) sku, category from (select {_SKU_SQL.format(c='product_sku')} as sku, * from catalog_products)
           order by sku, extracted_at desc, _id desc),
     s as (select date_trunc('month', o.created_at)::date as month, p.category, o.channel, o.order_id, l.quantity,
                  (l.unit_price_pence - coalesce(l.discount_pence, 0)) * l.quantity
                  * case upper(trim(o.currency)) when 'GBP' then 1.00 when 'EUR' then 0.85 else 0.79 end::decimal(8,2) as pence
           from order_lines l join shop_orders o using (order_id) left join p on p.sku = {_SKU_SQL.format(c='l.product_sku')}
           where l.quantity > 0 and l.unit_price_pence > 0 and l.unit_price_pence < 999999999
             and lower(trim(o.order_status)) in ('shipped', 'delivered') and upper(trim(o.currency)) in ('GBP', 'EUR', 'USD'))
select case grouping(month, category, channel) when 0 then 'detail' when 3 then 'month' else 'total' end as level, month, category, channel,
       count(distinct order_id) as orders, sum(quantity)::bigint as units, round(sum(pence), 0)::bigint as sales_pence
from s group by grouping sets ((month, category, channel), (month), ()) having count(*) > 0
"""
