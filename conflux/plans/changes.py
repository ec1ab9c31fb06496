"""Jobs over the change stream of the order and inventory tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux.functions.keys import normalize_sku, strip
from conflux.operators.changes import current_state, decode_changes, latest_changes
from conflux.operators.history import versions
from conflux.session import job
from conflux.sources.tables import read_table


@job
def apply_cdc(spark: SparkSession, root: str) -> DataFrame:
    """Current orders and inventory rebuilt from the change stream."""
    return current_state(decode_changes(read_table(spark, root, "row_changes")))


def current_inventory(spark: SparkSession, root: str) -> DataFrame:
    state = current_state(decode_changes(read_table(spark, root, "row_changes").where(F.col("topic").endswith("inventory"))))
    return state.where(F.col("table_name") == "inventory").select(
        F.col("key_id").alias("inventory_id"), "product_sku", "warehouse_id", "quantity_available",
        "quantity_reserved", "quantity_on_order", "reorder_threshold", "reorder_quantity",
    )


def units_sold(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per canonical SKU over order lines with a positive quantity."""
    lines = read_table(spark, root, "order_lines").where(F.col("quantity") > 0)
    return (
        lines.select(normalize_sku("product_sku").alias("product_sku"), "quantity")
        .where(F.col("product_sku").isNotNull())
        .groupBy("product_sku")
        .agg(F.sum("quantity").cast("long").alias("sold"))
    )


def _inventory_after_sales(spark: SparkSession, root: str) -> DataFrame:
    inv = current_inventory(spark, root)
    sold = units_sold(spark, root)
    j = inv.join(sold, "product_sku", "left").withColumn("sold", F.coalesce("sold", F.lit(0).cast("long")))
    return j.withColumn(
        "available", F.greatest(F.col("quantity_available").cast("long") - F.col("sold"), F.lit(0).cast("long"))
    )


@job
def apply_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Units sold applied to every warehouse row of the SKU: available falls (not below 0), reserved rises."""
    j = _inventory_after_sales(spark, root)
    return j.select(
        "inventory_id", "product_sku", "warehouse_id", "sold",
        F.col("available").alias("quantity_available"),
        (F.col("quantity_reserved").cast("long") + F.col("sold")).alias("quantity_reserved"),
    )


@job
def inventory_reorder(spark: SparkSession, root: str) -> DataFrame:
    """Inventory rows at or below their reorder threshold after sales, with the quantity to order."""
    j = _inventory_after_sales(spark, root)
    need = (F.col("available") + F.col("quantity_on_order")) <= F.col("reorder_threshold")
    return j.where(need).select(
        "inventory_id", "product_sku", "warehouse_id", "available",
        F.col("quantity_on_order").cast("long").alias("quantity_on_order"),
        F.col("reorder_threshold").cast("long").alias("reorder_threshold"),
        F.col("reorder_quantity").cast("long").alias("reorder_quantity"),
    )


@job
def cdc_extract_drift(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose state rebuilt from changes differs from the relational extract."""
    changes = read_table(spark, root, "row_changes").where(F.col("topic").endswith("orders"))
    win = latest_changes(decode_changes(changes)).where(F.col("table_name") == "orders")
    cdc = win.select(
        F.col("key_id").alias("order_id"),
        (F.col("last_op") == "d").alias("_deleted"),
        F.when(F.col("last_op") != "d", F.col("after.order_status")).alias("cdc_status"),
        F.when(F.col("last_op") != "d", F.col("after.total_amount_pence")).alias("cdc_total_pence"),
        F.lit(True).alias("_in_cdc"),
    )
    ext = read_table(spark, root, "shop_orders").select(
        "order_id",
        F.lower(strip("order_status")).alias("extract_status"),
        F.col("total_amount_pence").alias("extract_total_pence"),
        F.lit(True).alias("_in_extract"),
    )
    j = cdc.join(ext, "order_id", "full_outer")
    kind = (
        F.when(F.col("_in_cdc").isNull(), "missing_in_cdc")
        .when(F.col("_in_extract").isNull(), "missing_in_extract")
        .when(F.col("_deleted"), "deleted_in_cdc")
        .when(~F.lower("cdc_status").eqNullSafe(F.col("extract_status")), "status_differs")
        .when(~F.col("cdc_total_pence").eqNullSafe(F.col("extract_total_pence")), "total_differs")
    )
    return j.select(
        "order_id", "cdc_status", "cdc_total_pence", "extract_status", "extract_total_pence", kind.alias("kind")
    ).where(F.col("kind").isNotNull())


#: Log positions in a bucket of an order's history: about a day of this feed.
HISTORY_SPAN = 1 << 43


def order_versions(messages: DataFrame, span: int = HISTORY_SPAN) -> DataFrame:
    """Every version of every order in a change stream, with its period of validity.

    Changes apply in the order of the log.  Repeated messages count once and
    tombstones and broken messages not at all, so neither redelivery nor the
    order of arrival matters.
    """
    changes = decode_changes(messages).where(F.col("valid") & (F.col("table_name") == "orders"))
    state = ["order_status", "total_amount_pence"]
    changes = changes.select(
        F.coalesce("c.after.order_id", "c.before.order_id").alias("order_id"), F.col("c.source.lsn").alias("lsn"),
        F.struct(F.timestamp_millis("c.source.ts_ms").alias("at"), (F.col("c.op") == "d").alias("deleted"), *(F.col(f"c.after.{f}") for f in state)).alias("change"),
    ).where(F.col("order_id").isNotNull())
    once = changes.groupBy("order_id", "lsn").agg(F.min("change").alias("change")).select("order_id", "lsn", "change.*")
    found = versions(once, "order_id", "lsn", "at", state, "deleted", span)
    return found.withColumn("is_current", F.col("valid_to").isNull())


@job
def order_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each order with its period of validity, for reports on the state at any time."""
    return order_versions(read_table(spark, root, "row_changes"))


# ---------------------------------------------------------------- reference SQL (DuckDB) used by the tests

_WINNERS_SQL = """
with v as (select "partition" as p, "offset" as o, value,
                  coalesce(json_extract_string(value, '$.source.table'), regexp_extract(topic, '([^.]+)$', 1)) as table_name,
                  json_extract_string(value, '$.op') as op, try_cast(json_extract(value, '$.source.lsn') as bigint) as lsn
           from row_changes where value is not null and json_valid(value)),
     k as (select *, case table_name
                       when 'orders' then coalesce(try_cast(json_extract(value, '$.after.order_id') as bigint),
                                                   try_cast(json_extract(value, '$.before.order_id') as bigint))
                       when 'inventory' then coalesce(try_cast(json_extract(value, '$.after.inventory_id') as bigint),
                                                      try_cast(json_extract(value, '$.before.inventory_id') as bigint)) end as key_id
           from v where op is not null and lsn is not null)
select * from (select *, row_number() over (partition by table_name, key_id order by lsn desc, p desc, o desc) as rn
               from k where key_id is not null and table_name in ('orders', 'inventory')) where rn = 1
"""


def _after(field: str, table: str, typ: str | None) -> str:
    raw = f"json_extract_string(value, '$.after.{field}')" if typ is None else f"try_cast(json_extract(value, '$.after.{field}') as {typ})"
    return f"case when table_name = '{table}' then {raw} end as {field}"


APPLY_CDC_SQL = f"""
select table_name, key_id, lsn as last_lsn, op as last_op,
       {_after('order_status', 'orders', None)}, {_after('customer_id', 'orders', 'bigint')},
       {_after('total_amount_pence', 'orders', 'bigint')}, {_after('currency', 'orders', None)},
       {_after('product_sku', 'inventory', None)}, {_after('warehouse_id', 'inventory', None)},
       {_after('quantity_available', 'inventory', 'integer')}, {_after('quantity_reserved', 'inventory', 'integer')},
       {_after('quantity_on_order', 'inventory', 'integer')}, {_after('reorder_threshold', 'inventory', 'integer')},
       {_after('reorder_quantity', 'inventory', 'integer')}, {_after('unit_cost_pence', 'inventory', 'bigint')},
       make_timestamp(try_cast(json_extract(value, '$.after.updated_at') as bigint)) as updated_at
from ({_WINNERS_SQL}) where op <> 'd'
"""

_SOLD_SQL = """
select sku as product_sku, sum(quantity)::bigint as sold from (
  select case when regexp_replace(upper(trim(product_sku)), '_OLD$', '') in ('', 'UNKNOWN') then null
              else regexp_replace(upper(trim(product_sku)), '_OLD$', '') end as sku, quantity
  from order_lines where quantity > 0) where sku is not null group by sku
"""

APPLY_INVENTORY_SQL = f"""
select i.key_id as inventory_id, i.product_sku, i.warehouse_id, coalesce(s.sold, 0) as sold,
       greatest(i.quantity_available - coalesce(s.sold, 0), 0)::bigint as quantity_available,
       (i.quantity_reserved + coalesce(s.sold, 0))::bigint as quantity_reserved
from ({APPLY_CDC_SQL}) i left join ({_SOLD_SQL}) s using (product_sku) where i.table_name = 'inventory'
"""

INVENTORY_REORDER_SQL = f"""
select * from (
  select i.key_id as inventory_id, i.product_sku, i.warehouse_id,
         greatest(i.quantity_available - coalesce(s.sold, 0), 0)::bigint as available,
         i.quantity_on_order::bigint as quantity_on_order, i.reorder_threshold::bigint as reorder_threshold,
         i.reorder_quantity::bigint as reorder_quantity
  from ({APPLY_CDC_SQL}) i left join ({_SOLD_SQL}) s using (product_sku) where i.table_name = 'inventory')
where available + quantity_on_order <= reorder_threshold
"""

CDC_EXTRACT_DRIFT_SQL = f"""
with c as (select key_id as order_id, op = 'd' as deleted,
                  case when op <> 'd' then json_extract_string(value, '$.after.order_status') end as cdc_status,
                  case when op <> 'd' then try_cast(json_extract(value, '$.after.total_amount_pence') as bigint) end as cdc_total_pence
           from ({_WINNERS_SQL}) where table_name = 'orders'),
     e as (select order_id, lower(trim(order_status)) as extract_status, total_amount_pence as extract_total_pence from shop_orders),
     j as (select coalesce(c.order_id, e.order_id) as order_id, c.cdc_status, c.cdc_total_pence, e.extract_status,
                  e.extract_total_pence,
                  case when c.order_id is null then 'missing_in_cdc' when e.order_id is null then 'missing_in_extract'
                       when c.deleted then 'deleted_in_cdc'
                       when lower(c.cdc_status) is distinct from e.extract_status then 'status_differs'
                       when c.cdc_total_pence is distinct from e.extract_total_pence then 'total_differs' end as kind
           from c full join e on c.order_id = e.order_id)
select * from j where kind is not null
"""

ORDER_STATUS_HISTORY_SQL = """
with v as (select coalesce(try_cast(json_extract(value, '$.after.order_id') as bigint), try_cast(json_extract(value, '$.before.order_id') as bigint)) as order_id,
                  try_cast(json_extract(value, '$.source.lsn') as bigint) as lsn, make_timestamp(try_cast(json_extract(value, '$.source.ts_ms') as bigint) * 1000) as changed_at,
                  json_extract_string(value, '$.op') = 'd' as deleted, json_extract_string(value, '$.after.order_status') as order_status,
                  try_cast(json_extract(value, '$.after.total_amount_pence') as bigint) as total_amount_pence
           from row_changes where value is not null and json_valid(value) and json_extract_string(value, '$.source.table') = 'orders'),
     o as (select distinct on (order_id, lsn) * from v where order_id is not null and lsn is not null),
     p as (select *, lag(deleted) over w as was_deleted, lag(order_status) over w as old_status, lag(total_amount_pence) over w as old_total
           from o window w as (partition by order_id order by lsn)),
     e as (select *, lead(changed_at) over (partition by order_id order by lsn) as valid_to from p
           where case when deleted then not coalesce(was_deleted, true)
                      else coalesce(was_deleted, true) or order_status is distinct from old_status or total_amount_pence is distinct from old_total end)
select order_id, (row_number() over (partition by order_id order by lsn))::integer as version, order_status, total_amount_pence, changed_at as valid_from, valid_to,
       valid_to is null as is_current
from e where not deleted
"""
