"""Change-data-capture decoding and keyed current state.

A change message carries ``op`` (c, u, d or r), the row ``before`` and
``after`` the change, and ``source.lsn``; a higher LSN is later.  The current
state of a key is its highest-LSN change, which makes the result independent
of delivery order and of redelivered copies.  Deletes are kept as the winner
(then dropped), so a late, older update can never revive a deleted key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, I = T.StringType(), T.LongType(), T.IntegerType()

ROW_FIELDS = [
    ("order_id", L), ("customer_id", L), ("order_status", S), ("total_amount_pence", L), ("currency", S),
    ("inventory_id", L), ("product_sku", S), ("warehouse_id", S), ("quantity_available", I),
    ("quantity_reserved", I), ("quantity_on_order", I), ("reorder_threshold", I), ("reorder_quantity", I),
    ("unit_cost_pence", L), ("updated_at", L),
]
ROW = T.StructType([T.StructField(n, t) for n, t in ROW_FIELDS])
CHANGE = T.StructType(
    [
        T.StructField("op", S),
        T.StructField("before", ROW),
        T.StructField("after", ROW),
        T.StructField(
            "source",
            T.StructType([T.StructField("db", S), T.StructField("table", S), T.StructField("lsn", L), T.StructField("ts_ms", L)]),
        ),
        T.StructField("_corrupt", S),
    ]
)

# Primary key column of each captured table.
TABLE_KEYS = {"orders": "order_id", "inventory": "inventory_id"}
ORDER_FIELDS = ["order_status", "customer_id", "total_amount_pence", "currency"]
INVENTORY_FIELDS = [
    "product_sku", "warehouse_id", "quantity_available", "quantity_reserved", "quantity_on_order",
    "reorder_threshold", "reorder_quantity", "unit_cost_pence",
]


def decode_changes(messages: DataFrame) -> DataFrame:
    """Parsed change messages with ``valid`` telling whether the value was usable.

    Tombstones (null value) and values that are not valid JSON are invalid;
    they are kept here so a caller can route them to a dead-letter output.
    """
    parsed = F.from_json("value", CHANGE, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    df = messages.withColumn("c", parsed)
    table = F.coalesce(F.col("c.source.table"), F.regexp_extract("topic", r"([^.]+)$", 1))
    valid = (
        F.col("value").isNotNull()
        & F.col("c").isNotNull()
        & F.col("c._corrupt").isNull()
        & F.col("c.op").isNotNull()
        & F.col("c.source.lsn").isNotNull()
    )
    return df.withColumn("table_name", table).withColumn("valid", valid)


def _key(table: Column) -> Column:
    after_key = F.when(table == "orders", F.col("c.after.order_id")).when(table == "inventory", F.col("c.after.inventory_id"))
    before_key = F.when(table == "orders", F.col("c.before.order_id")).when(table == "inventory", F.col("c.before.inventory_id"))
    return F.coalesce(after_key, before_key)


def latest_changes(decoded: DataFrame) -> DataFrame:
    """The winning (highest LSN) change per table and key, deletes included.

    A hash aggregate with ``max_by``: map-side partial aggregation collapses
    a hot key's changes before the shuffle.
    """
    valid = decoded.where(F.col("valid")).withColumn("key_id", _key(F.col("table_name")))
    valid = valid.where(F.col("key_id").isNotNull() & F.col("table_name").isin(list(TABLE_KEYS)))
    order = F.struct(F.col("c.source.lsn"), F.col("partition"), F.col("offset"))
    winner = valid.groupBy("table_name", "key_id").agg(
        F.max_by(F.struct(F.col("c.source.lsn").alias("lsn"), F.col("c.op").alias("op"), F.col("c.after").alias("after")), order).alias("w")
    )
    return winner.select(
        "table_name", "key_id", F.col("w.lsn").alias("last_lsn"), F.col("w.op").alias("last_op"), F.col("w.after").alias("after")
    )


def current_state(decoded: DataFrame) -> DataFrame:
    """Current rows of every captured table: winners that are not deletes."""
    w = latest_changes(decoded).where(F.col("last_op") != "d")
    is_orders = F.col("table_name") == "orders"
    is_inventory = F.col("table_name") == "inventory"
    cols = [F.col("table_name"), F.col("key_id"), F.col("last_lsn"), F.col("last_op")]
    cols += [F.when(is_orders, F.col(f"after.{f}")).alias(f) for f in ORDER_FIELDS]
    cols += [F.when(is_inventory, F.col(f"after.{f}")).alias(f) for f in INVENTORY_FIELDS]
    cols += [F.timestamp_micros(F.col("after.updated_at")).alias("updated_at")]
    return w.select(*cols)
