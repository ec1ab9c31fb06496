"""Storefront feed: GraphQL product and discount envelopes, and the product-to-order-line join.

The storefront names products by a lower-case handle (``sku_00042``); the
canonical SKU is ``SKU-`` followed by the upper-cased handle without its
``sku_`` prefix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux.functions.keys import normalize_sku
from conflux.operators.flatten import flatten_discounts, flatten_storefront_products
from conflux.operators.incremental import load_incremental, read_bronze
from conflux.session import job, scratch_dir
from conflux.sources.tables import read_table

def storefront_files(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Envelopes of one type (``products`` or ``discounts``), with their file time."""
    files = read_table(spark, root, "storefront_files").where(F.col("type") == kind)
    return files.select("date", "count", "edges", F.col("modified_at").alias("file_time"))


def handle_to_sku(handle: Column) -> Column:
    """``sku_00042`` -> ``SKU-00042``; other handles keep their upper-cased text after ``SKU-``."""
    return F.concat(F.lit("SKU-"), F.upper(F.regexp_replace(handle, "^sku_", "")))


def load_storefront(spark: SparkSession, products: DataFrame, discounts: DataFrame, lake: str) -> tuple[DataFrame, DataFrame]:
    """Append new product and discount envelopes (by ``file_time``) to two bronze tables.

    Products and discounts keep separate watermarks, so one never hides the
    other's newer files.
    """
    for env, entity, flat in ((products, "storefront_products", flatten_storefront_products),
                              (discounts, "storefront_discounts", flatten_discounts)):
        load_incremental(
            spark, lake, "storefront", entity,
            new_rows=lambda wm, e=env: e if wm is None else e.where(F.col("file_time") > F.lit(wm).cast("timestamp")),
            transform=flat, progress_col="file_time", default_watermark=None,
        )
    p = read_bronze(spark, lake, "storefront_products", entity="storefront_products")
    d = read_bronze(spark, lake, "storefront_discounts", entity="storefront_discounts")
    return (p if p is not None else flatten_storefront_products(products.limit(0)),
            d if d is not None else flatten_discounts(discounts.limit(0)))


@job
def bronze_load_storefront(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Loads new product and discount files to two bronze tables; returns both, tagged by table."""
    products, discounts = load_storefront(
        spark, storefront_files(spark, root, "products"), storefront_files(spark, root, "discounts"),
        lake or scratch_dir(spark, "lake"),
    )
    columns = ["shopify_id", "status", "source"]
    p = products.select(F.lit("products").alias("table_name"), *columns, F.col("handle").alias("detail"))
    return p.unionByName(discounts.select(F.lit("discounts").alias("table_name"), *columns, F.col("code").alias("detail")))


@job
def join_storefront(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with the latest storefront listing whose rebuilt SKU matches the line's canonical SKU."""
    listed = storefront_files(spark, root, "products").select("file_time", F.explode("edges.node").alias("node"))
    listing = F.struct("file_time", "node.updatedAt", "node.id", "node.handle", "node.status", "node.productType")
    p = listed.where(F.col("node.handle").isNotNull()).groupBy(handle_to_sku(F.col("node.handle")).alias("product_sku"))
    p = p.agg(F.max(listing).alias("x")).select(
        "product_sku", F.col("x.id").alias("shopify_id"), "x.handle",
        F.col("x.status").alias("storefront_status"), F.col("x.productType").alias("product_type"),
    )
    lines = read_table(spark, root, "order_lines")
    lines = lines.select("item_id", "order_id", normalize_sku("product_sku").alias("product_sku"), "quantity")
    return lines.join(p, "product_sku").select(
        "item_id", "order_id", "product_sku", "shopify_id", "handle", "storefront_status", "product_type", "quantity"
    )
