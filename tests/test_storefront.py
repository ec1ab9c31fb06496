"""Storefront files: loading twice, and the join on rebuilt SKUs."""

from pyspark.sql import functions as F

from conflux.plans import storefront


def test_handle_to_sku(spark):
    df = spark.createDataFrame([("sku_00042",), ("gift_card",), (None,)], "h string")
    assert [r[0] for r in df.select(storefront.handle_to_sku(F.col("h"))).collect()] == ["SKU-00042", "SKU-GIFT_CARD", None]


def test_loading_again_adds_nothing(spark, sf001, work):
    first = storefront.bronze_load_storefront(spark, sf001, work).groupBy("table_name").count().collect()
    again = storefront.bronze_load_storefront(spark, sf001, work).groupBy("table_name").count().collect()
    assert len(first) == 2 and sorted(first) == sorted(again)


def test_each_line_meets_one_listing_of_its_product(spark, sf001):
    out = storefront.join_storefront(spark, sf001)
    assert out.count() == out.select("item_id").distinct().count() > 0
    assert out.where(storefront.handle_to_sku(F.col("handle")) != F.col("product_sku")).isEmpty()
