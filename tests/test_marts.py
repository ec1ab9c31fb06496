"""Recommendations, partner settlement and loads of delivered files, on rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conflux.operators import incremental as inc
from conflux.plans import marts
from conflux.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_recommendations_keep_their_laws(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = marts.recommend_products(spark, root).toPandas()
    lines = read_table(spark, root, "order_lines").where("quantity > 0").join(read_table(spark, root, "shop_orders").where("customer_id is not null"), "order_id")
    sku = F.regexp_replace(F.upper(F.trim("product_sku")), "_OLD$", "")
    owned = lines.select("customer_id", sku.alias("sku")).where("sku not in ('', 'UNKNOWN')").distinct().toPandas().groupby("customer_id").sku.apply(set)
    products = set().union(*owned)
    found = {customer: own.sort_values("rank") for customer, own in rows.groupby("customer_id")}
    for customer, own in owned.items():
        new = found[customer]
        assert list(new["rank"]) == list(range(1, min(10, len(products - own)) + 1))
        assert len(set(new.product_sku)) == len(new) and set(new.product_sku) <= products - own
        assert list(new.score) == sorted(new.score, reverse=True)
    assert len({tuple(own.product_sku) for own in found.values()}) > len(found) / 2


def test_what_is_bought_next_comes_first(spark):
    # Made-up customers: who buys a kettle buys tea with the next order, who buys a tent buys a lamp.
    rows, n = [], 0
    for customer in range(40):
        for day, sku in enumerate(("kettle", "tea") if customer % 2 else ("tent", "lamp"), 1):
            if (customer, sku) not in {(0, "lamp"), (1, "tea")}:
                n += 1
                rows.append((customer, n, dt.datetime(2025, 1, day), sku))
    found = marts.recommend(spark.createDataFrame(rows, "customer_id long, order_id long, at timestamp, sku string"), 2)
    best = {r.customer_id: r.product_sku for r in found.where("rank = 1 and score > 0").collect()}
    assert best == {0: "lamp", 1: "tea"}


def test_a_sale_counts_once_as_last_delivered(spark):
    rows = [("p", "s1", "2025-09-03", "pending", 10.0, 1.0, 1), ("p", "s1", "2025-09-03", "confirmed", 10.01, None, 2), ("p", "s2", "soon", "confirmed", 0.0, 1.0, 1)]
    sales = spark.createDataFrame(rows, "partner_id string, sale_id string, sale_date string, sale_status string, sale_amount_gbp double, commission_gbp double, delivered_at int")
    found = {r.month: tuple(r)[2:] for r in marts.settle_partners(sales).collect()}
    assert found == {dt.date(2025, 9, 1): (1, 1, 1001, 0), None: (1, 0, 0, 0)}


def test_delivered_files_are_taken_once_also_after_a_stop(spark, work, monkeypatch):
    def deliver(day, df):
        df.write.mode("append").parquet(f"{work}/raw/source=shop/arrival_date={day}/entity=orders")

    def load():
        return inc.load_deliveries(spark, f"{work}/raw", f"{work}/lake", "shop", "orders").rows

    deliver("2025-11-01", spark.range(5))
    assert (load(), load()) == (5, 0)
    deliver("2025-11-01", spark.range(5, 8))  # late, into a folder already taken
    deliver("2025-11-02", spark.range(8, 10).withColumn("note", F.lit("new column")))
    with monkeypatch.context() as m:
        m.setattr(inc, "commit", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped before the commit")))
        with pytest.raises(RuntimeError):
            load()
    assert inc.read_bronze(spark, f"{work}/lake", "orders").count() == 5
    assert (load(), load()) == (5, 0)
    rows = inc.read_bronze(spark, f"{work}/lake", "orders").collect()
    assert sorted(r.id for r in rows) == list(range(10)) and sum(r.note is not None for r in rows) == 2
    log = inc.load_log(spark, f"{work}/lake").collect()
    assert sorted(r.rows_loaded for r in log) == [5, 5]


def test_relations_and_popular_products_are_merged_in_one_step(spark):
    # Made-up orders; relations are most of the rows and should be moved once.
    rows = [(customer, customer, dt.datetime(2025, 1, 1), sku) for customer in range(3) for sku in ("kettle", "tea")]
    found = marts.recommend(spark.createDataFrame(rows, "customer_id long, order_id long, at timestamp, sku string"), 2)
    grouped = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [customer_id" in line]
    assert len([line for line in grouped if "sku" in line or "other" in line]) == 1
