"""Jobs for buyers, finance, merchandising and data protection."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conflux.functions.keys import normalize_sku
from conflux.plans import back_office as jobs
from conflux.sources.tables import read_table
from oracle import compare, duck

CASES = [
    (jobs.cohort_retention, jobs.COHORT_RETENTION_SQL),
    (jobs.gross_profit, jobs.GROSS_PROFIT_SQL),
    (jobs.product_360, jobs.PRODUCT_360_SQL),
    (jobs.order_trace, jobs.ORDER_TRACE_SQL),
    (jobs.erase_closed_accounts, jobs.ERASE_CLOSED_ACCOUNTS_SQL),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, tables, job, sql):
    root = request.getfixturevalue(tables)
    extra, missing = compare(job(spark, root), duck(root), sql)
    assert not extra and not missing, (extra[:3], missing[:3])


def test_cheapest_supplier_that_can_deliver(spark):
    low = spark.createDataFrame([(1, "SKU-1", "W", 50), (2, "SKU-2", "W", 50)], "inventory_id long, product_sku string, warehouse_id string, reorder_quantity int")
    old, new = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    lines = [
        ("SUP001", "sku-1_old", old, "1.00", "500"),  # replaced by the next line
        ("SUP001", "SKU-1", new, "£3.005", " 50"),
        ("SUP002", "SKU-1", old, "2.00", "49"),  # too few
        ("SUP003", "SKU-1", old, "0", "100"),
        ("SUP004", "SKU-1", old, "2.50", "999"),  # a placeholder
        ("SUP005", "SKU-1", old, "1,200", "60"),
        ("SUP001", "SKU-2", old, "1.00", "60"),
        ("SUP001", "SKU-2", new, "POA", "60"),  # no price now, so no offer
    ]
    offers = spark.createDataFrame(lines, "supplier_id string, product_sku string, modified_at timestamp, unit_cost_gbp string, stock_qty string")
    found = {r.inventory_id: (r.quantity, r.supplier_id, r.unit_cost_pence, r.total_pence) for r in jobs.cheapest_offers(low, offers).collect()}
    assert found == {1: (50, "SUP001", 301, 15_050), 2: (50, None, None, None)}


def test_purchase_orders_cover_all_low_stock(spark, sf001):
    rows = jobs.purchase_orders(spark, sf001).collect()
    assert len({r.inventory_id for r in rows}) == len(rows) > 0
    assert any(r.supplier_id for r in rows) and all((r.supplier_id is None) == (r.total_pence is None) for r in rows)


def test_erasing_twice_removes_nothing_more(spark, sf001):
    tables = [read_table(spark, sf001, t) for t in ("shop_customers", "shop_orders", "charge_files")]
    cleaned, report = jobs.erase_accounts(*tables)
    assert {r.source for r in report.select("source").distinct().collect()} == {"customers", "orders", "charges"}
    again, nothing = jobs.erase_accounts(*cleaned.values())
    assert nothing.count() == 0
    for before, after in zip(tables, cleaned.values()):
        assert after.schema == before.schema and after.count() == before.count()
    ids = lambda df: {(r.file_path, r.modified_at): r.ids for r in df.select("file_path", "modified_at", F.col("charges.id").alias("ids")).collect()}
    assert ids(tables[2]) == ids(cleaned["charges"])
    open_accounts = F.coalesce(F.lower(F.trim("account_status")) != "closed", F.lit(True))
    assert tables[0].where(open_accounts).exceptAll(cleaned["customers"]).count() == 0


def test_forecast_is_no_worse_than_repeating_the_last_period(spark, sf001):
    rows = {r.product_sku: r for r in jobs.forecast_demand(spark, sf001).collect()}
    assert all(0 <= r.forecast_units < 1e9 and 0 <= r.next_units < 1e9 for r in rows.values())
    lines = read_table(spark, sf001, "order_lines").where("quantity > 0 and quantity < 999")
    age = F.date_diff(F.lit(lines.agg(F.max(F.col("created_at").cast("date"))).first()[0]), F.col("created_at").cast("date"))
    repeated = lines.where(age.between(14, 27)).groupBy(normalize_sku("product_sku").alias("sku")).agg(F.sum("quantity").alias("n"))
    repeated = {r.sku: r.n for r in repeated.collect()}
    error = sum(abs(r.forecast_units - r.actual_units) for r in rows.values())
    assert 0 < error <= sum(abs(repeated.get(sku, 0) - r.actual_units) for sku, r in rows.items())


def test_forecast_takes_nothing_from_the_days_it_covers(spark):
    start = dt.date(2025, 1, 1)
    days = [("a", start + dt.timedelta(days=i), 2) for i in range(140)]
    later = [("a", start + dt.timedelta(days=i), 50) for i in range(140, 150)]
    known = spark.createDataFrame(days + later, "product_sku string, day date, units long")
    assert [tuple(r) for r in jobs.forecast_units(known, days[-1][1]).collect()] == [("a", 28.0)]
    assert jobs.forecast_units(known.limit(0), start).count() == 0
