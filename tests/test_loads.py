"""Loads that run again, and feeds that are wider than usual or broken."""

import datetime as dt

import pytest

from conflux.operators import extracts
from conflux.plans import bronze, catalog
from conflux.sources.tables import read_table


def test_catalog_load_resumes_from_its_cursor(spark, sf001, work):
    first = catalog.load_catalog_documents(spark, sf001, raw=work).count()
    assert first > 0
    assert catalog.load_catalog_documents(spark, sf001, raw=work).count() == 0
    assert catalog.load_catalog_documents(spark, sf001, since="2099-01-01", raw=work).count() == 0
    assert catalog.load_catalog_documents(spark, sf001, raw=work, full=True).count() == first


def test_audit_is_consistent_when_two_sources_feed_a_table(spark, sf001, work):
    bronze.bronze_load_invoices(spark, sf001, lake=work)
    rows = bronze.load_audit(spark, sf001, lake=work).collect()
    assert len(rows) > 4 and all(r.consistent for r in rows)


@pytest.fixture()
def shop(spark, work):
    """A made-up shop of one product and two supplier drops, one with a line of 100,000 commas."""
    first = "SKU,Product Name,Unit Cost GBP,Stock QTY,Lead Days,EAN"
    other = "product_id,product_name,wholesale_price,stock_level,days_to_ship,ean"
    lines = [
        first, 'SKU-00001,"Lamp, ""big"" one",£4.005,12,3,111', " sku-00001_old ,Lamp,3.50,99999999999999999999,,", ",,POA,many,,", "," * 100_000,
        "SKU-00001,short", "", 'SKU-00009,Desk,"1,200.50",-4,2,5\r',
    ]
    at = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)
    files = [("in/SUP001_a.csv", "\n".join(lines), at, "csv"), ("in/SUP002_b.csv", f"{other}\nSKU-00001,Lamp,30,0999,1,2", at, "csv"), ("in/SUP002_c.xlsx", "PK", at, "xlsx")]
    rows = [(path, "supplier_files", form, "utf-8", at, len(text), text) for path, text, at, form in files]
    schema = "path string, source string, format string, encoding string, modified_at timestamp, size_bytes long, content string"
    spark.createDataFrame(rows, schema).write.parquet(f"{work}/landed_files.parquet")
    products = spark.createDataFrame([("d1", "SKU-00001", "1000", at)], "_id string, product_sku string, base_price_pence string, extracted_at timestamp")
    products.write.parquet(f"{work}/catalog_products.parquet")
    return work


def test_supplier_amounts_have_a_value_or_a_reason(spark, shop):
    found = {(r.path[3:9], r.line_no): tuple(r)[2:] for r in catalog.parse_amounts(spark, shop).collect()}
    assert found == {
        ("SUP001", 2): (401, "ok", 12, "ok"),
        ("SUP001", 3): (350, "ok", None, "sentinel"),
        ("SUP001", 4): (None, "text", None, "text"),
        ("SUP001", 5): (None, "missing", None, "missing"),
        ("SUP001", 6): (None, "missing", None, "missing"),
        ("SUP001", 8): (120050, "ok", None, "sentinel"),
        ("SUP002", 2): (3000, "ok", None, "sentinel"),
    }


def test_supplier_margin_takes_the_lowest_cost_of_the_latest_file(spark, shop):
    found = {r.supplier_id: tuple(r)[2:] for r in catalog.supplier_margin(spark, shop).collect()}
    assert found == {"SUP001": (350, 1000, 65.0, False), "SUP002": (3000, 1000, -200.0, True)}


def test_supplier_catalog_keeps_the_text_of_every_field(spark, shop, tmp_path):
    rows = bronze.bronze_load_supplier_catalog(spark, shop, lake=str(tmp_path)).collect()
    assert len(rows) == 7 and {r.file_format for r in rows} == {"csv"}
    found = {(r.product_name, r.unit_cost_gbp, r.stock_qty, r.ean) for r in rows if r.product_sku}
    assert ('Lamp, "big" one', "£4.005", "12", "111") in found and ("short", None, None, None) in found and ("Desk", "1,200.50", "-4", "5") in found


def test_a_stopped_extract_repeated_the_next_day_leaves_each_row_once(spark, work):
    at = dt.datetime(2025, 1, 1)
    tables = {name: (spark.createDataFrame([(i, at) for i in range(10)], "id long, changed timestamp"), "changed") for name in ("a", "b")}
    late, next_day = (dt.datetime(2025, 3, day, 23, 59, tzinfo=dt.timezone.utc) for day in (1, 2))
    with pytest.raises(AttributeError):  # stops after the first table
        extracts.run_extract(spark, tables | {"b": (None, "changed")}, work, "r1", "shop", now=late)
    assert extracts.read_extracted(spark, work, "shop", "a") is None
    for run in ("r2", "r3"):
        extracts.run_extract(spark, tables, work, run, "shop", now=next_day)
    for name in tables:
        assert sorted(r.id for r in extracts.read_extracted(spark, work, "shop", name).collect()) == list(range(10))


def test_only_new_invoice_files_are_looked_at_for_quarantine(spark, work, tmp_path):
    def land(name, day):
        rows = [(f"in/{name}.xml", "erp_invoices", "xml", "utf-8", dt.datetime(2025, 9, day), 1, "<Invoices><Invoice>")]
        schema = "path string, source string, format string, encoding string, modified_at timestamp, size_bytes long, content string"
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{work}/landed_files.parquet")

    for day in (1, 2, 3):
        land(f"f{day}", day)
        bronze.bronze_load_invoices(spark, work, lake=str(tmp_path))
    bad = spark.read.parquet(f"{tmp_path}/invoices_quarantine").collect()
    assert sorted(r.path for r in bad) == ["in/f1.xml", "in/f2.xml", "in/f3.xml"] and {r.reason for r in bad} == {"incomplete_xml"}
