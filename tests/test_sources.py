"""File readers and sinks: each format survives a round trip of rows built here."""

import datetime as dt
import io
import os
import zipfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from conflux.operators import keyed
from conflux.sources import files

ROWS = [
    (1, "SKU-00001", "Lamp, boxed", 1299, dt.datetime(2025, 9, 1, 10)),
    (2, "sku-00002 ", None, None, dt.datetime(2025, 9, 2, 11)),
    (3, "", "Café table", 0, None),
]
SCHEMA = "id long, sku string, name string, price long, ts timestamp"


def frame(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def same(df, cols=("id", "sku", "name", "price", "ts")):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_json_round_trip_and_corrupt_lines(spark, work):
    frame(spark).write.json(f"{work}/j")
    with open(f"{work}/j/bad.json", "w") as fh:
        fh.write('{"id": 9, "sku": "cut\n')  # a cut-short line, made up for the test
    out = files.scan_json(spark, f"{work}/j", frame(spark).schema, glob="*.json")
    rows = out.collect()
    good = [r for r in rows if r["_corrupt_record"] is None]
    assert sorted(tuple(r[c] for c in ("id", "sku", "name", "price", "ts")) for r in good) == same(frame(spark))
    # A query on the corrupt-record column alone is refused, so whole rows are read.
    assert sum(r["_corrupt_record"] is not None for r in rows) == 1
    assert out.select("file_path", "file_modified_at").where(F.col("file_path").isNull()).count() == 0


def test_csv_layout_and_encoding(spark, work):
    os.makedirs(f"{work}/c")
    with open(f"{work}/c/SUP004_a.csv", "w", encoding="latin-1") as fh:
        fh.write('PART_NO,PART_DESC,UNIT_PRICE\nSKU-00001,"Café, boxed",12.50\nSKU-00002\n')
    out = files.scan_csv(spark, f"{work}/c", ["product_sku", "product_name", "unit_cost_gbp"], encoding="ISO-8859-1")
    rows = sorted((r[0], r[1], r[2]) for r in out.select("product_sku", "product_name", "unit_cost_gbp").collect())
    assert rows == [("SKU-00001", "Café, boxed", "12.50"), ("SKU-00002", None, None)]


def test_avro_and_parquet_round_trip(spark, work):
    frame(spark).write.format(files.AVRO_FORMAT).save(f"{work}/a")
    frame(spark).write.parquet(f"{work}/p")
    assert same(files.scan_avro(spark, f"{work}/a")) == same(frame(spark))
    assert same(files.scan_parquet_files(spark, f"{work}/p")) == same(frame(spark))
    both = files.union_feeds(files.scan_avro(spark, f"{work}/a").drop("name"), files.scan_parquet_files(spark, f"{work}/p"))
    assert both.count() == 6 and both.where(F.col("name").isNull()).count() >= 3


def test_xml_rows(spark, work):
    os.makedirs(f"{work}/x")
    with open(f"{work}/x/inv.xml", "w") as fh:
        fh.write("<Invoices><Invoice><invoice_number>A</invoice_number><cost_centre/></Invoice>"
                 "<Invoice><invoice_number>B</invoice_number><cost_centre>CC</cost_centre></Invoice></Invoices>")
    schema = T.StructType([T.StructField("invoice_number", T.StringType()), T.StructField("cost_centre", T.StringType())])
    out = files.scan_xml(spark, f"{work}/x", "Invoice", schema)
    assert sorted((r[0], r[1]) for r in out.select("invoice_number", "cost_centre").collect()) == [("A", None), ("B", "CC")]


def test_gzip_logs_keep_every_line(spark, work):
    import gzip

    os.makedirs(f"{work}/l")
    lines = ['{"log_level": "INFO", "message": "GET /a 200 5ms"}', "2025-09-01T00:00:00Z ERROR api boom", '{"cut']
    with gzip.open(f"{work}/l/batch.log.gz", "wt") as fh:
        fh.write("\n".join(lines) + "\n")
    schema = T.StructType([T.StructField("log_level", T.StringType()), T.StructField("message", T.StringType())])
    out = files.scan_gzip_logs(spark, f"{work}/l", schema)
    got = sorted((r["line"], r["parsed"] is not None) for r in out.collect())
    assert got == sorted([(lines[0], True), (lines[1], False), (lines[2], False)])


def _workbook(rows):
    """A minimal workbook with inline strings, made up for the test."""
    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'

    body = "".join(
        f'<row r="{i + 1}">' + "".join(cell(f"{chr(65 + j)}{i + 1}", v) for j, v in enumerate(r)) + "</row>"
        for i, r in enumerate(rows)
    )
    sheet = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
             f"{body}</sheetData></worksheet>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/worksheets/sheet1.xml", sheet)
    return buf.getvalue()


def test_excel_rows(spark, work):
    os.makedirs(f"{work}/x")
    with open(f"{work}/x/SUP006.xlsx", "wb") as fh:
        fh.write(_workbook([["SKU", "Cost", "Stock"], ["SKU-00001", 12.5, None], [None, None, None], ["SKU-00002", "POA", 4]]))
    out = files.scan_excel(spark, f"{work}/x", ["SKU", "Cost", "Stock", "Missing"])
    rows = sorted((r["row_no"], r["SKU"], r["Cost"], r["Stock"], r["Missing"]) for r in out.collect())
    assert rows == [(2, "SKU-00001", "12.5", None, None), (4, "SKU-00002", "POA", "4", None)]


def test_jdbc_incremental_with_pushdown(spark, work):
    url = f"jdbc:derby:memory:shop{abs(hash(work)) % 10**6};create=true"
    frame(spark).write.jdbc(url, "ORDERS", mode="overwrite")
    full = files.scan_jdbc(spark, url, "ORDERS", partition_column="id", lower=1, upper=4, partitions=2)
    assert sorted(r["id"] for r in full.collect()) == [1, 2, 3]
    new = files.scan_jdbc(spark, url, "ORDERS", cursor="ts", since="2025-09-01 12:00:00")
    assert [r["id"] for r in new.collect()] == [2]
    assert "GreaterThan(ts" in new._jdf.queryExecution().executedPlan().toString()


def test_sink_raw_and_append(spark, work):
    run = dt.datetime(2025, 9, 3, 8, 30)
    target = files.sink_raw(frame(spark), work, "shop_db", run, entity="orders")
    back = spark.read.parquet(target)
    assert back.count() == 3 and set(back.columns) >= {"_source", "_ingested_at", "year", "month", "day", "entity"}
    files.sink_append(frame(spark).select("id", "sku"), f"{work}/t")
    files.sink_append(frame(spark).select("id", "sku", "price"), f"{work}/t")
    t = files.read_appended(spark, f"{work}/t")
    assert t.count() == 6 and "price" in t.columns


def test_new_files_only(spark, work):
    frame(spark).write.parquet(f"{work}/p1")
    df = spark.read.parquet(f"{work}/p1")
    later = dt.datetime.now() + dt.timedelta(days=1)
    assert files.filter_new_files(df, None).count() == 3
    assert files.filter_new_files(df, later.isoformat()).count() == 0


def test_keyed_operations(spark):
    target = frame(spark)
    updates = spark.createDataFrame([(2, None, "Stool", 500, None), (4, "SKU-00004", "Rug", 900, None)], SCHEMA)
    up = {r["id"]: (r["sku"], r["name"], r["price"]) for r in keyed.upsert(target, updates, ["id"]).collect()}
    assert up[2] == ("sku-00002 ", "Stool", 500) and up[4] == ("SKU-00004", "Rug", 900) and up[1][1] == "Lamp, boxed"
    kept = {r["id"]: r["name"] for r in keyed.insert_if_absent(target, updates, ["id"]).collect()}
    assert kept == {1: "Lamp, boxed", 2: None, 3: "Café table", 4: "Rug"}
    raw = spark.createDataFrame([("7", "x", "12.5")], "`Item Code` string, desc string, cost string")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("cost", T.DoubleType()),
                           T.StructField("ean", T.StringType())])
    c = keyed.conform_columns(raw, {"Item Code": "id"}, schema, {"file_format": "csv"}).collect()[0]
    assert (c["id"], c["cost"], c["ean"], c["file_format"]) == (7, 12.5, None, "csv")
    ordered = keyed.sort_by_cursor(target, "id", 2)
    assert [r["id"] for r in ordered.collect()] == [1, 2, 3]
