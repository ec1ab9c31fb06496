"""Whole jobs on the sample tables: shapes, laws, stream-equals-batch and restarts."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from conflux.operators import extracts
from conflux.plans import bronze, catalog, orders


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_land_file_drops_rerun_copies_nothing(spark, sf001, work):
    first = bronze.land_file_drops(spark, sf001, raw=work)
    assert first.count() > 0
    assert bronze.land_file_drops(spark, sf001, raw=work).count() == 0


def test_landed_files_keep_their_bytes_and_failures_are_retried(spark, work):
    # Made-up files: the second one's folder cannot be made at first, because a file has its name.
    at = dt.datetime(2025, 3, 4, 5, 6, tzinfo=dt.timezone.utc)
    files = [("drop/a.csv", 3, at, "erp", "naïve;1\n", "latin-1"), ("drop/b.json", 2, at, "app_logs", "{}", "utf-8"), ("quarantine/c.csv", 1, at, "erp", "x", "utf-8")]
    columns = "path string, size_bytes long, modified_at timestamp, source string, content string, encoding string"
    spark.createDataFrame(files, columns).write.parquet(f"{work}/in/landed_files.parquet")
    os.makedirs(f"{work}/raw")
    blocker = f"{work}/raw/source=app_logs"
    open(blocker, "w").close()
    keys = ["source=erp/year=2025/month=03/day=04/a.csv", "source=app_logs/year=2025/month=03/day=04/hour=05/b.json"]
    bronze.land_file_drops(spark, f"{work}/in", raw=f"{work}/raw")
    assert open(f"{work}/raw/{keys[0]}", "rb").read() == "naïve;1\n".encode("latin-1")
    os.remove(blocker)
    again = bronze.land_file_drops(spark, f"{work}/in", raw=f"{work}/raw").collect()
    assert [(r.path, r.raw_key, r.content_type) for r in again] == [("drop/b.json", keys[1], "application/json")]
    assert open(f"{work}/raw/{keys[1]}").read() == "{}"
    assert bronze.land_file_drops(spark, f"{work}/in", raw=f"{work}/raw").count() == 0


def test_cursors_do_not_depend_on_the_local_time_zone(monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        local = dt.datetime.fromtimestamp(1_750_000_000)
        assert extracts.utc_micros(local) == extracts.utc_micros("2025-06-15 15:06:40") == 1_750_000_000_000_000
    finally:
        monkeypatch.undo()
        time.tzset()


def test_price_history_reload_adds_nothing(spark, sf001, work):
    a = rows(catalog.price_history(spark, sf001, lake=work))
    assert rows(catalog.price_history(spark, sf001, lake=work)) == a


def test_quarantine_parts_sum_to_input(spark, sf001, work):
    out = orders.quarantine_order_lines(spark, sf001, lake=work)
    n = spark.read.parquet(os.path.join(sf001, "order_lines.parquet")).count()
    assert out.count() == n == out.select("item_id").distinct().count()


def test_partner_attribution_is_nearest_earlier_order(spark, sf001):
    out = bronze.attribute_partner_sales(spark, sf001).where(F.col("order_id").isNotNull())
    assert out.where((F.col("seconds_apart") < 0) | (F.col("seconds_apart") > 24 * 3600)).count() == 0


def test_landed_load_second_run_adds_nothing(spark, sf001, work):
    from conflux.operators.incremental import load_log

    first = bronze.bronze_load_email_events(spark, sf001, lake=work).count()
    second = bronze.bronze_load_email_events(spark, sf001, lake=work).count()
    assert first == second > 0
    assert load_log(spark, work).count() == 1


def test_extract_from_returned_cursors_takes_nothing(spark, sf001, work):
    full = {r["entity"]: r for r in bronze.extract_oltp_incremental(spark, sf001, raw=f"{work}/raw").collect()}
    assert all(r["rows_extracted"] > 0 for r in full.values())
    since = {e: r["new_cursor"] for e, r in full.items()}
    for options in ({"since": since, "raw": f"{work}/other"}, {"raw": f"{work}/raw"}):  # given, and saved by the run before
        again = {r["entity"]: r for r in bronze.extract_oltp_incremental(spark, sf001, **options).collect()}
        assert all(r["rows_extracted"] == 0 for r in again.values())
        assert all(again[e]["new_cursor"] == full[e]["new_cursor"] for e in full)
    assert rows(bronze.extract_oltp_incremental(spark, sf001, raw=f"{work}/raw", full=True)) == sorted(map(tuple, full.values()))
    dry = bronze.extract_oltp_incremental(spark, sf001, raw=f"{work}/dry", dry_run=True).collect()
    assert sum(r["rows_extracted"] for r in dry) == sum(r["rows_extracted"] for r in full.values())
    assert not os.path.exists(f"{work}/dry/source=shop_db")
