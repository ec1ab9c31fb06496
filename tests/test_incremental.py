"""Exactly-once loads: reruns, empty batches and a stop between data write and state commit."""

import datetime as dt

from pyspark.sql import functions as F

from conflux.operators import incremental as inc


def files(spark, times):
    rows = [(f"f{i}", t, i) for i, t in enumerate(times)]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, n int")


def run(spark, lake, df):
    return inc.load_incremental(
        spark, lake, "src", "things",
        new_rows=lambda wm: df.where(inc.file_time_filter("modified_at", wm)),
        transform=lambda d: d.select("path", "n"),
        progress_col="modified_at", default_watermark=None,
    )


def test_second_run_adds_nothing(spark, work):
    t0 = dt.datetime(2025, 9, 1, 10)
    df = files(spark, [t0, t0 + dt.timedelta(hours=1)])
    first = run(spark, work, df)
    assert first.rows == 2
    second = run(spark, work, df)
    assert second.rows == 0 and second.watermark_to == first.watermark_to
    assert inc.read_bronze(spark, work, "things").count() == 2


def test_new_files_only(spark, work):
    t0 = dt.datetime(2025, 9, 1, 10)
    run(spark, work, files(spark, [t0]))
    res = run(spark, work, files(spark, [t0, t0 + dt.timedelta(minutes=5)]))
    assert res.rows == 1
    assert sorted(r["n"] for r in inc.read_bronze(spark, work, "things").collect()) == [0, 1]


def test_stop_between_write_and_commit(spark, work):
    t0 = dt.datetime(2025, 9, 1, 10)
    df = files(spark, [t0, t0 + dt.timedelta(hours=2)])
    # Write the batch without committing it, as if the job died in between.
    wm = inc.get_watermark(spark, work, "src", "things", None)
    bid = inc.batch_id_for("src", "things", wm)
    inc.write_batch(df.select("path", "n"), work, "things", bid)
    assert inc.read_bronze(spark, work, "things") is None
    res = run(spark, work, df)
    assert res.rows == 2
    assert inc.read_bronze(spark, work, "things").count() == 2


def test_empty_batch_leaves_state(spark, work):
    df = files(spark, []).where(F.lit(False))
    res = run(spark, work, df)
    assert res.rows == 0 and res.batch_id is None
    assert inc.load_log(spark, work).count() == 0
