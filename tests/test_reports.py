"""Histories, baselines, attribution and marts: reference SQL, and the laws each must keep."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conflux.plans import changes, marts
from conflux.sources.tables import read_table


def test_shuffled_and_repeated_messages_give_the_same_versions(spark, sf001):
    messages = read_table(spark, sf001, "row_changes")
    want = changes.order_status_history(spark, sf001)
    assert want.where("version > 1").count() > 0
    again = messages.unionByName(messages.where("offset % 3 = 0")).orderBy(F.rand(5))
    for span in (1 << 30, 1 << 62):
        got = changes.order_versions(again, span)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_a_deleted_order_has_no_version_until_it_returns(spark):
    # Made-up changes of one order: log position, deleted, status.
    steps = [(1, True, None), (2, False, "a"), (3, False, "a"), (5, True, None), (6, True, None), (9, False, "a"), (12, False, None)]
    rows = [(7, n, dt.datetime(2025, 1, n), gone, status) for n, gone, status in steps]
    table = spark.createDataFrame(rows, "id long, n long, at timestamp, gone boolean, status string")
    from conflux.operators.history import versions

    for span in (1, 4, 100):
        found = versions(table, "id", "n", "at", ["status"], "gone", span).orderBy("version").collect()
        assert [(r.version, r.status, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found] == [(1, "a", 2, 5), (2, "a", 9, 12), (3, None, 12, None)]


def test_a_rerun_replaces_the_mart(spark, sf001, work):
    first = marts.sales_mart(spark, sf001, mart=work).count()
    assert first > 0 and marts.sales_mart(spark, sf001, mart=work).count() == first
    # A version left without its marker is not read.
    spark.range(3).write.parquet(f"{work}/version=99")
    assert marts.read_replaced(spark, work).count() == first
