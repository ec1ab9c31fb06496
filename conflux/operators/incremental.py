"""Incremental loading with exactly-once appends on plain Parquet.

A lake is a folder holding bronze tables and a load log.  Each load writes
its rows to a batch folder of the table, ``<table>/batch_id=<id>``, checks
the written row count, and only then appends one row to the load log.  The
log is the commit: readers see only batches the log names.  The batch id is
derived from (source, entity, watermark the batch started from), so a load
that stopped between the data write and the log append is redone into the
same folder on the next run and cannot leave duplicates behind.

One writer per table is assumed, as with any plain-file table.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

LOG_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("watermark_from", T.StringType()),
        T.StructField("last_file_ts", T.StringType()),
        T.StructField("rows_loaded", T.LongType()),
    ]
)


def _log_path(lake: str) -> str:
    return f"{lake}/_load_log"


def _table_path(lake: str, table: str) -> str:
    return f"{lake}/{table}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def load_log(spark: SparkSession, lake: str) -> DataFrame:
    """The load history: one row per committed batch."""
    path = _log_path(lake)
    if not _exists(spark, path):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def get_watermark(spark: SparkSession, lake: str, source: str, entity: str, default: str | None) -> str | None:
    """Highest committed file time (or cursor) for one source and entity, else ``default``.

    State is kept per source *and* entity, so one entity's progress never
    hides another's newer files.  The result is a single value.
    """
    if not _exists(spark, _log_path(lake)):
        return default
    log = load_log(spark, lake).where((F.col("source") == source) & (F.col("entity") == entity))
    row = log.agg(F.max("last_file_ts").alias("wm")).first()
    return row["wm"] if row and row["wm"] is not None else default


def batch_id_for(source: str, entity: str, watermark_from: str | None) -> str:
    """Repeatable batch id: the same start state always maps to the same folder."""
    return hashlib.md5(f"{source}|{entity}|{watermark_from}".encode()).hexdigest()[:16]


def write_batch(df: DataFrame, lake: str, table: str, batch_id: str) -> int:
    """Write one batch to its own folder and return the verified row count.

    The folder is overwritten, so redoing an uncommitted batch is safe.
    """
    obs = Observation(f"write_{table}_{uuid.uuid4().hex[:8]}")
    path = f"{_table_path(lake, table)}/batch_id={batch_id}"
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    written = obs.get["rows"]
    read_back = df.sparkSession.read.parquet(path).count()
    if read_back != written:
        raise RuntimeError(f"batch {batch_id} of {table}: wrote {written} rows, read back {read_back}")
    return int(written)


def commit(spark: SparkSession, lake: str, source: str, entity: str, batch_id: str,
           watermark_from: str | None, last_file_ts: str | None, rows: int) -> None:
    """Append the load-log row that makes a written batch visible (never updates one)."""
    row = [(source, entity, batch_id, dt.datetime.now(dt.timezone.utc), watermark_from, last_file_ts, rows)]
    spark.createDataFrame(row, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(_log_path(lake))


def read_bronze(spark: SparkSession, lake: str, table: str, entity: str | None = None) -> DataFrame | None:
    """Rows of committed batches of a bronze table, with new columns admitted.

    Batches are matched with the load log by a join, which prunes folders at
    run time, so a long history of loads never passes the driver.
    """
    log = load_log(spark, lake)
    if entity is not None:
        log = log.where(F.col("entity") == entity)
    path = _table_path(lake, table)
    if not _exists(spark, path) or log.isEmpty():
        return None
    df = spark.read.option("mergeSchema", "true").parquet(path)
    return df.join(log.select("batch_id").distinct(), "batch_id", "left_semi").drop("batch_id")


@dataclass
class LoadResult:
    source: str
    entity: str
    batch_id: str | None
    rows: int
    watermark_from: str | None
    watermark_to: str | None


def load_incremental(
    spark: SparkSession,
    lake: str,
    source: str,
    entity: str,
    new_rows: Callable[[str | None], DataFrame],
    transform: Callable[[DataFrame], DataFrame],
    progress_col: str,
    default_watermark: str | None,
    dry_run: bool = False,
) -> LoadResult:
    """One incremental load: read what is new, append it, then commit state.

    ``new_rows(watermark)`` returns the input rows past the watermark and must
    carry ``progress_col`` (file time or cursor); ``transform`` flattens them.
    An empty batch writes nothing and leaves the watermark where it was.
    """
    wm = get_watermark(spark, lake, source, entity, default_watermark)
    batch = new_rows(wm)
    if batch.isEmpty():
        return LoadResult(source, entity, None, 0, wm, wm)
    progress = Observation(f"progress_{entity}_{uuid.uuid4().hex[:8]}")
    observed = batch.observe(progress, F.max(F.col(progress_col)).cast("string").alias("hi"))
    out = transform(observed)
    bid = batch_id_for(source, entity, wm)
    if dry_run:
        rows = out.count()
        return LoadResult(source, entity, None, rows, wm, wm)
    rows = write_batch(out, lake, entity, bid)
    hi = progress.get["hi"]
    commit(spark, lake, source, entity, bid, wm, hi, rows)
    return LoadResult(source, entity, bid, rows, wm, hi)


def file_time_filter(col: str, watermark: str | None) -> "F.Column":
    """Rows of files modified strictly after the watermark (all when it is None)."""
    if watermark is None:
        return F.lit(True)
    return F.col(col) > F.lit(watermark).cast("timestamp")


def load_deliveries(spark: SparkSession, raw: str, lake: str, source: str, entity: str) -> LoadResult:
    """Appends the delivered Parquet files of one entity that no earlier load took.

    Files lie under ``raw`` by source, arrival date and entity.  What is new is
    told by name and not by time, so files that arrive late or within the same
    moment are neither missed nor taken twice, and only new ones are opened.
    The names are kept with the batch.  They count, as the rows do, once the
    load log names it, and a load that stopped before that is redone into the
    same folders.
    """
    folders = f"{raw}/source={source}/arrival_date=*/entity={entity}"
    done = load_log(spark, lake).where((F.col("source") == source) & (F.col("entity") == entity))
    state = done.agg(F.count("*").alias("loads"), F.max("last_file_ts").alias("last")).first()
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folders).select("path", "modificationTime")
    taken = f"{lake}/_files/{source}/{entity}"
    if state["loads"]:
        known = spark.read.schema("path string, batch_id string").parquet(taken).join(done.select("batch_id"), "batch_id", "left_semi")
        files = files.join(known, "path", "left_anti")
    new = files.collect()
    if not new:
        return LoadResult(source, entity, None, 0, state["last"], state["last"])
    batch_id = batch_id_for(source, entity, str(state["loads"]))
    names = spark.createDataFrame([(r["path"],) for r in new], "path string")
    names.coalesce(1).write.mode("overwrite").parquet(f"{taken}/batch_id={batch_id}")
    rows = write_batch(spark.read.option("mergeSchema", "true").parquet(*(r["path"] for r in new)), lake, entity, batch_id)
    last = max([str(r["modificationTime"]) for r in new] + [state["last"] or ""])
    commit(spark, lake, source, entity, batch_id, state["last"], last, rows)
    return LoadResult(source, entity, batch_id, rows, state["last"], last)


def replace_table(df: DataFrame, path: str) -> None:
    """Replaces a whole table at once.

    The rows go to a folder of their own, which readers take only after the
    marker written last.  A stopped run leaves the table as it was, and a run
    repeated replaces it and never adds to it.  Earlier versions stay for
    readers that have begun on them.
    """
    spark = df.sparkSession
    done = f"{path}/_versions"
    last = spark.read.schema("version long").parquet(done).agg(F.max("version")).first()[0] if _exists(spark, done) else 0
    df.write.mode("overwrite").parquet(f"{path}/version={last + 1}")
    spark.createDataFrame([(last + 1,)], "version long").coalesce(1).write.mode("append").parquet(done)


def read_replaced(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete version of a table that ``replace_table`` writes."""
    last = spark.read.schema("version long").parquet(f"{path}/_versions").agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{path}/version={last}")
