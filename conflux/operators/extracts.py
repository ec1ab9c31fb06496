"""Extracts of changing tables that go on from where the run before stopped.

Every run has a name that sorts by time.  Its cursors are saved once, after all
tables are written, together with the folders that hold its rows.  Readers take
only folders saved that way, so what a stopped run left behind is never seen,
on whatever day and under whatever name it is repeated.  Cursors are kept as UTC microseconds: no time zone of the session,
the driver or a reader can shift them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from conflux.operators.incremental import _exists
from conflux.operators.keyed import sort_by_cursor

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
CURSORS = "entity string, cursor long, folder string, run string"


def utc_micros(moment: dt.datetime | str) -> int:
    """Epoch microseconds of a time: text without an offset is UTC, a plain datetime is local time as Spark returns it."""
    if isinstance(moment, str):
        moment = dt.datetime.fromisoformat(moment)
        moment = moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)
    return (moment.astimezone(dt.timezone.utc) - EPOCH) // dt.timedelta(microseconds=1)


def saved_cursors(spark: SparkSession, raw: str, source: str, before: str) -> dict[str, int]:
    """The cursor of each entity after all runs earlier than the run ``before``."""
    path = f"{raw}/_cursors/{source}"
    if not _exists(spark, path):
        return {}
    runs = spark.read.schema(CURSORS).parquet(path).where((F.col("run") < before) & F.col("cursor").isNotNull())
    return {r["entity"]: r["cursor"] for r in runs.groupBy("entity").agg(F.max("cursor").alias("cursor")).collect()}


def read_extracted(spark: SparkSession, raw: str, source: str, entity: str) -> DataFrame | None:
    """All rows that complete runs extracted of one table, or None when there are none."""
    path = f"{raw}/_cursors/{source}"
    if not _exists(spark, path):
        return None
    runs = spark.read.schema(CURSORS).parquet(path).where((F.col("entity") == entity) & F.col("folder").isNotNull())
    folders = [f"{raw}/{r['folder']}" for r in runs.select("folder").collect()]
    return spark.read.option("mergeSchema", "true").parquet(*folders) if folders else None


def run_extract(
    spark: SparkSession,
    tables: dict[str, tuple[DataFrame, str]],
    raw: str,
    run: str,
    source: str,
    since: dict[str, dt.datetime | str] | None = None,
    full: bool = False,
    dry_run: bool = False,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Writes what changed in each table; one row per entity: since, rows_extracted, lo, hi and new_cursor.

    ``tables`` gives each entity's rows and the name of their timestamp cursor.
    Rows strictly after the cursor are taken, which is that in ``since`` or else
    the saved one; without either, or with ``full``, all rows are taken, null
    cursors included.  They are written in cursor order, with the columns
    ``_source`` and ``_ingested_at`` added, and counted again before the
    cursors are saved.  A dry run only counts.  ``now`` is the arrival time.
    """
    starts = {} if full else saved_cursors(spark, raw, source, run) | {k: utc_micros(v) for k, v in (since or {}).items() if v}
    now = now or dt.datetime.now(dt.timezone.utc)
    stats, folders = [], []
    for entity, (df, cursor) in tables.items():
        start = starts.get(entity)
        if start is not None:
            df = df.where(F.col(cursor) > F.timestamp_micros(F.lit(start)))
        seen = Observation(f"extract-{entity}-{run}")
        at = F.unix_micros(cursor)
        counts = F.count("*").alias("rows"), F.min(at).alias("lo"), F.max(at).alias("hi")
        if dry_run:
            df.observe(seen, *counts).write.format("noop").mode("overwrite").save()
        else:
            tagged = df.withColumns({"_source": F.lit(source), "_ingested_at": F.lit(now)})
            folders.append((entity, f"source={source}/arrival_date={now.date()}/entity={entity}/run={run}"))
            path = f"{raw}/{folders[-1][1]}"
            sort_by_cursor(tagged, cursor).observe(seen, *counts).write.mode("overwrite").parquet(path)
            if spark.read.schema(tagged.schema).parquet(path).count() != seen.get["rows"]:
                raise RuntimeError(f"extract of {entity}: the rows written are not the rows read")
        found = seen.get
        stats.append((entity, start, found["rows"], found["lo"], found["hi"], start if found["hi"] is None else found["hi"]))
    result = spark.createDataFrame(stats, "entity string, since long, rows_extracted long, lo long, hi long, new_cursor long")
    if not dry_run:
        cursors = result.select("entity", F.col("new_cursor").alias("cursor")).join(spark.createDataFrame(folders, "entity string, folder string"), "entity")
        cursors.coalesce(1).write.mode("overwrite").parquet(f"{raw}/_cursors/{source}/run={run}")
    return result.withColumns({c: F.timestamp_micros(c) for c in ("since", "lo", "hi", "new_cursor")})
