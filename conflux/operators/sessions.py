"""Inactivity-gap sessions that stay balanced when one user dominates.

A plain ``lag`` over a window per user puts every event of a user into one
task; a monitoring bot holding a tenth of all events would then decide the
job's run time.  Here each user's timeline is cut into time buckets, and the
work per event happens in windows over (user, bucket).  Only per-bucket
summaries, one row per user and bucket, are ordered per user to carry the
previous event time and the current session start across bucket edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assign_sessions(
    events: DataFrame,
    user: str,
    t_micros: str,
    gap_seconds: int = 1800,
    bucket_seconds: int = 3600,
    distinct_rows: bool = False,
) -> DataFrame:
    """Adds ``session_start`` (epoch microseconds) to every event.

    An event starts a new session when its gap to the user's previous event
    is more than ``gap_seconds`` (a gap of exactly that much does not).
    ``distinct_rows`` drops exact repeated rows first; the events are then
    hash-partitioned once by (user, bucket), and both the deduplication and
    the windows reuse that partitioning instead of shuffling twice.
    """
    gap = gap_seconds * 1_000_000
    bucket = F.floor(F.col(t_micros) / F.lit(bucket_seconds * 1_000_000)).cast("long")
    ev = events.withColumn("_b", bucket)
    if distinct_rows:
        ev = ev.repartition(user, "_b").dropDuplicates()
    w_in = Window.partitionBy(user, "_b").orderBy(t_micros)
    ev = ev.withColumn("_prev", F.lag(t_micros).over(w_in))

    per_bucket = ev.groupBy(user, "_b").agg(F.max(t_micros).alias("_bmax"))
    w_b = Window.partitionBy(user).orderBy("_b")
    per_bucket = per_bucket.withColumn("_carry_prev", F.lag("_bmax").over(w_b))
    ev = ev.join(per_bucket.select(user, "_b", "_carry_prev"), [user, "_b"])

    prev = F.coalesce(F.col("_prev"), F.col("_carry_prev"))
    is_start = prev.isNull() | ((F.col(t_micros) - prev) > F.lit(gap))
    ev = ev.withColumn("_start", F.when(is_start, F.col(t_micros)))
    # A range frame takes in every event with the same time, so events that
    # tie on time share one session whatever order the sort gave them.
    running = Window.partitionBy(user, "_b").orderBy(t_micros).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.withColumn("_in_start", F.max("_start").over(running))

    starts = ev.groupBy(user, "_b").agg(F.max("_start").alias("_bstart"))
    earlier = Window.partitionBy(user).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_carry_start", F.max("_bstart").over(earlier))
    ev = ev.join(starts.select(user, "_b", "_carry_start"), [user, "_b"])
    return ev.withColumn("session_start", F.coalesce("_in_start", "_carry_start")).drop(
        "_b", "_prev", "_carry_prev", "_start", "_in_start", "_carry_start"
    )
