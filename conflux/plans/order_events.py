"""Order lifecycle messages from an at-least-once queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conflux.functions.times import event_ts_format, parse_event_ts
from conflux.plans.payments import first_received
from conflux.session import job
from conflux.sources.feeds import latest_per_key
from conflux.sources.tables import read_table

# How far an event time may run ahead of its arrival before it is distrusted.
CLOCK_SKEW = "INTERVAL 5 MINUTES"

# Status changes an order may make; any other consecutive pair is a violation.
ALLOWED_TRANSITIONS = [
    ("created", "confirmed"), ("created", "cancelled"), ("created", "failed"),
    ("confirmed", "processing"), ("confirmed", "shipped"), ("confirmed", "cancelled"),
    ("processing", "shipped"), ("processing", "cancelled"),
    ("shipped", "delivered"),
    ("delivered", "refunded"),
]


def timed_events(spark: SparkSession, root: str) -> DataFrame:
    """Order events with a trustworthy event time.

    Rows whose time does not parse, or lies more than five minutes after the
    message arrived, are left out.
    """
    events = read_table(spark, root, "order_events").withColumn("event_time", parse_event_ts("event_ts"))
    return events.where(
        F.col("event_time").isNotNull() & (F.col("event_time") <= F.col("received_at") + F.expr(CLOCK_SKEW))
    )


@job
def dedupe_latest(spark: SparkSession, root: str) -> DataFrame:
    """One row per order: its latest event (ties: later arrival, then larger message id).

    ``max_by`` over a total order makes the result independent of input order.
    """
    events = timed_events(spark, root).select(
        "order_id", "message_id", "event_type", "event_time", "order_status", "received_at"
    )
    return latest_per_key(events, ["order_id"], ["event_time", "received_at", "message_id"])


@job
def parse_timestamps(spark: SparkSession, root: str, as_of: str = "2025-12-01T00:00:00Z") -> DataFrame:
    """Mixed-format event times parsed to UTC, with their format and a future flag."""
    events = read_table(spark, root, "order_events")
    t = parse_event_ts("event_ts")
    return events.select(
        "message_id", "received_at", "event_ts", t.alias("event_time"),
        event_ts_format("event_ts").alias("ts_format"),
        (t > F.lit(as_of).cast("timestamp")).alias("is_future"),
    )


@job
def lifecycle_violations(spark: SparkSession, root: str, bucket: str = "day") -> DataFrame:
    """Impossible consecutive status changes per order, such as a cancellation after shipping.

    Runs of equal statuses collapse to their first event.  Ordering happens
    within (order, day) windows; a small per-day table carries the previous
    day's last status and run start forward, so even an order with a very
    long history is spread over many tasks.
    """
    events = timed_events(spark, root).where(F.col("event_type").isNotNull()).select(
        "message_id", "order_id", "event_type", "event_time", "received_at", "is_duplicate"
    )
    once = first_received(events).withColumn("status", F.regexp_extract("event_type", r"^order\.(.*)$", 1))
    once = once.withColumn("_b", F.date_trunc(bucket, "event_time")).withColumn(
        "_k", F.struct("event_time", "received_at", "message_id")
    )
    order = ["event_time", "received_at", "message_id"]
    w = Window.partitionBy("order_id", "_b").orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_day = Window.partitionBy("order_id").orderBy("_b")

    ev = once.withColumn("_prev_in", F.lag("status").over(w)).withColumn("_first_in", F.row_number().over(w) == 1)
    days = ev.groupBy("order_id", "_b").agg(F.max_by("status", "_k").alias("_last_status"))
    days = days.withColumn("_carry_status", F.lag("_last_status").over(by_day)).drop("_last_status")
    ev = ev.join(days, ["order_id", "_b"])
    prev = F.when(F.col("_first_in"), F.col("_carry_status")).otherwise(F.col("_prev_in"))
    ev = ev.withColumn("_prev", prev).withColumn("_change", F.col("_prev").isNull() | (F.col("_prev") != F.col("status")))
    ev = ev.withColumn("_run_in", F.max(F.when(F.col("_change"), F.col("_k"))).over(running))

    changes_per_day = ev.groupBy("order_id", "_b").agg(F.max(F.when(F.col("_change"), F.col("_k"))).alias("_last_run"))
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    changes_per_day = changes_per_day.withColumn("_carry_run", F.max("_last_run").over(earlier)).drop("_last_run")
    ev = ev.join(changes_per_day, ["order_id", "_b"])
    run_start = F.coalesce(F.col("_run_in"), F.col("_carry_run"))
    ev = ev.withColumn("_run", run_start).withColumn(
        "_prev_run", F.when(F.col("_first_in"), F.col("_carry_run")).otherwise(F.lag("_run").over(w))
    )
    pairs = ev.where(F.col("_change") & F.col("_prev").isNotNull()).select(
        "order_id",
        F.col("_prev").alias("from_status"),
        F.col("status").alias("to_status"),
        F.col("_prev_run.event_time").alias("from_time"),
        F.col("event_time").alias("to_time"),
        F.col("message_id").alias("to_message_id"),
    )
    allowed = [f"{a}>{b}" for a, b in ALLOWED_TRANSITIONS]
    return pairs.where(~F.concat_ws(">", "from_status", "to_status").isin(allowed))


@job
def pack_envelopes(spark: SparkSession, root: str, max_records: int = 1000) -> DataFrame:
    """Order events grouped into hourly envelopes of at most ``max_records`` ordered records.

    Each event's position within its hour is its position within its second
    plus the number of events in the hour's earlier seconds, taken from a
    per-second count table (at most 3,600 rows an hour).  So a busy hour is
    numbered by many tasks, not one; each envelope, bounded by
    ``max_records``, is then collected and sorted.
    """
    events = timed_events(spark, root).select(
        "message_id", "event_type", "order_id", "event_time", "received_at", "is_duplicate"
    )
    once = first_received(events).withColumn("hour", F.date_trunc("hour", "event_time")).withColumn(
        "_sec", F.date_trunc("second", "event_time")
    )
    within = Window.partitionBy("hour", "_sec").orderBy("event_time", "message_id")
    numbered = once.withColumn("_pos", F.row_number().over(within))
    per_second = once.groupBy("hour", "_sec").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("hour").orderBy("_sec").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_second.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    numbered = numbered.join(offsets, ["hour", "_sec"])
    position = F.col("_before") + F.col("_pos")
    numbered = numbered.withColumn("seq", ((position - 1) / max_records).cast("int") + 1)
    record = F.struct("message_id", "event_type", "order_id", "event_time")
    packed = numbered.groupBy("hour", "seq").agg(
        F.sort_array(F.collect_list(F.struct("event_time", "message_id", record.alias("rec")))).alias("_sorted")
    )
    return packed.select(
        "hour", "seq", F.size("_sorted").cast("long").alias("count"),
        F.transform("_sorted", lambda x: x["rec"]).alias("records"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB) used by the tests

_EVENT_TIME_SQL = r"""(case when regexp_full_match(event_ts, '[0-9]+') then epoch_ms(try_cast(event_ts as bigint))::timestamptz
      when regexp_full_match(event_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})')
      then try_cast(event_ts as timestamptz) end)"""

_TIMED_SQL = f"""
select * from (select *, {_EVENT_TIME_SQL} as event_time from order_events)
where event_time is not null and event_time <= received_at + interval 5 minute
"""

DEDUPE_LATEST_SQL = f"""
select order_id, message_id, event_type, event_time, order_status, received_at from (
  select *, row_number() over (partition by order_id order by event_time desc, received_at desc, message_id desc) as rn
  from ({_TIMED_SQL})) where rn = 1
"""

PARSE_TIMESTAMPS_SQL = rf"""
select message_id, received_at, event_ts, {_EVENT_TIME_SQL} as event_time,
       case when regexp_full_match(event_ts, '[0-9]+') then 'epoch_ms'
            when {_EVENT_TIME_SQL} is not null then 'iso' else 'invalid' end as ts_format,
       {_EVENT_TIME_SQL} > timestamptz '2025-12-01 00:00:00+00' as is_future
from order_events
"""

LIFECYCLE_VIOLATIONS_SQL = f"""
with once as (select * from (select *, row_number() over (partition by message_id order by received_at, is_duplicate) as rn
                             from ({_TIMED_SQL}) where event_type is not null) where rn = 1),
     s as (select order_id, message_id, event_time, received_at, regexp_extract(event_type, '^order\\.(.*)$', 1) as status from once),
     r as (select *, lag(status) over (partition by order_id order by event_time, received_at, message_id) as prev from s),
     k as (select * from r where prev is null or prev <> status),
     p as (select order_id,
                  lag(status) over w as from_status, status as to_status,
                  lag(event_time) over w as from_time, event_time as to_time, message_id as to_message_id
           from k window w as (partition by order_id order by event_time, received_at, message_id))
select * from p where from_status is not null and from_status || '>' || to_status not in
  ('created>confirmed', 'created>cancelled', 'created>failed', 'confirmed>processing', 'confirmed>shipped',
   'confirmed>cancelled', 'processing>shipped', 'processing>cancelled', 'shipped>delivered', 'delivered>refunded')
"""

STREAM_ORDER_EVENTS_SQL = f"""
select message_id, event_type, event_time, order_id, customer_id, order_status, amount_pence, currency, received_at from (
  select *, row_number() over (partition by message_id order by received_at, is_duplicate) as rn
  from (select *, {_EVENT_TIME_SQL} as event_time from order_events)
  where message_id is not null and order_id is not null and event_type is not null and event_time is not null
    and event_time <= received_at + interval 5 minute) where rn = 1
"""

PACK_ENVELOPES_SQL = f"""
with once as (select * from (select *, row_number() over (partition by message_id order by received_at, is_duplicate) as rn
                             from ({_TIMED_SQL})) where rn = 1),
     n as (select *, date_trunc('hour', event_time) as hour,
                  row_number() over (partition by date_trunc('hour', event_time) order by event_time, message_id) as pos
           from once)
select hour, ((pos - 1) // 1000 + 1)::int as seq, count(*) as count,
       list({{'message_id': message_id, 'event_type': event_type, 'order_id': order_id, 'event_time': event_time}}
            order by event_time, message_id) as records
from n group by hour, seq
"""

STREAM_OVERDUE_ORDERS_SQL = f"""
with e as (select * from ({_TIMED_SQL})),
     o as (select order_id, min(event_time) filter (where event_type = 'order.confirmed') as confirmed_at,
                  min(event_time) filter (where event_type in ('order.shipped', 'order.delivered', 'order.cancelled', 'order.refunded', 'order.failed')) as closed_at
           from e where order_id is not null group by order_id)
select order_id, confirmed_at, confirmed_at + interval 48 hour as due_at, closed_at from o
where confirmed_at + interval 48 hour <= (select max(event_time) from e) and (closed_at is null or closed_at > confirmed_at + interval 48 hour)
"""
