"""Ordered histories whose keys may be of any length.

A window over a key alone puts its whole history into one task.  Here the work
for each row happens within (key, bucket), where a bucket is a stretch of the
ordering column.  What a row needs from outside its bucket is carried over in a
table with one row for each key and bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def versions(changes: DataFrame, key: str, order: str, at: str, state: list[str], deleted: str, span: int) -> DataFrame:
    """Versions of each key: ``key``, ``version``, the ``state`` columns, ``valid_from`` and ``valid_to``.

    Each change has a distinct whole number ``order`` within its key, a time
    ``at`` and either the ``state`` from then on or the flag ``deleted``.  A
    change that leaves the state as it was opens no version.  ``span`` is how
    many orders a bucket covers.
    """
    rows = changes.select(key, order, at, F.when(~F.col(deleted), F.struct(*state)).alias("_state"), F.floor(F.col(order) / span).alias("_b"))
    inside = Window.partitionBy(key, "_b").orderBy(order)
    across = Window.partitionBy(key).orderBy("_b")

    # The state before each change; null where there is none.
    last = rows.groupBy(key, "_b").agg(F.max_by(F.struct("_state"), order).alias("_last"))
    last = last.select(key, "_b", F.lag("_last").over(across).alias("_carried"))
    rows = rows.withColumn("_before", F.lag(F.struct("_state")).over(inside)).join(last, [key, "_b"])
    before = F.coalesce("_before", "_carried")["_state"]

    # Only changes that open or end a version matter from here on.
    edges = rows.where(~F.col("_state").eqNullSafe(before)).withColumn("_opens", F.col("_state").isNotNull().cast("int"))
    sums = edges.groupBy(key, "_b").agg(F.sum("_opens").alias("_n"), F.min_by(at, order).alias("_first"))
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(key, "_b", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"), F.lead("_first").over(across).alias("_next"))
    edges = edges.withColumns({
        "_own": F.sum("_opens").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "_until": F.lead(at).over(inside),
    })
    found = edges.join(sums, [key, "_b"]).where(F.col("_state").isNotNull())
    return found.select(
        key, (F.col("_own") + F.col("_offset")).cast("int").alias("version"), "_state.*",
        F.col(at).alias("valid_from"), F.coalesce("_until", "_next").alias("valid_to"),
    )


def with_rows_before(df: DataFrame, key: str, order: list[str], bucket: Column, n: int, value: str) -> DataFrame:
    """Adds ``before``: up to ``n`` values of ``value`` from the rows just before each row of the same key, oldest first.

    ``bucket`` must not fall as ``order`` rises.  Every bucket with rows hands
    its last ``n`` values on; as each has one at least, the ``n`` buckets before
    a bucket are enough.
    """
    rows = df.withColumn("_b", bucket)
    inside = Window.partitionBy(key, "_b").orderBy(*order)
    back = F.row_number().over(Window.partitionBy(key, "_b").orderBy(*(F.desc(c) for c in order)))
    tails = rows.select(key, "_b", value, *order, back.alias("_back")).where(F.col("_back") <= n)
    tails = tails.groupBy(key, "_b").agg(F.sort_array(F.collect_list(F.struct(F.col("_back").alias("back"), F.col(value).alias("value"))), asc=False).alias("_tail"))
    across = Window.partitionBy(key).orderBy("_b").rowsBetween(-n, -1)
    tails = tails.select(key, "_b", F.flatten(F.collect_list(F.transform("_tail", lambda r: r["value"])).over(across)).alias("_carried"))
    rows = rows.withColumn("_own", F.collect_list(value).over(inside.rowsBetween(-n, -1)))
    every = F.concat("_carried", "_own")
    last = F.slice(every, F.greatest(F.size(every) - n, F.lit(0)) + 1, n)
    return rows.join(tails, [key, "_b"]).withColumn("before", last).drop("_b", "_carried", "_own")
