"""As-of join: for each left row, the latest right row of the same key at or before its time.

Both sides are unioned and ordered by time within (key, hour); a
running ``last(..., ignorenulls)`` hands every left row the latest right
row seen so far in its bucket.  A small per-bucket table carries the last
right row of earlier buckets forward.  Work is linear in the rows, with no
pairing of rows, and a hot key is spread over its hours instead of
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_time: str,
    right_time: str,
    max_gap_seconds: int,
    inclusive: bool,
    right_tiebreak: str,
    bucket_seconds: int = 3_600,
) -> DataFrame:
    """Left rows with ``match``: a struct of the right row's columns, or null.

    A right row qualifies when its time is before the left row's time (or
    equal, with ``inclusive``) and at most ``max_gap_seconds`` earlier.
    Among right rows with the same time, the smallest ``right_tiebreak``
    wins.  Rows with a null key or time never match.
    """
    lt = F.unix_micros(F.col(left_time))
    rt = F.unix_micros(F.col(right_time))
    left_cols = [c for c in left.columns]
    right_cols = [c for c in right.columns]
    # At equal times, right rows sort before left rows when equality counts.
    l_side, r_side = (1, 0) if inclusive else (0, 1)
    tb_type = right.schema[right_tiebreak].dataType
    lrows = left.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], lt.alias("_t"), F.lit(l_side).alias("_side"),
        F.struct(*left_cols).alias("_l"), F.lit(None).cast(tb_type).alias("_tb"),
    )
    rrows = right.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], rt.alias("_t"), F.lit(r_side).alias("_side"),
        F.col(right_tiebreak).alias("_tb"),
        F.struct(*right_cols, rt.alias("_rt")).alias("_r"),
    )
    kcols = [f"_k_{k}" for k in keys]
    both = lrows.withColumn("_r", F.lit(None).cast(rrows.schema["_r"].dataType)).unionByName(
        rrows.withColumn("_l", F.lit(None).cast(lrows.schema["_l"].dataType))
    )
    usable = F.col("_t").isNotNull()
    for k in kcols:
        usable = usable & F.col(k).isNotNull()
    both = both.where(usable).withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_seconds * 1_000_000)).cast("long"))

    order = [F.col("_t"), F.col("_side"), F.col("_tb").desc_nulls_first()]
    running = Window.partitionBy(*kcols, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*kcols, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    both = both.withColumn("_in", F.last("_r", ignorenulls=True).over(running)).withColumn(
        "_bucket_last", F.last("_r", ignorenulls=True).over(whole)
    )
    buckets = both.groupBy(*kcols, "_b").agg(F.first("_bucket_last", ignorenulls=True).alias("_bucket_last"))
    earlier = Window.partitionBy(*kcols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_carry", F.last("_bucket_last", ignorenulls=True).over(earlier)).drop("_bucket_last")
    lefts = both.where(F.col("_l").isNotNull()).select(*kcols, "_b", "_t", "_l", "_in")
    j = lefts.join(buckets, [*kcols, "_b"], "left")
    cand = F.coalesce(F.col("_in"), F.col("_carry"))
    ok = cand.isNotNull() & ((F.col("_t") - cand["_rt"]) <= F.lit(max_gap_seconds * 1_000_000))
    matched = j.select("_l.*", F.when(ok, cand).alias("match"))
    # Left rows with a null key or time take no part but stay in the result.
    unusable = lrows.where(~usable).select("_l.*", F.lit(None).cast(rrows.schema["_r"].dataType).alias("match"))
    return matched.unionByName(unusable)
