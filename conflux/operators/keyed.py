"""Keyed table maintenance: upserts, insert-if-absent, conformed projections and ordered extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def upsert(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """New keys are inserted; for existing keys the fields the update supplies (non-null) overwrite.

    One full outer join on the keys; a null in the update leaves the stored
    value.  Updates must hold one row per key (use ``latest_per_key`` first).
    """
    cols = [c for c in target.columns if c not in keys]
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in cols], F.lit(True).alias("_in_t"))
    u = updates.select(*keys, *[F.col(c).alias(f"_u_{c}") for c in cols if c in updates.columns])
    j = t.join(u, keys, "full_outer")
    merged = [
        (F.coalesce(F.col(f"_u_{c}"), F.col(f"_t_{c}")) if c in updates.columns else F.col(f"_t_{c}")).alias(c)
        for c in cols
    ]
    return j.select(*keys, *merged)


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose keys the target lacks are added; existing rows win."""
    new = rows.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new.select(*target.columns))


def conform_columns(df: DataFrame, mapping: dict[str, str], schema: T.StructType,
                    tags: dict[str, object] | None = None) -> DataFrame:
    """One projection to a target schema: rename (source names may hold spaces), cast, pad, tag.

    Casts use ``try_cast``: a value that does not fit becomes null instead of
    failing the job.  Target columns with no source become typed nulls.
    """
    by_target = {t: s for s, t in mapping.items()}
    cols = []
    for f in schema.fields:
        src = by_target.get(f.name, f.name if f.name in df.columns else None)
        if src is not None and src in df.columns:
            cols.append(F.col(f"`{src}`").try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    for name, value in (tags or {}).items():
        cols.append(F.lit(value).alias(name))
    return df.select(*cols)


def sort_by_cursor(df: DataFrame, cursor: str, partitions: int | None = None) -> DataFrame:
    """An extract ordered by its change column: range-partitioned, then sorted within partitions.

    Reading the partitions in order gives the global order without pulling
    everything through one task.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionByRange(n, F.col(cursor).asc_nulls_first()).sortWithinPartitions(cursor)


def extract_incremental(df: DataFrame, cursor: str, since: str | None) -> DataFrame:
    """All rows on the first run (``since`` None), else rows whose cursor is strictly after it."""
    if since is None:
        return df
    return df.where(F.col(cursor) > F.lit(since).cast("timestamp"))
