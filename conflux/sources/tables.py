"""Readers for the raw tables, one Parquet dataset per table under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``.

    Only the columns and rows a job goes on to use are read: Catalyst prunes
    the schema and pushes filters into the Parquet scan.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def scan_parquet(spark: SparkSession, path: str, base_path: str | None = None, glob: str | None = None) -> DataFrame:
    """Partitioned Parquet, keeping partition columns when a glob is used.

    ``nanosAsLong`` lets files written with nanosecond timestamps load; such
    columns arrive as longs and are converted by the caller.
    """
    reader = spark.read.option("nanosAsLong", "true")
    if base_path:
        reader = reader.option("basePath", base_path)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def distinct_files(df: DataFrame) -> DataFrame:
    """One row per landed file version: repeated listings of ``(path, modified_at)`` collapse."""
    return df.dropDuplicates(["path", "modified_at"])


def landed(spark: SparkSession, root: str, source: str, formats: list[str] | None = None,
           distinct: bool = True) -> DataFrame:
    """Files one source has dropped, each version once (a rewrite is a new version).

    Collapsing repeated listings moves each file's text through a shuffle.
    Jobs that keep one record per business key anyway (a message id, an
    invoice number) pass ``distinct=False`` and skip that shuffle: repeated
    listings only repeat records that the per-key step collapses.
    """
    df = read_table(spark, root, "landed_files").where(F.col("source") == source)
    if formats:
        df = df.where(F.col("format").isin(formats))
    return distinct_files(df) if distinct else df
