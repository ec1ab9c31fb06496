"""Data-quality operators: rule checks, quarantine splits and rejection rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conflux.functions.keys import normalize_sku


def reasons_column(rules: list[tuple[str, Column]]) -> Column:
    """Every reason whose predicate holds, in rule order (empty array when none)."""
    return F.array_compact(F.array(*[F.when(pred, F.lit(name)) for name, pred in rules]))


def order_line_rules() -> list[tuple[str, Column]]:
    """Why an order line cannot be used downstream, in reporting order."""
    qty = F.col("quantity")
    price = F.col("unit_price_pence")
    return [
        ("missing_order", F.col("order_id").isNull()),
        ("bad_sku", normalize_sku("product_sku").isNull()),
        ("bad_quantity", qty.isNull() | (qty <= 0) | (qty >= 999)),
        ("bad_price", price.isNull() | (price <= 0) | (price >= 999_999_999)),
    ]


def with_reasons(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Adds ``reasons`` and ``is_good``; no row is removed."""
    return df.withColumn("reasons", reasons_column(rules)).withColumn("is_good", F.size("reasons") == 0)


def split_quarantine(df: DataFrame, rules: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """Good rows and rejected rows (with every reason); together exactly the input."""
    tagged = with_reasons(df, rules)
    return tagged.where(F.col("is_good")), tagged.where(~F.col("is_good"))


def split_table(tagged: DataFrame, flag: str, path: str) -> DataFrame:
    """Writes good and rejected rows to folders of their own in one pass, and reads both back.

    Rejected rows get the time in ``quarantined_at``.
    """
    stamped = tagged.withColumn("quarantined_at", F.when(~F.col(flag), F.current_timestamp()))
    stamped.write.mode("overwrite").partitionBy(flag).parquet(path)
    schema = stamped.schema
    return tagged.sparkSession.read.schema(schema).parquet(path)


def rejection_rate(tagged: DataFrame, by: list[Column | str], threshold: float, places: int = 6) -> DataFrame:
    """Rows, rejected rows and their rate per group, with an alert above ``threshold``."""
    out = tagged.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("is_good")).alias("rejected"),
    )
    rate = F.round(F.col("rejected") / F.col("rows"), places)
    return out.withColumn("rejection_rate", rate).withColumn("alert", F.col("rejection_rate") > F.lit(threshold))


def rule_counts(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per rule: rows checked and violations, from a single aggregate pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(pred).alias(f"_r{i}") for i, (_, pred) in enumerate(rules)]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{name}', _r{i}" for i, (name, _) in enumerate(rules))
    return wide.selectExpr("_rows as rows_checked", f"stack({len(rules)}, {pairs}) as (rule, violations)").select(
        "rule", "rows_checked", "violations"
    )


def uniqueness_violations(df: DataFrame, key: str, rule: str) -> DataFrame:
    """Rows whose key occurs more than once, counted after a per-key aggregate."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.lit(rule).alias("rule"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows_checked"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("violations"),
    )
