"""Accepts or rejects URLs: by rules where one fits, else by character language models.

Two variable-order Markov models are counted over all URLs that a rule decides,
one over the allowed and one over the blocked.  A URL without a rule is
blocked when the blocked model explains it better: the difference of the two
log-likelihoods per character is compared with a threshold calibrated on a
fifth of the ruled URLs, which the counts leave out.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conflux.llm.texts import map_texts, read_table

#: Host, path and verdict; a rule fits its host and all subdomains where the path starts with the rule's.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
ORDER = 5
#: N-gram counts share this many cells, which bounds the model whatever the number of URLs.
CELLS = 1 << 19
#: Weight of the shorter context in the smoothed probability of the next character.
SMOOTHING = 4.0
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of the URL column; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    return F.translate(host, UPPER, LOWER), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null where none does."""
    name = verdict = F.lit(None).cast("string")
    for rule_host, rule_path, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name = F.when(fits, rule_host + rule_path).otherwise(name)
        verdict = F.when(fits, says).otherwise(verdict)
    return name, verdict


def count_characters(urls: DataFrame) -> np.ndarray:
    """Counts of all character n-grams up to ``ORDER`` in column ``url``: row 0 for allowed, row 1 for blocked."""
    end = F.explode(F.sequence(F.lit(1), F.length("url"))).alias("end")
    size = F.explode(F.sequence(F.lit(1), F.least(F.col("end"), F.lit(ORDER)))).alias("size")
    grams = urls.filter(F.length("url") > 0).select("blocked", "url", end).select("*", size)
    cell = F.crc32(F.expr("substring(url, end - size + 1, size)").cast("binary")) % CELLS
    counts = np.zeros((2, CELLS))
    for row in grams.groupBy("blocked", cell.alias("cell")).count().toLocalIterator():
        counts[int(row["blocked"]), row["cell"]] = row["count"]
    return counts


def count_length(urls: DataFrame) -> np.ndarray:
    """Characters of allowed and of blocked URLs."""
    totals = np.zeros(2)
    for row in urls.groupBy("blocked").agg(F.sum(F.length("url")).alias("n")).collect():
        totals[int(row["blocked"])] = row["n"] or 0
    return totals


def likelihood_difference(url: str, counts: np.ndarray, totals: np.ndarray) -> float:
    """Log-likelihood per character under the blocked model less that under the allowed one."""
    if not url:
        return 0.0
    cells = [
        [zlib.crc32(url[max(0, end - size) : end].encode("utf-8", "replace")) % CELLS for size in range(ORDER + 1)]
        for end in range(len(url) + 1)
    ]
    at = np.array(cells)
    p = np.full((2, len(url)), 1 / 256)
    for size in range(1, ORDER + 1):
        fits = np.arange(1, len(url) + 1) >= size
        seen = counts[:, at[1:, size]]
        context = counts[:, at[:-1, size - 1]] if size > 1 else totals[:, None]
        p = np.where(fits, (seen + SMOOTHING * p) / (np.maximum(context, seen) + SMOOTHING), p)
    return float((np.log(p[1]) - np.log(p[0])).mean())


def calibrate(scored: DataFrame) -> float:
    """The threshold on ``difference`` that separates ``blocked`` from allowed URLs best (balanced accuracy)."""
    rows = scored.groupBy(F.round("difference", 2).alias("cut"), "blocked").count().collect()
    cuts = sorted({r["cut"] for r in rows})
    total = [sum(r["count"] for r in rows if r["blocked"] == k) for k in (False, True)]
    if not all(total):
        return 0.0 if total[1] == total[0] else float("inf") if total[0] else float("-inf")
    of = {(r["cut"], r["blocked"]): r["count"] for r in rows}
    best, threshold, allowed, blocked = 0.0, 0.0, 0, total[1]
    for cut, following in zip(cuts, [*cuts[1:], cuts[-1] + 0.01], strict=True):
        allowed += of.get((cut, False), 0)
        blocked -= of.get((cut, True), 0)
        right = allowed / total[0] + blocked / total[1]
        if right > best:
            best, threshold = right, (cut + following) / 2
    return threshold


def judge_urls(df: DataFrame, url_col: str = "url", keep: tuple[str, ...] = ("page_id",), rules=RULES) -> DataFrame:
    """``keep``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``difference`` for every row.

    ``difference`` is the model's score, also where a rule decides.  A null or
    empty URL scores 0.  Without ruled URLs of both kinds every URL gets the
    verdict of the kind there is, or allow.
    """
    host, path = url_parts(url_col)
    kept = [F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)]
    parts = df.select(*kept, F.coalesce(F.col(url_col), F.lit("")).alias("whole"), host.alias("host"), path.alias("path"))
    rule, ruling = fitting_rule(F.col("host"), F.col("path"), rules)
    modelled = F.when(F.col("host") == "", F.col("whole")).otherwise(F.concat("host", "path"))
    parts = parts.withColumns({"rule": rule, "ruling": ruling, "url": modelled})
    ruled = parts.filter("ruling is not null").select((F.col("ruling") == "block").alias("blocked"), "url")
    aside = F.crc32(F.col("url").cast("binary")) % 5 == 0
    counts = count_characters(ruled.filter(~aside))
    totals = count_length(ruled.filter(~aside))
    model = df.sparkSession.sparkContext.broadcast((counts, totals))

    def make():
        return lambda urls: [[likelihood_difference(u, *model.value) for u in urls]]

    added = T.StructType().add("difference", "double")
    threshold = calibrate(map_texts(ruled.filter(aside), "url", make, added, ("blocked",)))
    blocked = F.when(F.col("difference") > threshold, "block").otherwise("allow")
    columns = [c for c in parts.columns if c.startswith("kept_")]
    return map_texts(parts, "url", make, added, (*columns, "host", "path", "rule", "ruling")).select(
        *(F.col(f"kept_{i}").alias(c) for i, c in enumerate(keep)),
        "host",
        "path",
        "rule",
        F.coalesce("ruling", blocked).alias("verdict"),
        "difference",
    )


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(read_table(spark, root, "pages"))
