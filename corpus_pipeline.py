"""Prepares a corpus of documents for training: filter, clean, deduplicate, decontaminate, encode.

``STAGES`` names the steps in order.  Each takes the session, the documents
that the step before left, and the folder of the corpus tables (labels and
benchmark).  All but the last return the columns of documents, whatever further
columns those have and whatever their names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux.llm import byte_pairs, contamination, line_duplicates, near_duplicates, toxicity
from conflux.llm.texts import read_table
from conflux.session import save_and_read


def _numbered(docs: DataFrame) -> tuple[DataFrame, str, str]:
    """The documents under numbered column names, which no result of an operator can clash with; the names of id and text."""
    at = docs.columns.index
    return docs.toDF(*(f"column_{i}" for i in range(len(docs.columns)))), f"column_{at('doc_id')}", f"column_{at('text')}"


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject.

    Texts without words, null ones included, are never rejected.  Repeated rows
    are all kept or all dropped, and without labels nothing is dropped.
    """
    model = toxicity.fit(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    own, _, text = _numbered(docs)
    kept = toxicity.score_toxicity(own, model, text, keep=tuple(own.columns)).filter("predicted = 0")
    return kept.select(*own.columns).toDF(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without repeated lines; those left with no text at all are dropped, as they only held copies.

    Null texts and rows with a null id stay as they are, and repeated rows keep
    the same lines.
    """
    own, doc_id, text = _numbered(docs)
    cleaned = line_duplicates.remove_repeated_lines(own, text, doc_id)
    left = cleaned.filter((F.col("lines_removed") == 0) | F.col(text).rlike(r"\S"))
    return left.select(*own.columns).toDF(*docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id.

    Texts without words and rows with a null id are in no group and stay.
    Repeated rows share an id and stay together.
    """
    copies = near_duplicates.duplicate_groups(docs).filter("not kept").select(F.col("doc_id").alias("copy")).distinct()
    return docs.join(save_and_read(copies, "copies"), F.col("doc_id") == F.col("copy"), "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text; those without words stay."""
    own, _, text = _numbered(docs)
    found = contamination.find_benchmark(own, read_table(spark, root, "benchmark"), text, keep=tuple(own.columns))
    return found.filter("not contaminated").select(*own.columns).toDF(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and the digests that a decoder must reproduce; a null text has no tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return byte_pairs.round_trip(docs, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents under ``root``, writing each result before the next stage reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = save_and_read(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
