"""Aligns the tokens of two tokenizers and counts which of their ids stand for the same text.

Both token lists of a document cover the same bytes.  Each list becomes a
dictionary from the byte offset at which a token ends to its place.  The
offsets in both dictionaries, sorted, cut the lists into the smallest groups
that spell the same bytes, and within a group all tokens that overlap are
linked.

The corpus-wide count of a pair of ids is the number of documents that link it.
Pairs in more than a millionth of all (document, pair) entries can number a
million at most; their counts are sent to every task.  The others are rare by
definition and are joined over a shuffle.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conflux.llm.texts import map_texts, read_table
from conflux.session import save_and_read

#: Most pairs whose counts are sent to every task.
FREQUENT = 1_000_000
#: How a byte-level vocabulary splits a text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Gives the ids of each text, and the bytes of every id.
Tokenizer = tuple[Callable[[list[str]], list[list[int]]], list[bytes]]


def byte_level(path: str) -> Tokenizer:
    """A byte-level tokenizer from its file of base64 entries and ranks; a space is put before each text."""
    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(entry): int(rank) for entry, rank in map(bytes.split, f)}
    encoding = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    spelled = [b""] * (max(ranks.values()) + 1)
    for entry, rank in ranks.items():
        spelled[rank] = entry
    return lambda texts: [encoding.encode_ordinary(f" {t}") for t in texts], spelled


def pieces(path: str) -> Tokenizer:
    """A sentence-piece tokenizer, which itself puts a space before each text."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)

    def spell(i: int) -> bytes:
        piece = model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()

    return lambda texts: model.encode(texts, num_threads=1), [spell(i) for i in range(model.get_piece_size())]


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[list[int], list[int]]:
    """The places in both lists after which a group ends."""
    at_a = dict(zip(ends_a.tolist(), range(len(ends_a))))
    at_b = dict(zip(ends_b.tolist(), range(len(ends_b))))
    common = sorted(at_a.keys() & at_b.keys())
    return list(map(at_a.__getitem__, common)), list(map(at_b.__getitem__, common))


def links(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all pairs of tokens that overlap: between two neighbouring ends of either list lies one pair."""
    ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
    ends = ends[np.append(ends[1:] > ends[:-1], True)]
    return np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)


class Aligner:
    """Aligns texts under two tokenizers."""

    def __init__(self, a: Tokenizer, b: Tokenizer):
        self.encode, self.spelled = (a[0], b[0]), (a[1], b[1])
        self.sizes = [np.array([len(s) for s in side]) for side in self.spelled]
        # An id followed by what may stand after it in the text of the groups.
        self.names = [[np.array([f"{i}{mark}" for i in range(len(side))], dtype=object) for mark in (",", last)] for side, last in zip(self.spelled, "|;", strict=True)]

    def described(self, ids: list[np.ndarray], cuts: list[np.ndarray]) -> str:
        """The groups as text: ids of the first list, a bar, ids of the second; groups parted by semicolons."""
        out = np.empty(len(ids[0]) + len(ids[1]), dtype=object)
        for side in (0, 1):
            last = np.zeros(len(ids[side]), dtype=bool)
            last[cuts[side]] = True
            names = np.where(last, self.names[side][1][ids[side]], self.names[side][0][ids[side]])
            # Before a token stand all of its own list before it, and whole groups of the other list.
            group = np.cumsum(last) - last
            starts = np.concatenate([[0], cuts[1 - side] + 1])
            out[np.arange(len(names)) + starts[group + side]] = names
        return "".join(out)[:-1]

    def __call__(self, texts: list[str]) -> list[list]:
        out: list[list] = [[] for _ in range(7)]
        for text, *lists in zip(texts, self.encode[0](texts), self.encode[1](texts), strict=True):
            whole = f" {text}".encode()
            if not text or any(b"".join(map(side.__getitem__, ids)) != whole for side, ids in zip(self.spelled, lists, strict=True)):
                row = 0, 0, 0, 0, "", b"", b""
            else:
                ids = [np.array(x) for x in lists]
                ends = [np.cumsum(size[i]) for size, i in zip(self.sizes, ids, strict=True)]
                cuts = [np.array(c) for c in common_ends(*ends)]
                at_a, at_b = links(*ends)
                pairs, times = np.unique(ids[0][at_a] * len(self.spelled[1]) + ids[1][at_b], return_counts=True)
                text_sha = sha256(self.described(ids, cuts).encode()).hexdigest()
                row = len(ids[0]), len(ids[1]), len(cuts[0]), len(at_a), text_sha, pairs.astype("<i8").tobytes(), times.astype("<i4").tobytes()
            for column, value in zip(out, row, strict=True):
                column.append(value)
        return out


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype="<i8")
        found, docs = np.unique(pairs, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(docs.astype(np.int64))], names=["pair", "docs"])


def align(
    df: DataFrame, a: Callable[[], Tokenizer], b: Callable[[], Tokenizer], b_size: int, text_col: str = "text", id_col: str = "doc_id", frequent: int = FREQUENT
) -> DataFrame:
    """``doc_id``, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256 for every row.

    ``a`` and ``b`` make the tokenizers in a task, and ``b_size`` is the size of
    the second vocabulary.  ``n_best`` counts the links whose pair has the
    highest count of its first id, ties included, and ``count_sum`` adds up the
    counts of all links.  A text that is null or empty, or that a tokenizer
    does not spell byte for byte, has no tokens: zeros and an empty digest.
    Repeated rows count as so many documents.
    """
    added = T.StructType()
    for name in ("n_a", "n_b", "n_groups", "n_links"):
        added = added.add(name, "long")
    added = added.add("groups_sha256", "string").add("pairs", "binary").add("times", "binary")
    docs = df.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    docs = save_and_read(map_texts(docs, "text", lambda: Aligner(a(), b()), added, ("row", "id")), "aligned")

    counts = docs.select("pairs").mapInArrow(_count_pairs, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))
    counts = save_and_read(counts, "pair-counts")
    first = F.expr(f"pair div {b_size}").alias("first")
    most = counts.groupBy(first).agg(F.max("docs").alias("most"))
    counts = counts.withColumn("first", first).join(most, "first").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))
    counts = save_and_read(counts, "pair-counts")
    least = (counts.agg(F.sum("docs")).first()[0] or 0) / frequent
    table = counts.filter(F.col("docs") > least).toArrow().sort_by("pair")
    shared = df.sparkSession.sparkContext.broadcast([table.column(c).to_numpy() for c in ("pair", "docs", "best")])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, best = shared.value
        for batch in batches:
            sums: list[list] = [[], [], [], []]
            for pairs, times in zip(batch.column(1), batch.column(2), strict=True):
                pairs, times = np.frombuffer(pairs.as_py(), dtype="<i8"), np.frombuffer(times.as_py(), dtype="<i4")
                at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
                has = known[at] == pairs if len(known) else np.zeros(len(pairs), dtype=bool)
                at, own = at[has], times[has].astype(np.int64)
                for column, value in zip(sums, (int(own @ counts[at]), int(own @ best[at].astype(np.int64)), pairs[~has], times[~has]), strict=True):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(s, t) for s, t in zip(sums, arrow, strict=True))], names=names)

    names = ["row", "count_sum", "n_best", "pairs", "times"]
    arrow = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32())]
    known = docs.select("row", "pairs", "times").mapInArrow(add_up, "row long, count_sum long, n_best long, pairs array<long>, times array<int>")
    known = save_and_read(known, "pair-sums")
    rare = known.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("own")).select("row", "own.pairs", "own.times")
    rare = rare.join(counts.filter(F.col("docs") <= least), F.col("pairs") == F.col("pair"))
    rare = rare.select("row", (F.col("times") * F.col("docs")).alias("count_sum"), (F.col("times") * F.col("best").cast("long")).alias("n_best"))
    sums = known.select("row", "count_sum", "n_best").unionByName(rare).groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    return docs.join(sums, "row").select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def align_documents(spark: SparkSession, root: str, vocabularies: str | None = None) -> DataFrame:
    """Byte-level tokens against sentence pieces over all documents; ``vocabularies`` is the folder of both files."""
    folder = vocabularies or os.environ["TOKENIZER_DIR"]
    a = partial(byte_level, os.path.join(folder, "byte_bpe_50k.tiktoken"))
    b = partial(pieces, os.path.join(folder, "piece_bpe_32k.model"))
    return align(read_table(spark, root, "documents"), a, b, len(b()[1]))
