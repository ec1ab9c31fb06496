"""Removes passages that repeat across a corpus, by parsing documents relative to the texts before them.

A passage repeats when a window of 20 consecutive words also starts earlier: in
a document with a smaller id, or further up in the same one.  Exactly the words
inside such windows are removed.

* *Index.*  The reference is the whole corpus, indexed by blocks of 11 words.
  Of the ten blocks in a window the one with the smallest hash is posted, so
  equal windows have posted the same block at the same place, and only about
  every fifth block is.  The index keeps where a block occurs first.
* *Parse.*  A document is read from block to block.  A factor begins at a block
  that an earlier document has and goes on, greedily, as long as the next posted
  block continues the same text there.  Posted blocks in a shared passage touch
  or overlap, so a factor is a copy word for word, and the windows inside factors
  of 20 words and more repeat.
* *Boundaries.*  A window that holds a shared block and lies in no factor, as at
  the edges of one, may still occur in a third document.  These windows are
  looked up whole, by 96 bits of two independent hashes.  The first occurrence of
  a window is in no factor, so nothing is missed.

A block or window is sent once for each document, whatever it repeats inside it,
and counted before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from conflux.llm.texts import map_texts, read_table
from conflux.session import save_and_read

#: Words of a window that may not repeat, and of an indexed block.  A block must be longer than half a window.
WINDOW, BLOCK = 20, 11
#: Odd multipliers of the rolling hashes, and their inverses modulo 2^64.
BASES = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)]
INVERSES = [np.uint64(pow(int(b), -1, 1 << 64)) for b in BASES]
LONGS, INTS = T.ArrayType(T.LongType()), T.ArrayType(T.IntegerType())


def split_words(text: str | None) -> list[bytes]:
    """What stands between ASCII white space."""
    return (text or "").encode("utf-8", "replace").split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def run_hashes(words: np.ndarray, width: int, base: int = 0) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` words, from prefix sums."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    powers, back = (np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(words) - 1, b)])) for b in (BASES[base], INVERSES[base]))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words * powers)])
    x = (sums[width:] - sums[:n]) * back[:n]
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def posted_blocks(blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least block hash of every window, and the positions of the blocks that are the least of some window."""
    span = WINDOW - BLOCK + 1
    least = _slide(blocks, span, np.minimum)
    edge = np.zeros(span - 1, dtype=np.uint64)
    return least, np.flatnonzero(_slide(np.concatenate([edge, least, edge]), span, np.maximum) == blocks)


def _post(texts: list[str]) -> list[list]:
    """The distinct posted blocks of each text and where each first stands."""
    out: list[list] = [[], []]
    for text in texts:
        words = split_words(text)
        if len(words) < WINDOW:
            found = first = np.zeros(0, dtype=np.uint64)
        else:
            blocks = run_hashes(word_hashes(words), BLOCK)
            at = posted_blocks(blocks)[1]
            found, first = np.unique(blocks[at], return_index=True)
            first = at[first]
        out[0].append(found.view(np.int64))
        out[1].append(first.astype(np.int32))
    return out


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the half-open ranges."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0


def parse(words: np.ndarray, index: np.ndarray, source: np.ndarray, source_at: np.ndarray, earlier: np.ndarray) -> tuple[np.ndarray, ...]:
    """Windows known to repeat, as ranges of starts, and those to look up: two hashes and the start of each.

    ``index`` has the shared blocks of the document in order of their hash, with
    the document and position where each occurs first and whether that
    document comes earlier.
    """
    n = len(words) - WINDOW + 1
    if n <= 0:
        return tuple(np.zeros(0, dtype=t) for t in (np.int32, np.int32, np.int64, np.int32, np.int32))
    blocks = run_hashes(words, BLOCK)
    least, at = posted_blocks(blocks)
    repeats = np.zeros(n, dtype=bool)
    shared = np.zeros(n, dtype=bool)
    if len(index):
        place = np.minimum(np.searchsorted(index, blocks[at]), len(index) - 1)
        known = (index[place] == blocks[at]) & earlier[place]
        at, place = at[known], place[known]
        if len(at):
            goes_on = (source[place[1:]] == source[place[:-1]]) & (np.diff(at) == np.diff(source_at[place])) & (np.diff(at) <= BLOCK)
            starts = at[np.append(True, ~goes_on)]
            ends = at[np.append(~goes_on, True)] + BLOCK
            long = ends - starts >= WINDOW
            repeats = covered(starts[long], ends[long] - WINDOW + 1, n)
        shared = index[np.minimum(np.searchsorted(index, least), len(index) - 1)] == least
    keys = run_hashes(words, WINDOW)
    again = np.ones(n, dtype=bool)
    again[np.unique(keys, return_index=True)[1]] = False
    ask = np.flatnonzero(shared & ~repeats & ~again)
    repeats |= again
    edges = np.flatnonzero(np.diff(np.concatenate([[False], repeats, [False]]).astype(np.int8)))
    checks = run_hashes(words, WINDOW, 1)[ask] >> np.uint64(33)
    return edges[::2].astype(np.int32), edges[1::2].astype(np.int32), keys[ask].view(np.int64), checks.astype(np.int32), ask.astype(np.int32)


def repeated_passages(df: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``id``, ``starts`` and ``ends``: the half-open ranges of words that repeat, for each document that has any.

    Ranges may overlap.  Null texts have no words, rows with a null id take no
    part, and rows that repeat an id must repeat its text.
    """
    docs = df.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).filter("id is not null and text is not null")
    kind = docs.schema["id"].dataType
    posted = map_texts(docs, "text", lambda: _post, T.StructType().add("blocks", LONGS).add("places", INTS), ("id",))
    posted = posted.select("id", F.explode(F.arrays_zip("blocks", "places")).alias("own")).select("id", F.col("own.blocks").alias("block"), F.col("own.places").alias("at"))
    posted = save_and_read(posted, "passage-blocks")
    index = posted.groupBy("block").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("docs")).filter("docs > 1")
    index = save_and_read(index.select("block", F.col("first.id").alias("source"), F.col("first.at").alias("source_at")), "passage-index")
    entry = F.struct("block", "source", "source_at", (F.col("source") < F.col("id")).alias("earlier"))
    found = posted.drop("at").join(index, "block").groupBy("id").agg(F.collect_list(entry).alias("index"))

    schema = T.StructType().add("id", kind).add("starts", INTS).add("ends", INTS).add("keys", LONGS).add("checks", INTS).add("windows", INTS)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                entries = batch.column("index")[k].values
                columns = [np.zeros(0, dtype=t) for t in (np.int64, object, np.int64, bool)]
                if entries is not None:
                    columns = [entries.field(c).to_numpy(zero_copy_only=False) for c in ("block", "source", "source_at", "earlier")]
                blocks, order = np.unique(columns[0].view(np.uint64), return_index=True)
                words = word_hashes(split_words(batch.column("text")[k].as_py()))
                parts = parse(words, blocks, *(c[order] for c in columns[1:]))
                values = [pa.array([p], f.type) for p, f in zip(parts, list(arrow)[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(k, 1), *values], schema=arrow)

    parsed = docs.dropDuplicates(["id"]).join(save_and_read(found, "passage-found"), "id", "left").mapInArrow(run, schema)
    parsed = save_and_read(parsed.filter("size(starts) > 0 or size(keys) > 0"), "passage-factors")

    asked = parsed.select("id", F.explode(F.arrays_zip("keys", "checks", "windows")).alias("own")).select("id", "own.*")
    firsts = asked.groupBy("keys", "checks").agg(F.min("id").alias("first"), F.count("*").alias("docs")).filter("docs > 1").drop("docs")
    later = asked.join(save_and_read(firsts, "passage-windows"), ["keys", "checks"]).filter("first < id")
    later = later.groupBy("id").agg(F.sort_array(F.collect_list("windows")).alias("windows"))
    both = parsed.select("id", "starts", "ends").join(later, "id", "left")
    none, width = F.array().cast("array<int>"), WINDOW - 1
    windows = F.coalesce("windows", none)
    starts = F.concat("starts", windows)
    ends = F.concat(F.transform("ends", lambda e: e + width), F.transform(windows, lambda s: s + WINDOW))
    return both.select("id", starts.alias("starts"), ends.alias("ends")).filter("size(starts) > 0")


def remove_repeated_passages(df: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id``, ``text``, ``n_words`` and ``n_removed`` for every row.

    The text has the words that stay, joined by one space.  A null text gives
    an empty one.  A row with a null id keeps all its words.
    """
    passages = save_and_read(repeated_passages(df, text_col, id_col), "passages")
    docs = df.select(F.col(f"`{id_col}`").alias("own"), F.col(f"`{text_col}`").alias("text"))
    rows = docs.join(passages, F.col("own") == F.col("id"), "left").drop("id")
    schema = T.StructType().add(id_col, docs.schema["own"].dataType).add("text", "string").add("n_words", "long").add("n_removed", "long")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                words = split_words(batch.column("text")[k].as_py())
                n, starts = len(words), batch.column("starts")[k].values
                if starts is not None:
                    gone = covered(starts.to_numpy(), batch.column("ends")[k].values.to_numpy(), n)
                    words = [words[i] for i in np.flatnonzero(~gone)]
                values = [b" ".join(words).decode()], [n], [n - len(words)]
                yield pa.RecordBatch.from_arrays([batch.column("own").slice(k, 1), *map(pa.array, values)], schema=arrow)

    return rows.mapInArrow(run, schema)


def clean_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its number of words, how many of them repeat, and a digest of what stays."""
    cleaned = remove_repeated_passages(read_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
