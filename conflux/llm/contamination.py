"""Finds benchmark passages in documents.

A benchmark item is cut into windows of 13 consecutive words; every whole
document is searched for all windows at once by the Wu-Manber method over
words.  The table of shifts tells from the two last words of a window how far
the search may jump; only where it says "not at all" are the windows that end
in those words compared directly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conflux.llm.texts import map_texts, read_table
from conflux.session import save_and_read

WINDOW = 13
#: Words of benchmark items searched for in one pass over the documents; more items take more passes.
PASS_WORDS = 500_000
#: Lower-cases A-Z and turns ASCII characters other than digits and letters into spaces, byte by byte.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and characters beyond ASCII."""
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split()


class WindowSearch:
    """All windows of one length: shifts by the last words, and the windows that end in them."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], set[str]]):
        self.length = length
        self.block = block = min(2, length)
        self.farthest = length - block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = {}
        for window, items in windows.items():
            for end in range(block, length + 1):
                part = window[end - block : end]
                self.shift[part] = min(self.shift.get(part, self.farthest), length - end)
            self.ending.setdefault(window[-block:], {})[window] = items

    def search(self, words: list[bytes], hit: set[int], found: set[str]) -> None:
        """Adds the positions of words inside an occurrence to ``hit`` and the items to ``found``."""
        shift, farthest, length, block = self.shift, self.farthest, self.length, self.block
        end, n = length, len(words)
        while end <= n:
            last = tuple(words[end - block : end])
            step = shift.get(last, farthest)
            if step:
                end += step
                continue
            items = self.ending[last].get(tuple(words[end - length : end]))
            if items:
                hit.update(range(end - length, end))
                found |= items
            end += 1


def searches(items: Iterable[tuple[str, str]]) -> list[WindowSearch]:
    """A search for each window length among ``items`` (id, text); short items are one window."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = {}
    for item, text in items:
        words = words_of(text)
        length = min(WINDOW, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            window = tuple(words[start : start + length])
            by_length.setdefault(length, {}).setdefault(window, set()).add(item)
    return [WindowSearch(length, windows) for length, windows in by_length.items()]


def find_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
    pass_words: int = PASS_WORDS,
) -> DataFrame:
    """``keep``, ``n_words``, ``n_hit``, ``items`` and ``contaminated`` for every document.

    ``n_hit`` counts the words inside an occurrence of a window, ``items`` lists
    the ids (as text, sorted) of the benchmark items with occurring windows, and
    a document is contaminated when at least a twentieth of its words are hit.
    ``benchmark`` has item_id and text; rows without either are not searched
    for.  A document without words is clean.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").dropna()
    sizes = items.agg(F.sum(F.length("text") / 4 + 1)).first()[0] or 0
    passes = max(1, math.ceil(sizes / pass_words))
    added = T.StructType().add("n", "long").add("at", T.ArrayType(T.IntegerType())).add("of", T.ArrayType(T.StringType()))
    none = F.array().cast("array<int>"), F.array().cast("array<string>")
    names = ["text" if c == text_col else f"kept_{i}" for i, c in enumerate(keep)]
    state = docs.select(
        *(F.col(c).alias(name) for c, name in zip(keep, names, strict=True)),
        *([] if text_col in keep else [F.col(text_col).alias("text")]), F.lit(0).cast("long").alias("n_words"), none[0].alias("hit"), none[1].alias("items"),
    )
    for k in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item"), F.lit(passes)) == k)
        tables = docs.sparkSession.sparkContext.broadcast(searches((r.item, r.text) for r in part.toLocalIterator()))

        def make(tables=tables):
            def run(texts: list[str]) -> list[list]:
                out: list[list] = [[], [], []]
                for text in texts:
                    words, hit, found = words_of(text), set(), set()
                    for table in tables.value:
                        table.search(words, hit, found)
                    for column, value in zip(out, (len(words), list(hit), list(found)), strict=True):
                        column.append(value)
                return out

            return run

        last = k == passes - 1
        kept = [c for c in state.columns if not (last and c == "text" and text_col not in keep)]
        state = map_texts(state, "text", make, added, tuple(kept)).select(
            *(c for c in kept if c not in ("n_words", "hit", "items")),
            F.col("n").alias("n_words"),
            F.array_union("hit", "at").alias("hit"),
            F.array_union("items", "of").alias("items"),
        )
        if not last:
            state = save_and_read(state, "benchmark-pass")
    n_hit = F.size("hit").cast("long")
    return state.select(
        *(F.col(name).alias(c) for c, name in zip(keep, names, strict=True)),
        "n_words",
        n_hit.alias("n_hit"),
        F.array_sort("items").alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def find_benchmark_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark overlap of every document, with a digest of the items found in it."""
    found = find_benchmark(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )
