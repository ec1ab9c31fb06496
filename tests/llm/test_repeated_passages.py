"""Repeated passages against a search of all windows, on texts made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from conflux.llm import repeated_passages as rp


def brute_force(texts):
    """Words that stay in each text, by remembering every window in order."""
    seen, kept = set(), []
    for text in texts:
        words = (text or "").replace("\x0b", " ").split(" ")
        words = [w for part in words for w in part.split("\n") if w]
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone |= set(range(i, i + 20))
            seen.add(window)
        kept.append([w for i, w in enumerate(words) if i not in gone])
    return kept


def test_words_removed_match_a_search_of_all_windows(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcde") for _ in range(4))
    pool = [[word() for _ in range(rng.choice([19, 20, 21, 25, 40, 90]))] for _ in range(12)]
    texts = [None, "", "one two", " ".join(["same"] * 300), "é x " * 30]
    for _ in range(60):
        words = []
        for _ in range(rng.randrange(1, 7)):
            passage = rng.choice(pool)
            cut = rng.randrange(len(passage)) if rng.random() < 0.5 else 0
            words += passage[cut:] if rng.random() < 0.5 else passage[: len(passage) - cut]
            words += [word() for _ in range(rng.choice([0, 0, 1, 3, 30]))]
        texts.append(rng.choice([" ", "\n"]).join(words))
    texts += [texts[9], texts[9] + " end", "start " + texts[3]]
    table = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, block string, id int")
    found = {r.doc_id: r for r in rp.remove_repeated_passages(table.orderBy(F.rand(3))).collect()}
    kept = brute_force(texts)
    assert len(found) == len(texts) and any(not k for k in kept[5:]) and any(0 < r.n_removed < r.n_words for r in found.values())
    for i, words in enumerate(kept):
        assert found[i].text == " ".join(words), i
        assert found[i].n_words - found[i].n_removed == len(words)


def test_empty_tables_null_ids_and_repeated_rows(spark):
    text = " ".join(map(str, range(50)))
    table = spark.createDataFrame([(None, text), (None, text), (4, text), (4, text), (9, text)], "doc_id long, text string")
    assert rp.remove_repeated_passages(table.limit(0)).count() == 0
    rows = [(r.doc_id, r.n_removed) for r in rp.remove_repeated_passages(table).collect()]
    assert sorted(rows, key=str) == [(4, 0), (4, 0), (9, 50), (None, 0), (None, 0)]


def test_every_window_has_a_posted_block_and_neighbours_touch():
    blocks = rp.run_hashes(rp.word_hashes([str(i).encode() for i in range(5000)]), rp.BLOCK)
    least, at = rp.posted_blocks(blocks)
    assert len(least) == 4981 and max(np.diff(at)) <= rp.BLOCK and set(least) == set(blocks[at])
