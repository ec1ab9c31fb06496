"""Corpus operators against the tokenizer library, brute force and held-out labels, on rows made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

import corpus_pipeline
from conflux.llm import (
    byte_pairs,
    chat_format,
    contamination,
    near_duplicates,
    neighbours,
    personal_data,
    token_counts,
    toxicity,
    url_filter,
)

ODD_TEXTS = [None, "", "  \n\t ", "a", "ΑΣ ΌΣΟΣ", "x\x1cy é <|endoftext|> I'll", "9" * 5000, "日本語 😀 ½٣", "same text", "same text"]


def texts(spark, values, **extra):
    rows = [Row(doc_id=i, text=t, score="clash", items=1, row=2, **extra) for i, t in enumerate(values)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, items int, row int")


def sentence(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))


def test_ids_and_decoded_text_match_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = {r.doc_id: r for r in byte_pairs.round_trip(texts(spark, ODD_TEXTS), path).collect()}
    for i, text in enumerate(ODD_TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        decoded = library.decode(ids, skip_special_tokens=False)
        assert rows[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_token_counts_are_those_of_the_best_segmentation():
    scores = {"▁": -3.0, "a": -2.0, "b": -2.0, "ab": -2.5, "▁a": -2.5, "bab": -3.0, "▁abab": -9.0}

    def best(word):
        if not word:
            return 0.0, 0
        options = [(best(word[:-k])[0] + scores[word[-k:]], best(word[:-k])[1] + 1) for k in range(1, len(word) + 1) if word[-k:] in scores]
        unknown = best(word[:-1])
        size = len(word[-1].encode())
        return max([*options, (unknown[0] + size * token_counts.BYTE_SCORE, unknown[1] + size)], key=lambda o: o[0])

    trie = token_counts.PrefixTrie(scores)
    for word in ("a", "ab", "abab", "babab", "abé", "aabbabab"):
        assert trie.count(["▁" + word]) == best("▁" + word)[1]


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(3)
    values = [None, "", "one", "ONE", "two words"]
    for _ in range(12):
        base = sentence(rng, 80).split()
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(80)] = "new" + str(rng.random())
            values.append(" ".join(copy))
    sets = [set(near_duplicates.shingles(v or "", 4).tolist()) for v in values]
    group = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = near_duplicates.duplicate_groups(texts(spark, values), width=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in range(len(values))
    }


def test_crowded_lists_lose_no_group(spark, monkeypatch):
    """Documents that share a long passage crowd the same lists; pairs among them are near copies."""
    monkeypatch.setattr(near_duplicates, "CROWD_PAIRS", 20)
    monkeypatch.setattr(near_duplicates, "BLOCK_SIGNATURES", 7)
    rng = random.Random(12)
    passage, values = sentence(rng, 60), []
    for _ in range(25):
        own = sentence(rng, 50)
        values += [f"{passage} {own}", f"{passage} {own} and more"]
    found = near_duplicates.duplicate_groups(texts(spark, values), width=4).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(50)}


def test_copies_with_blank_lines_leave_no_blank_document(spark):
    rng = random.Random(9)
    text = "\n\n\n".join(sentence(rng, 8) for _ in range(3))
    docs = texts(spark, [text, text, "\n"]).withColumn("n_chars", F.length("text").cast("long"))
    assert {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()} == {0: text, 2: "\n"}


@pytest.mark.parametrize("pass_words", [500_000, 20])
def test_benchmark_words_are_found_like_by_trying_every_window(spark, pass_words):
    rng = random.Random(5)
    items = [sentence(rng, n) for n in (30, 13, 5, 1, 14)] + [None, ""]
    values = [None, "", sentence(rng, 50), f"{sentence(rng, 9)} {items[0].upper()} x", f"a,{items[2]}.{items[3]} b", " ".join(items[1].split()[1:])]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {r.doc_id: r for r in contamination.find_benchmark(texts(spark, values), bench, pass_words=pass_words).collect()}
    for i, value in enumerate(values):
        words, hit, ids = re.findall(r"[a-z0-9]+", (value or "").lower()), set(), set()
        for k, item in enumerate(items):
            own = (item or "").split()
            size = min(13, len(own))
            for start in range(len(own) - size + 1 if own else 0):
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == own[start : start + size]:
                        hit |= set(range(at, at + size))
                        ids.add(str(k))
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(words), len(hit), sorted(ids))
        assert found[i].contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_unseen_spellings_of_toxic_words_score_high():
    rng = random.Random(8)
    words = [sentence(rng, 1) for _ in range(300)]  # made-up words; "grumblor" stands for an insult
    docs = [[rng.choice(words) for _ in range(60)] for _ in range(400)]
    labels = [int(i % 4 == 0) for i in range(400)]
    for doc, label in zip(docs, labels, strict=True):
        if label:
            doc[rng.randrange(60)] = rng.choice(["grumblor", "grumblors", "grumblorish"])
    scorer = toxicity.Scorer(*toxicity.train([" ".join(d) for d in docs], labels))
    clean = [" ".join(rng.choice(words) for _ in range(60)) for _ in range(50)]
    assert np.mean(np.array(scorer(clean)) < toxicity.THRESHOLD) > 0.9
    assert np.mean(np.array(scorer([c + " grumblored" for c in clean])) >= toxicity.THRESHOLD) > 0.9
    assert scorer([""]) == [0.0]


def test_base_spans_of_personal_data(spark):
    # Invented addresses and numbers; the card number is the usual one for tests.
    values = ["😀 a@b.co, 1.2.3.4 and 1.2.3.400", "4111 1111 1111 1111 or +1 (132) 555-1352", None, "1 " * 3000]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.find_personal_data(texts(spark, values)).collect()}
    assert found == {0: [("email", 2, 8), ("ip", 10, 17)], 1: [("card", 0, 19), ("phone", 23, 40)], 2: [], 3: []}


def test_rules_decide_urls_before_the_model(spark):
    urls = ["http://A.com/x", "https://m.example.com/en/1", "http://www.example.com/en/", "x://b.net/es/?q", "http://b.com", None, "no host"]
    rows = {r.doc_id: r for r in url_filter.judge_urls(texts(spark, urls), "text", ("doc_id",)).collect()}
    assert [rows[i].rule for i in range(7)] == ["com/", "example.com/en/", "www.example.com/en/", "net/es/", None, None, None]
    assert [rows[i].verdict for i in range(4)] == ["allow", "block", "allow", "block"]
    assert (rows[0].host, rows[0].path, rows[5].host, rows[6].path) == ("a.com", "/x", "", "")


def test_conversations_that_begin_a_longer_one_are_dropped(spark):
    # Made-up chat turns.
    logged = {1: "ab", 2: "abc", 3: "abc", 4: "b", 5: "ac"}
    rows = [(conv, n, "user", text) for conv, turns in logged.items() for n, text in enumerate(turns)] + [(None, 0, "user", "z")]
    found = chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: (r.n_turns, r.n_copies) for r in found} == {2: (3, 2), 4: (1, 1), 5: (2, 1)}
    assert next(r.text for r in found if r.conv_id == 4) == "<|im_start|>user\nb<|im_end|>"


def test_neighbours_reach_the_wanted_recall_and_order(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 16)).astype("f4")
    vectors[700:760] = vectors[5]  # a very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1500, None), (1520, [0.0] * 16), (1540, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.search(table, table.filter("vec_id % 20 = 0"), 10).toPandas()
    exact = vectors.astype("f8") @ vectors.astype("f8").T
    hits = 0
    for query, own in found.groupby("query_id"):
        own = own.sort_values("rank")
        assert list(own["rank"]) == list(range(1, 11)) and query not in set(own.vec_id)
        assert np.allclose(own.score, exact[query, own.vec_id])
        others = np.array([i for i in range(1500) if i != query])
        hits += len(set(own.vec_id) & set(others[np.lexsort((others, -exact[query, others]))][:10]))
    assert found.query_id.nunique() == 75 and hits / 750 >= 0.9
