"""The corpus pipeline as a whole and stage by stage, on documents made up for the test."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, predicted string, contaminated int, lines_removed int, `a.b` string"


@pytest.fixture()
def corpus(spark, work):
    """Invented words, in which "grumblor" stands for an insult, with odd rows at the end."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    plain = lambda n: " ".join(word() for _ in range(n))
    texts = [plain(60) if i % 4 else f"{plain(30)} grumblor {plain(29)}" for i in range(160)]
    item, line = plain(20), plain(12)
    # Lines of four words are too short to count as repeated ones.
    clean, toxic = "\n".join(plain(4) for _ in range(20)), f"{plain(40)} grumblor {plain(20)}"
    extra = {
        "clean": clean, "near copy": f"{clean} end", "toxic": toxic, "benchmark": f"{plain(10)} {item}", "null": None, "empty": "",
        "line": f"{plain(40)}\n{line}", "line again": f"{plain(40)}\n{line}", "long": plain(20_000),
    }
    texts += extra.values()
    rows = [(i, t, "en", "s", len(t or ""), "x", "y", 1, 2, "z") for i, t in enumerate(texts)] + [(None, plain(30), *[None] * 8)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{work}/documents.parquet")
    labels = [(i, int(i % 4 == 0)) for i in range(160)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{work}/labels.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{work}/benchmark.parquet")
    return work, {name: 160 + k for k, name in enumerate(extra)}


def test_every_stage_decides_and_clashing_columns_pass_through(spark, corpus):
    root, ids = corpus
    docs, left = corpus_pipeline.read_table(spark, root, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.save_and_read(stage(spark, docs, root), "stage")
        assert docs.schema.simpleString() == spark.read.parquet(f"{root}/documents.parquet").schema.simpleString()
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    gone = lambda name, before: set(before) - set(left[name])
    assert ids["toxic"] in gone("toxicity", range(169)) and not {ids["clean"], ids["null"], ids["empty"], None} & gone("toxicity", [None, *range(169)])
    assert "\n" in left["line dedup"][ids["line"]] and "\n" not in left["line dedup"][ids["line again"]]
    assert gone("near dedup", left["line dedup"]) == {ids["near copy"]}
    assert gone("decontamination", left["near dedup"]) == {ids["benchmark"]}
    final = corpus_pipeline.run(spark, root).collect()
    assert sorted(str(r.doc_id) for r in final) == sorted(map(str, left["decontamination"]))


def test_an_empty_corpus_gives_an_empty_result(spark, corpus):
    root, _ = corpus
    docs = corpus_pipeline.read_table(spark, root, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).count() == 0
