"""Token alignment against a slow comparison of byte ranges, on texts made up for the test."""

import os
from collections import Counter, defaultdict
from functools import partial
from hashlib import sha256

import pytest

from conflux.llm import alignment

TEXTS = [None, "", "the cat sat", "the cat sat", "The  café\n\t日本 😀 <|endoftext|></s>", "a ﬁne ½ day", "x" * 3000, "unbelievable tokenizations 12345", "the cats"]


def ranges(ids, spelled):
    at, out = 0, []
    for i in ids:
        out.append((at, at + len(spelled[i])))
        at = out[-1][1]
    return out


@pytest.mark.parametrize("frequent", [1, 12, 1_000_000])
def test_groups_links_and_counts_match_a_comparison_of_all_ranges(spark, frequent):
    folder = os.environ["TOKENIZER_DIR"]
    files = partial(alignment.byte_level, os.path.join(folder, "byte_bpe_50k.tiktoken")), partial(alignment.pieces, os.path.join(folder, "piece_bpe_32k.model"))
    a, b = (make() for make in files)
    linked, groups = {}, {}
    for n, text in enumerate(TEXTS):
        ids_a, ids_b = a[0]([text or ""])[0], b[0]([text or ""])[0]
        ranges_a, ranges_b = ranges(ids_a, a[1]), ranges(ids_b, b[1])
        if not text or any(b"".join(s[i] for i in ids) != f" {text}".encode() for ids, s in ((ids_a, a[1]), (ids_b, b[1]))):
            linked[n], groups[n] = [], ""
            continue
        linked[n] = [(x, y) for x, (s, e) in zip(ids_a, ranges_a) for y, (t, f) in zip(ids_b, ranges_b) if s < f and t < e]
        ends, cut = sorted({e for _, e in ranges_a} & {e for _, e in ranges_b}), []
        for start, end in zip([0, *ends], ends):
            cut.append("|".join(",".join(str(i) for i, (s, _) in zip(ids, r) if start <= s < end) for ids, r in ((ids_a, ranges_a), (ids_b, ranges_b))))
        groups[n] = ";".join(cut)
    docs = Counter(pair for pairs in linked.values() for pair in set(pairs))
    most = defaultdict(int)
    for (x, _), count in docs.items():
        most[x] = max(most[x], count)
    table = spark.createDataFrame([(n, t, "clash") for n, t in enumerate(TEXTS)], "doc_id long, text string, pairs string")
    rows = alignment.align(table, *files, len(b[1]), frequent=frequent).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        pairs = linked[r.doc_id]
        assert r.n_links == len(pairs) and r.count_sum == sum(docs[p] for p in pairs)
        assert r.n_best == sum(docs[p] == most[p[0]] for p in pairs)
        assert r.groups_sha256 == (sha256(groups[r.doc_id].encode()).hexdigest() if pairs else "")
        assert r.n_groups == (groups[r.doc_id].count(";") + 1 if pairs else 0)
    assert alignment.align(table.limit(0), *files, len(b[1])).count() == 0

