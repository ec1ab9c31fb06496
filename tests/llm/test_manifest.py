"""The manifest against trees built level by level, on rows made up for the test."""

from hashlib import sha256

import pytest

from conflux.llm import manifest

COLUMNS = ("doc_id", "source", "text")


def h(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([h("".join(levels[-1][i : i + 3])) for i in range(0, len(levels[-1]), 3)])
    return levels


def around(levels, i):
    out = []
    for level in levels[:-1]:
        first = i - i % 3
        out.append(("".join(level[first:i]), "".join(level[i + 1 : first + 3])))
        i //= 3
    return out


@pytest.mark.parametrize("height", [1, 2, 8])
def test_roots_and_proofs_match_trees_built_by_level(spark, height):
    sizes = {None: 1, "": 2, "a": 31, "é": 9, "b": 3, "-": 10}
    rows, n = [], 0
    for source, size in sizes.items():
        rows += [(n + i, source, None if i == 4 else f"text\n{i}") for i in range(size)]
        n += size
    table = spark.createDataFrame([(*r, "clash", 0) for r in reversed(rows)], "doc_id long, source string, text string, tree string, place int")
    copy = spark.createDataFrame([(i, s, t if i % 3 or t is None else t + "!") for i, s, t in rows if i != 7], "doc_id long, source string, text string")
    found = {r.doc_id: r for r in manifest.verify(manifest.build_manifest(table, COLUMNS, height=height), copy, COLUMNS).collect()}
    assert len(found) == n
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(r) for r in rows if r[1] == s]) for s in order}
    top = tree([trees[s][-1][0] for s in order])
    for k, s in enumerate(order):
        for i, r in enumerate(r for r in rows if r[1] == s):
            path = around(trees[s], i) + around(top, k)
            folded = leaf(r if r[0] % 3 or r[2] is None else (*r[:2], r[2] + "!"))
            for left, right in path:
                folded = h(left + folded + right)
            own = found[r[0]]
            assert (own.leaf, own.subroot, own.root) == (leaf(r), trees[s][-1][0], top[-1][0])
            assert own.proof_sha256 == h("".join(a + b for a, b in path))
            assert own.folded_root == (None if r[0] == 7 else folded)
            assert own.verified == (r[0] != 7 and folded == own.root)


def test_an_empty_table_has_no_root_and_repeated_rows_are_leaves_of_their_own(spark):
    table = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, None, None), (1, "a", "y")], "doc_id long, source string, text string")
    assert manifest.verify(manifest.build_manifest(table.limit(0), COLUMNS), table, COLUMNS).count() == 0
    rows = manifest.verify(manifest.build_manifest(table, COLUMNS), table, COLUMNS).collect()
    assert len(rows) == 4 and all(r.verified for r in rows)


def test_addresses_put_whole_parts_next_to_each_other():
    for levels in range(1, 7):
        found = [a for depth in range(levels) for a in manifest.addresses(levels, depth).tolist()]
        assert sorted(found) == list(range((3**levels - 1) // 2)) and manifest.addresses(levels, 0)[0] == 0
    assert manifest.addresses(4, 2).tolist() == [4, 8, 12, 16, 20, 24, 28, 32, 36]
