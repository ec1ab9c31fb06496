"""A Merkle manifest of a dataset: one digest proves that no row was changed, lost, added or moved.

Rows are the leaves of one tree for each group (a source, say), in the order of
their ids, and the roots of the groups are the leaves of a last tree.  Three
consecutive nodes make one node of the next level; the last run of a level may
be shorter.  A group of any size is cut into aligned subtrees of at most 6,561
leaves.  Each is built in one task and kept as one row, and their roots are the
leaves of further subtrees, until one is left.

Inside a subtree the digests lie in van Emde Boas order: the levels are split
at half height, the upper part comes first, the parts below it follow one by
one, and each part is laid out in the same way.  A path from a leaf to the root
so touches few distinct stretches, whatever the size of a page or cache line,
and ``addresses`` finds any node by arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conflux.session import save_and_read

#: Nodes that make one of the next level, and levels above the leaves of a full stored subtree.
RUN, HEIGHT = 3, 8
STORED = T.StructType().add("tree", "string").add("block", "long").add("total", "long").add("nodes", T.ArrayType(T.StringType()))
PATH = T.ArrayType(T.StringType())


def digest(text: str) -> str:
    """Lower-case hex SHA-256 of a text."""
    return sha256(text.encode()).hexdigest()


def _size(levels: int) -> int:
    return (RUN**levels - 1) // (RUN - 1)


@lru_cache(maxsize=None)
def addresses(levels: int, depth: int) -> np.ndarray:
    """Where the nodes ``depth`` levels below the root lie in a stored subtree of ``levels`` levels, from left to right."""
    if levels == 1:
        return np.zeros(1, dtype=np.int64)
    upper = levels // 2
    if depth < upper:
        return addresses(upper, depth)
    starts = _size(upper) + np.arange(RUN**upper) * _size(levels - upper)
    return (starts[:, None] + addresses(levels - upper, depth - upper)).ravel()


def levels_for(total: int, height: int) -> int:
    """Levels of the subtrees of a tree with ``total`` leaves: full height unless one smaller subtree holds them all."""
    levels = 1
    while levels <= height and RUN ** (levels - 1) < total:
        levels += 1
    return levels


def build_subtree(leaves: list[str], levels: int) -> list[str | None]:
    """All digests over ``leaves`` in van Emde Boas order; the root is the first, places without a node are null."""
    store: list[str | None] = [None] * _size(levels)
    for depth in range(levels - 1, -1, -1):
        for at, node in zip(addresses(levels, depth).tolist(), leaves, strict=False):
            store[at] = node
        leaves = [digest("".join(leaves[i : i + RUN])) for i in range(0, len(leaves), RUN)]
    return store


def siblings(store: list[str | None], levels: int, leaf: int) -> list[str]:
    """What stands left and right of the path from a leaf to the root: two texts a level, digests joined."""
    path = []
    for depth in range(levels - 1, 0, -1):
        first, own = leaf - leaf % RUN, leaf % RUN
        run = [store[at] or "" for at in addresses(levels, depth)[first : first + RUN]]
        path += ["".join(run[:own]), "".join(run[own + 1 :])]
        leaf //= RUN
    return path


def fold(leaf: str, path: list[str]) -> str:
    """The root that follows from a leaf and the siblings of its path."""
    for left, right in zip(path[::2], path[1::2], strict=True):
        leaf = digest(left + leaf + right)
    return leaf


def row_digest(*columns: str) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text; null as a dash."""
    texts = [F.col(f"`{c}`").cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


@dataclass
class Manifest:
    """``height`` is that of full subtrees; ``leaves`` has tree, place, id and leaf; ``levels`` the stored subtrees from the leaves upwards; ``roots`` tree and subroot.

    ``top`` holds the subtrees over the roots of all trees, and ``root`` is the
    digest of the whole dataset, null for an empty one.
    """

    height: int
    leaves: DataFrame
    levels: list[DataFrame]
    roots: DataFrame
    top: list[DataFrame]
    root: str | None


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``place`` of each row in its tree, from 0, and ``total``; a large tree is numbered in many tasks."""
    by = [F.col(c).asc_nulls_first() for c in ("tree", *order)]
    ranged = save_and_read(rows.repartitionByRange(*by).withColumn("part", F.spark_partition_id()), "manifest-ranges")
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("tree", "part").agg(F.count("*").alias("n"))
    parts = parts.select("tree", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(tree).alias("total"))
    own = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*by[1:]))
    placed = ranged.withColumn("own", own).join(parts, ["tree", "part"])
    return save_and_read(placed.select(*rows.columns, (F.col("before") + F.col("own") - 1).alias("place"), "total"), "manifest-leaves")


def _stored_levels(leaves: DataFrame, height: int) -> list[DataFrame]:
    """The subtrees over ``leaves`` (tree, place, total, leaf), over their roots, and so on."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
                nodes = build_subtree([r["leaf"] for r in row["run"]], levels_for(row["total"], height))
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (row["tree"], row["block"], row["total"], nodes)], names=STORED.names)

    full, levels = RUN**height, []
    while not leaves.isEmpty():
        run = F.array_sort(F.collect_list(F.struct("place", "leaf"))).alias("run")
        blocks = leaves.groupBy("tree", F.expr(f"place div {full}").alias("block")).agg(F.first("total").alias("total"), run)
        levels.append(save_and_read(blocks.mapInArrow(build, STORED), "manifest-level"))
        total = F.expr(f"(total + {full - 1}) div {full}").alias("total")
        leaves = levels[-1].filter(F.col("total") > full).select("tree", F.col("block").alias("place"), total, F.col("nodes")[0].alias("leaf"))
    return levels


def _roots(levels: list[DataFrame], empty: DataFrame, height: int) -> DataFrame:
    found = empty.select("tree", F.col("leaf").alias("subroot")).limit(0)
    for level in levels:
        found = found.union(level.filter(F.col("total") <= RUN**height).select("tree", F.col("nodes")[0]))
    return found


def build_manifest(df: DataFrame, columns: tuple[str, ...], group_col: str = "source", id_col: str = "doc_id", height: int = HEIGHT) -> Manifest:
    """The manifest over ``columns`` of every row.

    Leaves ascend by id, null first, and rows that share an id by their digest,
    so the order of the input does not matter.  Groups are ordered bytewise,
    null first.  Columns that are not named take no part.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group_col}`").cast("string")), F.lit("")).alias("tree")
    leaves = _placed(df.select(tree, F.col(f"`{id_col}`").alias("id"), row_digest(*columns).alias("leaf")), ["id", "leaf"])
    levels = _stored_levels(leaves, height)
    roots = save_and_read(_roots(levels, leaves, height), "manifest-roots")
    over = _placed(roots.select(F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("subroot").alias("leaf")), ["id"])
    top = _stored_levels(over, height)
    last = _roots(top, over, height).first()
    return Manifest(height, leaves, levels, roots.join(over.select(F.col("id").alias("tree"), "place"), "tree"), top, last and last["subroot"])


def _paths(levels: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """``path`` from the root of every lowest subtree (tree, block) upwards.

    ``above`` has tree and path, from the root of a whole tree upwards.
    """

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
                levels = levels_for(row["total"], height)
                present = [k for k, at in enumerate(addresses(levels, levels - 1).tolist()) if row["nodes"][at]]
                paths = [siblings(row["nodes"], levels, k) + row["path"] for k in present]
                places = [row["block"] * RUN**height + k for k in present]
                yield pa.RecordBatch.from_arrays([pa.array([row["tree"]] * len(present), pa.string()), pa.array(places, pa.int64()), pa.array(paths, pa.list_(pa.string()))], names=schema.names)

    schema = T.StructType().add("tree", "string").add("block", "long").add("path", PATH)
    found = None
    for level in reversed(levels):
        whole = level.filter(F.col("total") <= RUN**height).select("tree", "block").join(above, "tree")
        found = whole if found is None else whole.unionByName(found)
        if level is not levels[0]:
            found = save_and_read(level.join(found, ["tree", "block"]).mapInArrow(extend, schema), "manifest-paths")
    return found


def verify(manifest: Manifest, received: DataFrame, columns: tuple[str, ...], id_col: str = "doc_id") -> DataFrame:
    """Checks received rows against the manifest by the siblings on their paths.

    One row for every leaf of the manifest: id, leaf, subroot, root,
    proof_sha256 (digest of all siblings, from the leaf upwards),
    folded_root (what the received row leads to) and verified.  Rows are found
    by their id.  Where several rows have it, a leaf takes the equal one or
    else that with the smallest digest.  A row that was not received has a null
    folded_root.  Received rows whose id the manifest lacks give no row.
    """
    if manifest.root is None:
        none = manifest.leaves.select("id", "leaf", *(F.lit(None).cast("string").alias(c) for c in ("subroot", "root", "proof_sha256", "folded_root")))
        return none.select(F.col("id").alias(id_col), "leaf", "subroot", "root", "proof_sha256", "folded_root", F.lit(False).alias("verified"))
    came = save_and_read(received.select(F.col(f"`{id_col}`").alias("own"), row_digest(*columns).alias("came")), "manifest-received")
    smallest = came.groupBy("own").agg(F.min("came").alias("other"))
    same = came.distinct().select(F.col("own").alias("same_id"), F.col("came").alias("same"))
    rows = manifest.leaves.join(smallest, F.col("id").eqNullSafe(F.col("own")), "left")
    rows = rows.join(same, F.col("id").eqNullSafe(F.col("same_id")) & (F.col("leaf") == F.col("same")), "left")
    height, full = manifest.height, RUN**manifest.height
    member = F.struct("place", "id", "leaf", F.coalesce("same", "other").alias("came"))
    rows = rows.groupBy("tree", F.expr(f"place div {full}").alias("block")).agg(F.array_sort(F.collect_list(member)).alias("run"))

    schema = T.StructType().add("id", manifest.leaves.schema["id"].dataType).add("leaf", "string").add("subroot", "string")
    schema = schema.add("proof_sha256", "string").add("folded_root", "string")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.select(["total", "nodes", "path", "subroot"]).slice(k, 1).to_pylist()[0]
                levels = levels_for(row["total"], height)
                members = batch.column("run")[k].values
                leaves, came = (members.field(c).to_pylist() for c in ("leaf", "came"))
                paths = [siblings(row["nodes"], levels, i) + row["path"] for i in range(len(leaves))]
                folded = [new and fold(new, path) for new, path in zip(came, paths, strict=True)]
                proofs = [digest("".join(path)) for path in paths]
                columns = [members.field("id"), members.field("leaf"), pa.array([row["subroot"]] * len(leaves)), pa.array(proofs), pa.array(folded, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    # The path above a tree's root starts at its place among the roots.
    tops = _paths(manifest.top, manifest.top[-1].limit(1).select("tree", F.array().cast(PATH).alias("path")), height)
    roots = manifest.roots.withColumn("block", F.expr(f"place div {full}"))
    over = roots.join(manifest.top[0].drop("tree"), "block").join(tops.drop("tree"), "block")

    def lift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            paths = [siblings(r["nodes"], levels_for(r["total"], height), r["place"] % full) + r["path"] for r in rows]
            yield pa.RecordBatch.from_arrays([batch.column("tree"), pa.array(paths, pa.list_(pa.string()))], names=["tree", "path"])

    above = save_and_read(over.mapInArrow(lift, T.StructType().add("tree", "string").add("path", PATH)), "manifest-paths")
    rows = rows.join(manifest.levels[0], ["tree", "block"]).join(_paths(manifest.levels, above, height), ["tree", "block"])
    found = rows.join(manifest.roots.select("tree", "subroot"), "tree").mapInArrow(check, schema)
    root = F.lit(manifest.root)
    verified = F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified")
    return found.select(F.col("id").alias(id_col), "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", verified)
