"""Groups of near-duplicate documents, by MinHash signatures and confirmed on whole texts.

Every text is a set of word shingles and has a signature of 64 minima; two
sets agree in a coordinate with a probability equal to their similarity.
Documents are posted under their (coordinate, value) pairs of the first 24, and
documents that collide often enough there and agree in 34 of all 64 are
compared by their whole texts.

* *Copies first.*  Texts with equal sets are one entry from then on.
* *Prefix.*  Values are ordered from rare to frequent, and an entry is posted
  only under its first 19.  Two signatures with 8 agreeing coordinates meet at
  least 3 times there, so frequent values are seldom posted at all.
* *Skip.*  Each entry is first compared with one leader, the smallest entry
  of its posting lists that it collides with most.  Of a list whose entries
  are in one group by then nothing more is read, and elsewhere only entries
  of different groups are paired.  A large group of near copies so costs a
  comparison for each member, not for each pair.
* *Crowds.*  Where many entries outside a list's main group are left, they are
  packed into blocks and compared block by block inside the tasks: first by
  their signatures, and then by their texts where a signature has a partner in
  another group.  The tasks return links and no pairs.

A pair at the similarity of 0.8 agrees in fewer than 8 of 24 coordinates once in
ten million times and in fewer than 34 of 64 once in a million times; more
similar pairs yet more rarely.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from conflux.llm.texts import map_texts, read_table
from conflux.operators.graph import component_roots
from conflux.session import save_and_read

COORDINATES, MATCHES, PREFIX_MATCHES = 24, 8, 3
#: Coordinates of a whole signature, and how many must agree before texts are compared.
ALL_COORDINATES, AGREEING = 64, 34
POSTED = COORDINATES - MATCHES + PREFIX_MATCHES
#: Values more frequent than one in so many postings are ordered by their frequency; there are at most as many.
FREQUENT = 20_000
#: A list with more pairs to compare than this is compared in blocks of about so many shingles.
CROWD_PAIRS, BLOCK_SHINGLES = 5_000, 60_000
#: Signatures in a block.
BLOCK_SIGNATURES = 2_000
MULTIPLIERS = np.random.default_rng(11).integers(1, 1 << 63, ALL_COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64-bit result."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def shingles(text: str, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words; of all words where there are fewer.

    Words are what stands between ASCII white space, A-Z lower-cased.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[k : len(words) - width + 1 + k]
    return np.unique(_mix(runs))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The upper halves of the minima under ``ALL_COORDINATES`` orders; empty for an empty set."""
    if not len(hashes):
        return np.zeros(0, dtype=np.int32)
    least = [(hashes[i : i + 1024, None] * MULTIPLIERS).min(axis=0) for i in range(0, len(hashes), 1024)]
    return (np.min(least, axis=0) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _describe(width: int):
    def run(texts: list[str]) -> list[list]:
        sets = [shingles(t, width) for t in texts]
        return [
            [len(s) for s in sets],
            [int(s.sum().view(np.int64)) for s in sets],
            [int(np.bitwise_xor.reduce(s * s + s).view(np.int64)) if len(s) else 0 for s in sets],
            [signature(s) for s in sets],
        ]

    return run


def similar_pairs(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole shingle sets share at least ``percent`` hundredths of their union."""
    named = [texts.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab"]
    joined = pairs.join(named[0], "a").join(named[1], "b").select("a", "b", "text_a", "text_b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: OrderedDict[str, np.ndarray] = OrderedDict()  # a leader comes many times in a row

        def of(text: str) -> np.ndarray:
            if text not in known:
                known[text] = shingles(text, width)
                if len(known) > 64:
                    known.popitem(last=False)
            known.move_to_end(text)
            return known[text]

        for batch in batches:
            keep = []
            for k in range(batch.num_rows):
                a, b = of(batch.column(2)[k].as_py()), of(batch.column(3)[k].as_py())
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return joined.mapInArrow(run, T.StructType([pairs.schema["a"], pairs.schema["b"]]))


def in_two_groups(crowds: DataFrame) -> DataFrame:
    """``crowd`` and ``id`` of the entries whose signature agrees with one of another group in the same crowd.

    ``crowds`` has crowd, id, root, signature and stray; only pairs with a stray are compared.
    """
    sizes = crowds.groupBy("crowd").agg(F.ceil(F.count("*") / BLOCK_SIGNATURES).alias("blocks"))
    dealt = crowds.join(save_and_read(sizes, "crowds"), "crowd").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    packed = F.collect_list(F.struct("id", F.xxhash64("root").alias("root"), "signature"))
    blocks = [
        save_and_read(rows.groupBy("crowd", "block").agg(packed.alias(name)), "signature-blocks").drop("block")
        for name, rows in (("strays", dealt.filter("stray")), ("others", dealt))
    ]
    pairs = blocks[0].join(blocks[1], "crowd").select("crowd", "strays", "others").repartition(F.xxhash64("strays"), F.xxhash64("others"))
    schema = T.StructType([crowds.schema["crowd"], crowds.schema["id"]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids, roots, signs = [], [], []
                for side in (1, 2):
                    members = batch.column(side)[k].values
                    ids.append(members.field("id"))
                    roots.append(members.field("root").to_numpy())
                    signs.append(members.field("signature").flatten().to_numpy().reshape(-1, ALL_COORDINATES))
                has = [np.zeros(len(r), dtype=bool) for r in roots]
                for i, (own, root) in enumerate(zip(signs[0], roots[0], strict=True)):
                    alike = ((signs[1] == own).sum(axis=1) >= AGREEING) & (roots[1] != root)
                    has[0][i] = alike.any()
                    has[1] |= alike
                found = pa.concat_arrays([side.filter(pa.array(h)) for side, h in zip(ids, has, strict=True)])
                crowd = pa.array([batch.column(0)[k].as_py()] * len(found), batch.column(0).type)
                yield pa.RecordBatch.from_arrays([crowd, found], names=schema.names)

    return pairs.mapInArrow(run, schema).distinct()


def crowd_links(crowds: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between different groups within each crowd, one for a document and another group at most.

    ``crowds`` has crowd, id, root, n, text and stray; only pairs with a stray are compared.
    """
    sizes = crowds.groupBy("crowd").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    dealt = crowds.join(save_and_read(sizes, "crowds"), "crowd").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    packed = F.collect_list(F.struct("id", "root", "text"))
    blocks = [
        save_and_read(rows.groupBy("crowd", "block").agg(packed.alias(name)), "blocks").drop("block")
        for name, rows in (("strays", dealt.filter("stray")), ("others", dealt))
    ]
    kind = crowds.schema["id"].dataType
    arrow = to_arrow_type(kind)
    pairs = blocks[0].join(blocks[1], "crowd").select("strays", "others").repartition(F.xxhash64("strays"), F.xxhash64("others"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                strays, others = (batch.column(c)[k].as_py() for c in (0, 1))
                sets = [shingles(r["text"] or "", width) for r in strays]
                sizes = np.array([len(x) for x in sets])
                known, flat = np.unique(np.concatenate(sets), return_inverse=True)
                starts, links = np.cumsum(sizes) - sizes, {}
                for other in others:
                    own = shingles(other["text"] or "", width)
                    at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                    has = np.zeros(len(known), dtype=np.int64)
                    has[at[known[at] == own]] = 1
                    both = np.add.reduceat(has[flat], starts)
                    for i in np.flatnonzero(100 * both >= percent * (sizes + len(own) - both)):
                        if strays[i]["root"] != other["root"]:
                            links[strays[i]["id"], other["root"]] = other["id"]
                found = [pa.array([x for x, _ in links], arrow), pa.array(list(links.values()), arrow)]
                yield pa.RecordBatch.from_arrays(found, names=["a", "b"])

    return pairs.mapInArrow(run, T.StructType().add("a", kind).add("b", kind))


def _postings(entries: DataFrame) -> DataFrame:
    """``id``, ``n`` and ``value`` for the ``POSTED`` rarest coordinate values of every entry."""
    first = F.slice("signature", 1, COORDINATES)
    unsigned = lambda v: v.cast("long").bitwiseAND(F.lit((1 << 32) - 1))
    values = entries.select(F.explode(F.transform(first, lambda v, i: F.shiftleft(i.cast("long"), 32) + unsigned(v))).alias("value"))
    least = F.lit(entries.count() * COORDINATES / FREQUENT)
    frequent = values.groupBy("value").count().filter((F.col("count") > least) & (F.col("count") > 1)).collect()
    frequent.sort(key=lambda r: r["value"])
    table = np.array([r["value"] for r in frequent], np.int64), np.array([r["count"] for r in frequent], np.int64)
    shared = entries.sparkSession.sparkContext.broadcast(table)
    rows = entries.select("id", "n", "signature")
    schema = T.StructType([rows.schema["id"], rows.schema["n"]]).add("values", T.ArrayType(T.LongType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            signs = batch.column(2).flatten().to_numpy().reshape(-1, ALL_COORDINATES)[:, :COORDINATES]
            matrix = signs.astype(np.uint32).astype(np.int64) + (np.arange(COORDINATES) << 32)
            weight = np.zeros(matrix.shape, dtype=np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, matrix), len(known) - 1)
                weight = np.where(known[at] == matrix, counts[at], 0)
            order = np.lexsort((_mix(matrix.astype(np.uint64)), weight), axis=1)[:, :POSTED]
            first = np.take_along_axis(matrix, order, axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(list(first))], names=schema.names)

    return rows.mapInArrow(run, schema).select("id", "n", F.explode("values").alias("value"))


def duplicate_groups(
    df: DataFrame, text_col: str = "text", id_col: str = "doc_id", width: int = 5, percent: int = 80
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Documents are linked when their shingle sets share at least ``percent``
    hundredths of their union; ``component_id`` is the smallest id reachable
    over links, and ``kept`` marks the document with that id.  Texts without
    words are linked with nothing.  Ids should be unique; a repeated row is a
    copy of itself and gives a repeated result.  A row with a null id is linked
    with nothing and kept.
    """
    docs = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    added = T.StructType().add("n", "long").add("sum", "long").add("xor", "long")
    added = added.add("signature", T.ArrayType(T.IntegerType()))
    described = save_and_read(map_texts(docs, "text", lambda: _describe(width), added, ("id",)), "signatures")
    linkable = described.filter("n > 0 and id is not null")
    copies = save_and_read(linkable.groupBy("n", "sum", "xor").agg(F.min("id").alias("entry")), "copies")
    entries = linkable.join(copies.select(F.col("entry").alias("id")).distinct(), "id").dropDuplicates(["id"])
    entries = save_and_read(entries.select("id", "n", "signature"), "entries")
    postings = save_and_read(_postings(entries), "postings")

    def agreeing(pairs: DataFrame) -> DataFrame:
        """Pairs of sets of like size that agree in at least ``AGREEING`` coordinates."""
        signs = [entries.select(F.col("id").alias(c), F.col("n").alias(f"n_{c}"), F.col("signature").alias(f"sign_{c}")) for c in "ab"]
        agree = F.aggregate(F.zip_with("sign_a", "sign_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda x, y: x + y)
        like = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
        return pairs.join(signs[0], "a").join(signs[1], "b").filter(like & (agree >= AGREEING)).select("a", "b")

    def alike(pairs: DataFrame) -> DataFrame:
        """Pairs that are similar by their signatures and then by their whole texts."""
        pairs = save_and_read(agreeing(pairs), "pairs")
        ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
        texts = save_and_read(docs.join(save_and_read(ids, "ids"), "id", "left_semi"), "texts")
        return save_and_read(similar_pairs(pairs, texts, width, percent), "links")

    # Leaders: the smallest entries of an entry's lists, and of these the one met most often.
    heads = postings.groupBy("value").agg(F.min("id").alias("b"), F.count("*").alias("size"))
    heads = save_and_read(heads.filter("size > 1").select("value", "b"), "heads")
    met = postings.join(heads, "value").filter(F.col("id") != F.col("b")).groupBy("id", "b").count()
    led = met.groupBy("id").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    links = alike(led.select(F.col("id").alias("a"), "b"))

    # The rest: entries of different groups that share a list.  The main group of a list is never paired with itself.
    roots = save_and_read(component_roots(links.toDF("src", "dst")), "roots")
    members = postings.join(roots, F.col("id") == F.col("node"), "left")
    members = save_and_read(members.select("value", "id", "n", F.coalesce("root", "id").alias("root")), "members")
    sizes = members.groupBy("value", "root").count().groupBy("value")
    outside = F.sum("count") - F.max("count")
    lists = sizes.agg(
        F.max_by("root", F.struct("count", "root")).alias("main"),
        F.count("*").alias("groups"),
        (outside * F.sum("count") > CROWD_PAIRS).alias("crowded"),
    )
    lists = save_and_read(lists.filter("groups > 1").drop("groups"), "lists")
    members = save_and_read(members.join(lists, "value"), "members")
    few = members.filter("not crowded")
    strays = few.filter("root <> main").select("value", *(F.col(c).alias(f"own_{c}") for c in ("id", "n", "root")))
    met = few.join(strays, "value").filter(
        (F.col("root") != F.col("own_root"))
        & ((F.col("root") == F.col("main")) | (F.col("id") < F.col("own_id")))
        & (100 * F.least("n", "own_n") >= percent * F.greatest("n", "own_n"))
    )
    pairs = met.groupBy(F.least("id", "own_id").alias("a"), F.greatest("id", "own_id").alias("b")).count()
    more = alike(pairs.filter(F.col("count") >= PREFIX_MATCHES).select("a", "b"))
    crowds = members.filter("crowded").select(F.col("main").alias("crowd"), "id", "root", "n").distinct()
    crowds = save_and_read(crowds.withColumn("stray", F.col("root") != F.col("crowd")), "crowds")
    alike_ids = save_and_read(in_two_groups(crowds.join(entries.select("id", "signature"), "id")), "crowds")
    crowds = save_and_read(crowds.join(alike_ids, ["crowd", "id"], "left_semi"), "crowds")
    crowds = save_and_read(docs.join(crowds, "id").dropDuplicates(["crowd", "id"]), "crowds")
    more = more.union(save_and_read(crowd_links(crowds, width, percent), "links"))

    roots = component_roots(links.union(more).toDF("src", "dst"))
    groups = copies.join(save_and_read(roots, "roots"), F.col("entry") == F.col("node"), "left")
    groups = groups.select("n", "sum", "xor", F.coalesce("root", "entry").alias("root"))
    found = described.drop("signature").join(save_and_read(groups, "groups"), ["n", "sum", "xor"], "left")
    group = F.when(F.col("id").isNotNull() & (F.col("n") > 0), F.col("root")).otherwise(F.col("id"))
    return found.select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        group.alias("component_id"),
        F.coalesce(F.col("id") == group, F.lit(True)).alias("kept"),
    )


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, by shingles of four words."""
    return duplicate_groups(read_table(spark, root, "documents"), width=4)
