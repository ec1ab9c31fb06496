"""Connected components of graphs held as DataFrames.

Edges are rewritten by two alternating steps until every component is a star
around its smallest node.  The large star links the larger neighbours of each
node to the smallest one, the small star does the same for the smaller ones.
Long chains shrink by a constant factor a round, so the number of rounds grows
with the logarithm of the size and not with the diameter.  Smallest neighbours
are found by map-side aggregation and joined back from written tables, where
adaptive execution can split the rows of a hub.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conflux.session import save_and_read

UNLABELLED = 9_223_372_036_854_775_807  # largest long: "no label yet"


def component_roots(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node with an edge to another: the smallest node it is connected with.

    ``edges`` has ``src`` and ``dst`` of one sortable type and is taken as undirected; rows with a null are ignored.
    """
    ends = F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    edges = save_and_read(edges.where("src <> dst").select(*ends).distinct(), "edges")
    while True:
        # Each node's smallest neighbour or itself, its number of smaller neighbours, and whether it has larger ones.
        sides = edges.select(F.col("low").alias("node"), "low", F.lit(0).alias("up"), F.lit(1).alias("down")).unionByName(
            edges.select(F.col("high").alias("node"), "low", F.lit(1).alias("up"), F.lit(0).alias("down"))
        )
        nodes = sides.groupBy("node").agg(F.min("low").alias("least"), F.sum("up").alias("up"), F.max("down").alias("down"))
        nodes = save_and_read(nodes, "nodes")
        if nodes.filter("up > 1 or (up = 1 and down = 1)").isEmpty():
            return nodes.select("node", F.col("least").alias("root"))
        # Large star: larger neighbours go to the smallest neighbour.
        large = edges.join(nodes, F.col("low") == F.col("node")).select("high", F.col("least").alias("low"))
        large = save_and_read(large, "edges")
        # Small star: smaller neighbours, and the node itself, go to the smallest neighbour.
        least = save_and_read(large.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least")), "least")
        moved = large.join(least, F.col("high") == F.col("node")).where("low <> least")
        small = moved.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(
            least.select(F.col("node").alias("high"), F.col("least").alias("low"))
        )
        edges = save_and_read(small.distinct(), "edges")


def connected_components(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Smallest seed label reachable from every node that has an edge to another.

    ``edges`` has ``src`` and ``dst`` node ids (treated as undirected);
    ``seeds`` has ``node`` and ``label`` for nodes that carry a label.  Nodes
    whose component has no seed keep the UNLABELLED value.
    """
    roots = save_and_read(component_roots(edges), "roots")
    labels = roots.join(seeds, "node").groupBy("root").agg(F.min("label").alias("label"))
    labels = save_and_read(labels, "labels")
    return roots.join(labels, "root", "left").select("node", F.coalesce("label", F.lit(UNLABELLED)).alias("label"))
