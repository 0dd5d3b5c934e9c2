"""Connected components by contraction, for graphs of any shape.

Each round every vertex points to the neighbour that comes first in a random order (itself if it
comes first), and the graph is rebuilt between the vertices pointed to. The graph shrinks by a
constant factor per round, so a chain of n vertices takes about log(n) rounds, and a vertex with
many neighbours is merged in two. Afterwards the pointers are followed through all rounds.

Entities that share an attribute value are linked through the smallest entity of that value, never
pairwise, so a value shared by a third of all entities adds one link per entity. The tables of a
round are written: the lineage stays short, and adaptive execution can split their large partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import written_table


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node of its component) for every node of an edge.

    Edges are undirected; repeated edges, loops and edges with a NULL end change nothing, but a
    node that only has a loop is returned as its own component.
    """
    left, right = F.col(a), F.col(b)
    links = written_table(edges.filter(left.isNotNull() & right.isNotNull())
                               .select(F.least(left, right).alias("a"), F.greatest(left, right).alias("b"))
                               .distinct(), "links")
    rounds = []
    while not rounds or not links.isEmpty():
        pointers = written_table(_pointers(links), "pointers")
        rounds.append(pointers)
        for end in ("a", "b"):
            to = pointers.select(F.col("node").alias(end), F.col("to").alias("_to"))
            links = links.join(to, end).drop(end).withColumnRenamed("_to", end)
        links = written_table(links.filter("a <> b").distinct(), "links")

    # A vertex that has no links in a later round stays where it points.
    roots = rounds[0]
    for pointers in rounds[1:]:
        later = pointers.select(F.col("node").alias("to"), F.col("to").alias("root"))
        roots = roots.join(later, "to", "left").select("node", F.coalesce("root", "to").alias("to"))
    roots = written_table(roots, "roots")
    smallest = written_table(roots.groupBy("to").agg(F.min("node").alias("component")), "components")
    return roots.join(smallest, "to").select("node", "component")


def _pointers(links: DataFrame) -> DataFrame:
    """For each vertex the first of itself and its neighbours in a random order."""
    def rank(end: str) -> Column:
        return F.struct(F.xxhash64(end).alias("r"), F.col(end).alias("v"))

    both = links.selectExpr("inline(array(struct(a as node, b as other), struct(b as node, a as other)))")
    return (both.groupBy("node").agg(F.min(rank("other")).alias("first"))
                .select("node", F.least(F.col("first"), rank("node"))["v"].alias("to")))


def components(edges: DataFrame, node: str = "node", value: str = "value") -> DataFrame:
    """Per node with at least one edge: ``component`` = the smallest node id of its component.

    ``edges`` holds one row per (node, value) link; a node that shares no value with another is
    its own component.
    """
    links = written_table(edges.select(F.col(node).alias("a"), F.col(value).alias("v")).dropDuplicates(), "values")
    first = written_table(links.groupBy("v").agg(F.min("a").alias("b")), "first")
    return (connected_components(links.join(first, "v").select("a", "b"))
            .withColumnRenamed("node", node))
