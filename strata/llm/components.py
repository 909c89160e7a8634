"""Connected components of a link table, by alternating star contractions.

Each round rewires every node to the smallest node it knows, first from the larger
neighbours' side and then from the smaller ones', until the graph is a set of stars
around the smallest member. Only joins and partial aggregates are used: no component
is ever gathered in one task, and a chain of n links needs about log n rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import settled


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """For pairs (node, other): every ``other`` linked to the node's smallest neighbour."""
    smallest = pairs.groupBy("node").agg(F.min("other").alias("least"))
    smallest = smallest.select("node", F.least("node", "least").alias("least"))
    return pairs.join(smallest, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest one. Edges have high > low."""
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    return (
        _to_smallest(both)
        .filter("other > node")
        .select(F.col("other").alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = _to_smallest(edges.select(F.col("high").alias("node"), F.col("low").alias("other")))
    return (
        down.select(F.col("other").alias("high"), F.col("least").alias("low"))
        .unionByName(down.select(F.col("node").alias("high"), F.col("least").alias("low")))
        .filter("high > low")
        .distinct()
    )


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Rows (id, component) for every node of ``links``; component is its smallest member.

    Links are undirected; repeated links, self links and links with a NULL end are
    allowed and add nothing. Nodes without a link to another node are not returned.
    """
    edges = settled(
        links.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct()
    )
    state = _state(edges)
    while state[0]:
        edges = settled(_small_star(_large_star(edges)))
        previous, state = state, _state(edges)
        if state == previous:
            break
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(
        edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    )


def _state(edges: DataFrame) -> tuple:
    """Size and content hash of the edge set; equal in two rounds once all are stars."""
    mixed = F.xxhash64("high", "low")
    return tuple(
        edges.agg(
            F.count(F.lit(1)),
            F.bit_xor(mixed),
            F.sum(mixed.cast("decimal(38,0)")),
        ).first()
    )
