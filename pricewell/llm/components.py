"""Connected components of a graph that may not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pricewell.llm.tables import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` with the smallest node it can reach.

    ``edges`` has two bigint columns, in either direction, repeats allowed;
    rows with a null end are ignored.  Returns ``node, component``, one row
    per node that has an edge to another node (a loop is no such edge), none
    for an empty input.

    Links are rewritten in alternating star steps (every neighbour of a node
    is linked to the node's smallest neighbour) until each component is one
    star.  The number of rounds grows with the logarithm of the longest
    path.  A node with very many links is reduced by a partially aggregated
    minimum, and the join back to its links can be split by row.
    """
    a, b = (F.col(c) for c in edges.columns)
    links = materialize(
        edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "links")
    state = _fingerprint(links)
    while state[0]:
        links = materialize(_small_star(_large_star(links)), "links")
        before, state = state, _fingerprint(links)
        if before == state:
            break
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and an order-free hash: equal when nothing has changed."""
    mixed = F.xxhash64("high", "low")
    return tuple(links.agg(F.count("*"), F.sum(F.shiftright(mixed, 20)), F.bit_xor(mixed)).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour or itself."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
        links.select(F.col("low").alias("node"), F.col("high").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = (links.join(least, "high").where("low <> least")
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()
