"""Connected components, and the co-authorship graph built on them.

Authors of one paper are linked to the paper's smallest author name (a star
instead of all pairs, which keeps the same components and grows linearly with
the author list).

Components are found by alternating two contractions of the edge list.  The
first hangs every larger neighbour of a node onto the node's smallest
neighbour; the second does the same for its smaller neighbours.  Both keep the
components and shorten every path, so the list becomes one star per component
after a number of rounds that grows with the logarithm of the longest path, not
with its length.  Rounds run until the list no longer changes.  Minima are
aggregated before they are joined back, so a node with very many neighbours is
combined map-side and its join partition can be split.  The lineage is cut in
the reliable checkpoint folder each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import cut_lineage


def author_edges(papers: DataFrame, authors_col: str = "normalized_authors") -> DataFrame:
    """Nodes as self-edges plus one edge from every author to the paper's smallest author."""
    names = papers.select(F.array_distinct(F.col(authors_col)).alias("a")).where(F.size("a") > 0)
    star = names.select(F.array_min("a").alias("hub"), F.explode("a").alias("node"))
    return star.select("node", "hub").distinct()


def _signature(pairs: DataFrame) -> tuple:
    row = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
    return tuple(row)


def component_stars(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that isn't the smallest of its component.

    ``edges`` has two columns of one orderable type, in either direction;
    self-edges, repeats and edges with a null end have no effect.
    """
    one, two = edges.columns
    pairs = cut_lineage(
        edges.where(F.col(one) != F.col(two))
        .select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b"))
        .distinct()
    )
    before = _signature(pairs)
    while before[0]:
        # a is always the larger end, so the larger neighbours of b are its a's.
        smallest = pairs.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("m"))
        hung = pairs.join(smallest, "b", "left").select("a", F.coalesce("m", "b").alias("b")).distinct()
        smallest = hung.groupBy("a").agg(F.min("b").alias("m"))
        lower = hung.join(smallest, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = cut_lineage(lower.unionByName(smallest.withColumnRenamed("m", "b")).distinct())
        after = _signature(pairs)
        if after == before:
            break
        before = after
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` where component is the smallest node name of its component."""
    nodes = edges.select("node").unionByName(edges.select(F.col("hub").alias("node"))).distinct()
    return nodes.join(component_stars(edges), "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def coauthor_components(papers: DataFrame) -> DataFrame:
    """Every distinct author with the smallest name of its component and the component size."""
    comp = cut_lineage(connected_components(author_edges(papers)))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("author"), "component", "component_size")
