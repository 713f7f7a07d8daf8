"""Connected components, and the components of the genre graph.

``star_components`` turns any set of links into stars: every node linked to the smallest node
it can reach. Each round runs two steps, both an aggregation and a join. The first links every
larger neighbour of a node to the node's smallest neighbour; the second does so for the smaller
ones. Rounds go on until the links no longer change, which takes about the logarithm of the
longest chain. Links stay distributed: the loop on the driver sees only their number and a
checksum. Each round's links go to the shared checkpoint folder, so plans stay short and a lost
executor costs one round at most.

In the genre graph a node is a single genre, and a link joins two genres of the same app.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.catalog_reports import single_genres
from marketlens.session import ensure_checkpoint_dir


def genre_edges(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): distinct single genres and both directions of each co-listed pair."""
    sets = single_genres(catalog).select("genre_set")
    nodes = sets.select(F.explode("genre_set").alias("node")).distinct()
    pairs = sets.select(F.explode(F.filter(
        F.flatten(F.transform("genre_set", lambda a: F.transform(
            "genre_set", lambda b: F.struct(a.alias("src"), b.alias("dst"))))),
        lambda p: p["src"] != p["dst"])).alias("p")).select("p.src", "p.dst").distinct()
    return nodes, pairs


def _link_larger(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours linked to its smallest neighbour (or to itself)."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    return (both.join(least, "high").where(F.col("low") > F.col("high"))
            .select(F.col("low").alias("high"), F.least("least", "high").alias("low")).distinct())


def _link_smaller(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours linked to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where(F.col("low") != F.col("least")).select(
        F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def star_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (src, dst) but each component's smallest.

    ``component`` is the smallest node reachable. Direction, repeats and self-links don't
    matter. Nodes that are null link with nothing.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    ).distinct().checkpoint()
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
                          ).first()
        if tuple(state) == seen or state[0] == 0:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        seen = tuple(state)
        links = _link_smaller(_link_larger(links)).checkpoint()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) with component the smallest node reachable from node."""
    return nodes.join(star_components(edges), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))


def genre_components(catalog: DataFrame) -> DataFrame:
    """Per single genre: its component (smallest genre reachable) and the component's size."""
    nodes, edges = genre_edges(catalog)
    ensure_checkpoint_dir(catalog.sparkSession)
    comps = connected_components(nodes.checkpoint(), edges.checkpoint())
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("genre"), "component", "component_size")
