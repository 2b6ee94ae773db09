"""Iterative graph algorithms. Each materializes intermediate state to truncate the query plan and survive failures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillstream.operators.joins import look_up
from tillstream.sources.workspace import materialize

_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component, given undirected edges (`source`, `target`).

    Root nodes have no output row. Uses the alternating large-star and small-star algorithm (Kiveris
    et al., "Connected Components in MapReduce and Beyond", 2014), which converges in few iterations even for
    long chains and never increases the edge count. The root of a giant component is a hot key, which `look_up` handles.
    """
    links = edges.select(
        greatest("source", "target").alias("node"),
        least("source", "target").alias("root"),
    )
    links = materialize(links.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(links):
        links = materialize(small_star(materialize(large_star(links))))
    return links


def propagate_shares(shares: DataFrame, edges: DataFrame, steps: int) -> DataFrame:
    """Return the `share` of each `node` after `steps` iterations over weighted edges (`source`, `target`, `weight`).

    In each iteration, a node distributes its entire share in proportion to its outgoing edge weights.
    A node without outgoing edges keeps its share.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    rate = col("weight") / col("outgoing")
    transitions = edges.join(out_weights, "source").select(
        "source", "target", rate.alias("rate")
    )
    # Add a self-loop to every node, even with rate 0, so it stays in the output when its share drops to zero.
    self_loops = shares.select(col("node").alias("source")).join(
        out_weights, "source", "left"
    )
    rates = materialize(
        transitions.union(
            self_loops.select(
                "source", "source", col("outgoing").isNull().cast("double")
            )
        )
    )
    for step in range(steps):
        if step and step % _CHECKPOINT_INTERVAL == 0:
            shares = materialize(shares)
        flows = shares.withColumnRenamed("node", "source").join(rates, "source")
        shares = flows.groupBy(col("target").alias("node")).agg(
            F.sum(col("share") * col("rate")).alias("share")
        )
    return shares


def large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = links.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    return look_up(links, min_neighbours, ["root"]).select(
        "node", coalesce("smallest", "root").alias("root")
    )


def small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("smallest"))
    relinked_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    joined = look_up(links, min_neighbours, ["node"], "inner")
    return joined.select(
        relinked_node.alias("node"), col("smallest").alias("root")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every non-root node has exactly one link."""
    endpoints = links.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("links"), F.min("side").alias("side")
    )
    return degrees.filter((col("side") == 0) & (col("links") > 1)).isEmpty()
