"""Connected components using alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

The number of iterations grows with the logarithm of a component's size rather than with its
diameter, and no iteration increases the number of links.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.operators.joins import join_lookup
from spintally.sources.scratch import IterationCheckpointer

_NODE_KEY = ("group_id", "node")


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each node in `links` (group_id, node, other) to the smallest node in its component.

    The result has the columns group_id, node and root. Root nodes have no row of their own.
    """
    checkpointer = IterationCheckpointer(links.sparkSession, "components")
    checksum_exprs = [
        F.count("*").alias("links"),
        F.bit_xor(F.xxhash64(*_NODE_KEY, "other")).alias("checksum"),
    ]
    oriented_links = links.selectExpr(
        "group_id", "greatest(node, other) AS node", "least(node, other) AS other"
    )
    links, metrics = checkpointer.advance(
        oriented_links.filter("node > other").distinct(), *checksum_exprs
    )
    previous_metrics = None
    while metrics["links"] and metrics != previous_metrics:
        previous_metrics = metrics
        links, metrics = checkpointer.advance(
            _small_star(_large_star(links)), *checksum_exprs
        )
    return links.withColumnRenamed("other", "root")


def find_local_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for a small in-memory graph numbered from 0."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    """Return each node's smallest neighbour. Links must point from the larger node to the smaller one."""
    return links.groupBy(*_NODE_KEY).agg(F.min("other").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Relink each node's larger neighbours to its smallest neighbour, if that is smaller than the node."""
    min_neighbours = _find_min_neighbours(links).withColumnRenamed("node", "other")
    joined = join_lookup(links, min_neighbours, ["group_id", "other"], "left")
    return joined.select(
        *_NODE_KEY, F.coalesce("lowest", "other").alias("other")
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    joined = join_lookup(links, _find_min_neighbours(links), _NODE_KEY)
    return joined.selectExpr(
        "group_id", "IF(other = lowest, node, other) AS node", "lowest AS other"
    ).distinct()
