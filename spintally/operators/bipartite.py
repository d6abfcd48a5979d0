"""Solve linear systems on the bipartite graph of listeners and tracks.

Every node (listener or track) has an unknown x and the equation

    diagonal * x - sum(weight * neighbour's x, over the node's links) = constant

where the diagonal exceeds the sum of the node's weights (strict diagonal dominance). Graph ranks and
ridge estimates of listener and track effects both have this form. The listener variables are eliminated,
and the track system is solved with a conjugate gradient variant that needs one pass per iteration
(Chronopoulos and Gear, 1989). This takes about a third as many passes as fixed-point iteration, and the
residual gives an error bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.model import GROUP_TRACK_KEY, LISTENER_KEY
from spintally.operators.joins import join_lookup
from spintally.session import shuffle_partitions
from spintally.sources.scratch import IterationCheckpointer, materialize

# A node with more links than this is split into shards, and its value is replicated to each shard.
LINKS_PER_SHARD = 100_000

# Lower bound on the relative error's denominator, for solutions close to 0.
_EPSILON = 1e-7


class NotConvergedError(RuntimeError):
    """Raised when the solver does not reach the tolerance within the iteration limit."""


def solve_for_tracks(
    links: DataFrame,
    tracks: DataFrame,
    listeners: DataFrame,
    tolerance: float = 5e-4,
    max_steps: int = 500,
    links_per_shard: int = LINKS_PER_SHARD,
) -> DataFrame:
    """Solve to within the relative `tolerance` and return each track's key, degree, diagonal and x.

    `links` has group_id, track_id, user_id and a positive weight. `tracks` and `listeners` have their
    key, degree (the number of links), diagonal and constant.
    """
    links = _join_node_attributes(links, tracks, listeners, links_per_shard)
    checkpointer = IterationCheckpointer(links.sparkSession, "solver")
    with _cache_partitioned_links(
        links, "track", "user"
    ) as track_links, _cache_partitioned_links(links, "user", "track") as user_links:
        state = materialize(_init_solver_state(links), "solver")
        step_size = momentum = previous_rho = 0.0
        for _ in range(max_steps):
            updated_state = _update_solver_state(state, step_size, momentum)
            state, metrics = checkpointer.advance(
                _with_matrix_product(updated_state, track_links, user_links),
                *map(F.expr, _SOLVER_AGGREGATES),
            )
            if _relative_error_bound(metrics) <= tolerance:
                return state.select(*GROUP_TRACK_KEY, "degree", "diagonal", "x")
            rho = metrics["rho"]
            momentum = rho / previous_rho if previous_rho else 0.0
            step_size = rho / (
                metrics["curvature"] - (momentum * rho / step_size if momentum else 0.0)
            )
            previous_rho = rho
    raise NotConvergedError(
        f"the relative error is still above {tolerance} after {max_steps} steps"
    )


def _join_node_attributes(
    links: DataFrame, tracks: DataFrame, listeners: DataFrame, links_per_shard: int
) -> DataFrame:
    for side, nodes, key in (
        ("track", tracks, GROUP_TRACK_KEY),
        ("user", listeners, LISTENER_KEY),
    ):
        attribute_exprs = [
            f"{name} AS {side}_{name}" for name in ("degree", "diagonal", "constant")
        ]
        shard_count_sql = f"(degree - 1) DIV {links_per_shard} + 1 AS {side}_shards"
        links = join_lookup(
            links, nodes.selectExpr(*key, *attribute_exprs, shard_count_sql), key
        )
    return materialize(links, "links")


@contextmanager
def _cache_partitioned_links(
    links: DataFrame, sender: str, receiver: str
) -> Iterator[DataFrame]:
    """Cache the links partitioned by sender and shard, so that iterations shuffle only node values."""
    partition_key = ("group_id", "node", "shard")
    partitioned_links = (
        links.selectExpr(
            "group_id",
            f"{sender}_id AS node",
            f"pmod(xxhash64({receiver}_id), {sender}_shards) AS shard",
            f"{receiver}_id AS receiver",
            f"{receiver}_shards AS receiver_shards",
            f"weight / {receiver}_diagonal AS weight",
        )
        .repartition(shuffle_partitions(links.sparkSession), *partition_key)
        .sortWithinPartitions(*partition_key)
        .persist()
    )
    try:
        yield partitioned_links
    finally:
        partitioned_links.unpersist()


def _aggregate_messages(node_values: DataFrame, links: DataFrame) -> DataFrame:
    """Send `node_values` (group_id, node, shards, value) along the links and return each receiver's weighted sum."""
    replicated_values = node_values.selectExpr(
        "group_id", "node", "explode(sequence(0L, shards - 1)) AS shard", "value"
    )
    return (
        links.join(replicated_values, ["group_id", "node", "shard"])
        .groupBy("group_id", "receiver", "receiver_shards")
        .agg(F.expr("sum(weight * value)"))
        .toDF("group_id", "node", "shards", "value")
    )


def _init_solver_state(links: DataFrame) -> DataFrame:
    """Initialize the reduced track system S x = target at x = 0. `slack` is a lower bound on each row sum of S."""
    return (
        links.groupBy(*GROUP_TRACK_KEY)
        .agg(
            *[
                F.expr(f"max(track_{name}) AS {name}")
                for name in ("degree", "shards", "diagonal")
            ],
            F.expr(
                "max(track_constant) + sum(weight * user_constant / user_diagonal) AS target"
            ),
            F.expr("max(track_diagonal) - sum(weight) AS slack"),
        )
        .selectExpr(
            "*",
            "target AS residual",
            *[f"0D AS {name}" for name in ("x", "heading", "image", "product")],
        )
    )


def _update_solver_state(
    state: DataFrame, step_size: float, momentum: float
) -> DataFrame:
    """Take one step along the new search direction (`heading`). `image` is S times that direction."""
    direction_sql = f"(residual / diagonal + {momentum!r}D * heading)"
    image_sql = f"(product + {momentum!r}D * image)"
    return state.selectExpr(
        "* EXCEPT (x, residual, heading, image, product)",
        f"x + {step_size!r}D * {direction_sql} AS x",
        f"residual - {step_size!r}D * {image_sql} AS residual",
        f"{direction_sql} AS heading",
        f"{image_sql} AS image",
    )


def _with_matrix_product(
    state: DataFrame, track_links: DataFrame, user_links: DataFrame
) -> DataFrame:
    """Add `product` = S * (residual / diagonal) by passing messages from tracks to listeners and back."""
    outgoing = state.selectExpr(
        "group_id", "track_id AS node", "shards", "residual / diagonal AS value"
    )
    incoming = _aggregate_messages(
        _aggregate_messages(outgoing, track_links), user_links
    ).selectExpr("group_id", "node AS track_id", "value")
    return state.join(incoming, list(GROUP_TRACK_KEY)).selectExpr(
        "* EXCEPT (value)", "residual - diagonal * value AS product"
    )


_SOLVER_AGGREGATES = (
    "sum(residual * residual / diagonal) AS rho",
    "sum(product * residual / diagonal) AS curvature",
    "max(abs(residual) / slack) AS absolute_error",
    "min(IF(x = 0, NULL, abs(x))) AS smallest_x",
    "max(IF(target > 0, abs(residual) / target, double('inf'))) AS residual_share",
)


def _relative_error_bound(metrics: dict[str, Any]) -> float:
    """Return the tighter of two relative error bounds. Both hold because the inverse of S has no negative entries."""
    if not metrics.get("rho"):
        return 0.0
    return min(
        metrics["residual_share"],
        metrics["absolute_error"] / max(metrics["smallest_x"] or 0.0, _EPSILON),
    )
