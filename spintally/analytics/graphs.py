"""Graph analytics on tracks and stations based on shared listeners. Each group is a separate graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.functions.periods import in_last_days
from spintally.model import GROUP_TRACK_KEY, LISTENER_KEY, STATION_KEY, USER_TOTALS
from spintally.operators.activity import get_daily_activity
from spintally.operators.bipartite import solve_for_tracks
from spintally.operators.components import find_connected_components
from spintally.operators.joins import broadcast_join_if_small
from spintally.operators.overlap import (
    HEAVY_LISTENER_THRESHOLD,
    find_linked_items,
    find_nearest_items,
)
from spintally.settings import RunSettings
from spintally.sources.scratch import materialize


def find_similar_tracks(
    user_totals: DataFrame,
    n: int = 10,
    min_shared: int = 3,
    heavy_listener_threshold: int = HEAVY_LISTENER_THRESHOLD,
) -> DataFrame:
    """Return each track's top `n` neighbors by cosine similarity of monthly listeners. No listener is excluded."""
    interactions = _get_listener_track_pairs(user_totals).selectExpr(
        "group_id", "track_id AS item", "user_id"
    )
    return find_nearest_items(
        interactions, n, min_shared, heavy_listener_threshold
    ).selectExpr(
        "group_id",
        "item AS track_id",
        "place AS similar_rank",
        "other AS similar_track_id",
        "shared AS shared_listeners",
        "similarity",
    )


def cluster_stations(
    counts: DataFrame,
    settings: RunSettings,
    min_shared: int = 2,
    jaccard_denominator: int = 10,
    heavy_listener_threshold: int = HEAVY_LISTENER_THRESHOLD,
) -> DataFrame:
    """Cluster stations into connected components, each labeled with its smallest station id.

    Two stations are connected if they share at least `min_shared` monthly listeners and the Jaccard
    similarity of their monthly audiences is at least `1 / jaccard_denominator`.
    """
    month_activity = get_daily_activity(counts).filter(
        in_last_days(settings.month_days, settings) & (F.col("plays") > 0)
    )
    audiences = materialize(
        month_activity.selectExpr(
            "group_id", "station_id AS item", "user_id"
        ).distinct(),
        "audiences",
    )
    edges = find_linked_items(
        audiences, min_shared, jaccard_denominator, heavy_listener_threshold
    ).withColumnRenamed("item", "node")
    stations = (
        audiences.groupBy("group_id", F.col("item").alias("node"))
        .agg(F.count("*").alias("listeners"))
        .join(find_connected_components(edges), ["group_id", "node"], "left")
        .selectExpr(
            "group_id",
            "node AS station_id",
            "listeners",
            "coalesce(root, node) AS cluster_id",
        )
    )
    cluster_key = ["group_id", "cluster_id"]
    cluster_sizes = materialize(
        stations.groupBy(*cluster_key).agg(F.count("*").alias("cluster_size")),
        "clusters",
    )
    return broadcast_join_if_small(stations, cluster_sizes, cluster_key).select(
        *STATION_KEY, "listeners", "cluster_id", "cluster_size"
    )


def compute_track_pagerank(user_totals: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each track's PageRank in the undirected listener-track graph, weighted by monthly plays.

    Solving for each node's rank divided by its weighted degree makes the linear system symmetric.
    """
    edges = _get_listener_track_pairs(user_totals).selectExpr(
        *USER_TOTALS.key, "double(current_month_plays) AS weight"
    )
    equation_terms = [
        F.count("*").alias("degree"),
        (F.sum("weight") / damping).alias("diagonal"),
        F.lit((1 - damping) / damping).alias("constant"),
    ]
    tracks, listeners = (
        edges.groupBy(*key).agg(*equation_terms)
        for key in (GROUP_TRACK_KEY, LISTENER_KEY)
    )
    rank = F.col("x") * F.col("diagonal") * damping
    return solve_for_tracks(edges, tracks, listeners).select(
        *GROUP_TRACK_KEY, F.col("degree").alias("listeners"), rank.alias("graph_rank")
    )


def compute_adjusted_skip_rates(
    user_totals: DataFrame, shrinkage: float = 10.0
) -> DataFrame:
    """Compute each track's skip rate, both raw and adjusted for listener bias.

    A listener's skip rate for a track is modeled as the group mean plus a listener effect plus a track
    effect, fitted by ridge regression. The unknowns are `mean + effect` for each track and `-effect`
    for each listener.
    """
    skip_rates = (
        _get_listener_track_pairs(user_totals)
        .filter("current_month_skips IS NOT NULL")
        .selectExpr(
            *USER_TOTALS.key,
            "least(greatest(current_month_skips / current_month_plays, 0), 1) AS rate",
        )
    )
    agg_exprs = [
        F.count("*").alias("degree"),
        (F.count("*") + shrinkage).alias("diagonal"),
        F.sum("rate").alias("rates"),
    ]
    listeners = (
        skip_rates.groupBy(*LISTENER_KEY)
        .agg(*agg_exprs)
        .withColumn("constant", -F.col("rates"))
    )
    tracks = materialize(skip_rates.groupBy(*GROUP_TRACK_KEY).agg(*agg_exprs), "tracks")
    group_means = tracks.groupBy("group_id").agg(
        F.expr("sum(rates) / sum(degree) AS mean")
    )
    track_equations = broadcast_join_if_small(
        tracks, group_means, ["group_id"]
    ).withColumn("constant", F.col("rates") + shrinkage * F.col("mean"))
    solution = solve_for_tracks(
        skip_rates.selectExpr(*USER_TOTALS.key, "1D AS weight"),
        track_equations,
        listeners,
    )
    return tracks.join(
        solution.select(*GROUP_TRACK_KEY, "x"), list(GROUP_TRACK_KEY)
    ).selectExpr(
        *GROUP_TRACK_KEY,
        "degree AS listeners",
        "rates / degree AS raw_skip_rate",
        "x AS adjusted_skip_rate",
    )


def _get_listener_track_pairs(user_totals: DataFrame) -> DataFrame:
    """Return one row per listener-track pair with at least one play in the month."""
    return user_totals.filter("current_month_plays > 0").dropDuplicates(
        list(USER_TOTALS.key)
    )
