"""Tests comparing the graph algorithms with brute-force and dense linear algebra solutions."""

from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spintally.analytics.graphs import (
    compute_adjusted_skip_rates,
    compute_track_pagerank,
    find_similar_tracks,
    cluster_stations,
)
from spintally.model import USER_TOTALS
from spintally.operators import overlap
from spintally.operators.bipartite import NotConvergedError, solve_for_tracks
from spintally.operators.components import find_connected_components
from spintally.queries.base import read
from tests.support import rows_moved, values


def generate_skewed_links(seed, num_items, num_heavy_users, num_light_users):
    """Generate skewed (item, user) edges: heavy users (shops) play most items and light users play a few."""
    rng = Random(seed)
    edges = {
        (item, user)
        for user in range(num_heavy_users)
        for item in range(num_items)
        if rng.random() < 0.8
    }
    for user in range(num_heavy_users, num_heavy_users + num_light_users):
        edges |= {
            (item, user) for item in rng.sample(range(2 * num_items), rng.randint(1, 9))
        }
    return sorted(edges)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(overlap, "BLOCK_ITEMS", 16)


@pytest.mark.parametrize("shops", [20, 40])
def test_shuffle_volume_scales_linearly_with_tracks_for_partially_overlapping_shops(
    spark, shops
):
    shuffle_totals = []
    for num_tracks in (1500, 3000):
        edges_df = spark.range(num_tracks * shops).filter("pmod(xxhash64(id), 10) < 6")
        edges_df = edges_df.selectExpr(
            "1L AS group_id", f"id DIV {shops} AS item", f"id % {shops} AS user_id"
        )
        with rows_moved(spark) as shuffled_rows:
            assert (
                overlap.find_nearest_items(edges_df, n=10, min_shared=3).count()
                == 10 * num_tracks
            )
            assert (
                overlap.find_linked_items(edges_df, min_shared=2, one_in=10).count()
                < 5 * num_tracks
            )
        shuffle_totals += shuffled_rows
    assert (
        shuffle_totals[0] < 40 * 1500 * shops
        and shuffle_totals[1] < 2.3 * shuffle_totals[0]
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_long_chain_forms_single_connected_component(spark, shuffled):
    nodes = list(range(200))
    if shuffled:
        Random(1).shuffle(nodes)
    chain_edges = [
        {"group_id": 1, "node": node, "other": neighbor}
        for node, neighbor in zip(nodes, nodes[1:])
    ]
    disjoint_edges = [
        {"group_id": 2, "node": 5, "other": 7},
        {"group_id": 2, "node": 9, "other": 9},
    ]
    roots_df = find_connected_components(
        spark.createDataFrame(pa.Table.from_pylist(chain_edges + disjoint_edges))
    )
    assert values(roots_df, "group_id", "node", "root") == [
        *[(1, node, 0) for node in range(1, 200)],
        (2, 7, 5),
    ]


def group_matrices(user_totals_df, condition):
    """Yield each group's (group, track) keys and its track-by-user play and skip matrices."""
    rows_by_group = defaultdict(list)
    for row in user_totals_df.filter(condition).distinct().fillna(0).collect():
        rows_by_group[row.group_id].append(row[1:])
    for group, rows in rows_by_group.items():
        track_ids, user_ids, plays, skips = np.array(rows).T
        (tracks, track_idx), (users, user_idx) = (
            np.unique(ids, return_inverse=True) for ids in (track_ids, user_ids)
        )
        matrices = np.zeros((2, len(tracks), len(users)))
        matrices[:, track_idx, user_idx] = plays, skips
        yield [(group, track) for track in tracks.tolist()], *matrices


def bipartite_adjacency(weights):
    return np.block(
        [
            [np.zeros((len(weights),) * 2), weights],
            [weights.T, np.zeros((weights.shape[1],) * 2)],
        ]
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_pagerank_matches_dense_solution(spark, request, tables):
    user_totals_df = read(spark, request.getfixturevalue(tables), USER_TOTALS)
    expected = {}
    for keys, plays, _ in group_matrices(user_totals_df, "current_month_plays > 0"):
        weights = bipartite_adjacency(plays)
        ranks = np.linalg.solve(
            np.eye(len(weights)) - 0.85 * weights / weights.sum(0),
            np.full(len(weights), 0.15),
        )
        for key, listeners, rank in zip(keys, (plays > 0).sum(1), ranks):
            expected[key] = (listeners, pytest.approx(rank, rel=5e-4))
    assert {
        row[:2]: row[2:] for row in compute_track_pagerank(user_totals_df).collect()
    } == expected


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_adjusted_skip_rates_match_ridge_regression(spark, request, tables):
    user_totals_df = read(spark, request.getfixturevalue(tables), USER_TOTALS)
    expected = {}
    has_rate = "current_month_plays > 0 AND current_month_skips IS NOT NULL"
    for keys, plays, skips in group_matrices(user_totals_df, has_rate):
        has_plays = plays > 0
        rates = np.clip(skips / np.maximum(plays, 1), 0, 1)
        mean = rates[has_plays].mean()
        centred = (rates - mean) * has_plays
        adjacency = bipartite_adjacency(has_plays)
        effects = np.linalg.solve(
            adjacency + np.diag(adjacency.sum(0) + 10),
            np.r_[centred.sum(1), centred.sum(0)],
        )
        for key, listeners, rate_sum, effect in zip(
            keys, has_plays.sum(1), rates.sum(1), effects
        ):
            expected[key] = (
                listeners,
                pytest.approx(rate_sum / listeners),
                pytest.approx(mean + effect, rel=5e-4),
            )
    assert {
        row[:2]: row[2:]
        for row in compute_adjusted_skip_rates(user_totals_df).collect()
    } == expected


@pytest.fixture
def hub_system(spark):
    """Build a linear system with a hub track and a hub user, with constants chosen so that x is 1 at every node."""
    edges_df = spark.range(1, 30).selectExpr(
        "1L AS group_id",
        "stack(3, 0L, id, id, 0L, id, id) AS (track_id, user_id)",
        "double(id) AS weight",
    )
    agg_exprs = [
        F.expr("count(*) AS degree"),
        F.expr("sum(weight) + 20 AS diagonal"),
        F.expr("20D AS constant"),
    ]
    return edges_df, *(
        edges_df.groupBy("group_id", node_col).agg(*agg_exprs)
        for node_col in ("track_id", "user_id")
    )


def test_sharding_hubs_does_not_change_the_solution(hub_system):
    solution_df = solve_for_tracks(*hub_system, links_per_shard=4)
    assert values(solution_df, "x") == [(pytest.approx(1, rel=5e-4),)] * 30


def test_solver_raises_when_not_converged(hub_system):
    with pytest.raises(NotConvergedError):
        solve_for_tracks(*hub_system, tolerance=1e-30, max_steps=2)
