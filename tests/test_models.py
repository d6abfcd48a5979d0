"""Tests that the models outperform their baselines on held-out days without data leakage."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spintally.model import COUNTS, LISTENER_KEY, TRACK_KEY, USER_KEY
from spintally.models import recommendations
from spintally.models.forecast import forecast_week
from spintally.models.lapse import predict_lapses
from spintally.models.recommendations import recommend_unheard_tracks, recommend_tracks
from spintally.models.regression import fit_logistic
from spintally.models.segments import segment_listeners
from spintally.models.skips import predict_skips
from spintally.queries.base import read
from tests.support import count_row, days_ago, make_df, values


def test_listeners_with_equal_rates_share_a_segment(spark):
    counts_df = make_df(
        spark,
        COUNTS,
        [count_row(user_id=n, streams_count=20 * n, skips_count=n) for n in (1, 2, 3)],
    )
    assert values(segment_listeners(counts_df), "segment") == [(0,)] * 3


UNHEARD_TRACKS_SQL = """
    WITH heard AS (SELECT DISTINCT group_id, user_id, track_id FROM activity WHERE plays > 0 AND age > 7)
    SELECT *, row_number() OVER (PARTITION BY group_id, user_id ORDER BY listeners DESC, track_id) AS place
    FROM (SELECT DISTINCT group_id, user_id FROM heard)
    NATURAL JOIN (SELECT group_id, track_id, count(*) AS listeners FROM heard GROUP BY ALL)
    ANTI JOIN heard USING (group_id, user_id, track_id)
"""


def listener_track_keys(arrow_table):
    return set(
        zip(*(arrow_table[name].to_pylist() for name in (*LISTENER_KEY, "track_id")))
    )


def test_recommendations_match_brute_force_scoring(spark):
    rng = np.random.default_rng(1)
    num_stations = 4
    num_tracks = 300
    num_users = 30
    weights = rng.integers(1, 50, (num_stations, num_tracks, num_users)) * (
        rng.random((num_stations, num_tracks, num_users)) < 0.03
    )
    # One listener has played only the top 150 tracks of a single station.
    weights[:, :, 0] = 0
    weights[0, :150, 0] = 1000
    nonzero_idx = np.argwhere(weights)
    interest_pdf = pd.DataFrame(nonzero_idx, columns=USER_KEY[1:]).assign(
        group_id=1, weight=weights[tuple(nonzero_idx.T)]
    )

    track_share = weights.sum(2) / weights.sum((1, 2))[:, None]
    station_share = weights.sum(1) / weights.sum((0, 1))
    has_plays = weights.any(0)
    popularity_rank = np.argsort(np.argsort(-has_plays.sum(1), kind="stable")) + 1
    affinity = np.maximum(
        (track_share[:, :, None] * station_share[:, None, :]).max(0),
        1e-4 / popularity_rank[:, None],
    )
    affinity[has_plays | ~has_plays.any(1, keepdims=True)] = 0
    top_tracks = np.argsort(-affinity, axis=0, kind="stable")[:10]

    result_df = recommend_unheard_tracks(
        spark.createDataFrame(pa.Table.from_pandas(interest_pdf)), 10
    )
    assert values(result_df, "user_id", "track_rank", "track_id") == [
        (user, rank + 1, top_tracks[rank, user])
        for user in range(num_users)
        for rank in range(10)
    ]


@pytest.mark.parametrize(
    ("model", "key", "prediction"),
    [
        (predict_skips, USER_KEY, "skip_probability"),
        (predict_lapses, LISTENER_KEY, "lapse_probability"),
        (forecast_week, TRACK_KEY, "forecast_plays"),
        (recommend_tracks, (*LISTENER_KEY, "track_rank"), "track_id"),
    ],
)
def test_rows_after_cutoff_do_not_leak_into_predictions(
    spark, sample_dir, model, key, prediction
):
    counts_df = read(spark, sample_dir, COUNTS)
    cutoff = days_ago(15)
    is_after_cutoff = F.col("startdate") > cutoff
    altered_df = counts_df.filter(
        ~is_after_cutoff | (F.col("skips_count") > 0)
    ).withColumn(
        "streams_count", F.when(is_after_cutoff, 50).otherwise(F.col("streams_count"))
    )
    original_pdf, altered_pdf = (
        model(df, cutoff).toArrow().to_pandas() for df in (counts_df, altered_df)
    )
    joined_pdf = original_pdf.merge(altered_pdf, on=list(key))
    assert len(joined_pdf) > 300
    np.testing.assert_allclose(
        joined_pdf[f"{prediction}_x"], joined_pdf[f"{prediction}_y"], rtol=0, atol=1e-9
    )


@pytest.mark.parametrize(
    ("model", "expected"),
    [(predict_skips, 2.5 / 3), (predict_lapses, 0.5), (forecast_week, 0)],
)
def test_model_handles_minimal_training_data(spark, model, expected):
    rows = [
        count_row(age, streams_count=1, skips_count=skips)
        for age, skips in ((3, None), (9, 5), (10, -1))
    ]
    (row,) = model(make_df(spark, COUNTS, rows), days_ago(8)).collect()
    assert row[-1] == pytest.approx(expected, abs=1e-3)


def test_logistic_fit_is_consistent_across_sample_sizes(spark):
    training_dfs = [
        spark.range(n).selectExpr("id % 2 AS x", "id % 2 AS label", "1D AS weight")
        for n in (10, 49, 51)
    ]
    coef_n10, coef_n49, coef_n51 = (
        fit_logistic(df, ["x"]).coefficients["x"] for df in training_dfs
    )
    assert 1 < coef_n10 < coef_n49 < coef_n51 < 1.05 * coef_n49


def test_skip_probability_is_weighted_by_play_count(spark):
    training_rows = [
        count_row(9, streams_count=990),
        count_row(9, user_id=2, streams_count=10, skips_count=10),
    ]
    (row,) = predict_skips(
        make_df(spark, COUNTS, [*training_rows, count_row(3, streams_count=1)]),
        days_ago(8),
    ).collect()
    assert row.skip_probability == pytest.approx(0.01, abs=1e-3)


def test_forecast_of_constant_plays_is_independent_of_row_granularity(
    spark, sample_dir
):
    daily_rows = [count_row(age, track_id=1, streams_count=30) for age in range(90)]
    split_rows = [count_row(age, track_id=2, streams_count=3) for age in range(90)] * 10
    forecasts_df = forecast_week(
        read(spark, sample_dir, COUNTS).union(
            make_df(spark, COUNTS, daily_rows + split_rows)
        ),
        days_ago(8),
    )
    unsplit_forecast, split_forecast = values(
        forecasts_df.filter("station_id = 10 AND track_id IN (1, 2)"), "forecast_plays"
    )
    assert unsplit_forecast == split_forecast == (pytest.approx(210, rel=0.01),)


def test_heavy_user_candidate_count_scales_linearly_with_stations(spark, monkeypatch):
    original_leading_rows = recommendations.leading_rows
    candidate_counts = []

    def spy_leading_rows(*args):
        candidates_df = original_leading_rows(*args)
        candidate_counts[-1] += candidates_df.filter("user_id = 0").count()
        return candidates_df

    monkeypatch.setattr(recommendations, "leading_rows", spy_leading_rows)
    for num_stations in (20, 40):
        candidate_counts.append(0)
        # Each station has 1,000 tracks of its own, and the heavy user (user 0) has played every 40th.
        columns = [
            "1L AS group_id",
            "id DIV 1000 AS station_id",
            "id AS track_id",
            "id % 40 AS user_id",
        ]
        recommend_unheard_tracks(
            spark.range(1000 * num_stations).selectExpr(
                *columns, "1000 + id % 1000 AS weight"
            ),
            10,
        )
    assert (
        candidate_counts[0] <= 20 * 20
        and candidate_counts[1] <= 2.1 * candidate_counts[0]
    )
