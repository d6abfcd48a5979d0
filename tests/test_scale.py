"""Test the query plan properties that jobs need to scale to large and skewed tables."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spintally.functions.columns import is_valid_score
from spintally.model import CHANGES, COUNTS, EXPORT_LINES, TRACK_STATE, USER_STATE
from spintally.operators.changes import apply_changes, winning_changes
from spintally.operators.count_lines import get_valid_lines, parse_lines
from spintally.operators.joins import (
    MAX_BROADCAST_ROWS,
    join_lookup,
    join_salted,
    join_sieved,
)
from spintally.operators.ranking import leading_rows, with_group_rank, top_n_per_group
from spintally.operators.rollover import sum_counts, zero_fill_users
from spintally.plans.daily import REFRESH_TRACKS, REFRESH_USERS, preview_rollover
from spintally.queries.base import SETTINGS, Workspace, read
from spintally.session import configured
from spintally.sources import stored
from spintally.sources.tables import folder_tables
from tests.support import (
    assert_same_rows,
    change_row,
    count_row,
    make_df,
    get_physical_plan,
    rows_moved,
    values,
)

# Makes Spark plan small tables the way it plans large ones.
LARGE_SCALE_CONF = {
    MAX_BROADCAST_ROWS: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.maxMetadataStringLength": "2000",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with configured(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a third of its rows on one hot key and many tied scores."""
    return spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id % 5000) AS key", "id % 7 AS score", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_splits_skewed_partition_unlike_plain_join(skewed, how):
    lookup_df = skewed.groupBy("key").count()
    aggs = [F.max("count"), F.count("id"), F.sum("id")]
    joined_df = join_lookup(skewed, lookup_df, ["key"], how).agg(*aggs)
    plain_df = skewed.join(lookup_df, "key", how).agg(*aggs)
    assert (
        joined_df.collect()
        == plain_df.collect()
        == [(30_012, 90_000, sum(range(90_000)))]
    )
    assert "skew=true" in get_physical_plan(joined_df)
    assert "skew=true" not in get_physical_plan(plain_df)


@pytest.mark.parametrize(
    ("how", "hot_key"),
    [("inner", "0"), ("left", "0"), ("left_anti", "1"), ("left_anti", "NULL")],
)
def test_salted_join_distributes_duplicates_and_matches_plain_join(spark, how, hot_key):
    duplicates_df = spark.range(0, 90_000, 1, 30).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id % 5000) AS key"
    )
    lookup_df = spark.range(0, 5000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = join_salted(duplicates_df, lookup_df, ["key"], how)
    assert_same_rows(joined_df, duplicates_df.join(lookup_df, "key", how))
    assert values(joined_df.groupBy(F.spark_partition_id()).count(), "count")[-1] < (
        6000,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_prefiltered_join_shuffles_few_unmatched_rows_and_matches_plain_join(
    spark, how
):
    df = spark.range(0, 50_000, 1, 4).selectExpr(
        "IF(id % 7 = 0, NULL, id) AS key", "-id AS `odd.name`"
    )
    lookup_df = spark.range(0, 100_000, 50, 2).selectExpr(
        "id AS key", "id + 1 AS value"
    )
    with configured(
        spark, {MAX_BROADCAST_ROWS: "500", "spark.sql.shuffle.partitions": "4"}
    ):
        joined_df = join_sieved(df, lookup_df, ["key"], how)
        with rows_moved(spark) as row_counts:
            joined_df.write.format("noop").mode("append").save()
        assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    assert row_counts[0] < 8000


def test_stored_duplicates_are_read_and_merged_across_many_tasks(
    spark, home, monkeypatch
):
    monkeypatch.setattr(stored, "ROWS_PER_FILE", 1000)
    table = stored.open_counts_table(spark, home)
    table.append(make_df(spark, COUNTS, [count_row()] * 20_000))
    with configured(spark, {"spark.sql.files.minPartitionNum": "20"}):
        merged_df = apply_changes(
            table.read(),
            winning_changes(make_df(spark, CHANGES, [change_row(1, user_id=2)])),
        )
        partition_sizes = [
            count
            for (count,) in values(
                merged_df.groupBy(F.spark_partition_id()).count(), "count"
            )
        ]
    assert sum(partition_sizes) == 20_001 and max(partition_sizes) <= 4000


def test_lookup_join_rejects_mismatched_join_key_types(skewed):
    with pytest.raises(TypeError, match="key"):
        join_lookup(skewed, skewed.selectExpr("int(key) AS key"), ["key"])


def test_ranks_match_row_number_window(skewed):
    order_by = [F.desc("score"), F.asc("id")]
    expected_df = skewed.withColumn(
        "place", F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    assert_same_rows(
        with_group_rank(skewed, ["key"], order_by, "place"),
        expected_df.withColumn("place", F.col("place").cast("long")),
    )
    for n in (3, 2000):
        assert_same_rows(
            top_n_per_group(skewed, ["key"], order_by, n, "place"),
            expected_df.filter(F.col("place") <= n),
        )


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    plan = get_physical_plan(
        top_n_per_group(
            skewed, ["key"], [F.desc(F.round("score", 9)), F.asc("id")], 10, "place"
        )
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_leading_rows_respects_per_request_rank_limit(spark):
    ranking_df = spark.range(1, 3001).selectExpr("1 AS key", "id AS place")
    requests_df = spark.sql(
        "SELECT 1 AS key, depth AS asker, depth FROM VALUES 0L, 1L, 1024L, 1025L, 9000L AS t(depth)"
    )
    by_request = leading_rows(
        requests_df, ranking_df, ["key"], "depth", "place"
    ).groupBy("asker")
    summary_df = by_request.agg(
        F.count("*").alias("rows"), F.max("place").alias("last")
    )
    assert values(summary_df, "rows", "last") == [
        (1, 1),
        (1024, 1024),
        (1025, 1025),
        (3000, 3000),
    ]


@pytest.mark.parametrize(
    "step", [REFRESH_USERS, REFRESH_TRACKS], ids=lambda step: step.name
)
def test_refresh_scans_and_shuffles_each_table_once(spark, awkward_dir, step):
    plan = get_physical_plan(
        step.update(folder_tables(spark, awkward_dir), SETTINGS).rows()
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (2, 2)
    assert "partial_sum" in plan


def test_daily_job_avoids_python_udfs_broadcasts_cross_joins_and_single_partitions(
    spark, awkward_dir
):
    tables = preview_rollover(folder_tables(spark, awkward_dir), SETTINGS)
    for table in (USER_STATE, TRACK_STATE):
        assert not re.search(
            "Python|Broadcast|Cartesian|SinglePartition",
            get_physical_plan(tables.read(table)),
        )


def test_filters_do_not_recompute_score_weights_or_line_splits(spark, awkward_dir):
    scored_df = preview_rollover(folder_tables(spark, awkward_dir), SETTINGS).read(
        USER_STATE
    )
    assert get_physical_plan(scored_df.filter(is_valid_score())).count("* 800.0") == 1
    assert (
        get_physical_plan(
            get_valid_lines(parse_lines(read(spark, awkward_dir, EXPORT_LINES)))
        ).count("split(")
        == 1
    )


def test_zero_fill_prunes_overwritten_counter_columns(spark, awkward_dir):
    users_df, counts_df = (
        read(spark, awkward_dir, table) for table in (USER_STATE, COUNTS)
    )
    read_schemas = re.findall(
        r"ReadSchema: (.*)",
        get_physical_plan(zero_fill_users(users_df, counts_df, SETTINGS)),
    )
    assert len(read_schemas) == 2 and not any(
        "current_" in schema for schema in read_schemas
    )


def test_lookback_prunes_date_partitions_and_pushes_down_grain_filter(
    spark, awkward_dir
):
    plan = get_physical_plan(
        sum_counts(Workspace(spark, awkward_dir).updatable(COUNTS).read(), SETTINGS)
    )
    assert re.search(r"PartitionFilters: \[[^]]*startdate#\d+ > 2024-01-25", plan)
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(date_type,D\)", plan)
