"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.joins import join_lookup, bloom_prefilter
from staylens.operators.ordering import top_k
from staylens.queries import changes, lookups, maps, market, reports
from tests.compare import assert_matches_sql


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_skew_join_is_used_when_lookup_is_too_large_to_broadcast(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(0, 60_000, 1, 8).selectExpr(
        "id", "IF(id % 3 > 0, 0, id) AS host"
    )
    joined_df = join_lookup(df, df.groupBy("host").count(), ["host"], "left")
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan_of(joined_df)


def test_bloom_prefilter_keeps_all_matches_without_shuffling_input(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(200_000).selectExpr("id", "nullif(id % 3, 2) * -1D AS sign")
    keys_df = df.where("id % 4 = 0").withColumn("sign", F.col("sign") + 0.0)
    filtered_df = bloom_prefilter(df, keys_df, ["id", "sign"])
    assert (
        filtered_df.where("id % 4 = 0").count() == 50_000
        and filtered_df.count() < 50_100
    )
    assert plan_of(filtered_df).count("Exchange hashpartitioning") == 1


def test_top_k_limits_groups_before_shuffle(spark, plan_of):
    df = spark.range(100).withColumn("key", F.col("id") % 2)
    plan = plan_of(top_k(df, ["key"], [F.desc("id")], 3))
    assert "Partial" in plan[plan.index("Exchange") :]


def test_point_lookup_pushes_down_bounding_box_and_prunes_columns(
    spark, small_data, plan_of
):
    plan = plan_of(lookups.avg_price_near_point(spark, small_data), "formatted")
    assert (
        "GreaterThanOrEqual(latitude," in plan and "LessThanOrEqual(longitude," in plan
    )
    assert "host_name" not in plan


@pytest.mark.parametrize(
    "query",
    [lookups.price_vs_nearby, maps.price_grid_gap_fill, changes.monthly_price_trend],
)
def test_range_and_neighbour_queries_avoid_nested_loop_joins(
    spark, small_data, plan_of, query
):
    plan = plan_of(query(spark, small_data))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize(
    "query, statement",
    [
        (changes.listing_price_history, changes.LISTING_PRICE_HISTORY_SQL),
        (changes.avg_price_as_of_request, changes.AVG_PRICE_AS_OF_REQUEST_SQL),
        (reports.popularity_ranking, reports.POPULARITY_RANKING_SQL),
        (reports.price_rank_within_group, reports.PRICE_RANK_WITHIN_GROUP_SQL),
        (maps.price_grid_intensity, maps.PRICE_GRID_INTENSITY_SQL),
        (market.price_outliers, market.PRICE_OUTLIERS_SQL),
        (maps.price_hotspot_regions, maps.PRICE_HOTSPOT_REGIONS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_match_sql_when_groups_span_partitions(
    spread, odd_data, query, statement
):
    assert_matches_sql(query(spread, odd_data), statement, odd_data)
