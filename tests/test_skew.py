"""Tests that the skew helpers match the standard Spark operations and actually split hot keys."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from roadlag.operators.skew import (
    filter_new_rows,
    lookup,
    get_top_n,
    semi_join,
    with_neighbour,
    with_rank,
    with_running_total,
    anti_join,
)
from tests.builders import make_dataframe
from tests.compare import assert_same_rows, collect_sorted


@pytest.mark.parametrize(("following", "shift"), [(False, "lag"), (True, "lead")])
def test_with_neighbour_matches_lag_and_lead_across_empty_buckets(
    spark, following, shift
):
    df = spark.range(600).selectExpr(
        "if(id % 3 = 0, 0, id % 50) AS key", "id * id AS item"
    )
    expected = df.selectExpr(
        "*", f"{shift}(item) OVER (PARTITION BY key ORDER BY item)"
    )
    assert_same_rows(
        with_neighbour(df, ["key"], "item", "item div 1000", "other", following),
        expected,
    )


def test_with_neighbour_treats_ties_as_consecutive_rows(spark):
    df = make_dataframe(
        spark, "key int, item int", [(1, item) for item in (1, 1, 1, 15, 15, 30)]
    )
    result = collect_sorted(
        with_neighbour(df, ["key"], "item", "item div 10", "other"), "item", "other"
    )
    assert result == [(1, 1), (1, 1), (1, None), (15, 1), (15, 15), (30, 15)]


def test_running_totals_accumulate_across_buckets(spark):
    df = spark.range(600).selectExpr(
        "if(id % 3 = 0, 0, id % 50) AS key", "id - 300 AS item", "id % 7 AS weight"
    )
    expected = df.selectExpr(
        "*",
        "sum(weight) OVER (PARTITION BY key ORDER BY item)",
        "sum(weight) OVER (PARTITION BY key)",
    )
    assert_same_rows(
        with_running_total(df, ["key"], ["item"], "floor(item / 40)", "weight"),
        expected,
    )


def test_filter_new_rows_excludes_already_stored_keys(spark):
    stored_df = spark.range(1000).selectExpr("id div 2 AS id")
    assert collect_sorted(
        filter_new_rows(spark.range(498, 502), stored_df, ["id"])
    ) == [(500,), (501,)]


def test_ranks_are_consecutive_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(500).selectExpr("id", "if(id < 300, 1, id % 7) AS weight")
    expected = df.selectExpr("*", "row_number() OVER (ORDER BY weight DESC, id)")
    assert_same_rows(with_rank(df, ["-weight", "id"], "rank"), expected)


def test_top_n_rows_are_ranked_in_sort_order(spark):
    assert collect_sorted(get_top_n(spark.range(100), ["-id"], 2)) == [(98, 2), (99, 1)]


def test_semi_and_anti_joins_are_null_safe(spark):
    left_df = make_dataframe(spark, "k int", [(1,), (1,), (2,), (None,)])
    right_df = make_dataframe(spark, "k int", [(1,), (1,), (None,)])
    assert collect_sorted(semi_join(left_df, right_df, ["k"])) == [(1,), (1,), (None,)]
    assert collect_sorted(anti_join(left_df, right_df, ["k"])) == [(2,)]


def test_lookup_triggers_skew_join_where_plain_join_does_not(spark, capsys):
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "40",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    skewed_df = session.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = session.range(2000).groupBy(expr("id % 1000 AS key")).count()

    def uses_skew_join(joined_df) -> bool:
        totals = joined_df.groupBy("key").agg(F.max("payload"), F.sum("count"))
        assert len(totals.collect()) == 1000
        totals.explain()
        return "skew=true" in capsys.readouterr().out

    assert uses_skew_join(lookup(skewed_df, lookup_df, ["key"]))
    assert not uses_skew_join(skewed_df.join(lookup_df, "key"))
