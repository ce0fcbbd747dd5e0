"""Test that skew joins match a plain join under every size-based join strategy."""

import pytest
from pyspark.sql import functions as F

from callsift.operators import joins, lookup
from callsift.session import unless_set
from tests.support import bag, get_physical_plan

N_ROWS = 6000

# Broadcast thresholds that fit the whole table, only its most frequent keys, or nothing.
WHOLE, HEAD, NOTHING = 10**6, 500, 0


@pytest.fixture
def rows(spark):
    """Return skewed rows: a third have key 0, a sixth an unmatched key, and a sixth a null key."""
    key_expr = "CASE WHEN id % 6 < 2 THEN 0 WHEN id % 6 = 2 THEN -1 WHEN id % 6 > 3 THEN id END"
    return spark.range(N_ROWS).selectExpr("id", f"{key_expr} AS key")


@pytest.fixture
def table(spark, monkeypatch):
    monkeypatch.setattr(joins, "COMMON_KEYS", 5)
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    return spark.range(N_ROWS).selectExpr("nullif(id div 2, 7) AS key", "id AS value")


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("limit", [WHOLE, HEAD, NOTHING])
def test_all_join_strategies_match_plain_join(rows, table, monkeypatch, limit, how):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    joined_df = joins.join_skewed(rows, table, ["key"], ["id"], how)
    plan = get_physical_plan(joined_df)
    assert ("Union" in plan, "_salt" in plan) == (limit == HEAD, limit == NOTHING)
    assert bag(joined_df) == bag(rows.join(table, "key", how))


@pytest.mark.parametrize("limit", [HEAD, NOTHING])
def test_join_keys_can_have_different_integer_types(rows, table, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    int_key_df = table.withColumn("key", F.col("key").cast("int"))
    assert bag(joins.join_skewed(rows, int_key_df, ["key"], ["id"])) == bag(
        rows.join(table, "key")
    )


@pytest.mark.parametrize("limit", [HEAD, NOTHING])
def test_hot_key_is_spread_across_partitions(spark, rows, table, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    with (
        unless_set(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        unless_set(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        joined_df = joins.join_skewed(rows.repartition(8), table, ["key"], ["id"])
        partition_counts = bag(joined_df, "key", F.spark_partition_id())
    hot_key_counts = [n for (key, _), n in partition_counts.items() if key == 0]
    assert max(hot_key_counts) <= sum(hot_key_counts) / 4
