"""Tests that sliced scans and salted joins split hot keys and match standard Spark results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from rotorwatch.operators import ordering
from rotorwatch.operators.joins import (
    BROADCAST_BYTES_SETTING,
    fits_broadcast,
    lookup_join,
)
from rotorwatch.operators.ordering import RunningAggregate, SlicedOrder, number_rows
from tests.support import assert_same_rows, get_physical_plan, settings

NUM_ROWS = 6000


@pytest.fixture
def lopsided(spark):
    """Return skewed rows: half have key 1, a quarter have a null key, and some a null `step`."""
    return spark.range(NUM_ROWS, numPartitions=12).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 1 WHEN id % 4 = 1 THEN NULL ELSE id % 101 END AS key",
        "nullif(pmod(hash(id), 50), 7) AS step",
        "nullif(pmod(hash(id, 1), 1000), 3) AS value",
    )


@pytest.fixture
def many_tasks(spark, as_if_huge):
    conf = {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"}
    with settings(spark, conf):
        yield


def get_max_partition_rows(df):
    return max(df.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect())


@pytest.mark.parametrize("slice_rows", [1, 70, NUM_ROWS])
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_standard_window_for_any_slice_size(
    spark, lopsided, keys, slice_rows
):
    window = Window.partitionBy(*keys).orderBy("step", "id")
    frames = {
        "before": window.rowsBetween(Window.unboundedPreceding, -1),
        "through": window.rowsBetween(Window.unboundedPreceding, 0),
        "after": window.rowsBetween(1, Window.unboundedFollowing),
    }
    aggregates, expected_columns = {}, {}
    for span, frame in frames.items():
        aggregates |= {
            f"{agg}_{span}": RunningAggregate(agg, col("value"), span)
            for agg in ("sum", "max")
        }
        expected_columns[f"sum_{span}"] = coalesce(F.sum("value").over(frame), lit(0))
        expected_columns[f"max_{span}"] = F.max("value").over(frame)
    with settings(spark, {ordering.SLICE_ROWS_SETTING: str(slice_rows)}):
        order = SlicedOrder.of(lopsided, keys, ["step", "id"])
    assert bool(order.cuts) == (slice_rows < NUM_ROWS)
    assert_same_rows(
        order.running(lopsided, **aggregates), lopsided.withColumns(expected_columns)
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_number_rows_distributes_hot_key_across_partitions(lopsided, keys, many_tasks):
    assert (
        get_max_partition_rows(number_rows(lopsided, "number", keys, ["id"]))
        < NUM_ROWS / 8
    )


def test_slice_count_is_bounded_regardless_of_table_size(
    lopsided, as_if_huge, monkeypatch
):
    monkeypatch.setattr(ordering, "MAX_SLICES", 10)
    assert 5 <= len(SlicedOrder.of(lopsided, [], ["id"]).cuts) <= 13


def test_detects_heavily_duplicated_sort_keys(lopsided, as_if_huge):
    assert SlicedOrder.of(lopsided, ["key"], ["step"]).has_large_ties()
    assert not SlicedOrder.of(lopsided, ["key"], ["id"]).has_large_ties()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_large_lookup_uses_salted_join_instead_of_broadcast(
    spark, lopsided, how, many_tasks
):
    lookup = spark.range(60).selectExpr("id AS key", "id * 2 AS found")
    joined = lookup_join(lopsided, lookup, "key", how)
    assert "Broadcast" not in get_physical_plan(joined)
    assert get_max_partition_rows(joined) < NUM_ROWS / 4
    assert_same_rows(joined, lopsided.join(lookup, "key", how))


def test_small_lookup_is_broadcast_with_auto_broadcast_disabled(spark, lopsided):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = lookup_join(lopsided, spark.range(60).toDF("key"), "key", "inner")
        assert "BroadcastHashJoin" in get_physical_plan(joined)


def test_few_rows_with_long_strings_exceed_broadcast_limit(spark):
    def make_lookup(name_length):
        return spark.range(10).selectExpr(
            f"struct(repeat('x', {name_length}) AS name) AS key"
        )

    with settings(spark, {BROADCAST_BYTES_SETTING: "5000"}):
        assert fits_broadcast(make_lookup(10))
        assert not fits_broadcast(make_lookup(1000))
        assert fits_broadcast(make_lookup(1000).limit(0))
