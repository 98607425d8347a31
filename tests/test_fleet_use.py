"""Tests that fleet utilization sweeps only candidate peak intervals and stays exact. All rides are synthetic."""

import random
from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from dockcast.operators import ridership
from dockcast.operators.planning import broadcast_if_small
from dockcast.plans.ridership import rides_in_progress
from dockcast.plans.ridership_sql import RIDES_IN_PROGRESS
from dockcast.session import temporarily
from tests.building import at, make_dataframe, ride, write_table
from tests.comparing import assert_matches_sql, assert_rows, physical_plan

BASE_TIME = at("2025-07-01 08:00")


def timestamp_at_offset(seconds):
    return BASE_TIME + timedelta(seconds=seconds)


def run_fleet_use_report(spark, *intervals):
    """Compute fleet utilization for rides given as (start, end) offsets in seconds from BASE_TIME."""
    rides = [
        (ride_id, timestamp_at_offset(start), timestamp_at_offset(end))
        for ride_id, (start, end) in enumerate(intervals)
    ]
    return ridership.compute_fleet_utilization(
        make_dataframe(spark, "trips_raw", rides)
    )


def count_shuffle_rows_written(node):
    """Return the total number of shuffle records written by an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_shuffle_rows_written(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_shuffle_rows_written(node.plan())
    rows_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return rows_written + sum(
        count_shuffle_rows_written(node.children().apply(i))
        for i in range(node.children().size())
    )


def write_random_rides(data_dir, tick_seconds):
    """Write random rides on both sides of the Unix epoch. Longer ticks produce more tied start and end times."""
    randrange = random.Random(5).randrange
    earliest_start = at("1969-12-31 22:00")
    ticks_per_hour = int(3600 / tick_seconds)
    starts = [
        earliest_start + timedelta(seconds=randrange(5 * ticks_per_hour) * tick_seconds)
        for _ in range(1500)
    ]
    rides = [
        ride(ride_id, start, randrange(ticks_per_hour) * tick_seconds / 60)
        for ride_id, start in enumerate(starts)
    ]
    write_table(data_dir / "trips_raw.parquet", "trips_raw", rides)
    return str(data_dir)


def test_events_far_from_peak_are_not_shuffled(spark):
    report_df = run_fleet_use_report(
        spark, *((offset, offset + 1800.5) for offset in range(1500))
    )
    assert_rows(
        report_df,
        [(BASE_TIME, 1500, 1500, timestamp_at_offset(1499), 1500 * 1800.5 / 60)],
    )
    assert (
        0
        < count_shuffle_rows_written(report_df._jdf.queryExecution().executedPlan())
        < 100
    )


def test_brief_peak_within_bucket_outranks_sustained_lower_concurrency(spark):
    report_df = run_fleet_use_report(
        spark, (0, 3600), (60, 120), (1801, 1804), (1802, 1805)
    )
    assert_rows(report_df, [(BASE_TIME, 4, 3, timestamp_at_offset(1802), 61.1)])


def test_tied_peaks_resolve_to_earliest_regardless_of_duration(spark):
    report_df = run_fleet_use_report(spark, (0, 3600), (61, 67), (1800, 2400))
    assert_rows(report_df, [(BASE_TIME, 3, 2, timestamp_at_offset(61), 70.1)])


def test_counts_duplicates_and_null_ids_but_excludes_invalid_durations(spark):
    long_ride = ride(1, BASE_TIME, 150)
    invalid_rides = [
        (2, None, timestamp_at_offset(60)),
        (3, BASE_TIME, None),
        ride(4, BASE_TIME, 0),
        ride(5, BASE_TIME, -90),
    ]
    report_df = ridership.compute_fleet_utilization(
        make_dataframe(
            spark,
            "trips_raw",
            [
                long_ride,
                long_ride,
                ride(None, timestamp_at_offset(600)),
                *invalid_rides,
            ],
        )
    )
    later_hours = [
        (timestamp_at_offset(3600), 2, 2, timestamp_at_offset(3600), 120.0),
        (timestamp_at_offset(7200), 2, 2, timestamp_at_offset(7200), 60.0),
    ]
    assert_rows(
        report_df, [(BASE_TIME, 3, 3, timestamp_at_offset(600), 130.0), *later_hours]
    )
    assert_rows(
        ridership.compute_fleet_utilization(
            make_dataframe(spark, "trips_raw", invalid_rides)
        ),
        [],
    )
    assert_rows(run_fleet_use_report(spark), [])


@pytest.mark.parametrize("tick_seconds", [0.001, 1, 10, 600])
def test_random_rides_match_reference_sql(spark, tmp_path, tick_seconds):
    data_dir = write_random_rides(tmp_path, tick_seconds)
    assert_matches_sql(rides_in_progress(spark, data_dir), data_dir, RIDES_IN_PROGRESS)


def test_hours_over_broadcast_limit_avoid_broadcast_and_sort_merge_joins(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        ridership, "broadcast_if_small", partial(broadcast_if_small, max_rows=2)
    )
    data_dir = write_random_rides(tmp_path, 1)
    report_df = rides_in_progress(spark, data_dir)
    assert_matches_sql(report_df, data_dir, RIDES_IN_PROGRESS)
    assert "Broadcast" not in physical_plan(
        report_df
    ) and "SortMergeJoin" not in physical_plan(report_df)


def test_skewed_hour_partition_is_split_when_hours_are_not_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(
        ridership, "broadcast_if_small", partial(broadcast_if_small, max_rows=2)
    )
    row_id = F.col("id")
    start_ms = F.when(row_id % 100 == 0, row_id * 36_000).otherwise(row_id)
    rides_df = spark.range(0, 20_000, numPartitions=8).select(
        F.timestamp_millis(start_ms).alias("started_at"),
        F.timestamp_millis(start_ms + 60_000).alias("ended_at"),
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with temporarily(spark, skew_conf):
        report_df = ridership.compute_fleet_utilization(rides_df).select(
            "rides", "peak_concurrent"
        )
        assert_rows(report_df, [(1, 1)] * 199 + [(19_801, 19_801)])
    assert "skew=true" in physical_plan(report_df)
