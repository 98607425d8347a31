"""Tests that shared operators match pure-Python results and produce the intended physical plans."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dockcast.functions.times import MINUTE, parse_trip_time, parse_wall_time
from dockcast.ml.scaling import Scaling
from dockcast.operators import timeline
from dockcast.operators.cleaning import clean_rides
from dockcast.operators.documents import with_document
from dockcast.operators.feature_stats import compute_correlations
from dockcast.operators.features import build_features
from dockcast.operators.planning import broadcast_if_small, lookup, repeat_rows
from dockcast.operators.quantiles import values_at_positions
from dockcast.operators.status import get_latest_snapshots
from dockcast.operators.timeline import (
    with_running_aggregates,
    with_running_aggregates_by_time,
)
from dockcast.plans import files, status, trip_table
from dockcast.scratch import materialize
from dockcast.session import temporarily
from dockcast.sources.tables import load_table
from tests.building import at, make_dataframe
from tests.comparing import assert_rows, physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def series():
    rng = random.Random(7)
    times = rng.sample(range(-500, 500), 300)
    return [
        (rng.choice(["hot", "hot", "cold", None]), time, rng.choice([None, -4, 1, 9]))
        for time in times
    ]


@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates_are_independent_of_bucket_boundaries(
    spark, series, include_current
):
    df = make_dataframe(spark, "key STRING, time INT, value INT", series)
    aggregates = {"sum": (F.sum, F.col("value")), "max": (F.max, F.col("value"))}
    expected = []
    for key, time, value in series:
        window_values = [
            v
            for k, t, v in series
            if k == key and v is not None and t < time + include_current
        ]
        expected.append(
            (
                key,
                time,
                value,
                sum(window_values) if window_values else None,
                max(window_values, default=None),
            )
        )
    assert_rows(
        with_running_aggregates(
            df,
            ["key"],
            ["time"],
            F.floor(F.col("time") / 17),
            aggregates,
            include_current,
        ),
        expected,
    )

    micros = F.col("time") * F.lit(10 * MINUTE).cast("bigint")
    for skew_threshold in (20, 1000):
        assert_rows(
            with_running_aggregates_by_time(
                df, ["key"], micros, aggregates, (), include_current, skew_threshold
            ),
            expected,
        )


@pytest.mark.parametrize("bin_width", [1, 7, 10_000])
def test_order_statistics_are_exact_for_any_bin_width(spark, series, bin_width):
    values = [(key, time // 9) for key, time, _ in series if key] + [("single", 5)]
    positions = {
        "first": lambda size: F.lit(1),
        "middle": lambda size: F.ceil(size / 2),
        "last": lambda size: size,
    }
    sorted_groups = {
        key: sorted(value for row_key, value in values if row_key == key)
        for key, _ in values
    }
    assert_rows(
        values_at_positions(
            make_dataframe(spark, "key STRING, value INT", values),
            ["key"],
            "value",
            positions,
            bin_width,
        ),
        [
            (key, group[0], group[(len(group) - 1) // 2], group[-1])
            for key, group in sorted_groups.items()
        ],
    )


def test_lookup_against_aggregate_uses_skew_join(spark):
    df = spark.range(0, 60_000, 1, 8).select(
        F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id")).alias("key"), "id"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with temporarily(spark, skew_join_conf):
        joined_df = lookup(df, df.groupBy("key").count(), ["key"])
        assert Counter(collect_sorted_rows(joined_df, "count")) == {
            (40_001,): 40_001,
            (1,): 19_999,
        }
    assert "skew=true" in physical_plan(joined_df)


def test_broadcasts_only_small_dataframes(spark):
    lookup_df = spark.range(10)
    assert broadcast_if_small(lookup_df, max_rows=9) is lookup_df
    with temporarily(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = lookup(
            spark.range(20), broadcast_if_small(lookup_df, max_rows=10), ["id"], "inner"
        )
        assert (
            "BroadcastHashJoin" in physical_plan(joined_df) and joined_df.count() == 10
        )


def test_repeat_rows_produces_exact_counts(spark):
    counts = [("none", 0), ("one", 1), ("block", 100_000), ("blocks", 250_001)]
    assert_rows(
        repeat_rows(make_dataframe(spark, "key STRING, n BIGINT", counts), "n")
        .groupBy("key")
        .count(),
        counts[1:],
    )


def test_parses_timestamps_without_timezone_conversion(spark):
    cases = [
        ("2025-07-06 23:30:00", at("2025-07-06 23:30"), at("2025-07-06 23:30")),
        ("2025-07-06T23:30:00-04:00", None, at("2025-07-06 23:30")),
        ("2025-07-06", None, at("2025-07-06")),
        ("7/6/2025 3:05", at("2025-07-06 03:05"), None),
        ("02/29/2024 03:05:59", at("2024-02-29 03:05:59"), None),
        *(
            (text, None, None)
            for text in (
                "2/29/2025 3:05",
                "13/1/2025 3:05",
                "7/6/2025 3:60",
                "7/6/25 3:05",
                "now",
            )
        ),
    ]
    df = make_dataframe(spark, "text STRING", cases)
    text = F.col("text")
    assert_rows(
        df.select(
            text,
            parse_trip_time(text).alias("trip"),
            parse_wall_time(text).alias("wall"),
        ),
        cases,
    )


def test_document_requires_exactly_one_json_value(spark):
    valid = ['{"a": 1, "a": 2}', " [1] \n", "null", "-0.5e3", '"]"']
    invalid = [
        None,
        "",
        '{"a": 1,}',
        '{"a": NaN}',
        "{'a': 1}",
        "{} {}",
        "{}]",
        "{},1]",
        "01",
        '"open',
        "[1",
    ]
    cases = [(text, True) for text in valid] + [(text, False) for text in invalid]
    assert_rows(
        with_document(make_dataframe(spark, "text STRING", cases), "text").select(
            "text", "is_json"
        ),
        cases,
    )


def test_correlation_and_scaling_handle_constant_and_null_features(spark):
    df = make_dataframe(
        spark,
        "trips INT, rising DOUBLE, flat DOUBLE, absent DOUBLE",
        [(1, 2, 5, None), (3, 6, 5, None)],
    )
    feature_cols = df.columns[1:]
    assert_rows(
        compute_correlations(df, feature_cols),
        [("rising", 2, 1.0), ("flat", 2, None), ("absent", 0, None)],
    )
    scaling = Scaling.fit(df, feature_cols)
    assert_rows(
        df.select(*map(scaling.scaled, feature_cols)),
        [(-1.0, 0.0, None), (1.0, 0.0, None)],
    )


def test_latest_snapshots_skip_consecutive_malformed_documents(spark):
    documents = ["{}", "[]"] + ["made-up error text"] * 6
    snapshots_df = make_dataframe(
        spark,
        "status_snapshots",
        [(at(f"2025-07-0{day}"), doc) for day, doc in enumerate(documents, 1)],
    )
    latest_df = get_latest_snapshots(
        snapshots_df, at("2025-07-01"), at("2025-08-01"), count=1
    )
    assert_rows(latest_df, [(1, at("2025-07-02"), None, None)])


def test_feature_plan_reads_three_columns_with_two_shuffles_and_one_window(
    spark, small_dir
):
    plan = physical_plan(
        build_features(clean_rides(load_table(spark, small_dir, "trip_feed")))
    )
    assert (
        "ReadSchema: struct<started_at:timestamp,ended_at:timestamp,start_station_id:bigint>"
        in plan
    )
    assert (
        plan.count("Exchange"),
        plan.count("Window ["),
        plan.count("partial_count"),
    ) == (2, 1, 1)


def test_lookups_push_down_filters_and_archive_resolve_prunes_columns(spark, small_dir):
    assert "PushedFilters: [Or(" in physical_plan(
        trip_table.trip_lookup(spark, small_dir, station=417)
    )
    assert "GreaterThanOrEqual(ts" in physical_plan(
        status.status_station_lookup(spark, small_dir)
    )
    assert "file_bytes" not in physical_plan(files.archive_resolve(spark, small_dir))


@pytest.mark.parametrize(
    "query",
    [
        status.station_empty_episodes,
        status.status_coverage_gaps,
        status.station_stock_reconcile,
    ],
)
def test_status_documents_are_parsed_once(spark, small_dir, query, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        timeline,
        "materialize",
        lambda df, name: materialized_dfs.append(df) or materialize(df, name),
    )
    result = query(spark, small_dir)
    assert (
        sum(physical_plan(df).count("parseJson") for df in (*materialized_dfs, result))
        == 1
    )
