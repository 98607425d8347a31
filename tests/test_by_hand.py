"""Boundary tests for report queries, using small inputs and hand-computed expected rows."""

import json
import math
from datetime import UTC, date

import pytest

from dockcast.plans.catalog import discover_queries
from dockcast.sources.tables import SCHEMAS
from tests.building import at, ride, make_status_document, write_table
from tests.comparing import assert_rows

JULY_1 = date(2025, 7, 1)
JULY_2 = date(2025, 7, 2)


def july_timestamp(day, time="00:00"):
    """Return a timestamp in July 2025. July 1st is a Tuesday."""
    return at(f"2025-07-{day:02d} {time}")


def rides(start, count, **ride_kwargs):
    return [ride(None, start, **ride_kwargs)] * count


def make_status_snapshot(timestamp, *entries):
    return timestamp, make_status_document(*entries)


def run(run_id, finished_at, baseline=100.0, **metrics):
    return run_id, finished_at, finished_at, baseline, json.dumps(metrics)


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query_name, expected, **tables):
        for name in SCHEMAS:
            write_table(tmp_path / f"{name}.parquet", name, tables.get(name, []))
        assert_rows(discover_queries()[query_name](spark, str(tmp_path)), expected)

    return assert_query_result


def test_promotion_requires_five_percent_rmse_improvement(check):
    runs = [
        run("a", july_timestamp(1), rmse=100),
        run("c", july_timestamp(2), rmse=95),
        run("b", july_timestamp(2), rmse=95.5),
        run("d", july_timestamp(3)),
    ]
    expected = [
        ("a", 100.0, 9999.0, "register", 100.0),
        ("b", 95.5, 100.0, "skip_register", 100.0),
        ("c", 95.0, 100.0, "register", 95.0),
        ("d", None, 95.0, "failed", 95.0),
    ]
    check("ratchet_promotion", expected, training_runs=runs)


def test_recent_activity_window_includes_start_and_excludes_end(check):
    feed = [
        ride(1, july_timestamp(1, "11:59:59")),
        ride(2, july_timestamp(1, "12:00")),
        ride(3, july_timestamp(2, "11:00"), delay_hours=1),
        ride(4, july_timestamp(2, "11:30"), delay_hours=1),
        ride(5, july_timestamp(2, "12:00"), delay_hours=0),
    ]
    requests = [
        (1, july_timestamp(2, "12:00"), 1, ""),
        (2, july_timestamp(2, "12:00"), 9, ""),
        (3, july_timestamp(2), None, ""),
        (4, july_timestamp(9), 1, ""),
    ]
    expected = [
        (1, 1, 3, 2, july_timestamp(2, "11:00")),
        (2, 9, 0, 0, None),
        (4, 1, 0, 0, july_timestamp(2, "12:00")),
    ]
    check(
        "request_recent_activity", expected, trip_feed=feed, predict_requests=requests
    )


def test_back_to_back_rides_do_not_overlap(check):
    trips = [
        ride(1, july_timestamp(1, "08:00"), 30),
        ride(2, july_timestamp(1, "08:30"), 90),
        ride(3, july_timestamp(1, "09:15"), 10),
    ]
    expected = [
        (july_timestamp(1, "08:00"), 2, 1, july_timestamp(1, "08:00"), 60.0),
        (july_timestamp(1, "09:00"), 2, 2, july_timestamp(1, "09:15"), 70.0),
    ]
    check("rides_in_progress", expected, trips_raw=trips)


def test_unmet_demand_is_shortfall_against_comparable_in_stock_hours(check):
    snapshots = [
        make_status_snapshot(july_timestamp(1, "08:00"), ("1", 5)),
        make_status_snapshot(july_timestamp(2, "07:30"), ("1", 0)),
    ]
    feed = (
        rides(july_timestamp(1, "08:10"), 4)
        + rides(july_timestamp(1, "11:10"), 9)
        + rides(july_timestamp(2, "08:10"), 1)
    )
    check(
        "station_unmet_demand",
        [("1", 7, 3, 1, 3.0)],
        status_snapshots=snapshots,
        trip_feed=feed,
    )


def test_empty_episode_ends_at_next_in_stock_snapshot(check):
    entries_by_day = {
        1: [("1", 0)],
        2: [("1", 3), ("1", 0)],
        3: [("1", 2)],
        4: [("1", 0)],
    }
    expected = [
        ("1", july_timestamp(1), july_timestamp(2), 2, july_timestamp(3), 2880.0),
        ("1", july_timestamp(4), july_timestamp(4), 1, None, None),
    ]
    check(
        "station_empty_episodes",
        expected,
        status_snapshots=[
            make_status_snapshot(july_timestamp(day), *entries_by_day[day])
            for day in entries_by_day
        ],
    )


def test_gaps_and_staleness_require_more_than_24_hours(check):
    entry = {
        "station_id": "1",
        "last_reported": int(july_timestamp(1).replace(tzinfo=UTC).timestamp()),
    }
    snapshots = [
        make_status_snapshot(timestamp, entry)
        for timestamp in (
            july_timestamp(1),
            july_timestamp(1),
            july_timestamp(2),
            july_timestamp(3, "00:01"),
        )
    ]
    check(
        "status_coverage_gaps",
        [("1", 3, july_timestamp(1), july_timestamp(3, "00:01"), 1, 1441.0, 1)],
        status_snapshots=snapshots,
    )


def test_availability_as_of_join_looks_back_exactly_24_hours(check):
    hours = [
        july_timestamp(1, "07:00"),
        july_timestamp(1, "08:00"),
        july_timestamp(2, "08:00"),
        july_timestamp(2, "09:00"),
    ]
    expected_statuses = [(None, None), (hours[1], 5), (hours[1], 5), (None, None)]
    tables = {
        "trip_feed": [ride(1, hour) for hour in hours],
        "status_snapshots": [make_status_snapshot(hours[1], ("1", 5))],
    }
    check(
        "demand_with_availability",
        [(1, hour, 1, *status) for hour, status in zip(hours, expected_statuses)],
        **tables,
    )


def test_stock_reconciliation_interval_excludes_start_and_includes_end(check):
    start = july_timestamp(1, "08:00")
    end = july_timestamp(1, "09:00")
    trips = [
        ride(1, start),
        ride(2, july_timestamp(1, "08:50"), origin=2, destination=1),
        ride(3, end),
        ride(4, end),
    ]
    snapshots = [
        make_status_snapshot(start, ("1", 5)),
        make_status_snapshot(end, ("1", 7)),
        make_status_snapshot(july_timestamp(2), ("1", 0)),
    ]
    check(
        "station_stock_reconcile",
        [("1", start, end, 2, 2, 1, 3)],
        trips_raw=trips,
        status_snapshots=snapshots,
    )


def test_schema_profile_distinguishes_null_from_missing_fields(check):
    snapshots = [
        make_status_snapshot(july_timestamp(1), {"a": 1, "b": None}, {"a": 2.5}),
        make_status_snapshot(july_timestamp(2), {"a": {"deep": 1}}, {"a": 3}),
    ]
    expected = [
        ("2025-07", "a", "number", 3, july_timestamp(1), july_timestamp(2)),
        ("2025-07", "a", "object", 1, july_timestamp(2), july_timestamp(2)),
        ("2025-07", "b", "null", 1, july_timestamp(1), july_timestamp(1)),
    ]
    check("status_schema_profile", expected, status_snapshots=snapshots)


def test_calendar_lags_and_dense_grid_account_for_hours_without_trips(check):
    hours = [july_timestamp(1, f"{hour:02d}:00") for hour in (8, 9, 10, 11)]
    feed = rides(hours[0], 2) + rides(hours[1], 3) + rides(hours[3], 1)
    lags = [(0, 2, None, False), (1, 3, 2.0, False), (3, 1, None, True)]
    expected = [
        (1, hours[hour], trips, lag, None, None, differs)
        for hour, trips, lag, differs in lags
    ]
    check("calendar_lag_features", expected, trip_feed=feed)
    grid = [(2, 0, 0, None), (3, 2, 2, 1), (0, 5, 5, 1), (1, 5, 5, 2)]
    check(
        "dense_demand_grid",
        [(1, hour, *row) for hour, row in zip(hours, grid)],
        trip_feed=feed,
    )


def test_anomaly_must_exceed_three_times_baseline_demand(check):
    history = [
        row
        for day in (1, 2, 3, 4)
        for station in (1, 2)
        for row in rides(july_timestamp(day), 2, origin=station)
    ]
    feed = (
        history
        + rides(july_timestamp(5), 9)
        + rides(july_timestamp(7), 6)
        + rides(july_timestamp(7), 7, origin=2)
    )
    check("demand_anomalies", [(2, july_timestamp(7), 7, 4, 2.0, 3.5)], trip_feed=feed)


def test_feature_drift_compares_against_previous_month(check):
    feed = (
        rides("2025-06-03 08:00", 1)
        + rides(july_timestamp(1, "08:00"), 1)
        + rides(july_timestamp(1, "10:00"), 3)
    )
    drift_by_feature = {
        "trips": (1.0, 0.5),
        "hour": (1.0, 0.5),
        "day_of_week": (0.0, 0.0),
        "duration_seconds": (0.0, 0.0),
    }
    check(
        "feature_drift",
        [("2025-07", name, 2, 1, *drift) for name, drift in drift_by_feature.items()],
        trip_feed=feed,
    )


def test_hourly_weather_covers_whole_days_and_skips_missing_values(check):
    weather = [
        (july_timestamp(1, "23:00"), 60.0, None, math.nan),
        (july_timestamp(1, "23:59"), 70.0, 0.5, None),
        (july_timestamp(2), 1.0, 1.0, 1.0),
    ]
    expected = [("2025-07-01", hour, 0, None, None, None) for hour in range(23)]
    expected.append(("2025-07-01", 23, 2, 65.0, 0.5, None))
    check(
        "weather_hourly",
        expected,
        trip_feed=rides(july_timestamp(1, "08:00"), 1),
        weather_data=weather,
    )


def test_weather_bands_have_inclusive_lower_bounds(check):
    trips = rides(july_timestamp(1, "08:00"), 3) + rides(july_timestamp(1, "10:00"), 1)
    weather = [
        (july_timestamp(1, "08:00"), 65.0, 0.49, 0.0),
        (july_timestamp(1, "10:00"), 80.0, 0.5, 0.0),
    ]
    expected = [
        ("mild", "dry", 1, 3, 3.0, 1.0),
        ("hot", "wet", 1, 1, 1.0, 1.0),
        ("unknown", "unknown", 1, 0, 0.0, None),
    ]
    check("weather_demand_response", expected, trips_raw=trips, weather_data=weather)


def test_ride_id_conflicts_distinguish_redeliveries_from_corrections(check):
    feed = [
        ride(1, july_timestamp(1)),
        ride(1, july_timestamp(1), delay_hours=2),
        ride(2, july_timestamp(1), 11, member_type=None),
        ride(3, july_timestamp(1)),
    ]
    one_am = july_timestamp(1, "01:00")
    two_am = july_timestamp(1, "02:00")
    expected = [
        (1, 2, False, 1, "", one_am, two_am),
        (2, 1, True, 2, "ended_at,member_type", one_am, one_am),
    ]
    check(
        "ride_id_conflicts",
        expected,
        trip_feed=feed,
        trips_raw=[ride(2, july_timestamp(1))],
    )


def test_station_baseline_falls_back_to_coarser_averages(check):
    train_trips = (
        rides(july_timestamp(1, "08:00"), 2)
        + rides(july_timestamp(1, "09:00"), 4)
        + rides(july_timestamp(1), 9, origin=2)
    )
    test_trips = (
        rides("2025-08-18 08:00", 3)
        + rides("2025-08-18 00:00", 10)
        + rides("2025-08-18", 1, origin=3)
    )
    expected = [(1, 2, 1, 13, 5.0, 5.0, 4.0), (3, 1, 1, 1, 5.0, 4.0, 4.0)]
    check("station_baseline_errors", expected, trip_feed=train_trips + test_trips)


def test_importance_history_skips_runs_missing_the_feature(check):
    importances = {"a": {"x": 0.5, "y": 0.5}, "b": {"y": 1.0}, "c": {"x": 1.0}}
    runs = [
        run(run_id, july_timestamp(1), feature_importance=importances[run_id])
        for run_id in importances
    ]
    expected = [
        ("a", "x", 0.5, 1, None, 1),
        ("a", "y", 0.5, 2, None, 1),
        ("b", "y", 1.0, 1, 0.5, 2),
        ("c", "x", 1.0, 1, 0.5, 2),
    ]
    check("importance_history", expected, training_runs=runs)


def test_model_version_is_effective_from_run_finish_time(check):
    runs = [
        run("a", july_timestamp(2), rmse=9),
        run("b", july_timestamp(2), rmse=95),
        run("c", july_timestamp(3), rmse=96),
    ]
    expected = [
        (1, july_timestamp(1), "no_model", None, None, None),
        (2, july_timestamp(2), "served", "b", 95.0, 0.0),
        (4, july_timestamp(4), "served", "b", 95.0, 48.0),
    ]
    check(
        "request_model_version",
        expected,
        training_runs=runs,
        predict_requests=[(n, july_timestamp(n)) for n in (1, 2, 4)],
    )


def test_weekly_profile_includes_days_without_trips(check):
    trips = (
        rides(july_timestamp(1, "08:00"), 2)
        + rides(july_timestamp(15, "08:00"), 1)
        + rides(july_timestamp(2, "09:00"), 1)
    )
    check(
        "weekly_demand_profile",
        [(1, 1, 8, 3, 2, 1.0, 2, 0.75), (1, 2, 9, 1, 1, 0.5, 1, 0.25)],
        trips_raw=trips,
    )


def test_member_types_ignore_only_case_and_surrounding_spaces(check):
    trips = [
        ride(1, july_timestamp(1), member_type=member_type)
        for member_type in (" MEMBER ", "member", "Staff", "", "casual\t")
    ]
    check("member_type_pivot", [(1, JULY_1, 5, 2, 0, 0, 1, 2)], trips_raw=trips)


def test_cumulative_net_flow_resets_at_midnight(check):
    trips = [ride(1, july_timestamp(1, "22:55")), ride(2, july_timestamp(1, "23:50"))]
    expected = [
        (1, july_timestamp(1, "22:00"), 1, 0, -1, -1),
        (1, july_timestamp(1, "23:00"), 1, 0, -1, -2),
        (2, july_timestamp(1, "23:00"), 0, 1, 1, 1),
        (2, july_timestamp(2), 0, 1, 1, 1),
    ]
    check("station_net_flow", expected, trips_raw=trips)


def test_top_ten_station_shares_use_daily_total_of_all_stations(check):
    trips = [
        ride(n, july_timestamp(1, "09:00"), origin=n) for n in range(1, 12)
    ] + rides(july_timestamp(1, "07:00"), 1, origin=11)
    expected = [(JULY_1, 1, 11, 2, 2 / 12, 7, 1)] + [
        (JULY_1, n + 1, n, 1, 1 / 12, 9, 1) for n in range(1, 10)
    ]
    check("busiest_stations_daily", expected, trips_raw=trips)


def test_top_five_routes_break_ties_by_station_id(check):
    trips = [ride(n, july_timestamp(1), destination=n) for n in range(1, 8)] + rides(
        july_timestamp(1), 1, destination=7, minutes=15
    )
    expected = [(1, 1, 7, 2, 0.25, 12.5)] + [
        (1, n + 1, n, 1, 0.125, 10.0) for n in range(1, 5)
    ]
    check("top_routes", expected, trips_raw=trips)


def test_zone_edge_requires_ten_percent_share_in_both_directions(check):
    route_counts = {
        (1, 2): 1,
        (1, 1): 9,
        (2, 1): 1,
        (2, 3): 1,
        (3, 2): 1,
        (3, 4): 1,
        (4, 3): 1,
        (4, 4): 10,
    }
    trips = [
        row
        for (src, dst), count in route_counts.items()
        for row in rides(july_timestamp(1), count, origin=src, destination=dst)
    ]
    check(
        "rebalancing_zones",
        [(1, 1, 3, 1), (2, 1, 3, 2), (3, 1, 3, 1), (4, 4, 1, 0)],
        trips_raw=trips,
    )


def test_delivery_delay_thresholds_are_exclusive(check):
    feed = [
        ride(1, july_timestamp(1), delay_hours=hours) for hours in (-1, 1, 24, 48)
    ] + [ride(2, july_timestamp(2), delay_hours=49)]
    expected = [
        (JULY_1, 4, 2, 1, 0, 60.0, 2880.0, 2880.0, july_timestamp(3)),
        (JULY_2, 1, 1, 1, 1, 2940.0, 2940.0, 2940.0, july_timestamp(4, "01:00")),
    ]
    check("delivery_delay_profile", expected, trip_feed=feed)


def test_heavy_route_requires_at_least_one_thousandth_of_rides(check):
    feed = (
        rides(july_timestamp(1), 2996)
        + rides(july_timestamp(1), 3, destination=3)
        + rides(july_timestamp(1), 1, destination=4)
    )
    feed += rides(july_timestamp(1), 5, destination=None)
    check("heavy_routes_approx", [(1, 2, 2996, 3000), (1, 3, 3, 3000)], trip_feed=feed)
