"""Tests that an upsert reads only the required part of the trip table. All rides are synthetic."""

import pytest

from dockcast.jobs import trip_table as job
from dockcast.plans import trip_table as plan
from dockcast.sources.versioned import Load
from tests.building import make_dataframe, ride, write_table
from tests.comparing import assert_rows, collect_sorted_rows

EXISTING_RIDES = [ride(ride_id, "2025-06-01") for ride_id in range(1, 7)]
RESENT = EXISTING_RIDES[4]
CORRECTED = ride(6, "2025-07-01")
NEW = ride(7, "2025-07-02")


@pytest.fixture
def merge(spark, tmp_path):
    def run_upsert(existing_rides, feed):
        write_table(tmp_path / "trips_raw.parquet", "trips_raw", existing_rides)
        write_table(tmp_path / "trip_feed.parquet", "trip_feed", feed)
        return plan.trip_upsert(spark, str(tmp_path))

    return run_upsert


def with_outcome(outcome, *rides):
    return [(*row[:6], outcome) for row in rides]


def test_upsert_compares_only_existing_rides_in_incoming_id_range(merge, monkeypatch):
    original_with_outcome = job.with_outcome
    compared_dfs = []
    monkeypatch.setattr(
        job,
        "with_outcome",
        lambda *args: compared_dfs.append(args[1]) or original_with_outcome(*args),
    )
    merge(EXISTING_RIDES, [RESENT, CORRECTED, NEW, ride(1, "2025-07-01", minutes=0)])
    assert [
        collect_sorted_rows(existing_df, "ride_id") for existing_df in compared_dfs
    ] == [[(5,), (6,)]]


def test_upsert_detects_corrections_without_scanning_merged_table(merge, monkeypatch):
    original_materialize = plan.materialize
    scanned_files = set()
    monkeypatch.setattr(
        plan,
        "materialize",
        lambda df, name: scanned_files.update(df.inputFiles())
        or original_materialize(df, name),
    )
    merged_df = merge(EXISTING_RIDES, [RESENT, CORRECTED, NEW])
    assert scanned_files and scanned_files.isdisjoint(merged_df.inputFiles())
    assert_rows(
        merged_df,
        with_outcome("unchanged", *EXISTING_RIDES[:5])
        + with_outcome("updated", CORRECTED)
        + with_outcome("inserted", NEW),
    )


def test_upsert_outcomes_with_nulls_and_duplicate_ids(merge):
    unchanged_rides = [
        EXISTING_RIDES[0],
        EXISTING_RIDES[0],
        RESENT,
        ride(None, "2025-06-02"),
    ]
    existing_rides = [*unchanged_rides, ride(6, "2025-06-01", member_type=None)]
    invalid_rides = [ride(None, "2025-07-01"), ride(5, "2025-07-09", member_type=None)]
    merged_df = merge(
        existing_rides,
        [
            *invalid_rides,
            RESENT,
            RESENT,
            CORRECTED,
            CORRECTED,
            ride(7, "2025-07-01"),
            NEW,
            NEW,
        ],
    )
    assert_rows(
        merged_df,
        with_outcome("unchanged", *unchanged_rides)
        + with_outcome("updated", CORRECTED)
        + with_outcome("inserted", NEW),
    )


@pytest.mark.parametrize(
    "feed", [[], [ride(None, "2025-07-01"), ride(2, "2025-07-01", minutes=0)]]
)
def test_upsert_without_valid_rides_is_noop(merge, feed):
    assert_rows(merge(EXISTING_RIDES, feed), with_outcome("unchanged", *EXISTING_RIDES))


def test_upsert_reports_each_correction_once(spark, tmp_path):
    table = job.TripTable(spark, str(tmp_path))
    feed_df = make_dataframe(spark, "trip_feed", [RESENT, CORRECTED, NEW, NEW])
    table.seed(make_dataframe(spark, "trips_raw", EXISTING_RIDES))
    assert_rows(table.upsert(feed_df, Load("fixes")), [CORRECTED])
    assert_rows(table.upsert(feed_df, Load("fixes")), [])
    assert_rows(table.upsert(feed_df, Load("fixes", 1)), [])
