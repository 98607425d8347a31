"""Tests for trip file queries against a pure Python reference, and for the jobs' on-disk behaviour."""

import gzip
import hashlib
import io
import re
import statistics
import zipfile
from collections import Counter, defaultdict
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from dockcast.errors import MissingColumnsError, NoArchiveError, NoTripsError
from dockcast.jobs.features import (
    backfill_months,
    build_features_from_files,
    unusable_files_path,
)
from dockcast.jobs.landing import land_archives
from dockcast.operators.cleaning import OUTCOMES, clean_records
from dockcast.operators.features import build_features
from dockcast.plans import files as queries
from dockcast.sources import unpack
from dockcast.sources.tables import load_table
from dockcast.sources.trip_files import read_files, table_to_records, unpack_files
from dockcast.sources.versioned import VersionedTable, read_table
from tests import plain_files
from tests.building import SimulatedCrash, at, get_file_mtimes, make_dataframe, make_zip
from tests.comparing import assert_rows, collect_sorted_rows

RUN_TIME = at("2025-09-15 02:00")


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir"])
def published(request):
    data_dir = request.getfixturevalue(request.param)
    rows = pq.read_table(f"{data_dir}/trip_archives.parquet").to_pylist()
    parsed_files = {
        row["file_name"]: plain_files.parse_trip_file(
            row["file_name"], row["file_bytes"]
        )
        for row in rows
    }
    archives = {}
    for row in rows:
        if row["file_name"].lower().endswith(".zip"):
            content = io.BytesIO(row["file_bytes"])
            archives[row["file_name"]] = (
                zipfile.ZipFile(content) if zipfile.is_zipfile(content) else None
            )
    return SimpleNamespace(
        data_dir=data_dir,
        rows={row["file_name"]: row for row in rows},
        status={name: status for name, (status, _) in parsed_files.items()},
        csvs={name: table for name, (_, table) in parsed_files.items()},
        archives=archives,
    )


def test_archive_member_selection_matches_reference(spark, published):
    expected = []
    for name, archive in published.archives.items():
        if archive is None:
            expected.append((name, "corrupt", None, None, None, None))
            continue
        members = archive.namelist()
        selected = plain_files.select_csv_member(members)
        csv_count = sum(n.lower().endswith(".csv") for n in members)
        size = archive.getinfo(selected).file_size if selected else None
        expected.append(
            (
                name,
                "ok" if selected else "no_csv",
                len(members),
                csv_count,
                selected,
                size,
            )
        )
    assert_rows(queries.archive_member_select(spark, published.data_dir), expected)


def test_file_inventory_matches_reference(spark, published):
    expected = [
        (
            name,
            {"zip": "zip", "gz": "gzip"}.get(name.lower().rpartition(".")[2], "plain"),
            published.status[name],
            *(
                (len(table.header), len(table.records))
                if table.header
                else (None, None)
            ),
        )
        for name, table in published.csvs.items()
    ]
    assert_rows(queries.trip_file_inventory(spark, published.data_dir), expected)


def test_resolved_headers_match_reference(spark, published):
    expected = [
        (name, *map(table.header_of, plain_files.COLUMN_ALIASES), table.usable)
        for name, table in published.csvs.items()
        if table.header
    ]
    assert_rows(queries.trip_header_resolve(spark, published.data_dir), expected)


def test_raw_records_match_reference(spark, published):
    expected = [
        (name, record_no, *fields)
        for name, table in published.csvs.items()
        for record_no, fields in enumerate(table.fields, 1)
    ]
    assert_rows(queries.trip_file_scan(spark, published.data_dir), expected)


def test_normalized_trips_match_reference(spark, published):
    expected = [
        (name, record_no, *trip)
        for name, table in published.csvs.items()
        for record_no, trip in table.trips.items()
    ]
    assert_rows(queries.trip_normalize(spark, published.data_dir), expected)


def test_drop_audit_matches_reference(spark, published):
    expected = [
        (name, "tripduration" if table.uses_seconds else "times", len(table.records))
        + tuple(map(table.outcomes.count, OUTCOMES))
        for name, table in published.csvs.items()
        if table.usable
    ]
    assert_rows(queries.trip_drop_audit(spark, published.data_dir), expected)


def test_archive_member_summaries_match_reference(spark, published):
    expected = []
    for name, archive in published.archives.items():
        for member in archive.namelist() if archive else []:
            if member.lower().endswith(".csv") and not member.startswith("__MACOSX/"):
                try:
                    table = plain_files.ParsedCsv(archive.read(member))
                except Exception:
                    table = plain_files.ParsedCsv(b"")
                start_times = [trip[0] for trip in table.trips.values()]
                time_range = min(start_times, default=None), max(
                    start_times, default=None
                )
                minutes = sum((trip[2] for trip in table.trips.values()), 0.0)
                expected.append(
                    (
                        name,
                        member,
                        table.usable,
                        len(table.records),
                        len(start_times),
                        *time_range,
                        minutes,
                    )
                )
    assert_rows(queries.archive_all_members_load(spark, published.data_dir), expected)


def test_features_from_all_files_match_reference(spark, published):
    trips = [trip for table in published.csvs.values() for trip in table.trips.values()]
    assert_rows(
        queries.archive_feature_job(spark, published.data_dir),
        plain_files.features(trips),
    )


def test_monthly_features_match_reference(spark, published):
    monthly_trips = {}
    for suffix in (".zip", ".csv.zip"):
        for name, row in published.rows.items():
            if re.fullmatch(
                r"\d{6}" + re.escape(f"-{row['publisher']}-tripdata{suffix}"), name
            ):
                monthly_trips[row["publisher"], name[:6]] = list(
                    published.csvs[name].trips.values()
                )
    expected = [
        (*key, *row)
        for key, trips in monthly_trips.items()
        for row in plain_files.features(trips)
    ]
    assert_rows(queries.monthly_feature_backfill(spark, published.data_dir), expected)


def test_station_key_audit_matches_reference(spark, published):
    routes = collect_sorted_rows(
        load_table(spark, published.data_dir, "trips_raw"),
        "start_station_id",
        "end_station_id",
    )
    known_ids = {station for route in routes for station in route}
    files_by_key = defaultdict(list)
    for name, table in published.csvs.items():
        for _, key, _ in table.trips.values():
            files_by_key[key].append(name)
    expected = []
    for key, file_names in files_by_key.items():
        station = next(
            (
                known_id
                for known_id in known_ids
                if re.fullmatch(rf" *0*{known_id}(\.0+)? *", key)
            ),
            None,
        )
        status = (
            "unknown"
            if station is None
            else "known" if key == str(station) else "variant"
        )
        expected.append((key, status, station, len(file_names), len(set(file_names))))
    assert_rows(queries.station_key_audit(spark, published.data_dir), expected)


def test_archive_release_diff_matches_reference(spark, published):
    expected = []
    for name, row in published.rows.items():
        zip_name = name.replace(".csv.zip", ".zip")
        if name.endswith("-tripdata.csv.zip") and zip_name in published.csvs:
            csv_zip_trips, zip_trips = (
                Counter(published.csvs[file].trips.values())
                for file in (name, zip_name)
            )
            counts = (
                (csv_zip_trips & zip_trips).total(),
                (csv_zip_trips - zip_trips).total(),
                (zip_trips - csv_zip_trips).total(),
            )
            expected.append((row["publisher"], name[:6], *counts))
    assert_rows(queries.archive_release_diff(spark, published.data_dir), expected)


def test_landed_archives_match_reference(spark, published):
    expected = {
        row["publisher"]: ("not_found", *[None] * 5) for row in published.rows.values()
    }
    for publisher in expected:
        for month, suffix in [
            (month, suffix)
            for month in ("202507", "202508")
            for suffix in (".zip", ".csv.zip")
        ]:
            name = f"{month}-{publisher}-tripdata{suffix}"
            if (
                name in published.rows
                and published.rows[name]["published_at"].replace(tzinfo=None)
                <= RUN_TIME
            ):
                content = published.rows[name]["file_bytes"]
                digest = hashlib.sha256(content).hexdigest()
                expected[publisher] = (
                    "landed",
                    name,
                    month,
                    f"trips-{name}",
                    len(content),
                    digest,
                )
    assert_rows(
        queries.ingest_trip_archives(spark, published.data_dir),
        [(key, *row) for key, row in expected.items()],
    )


def test_landing_retry_rewrites_only_incomplete_files(spark, tmp_path):
    publishers = ["a", "b", "../up [1]*"]
    archives_df = make_dataframe(
        spark,
        "trip_archives",
        [(f"202508-{p}-tripdata.zip", p, RUN_TIME, p.encode()) for p in publishers],
    )
    landing_dir = tmp_path / "landing place"
    first_result = collect_sorted_rows(
        land_archives(archives_df, RUN_TIME, str(landing_dir))
    )
    mtimes_before = get_file_mtimes(tmp_path)
    assert sorted(
        path.read_bytes().decode() for path in landing_dir.iterdir()
    ) == sorted(publishers)

    (landing_dir / "trips-202508-b-tripdata.zip").write_bytes(b"")
    (landing_dir / ".trips-202508-b-tripdata.zip.0.draft").write_bytes(b"half")
    assert (
        collect_sorted_rows(land_archives(archives_df, RUN_TIME, str(landing_dir)))
        == first_result
    )
    changed_files = {
        name
        for name, mtime in get_file_mtimes(tmp_path).items()
        if mtimes_before.get(name) != mtime
    }
    assert changed_files == {"landing place/trips-202508-b-tripdata.zip"}


def test_landing_fails_when_no_publisher_has_an_archive(spark, odd_dir, tmp_path):
    with pytest.raises(NoArchiveError):
        land_archives(
            load_table(spark, odd_dir, "trip_archives"), at("2025-11-15"), str(tmp_path)
        )
    assert not get_file_mtimes(tmp_path)


@pytest.mark.parametrize("max_inline_bytes", [0, 1 << 20])
def test_all_schemas_and_compression_formats_yield_same_trip(
    spark, tmp_path, max_inline_bytes
):
    folder = tmp_path / "files 100%"
    folder.mkdir()
    (folder / "a.csv").write_text(
        "start_station_id,ended_at,started_at\n007,2025-07-05 08:10:00,2025-07-05 08:00:00"
    )
    legacy_csv = (
        b"tripduration,starttime,stoptime,start station id\n600,7/5/2025 8:00,,007"
    )
    (folder / "b.csv.gz").write_bytes(gzip.compress(legacy_csv))
    title_case_csv = (
        "Start Time,Stop Time,Start Station ID\n7/5/2025 8:00,7/5/2025 8:10,007"
    )
    (folder / "c.zip").write_bytes(make_zip({"c.csv": title_case_csv}))
    (folder / "d.zip").write_bytes(b"made-up bytes that are no archive")

    output_path = str(tmp_path / "features")
    features_df = build_features_from_files(
        read_files(spark, [str(folder)], max_inline_bytes), output_path
    )
    assert_rows(
        features_df, [("007", "2025-07-05", 8, 3, 10.0, 5, 1, None, None, None)]
    )
    [(name, reason)] = collect_sorted_rows(
        read_table(spark, unusable_files_path(output_path)), "file_name", "reason"
    )
    assert name.endswith("/d.zip") and reason == "corrupt"

    with pytest.raises(NoTripsError):
        build_features_from_files(
            read_files(spark, [str(folder / "d.zip")]), output_path, require_trips=True
        )
    assert read_table(spark, output_path).count() == 1


def test_record_numbers_are_preserved_across_batches(spark):
    record_count = 2 * unpack.BATCH_RECORDS + 5
    lines = [
        f'60,7/5/2025 8:00,7/5/2025 8:20,"{record_no}\n"\n'
        for record_no in range(1, record_count)
    ] + ["n/a,,,"]
    content = (
        "tripduration,starttime,stoptime,start station id\n" + "\n".join(lines)
    ).encode()
    records_df = unpack_files(
        make_dataframe(
            spark, "file_name STRING, file_bytes BINARY", [("big.csv", content)]
        )
    ).records
    # One invalid duration in the last batch makes the whole file fall back to timestamp-derived durations.
    trips_df = clean_records(records_df).select(
        "record_no", "start_station_id", "ride_minutes"
    )
    assert_rows(
        trips_df,
        [(record_no, f"{record_no}\n", 20.0) for record_no in range(1, record_count)],
    )


def test_dataframe_with_trip_file_schema_converts_to_records(spark):
    row = (at("2025-07-07 00:15"), at("2025-07-07 00:20"), 72)
    df = make_dataframe(
        spark,
        "`Start Time` TIMESTAMP_NTZ, `Stop Time` TIMESTAMP, `start station id` INT",
        [row],
    )
    features_df = build_features(clean_records(table_to_records(df)))
    assert_rows(features_df, [("72", "2025-07-07", 0, 1, 5.0, 0, 0, None, None, None)])
    with pytest.raises(MissingColumnsError):
        table_to_records(df.drop("Stop Time"))


def test_backfill_resumes_and_rebuilds_only_requested_month(
    spark, odd_dir, tmp_path, interrupt
):
    archives_df = load_table(spark, odd_dir, "trip_archives")
    output_path = str(tmp_path / "monthly")
    backfill_months(archives_df, output_path, ["202506"])
    june_folders = VersionedTable(spark, output_path).folders()

    interrupt("monthly")
    with pytest.raises(SimulatedCrash):
        backfill_months(archives_df, output_path)
    all_rows = collect_sorted_rows(backfill_months(archives_df, output_path))
    assert all_rows == collect_sorted_rows(
        queries.monthly_feature_backfill(spark, odd_dir)
    )
    folders_before = set(VersionedTable(spark, output_path).folders())
    assert folders_before > set(june_folders)

    assert (
        collect_sorted_rows(
            backfill_months(archives_df, output_path, ["202508"], rebuild=True)
        )
        == all_rows
    )
    [replaced_folder] = folders_before - set(
        VersionedTable(spark, output_path).folders()
    )
    assert replaced_folder.endswith("202508")


HEADER = "starttime,stoptime,start station id\n"
TRIP_ROW_PREFIX = "7/1/2025 8:00,7/1/2025 8:10,"


def test_zero_byte_files_are_reported_as_unusable(spark, tmp_path):
    for name in ("a.csv", "b.zip", "_SUCCESS"):
        (tmp_path / name).touch()
    unusable_df = unpack_files(read_files(spark, [str(tmp_path)])).unusable()
    assert_rows(
        unusable_df,
        [
            (f"file:{tmp_path}/a.csv", "", "empty"),
            (f"file:{tmp_path}/b.zip", "", "corrupt"),
        ],
    )


def test_bare_carriage_return_is_preserved_in_field(spark):
    csv_text = f'{HEADER}{TRIP_ROW_PREFIX}A\rB\r\n{TRIP_ROW_PREFIX}"C\r\nD\r"\n'
    records_df = unpack_files(
        make_dataframe(
            spark, "trip_archives", [("a.csv", "a", RUN_TIME, csv_text.encode())]
        )
    ).records
    assert collect_sorted_rows(records_df, "record_no", "station_text") == [
        (1, "A\rB"),
        (2, "C\r\nD\r"),
    ]


def test_truncated_gzip_discards_all_records(spark):
    # Simulate corruption by removing the gzip trailer, which holds the checksum.
    truncated = gzip.compress((HEADER + f"{TRIP_ROW_PREFIX}417\n" * 100_000).encode())[
        :-8
    ]
    unpacked = unpack_files(
        make_dataframe(spark, "trip_archives", [("a.csv.gz", "a", RUN_TIME, truncated)])
    )
    assert unpacked.records.isEmpty() and collect_sorted_rows(
        unpacked.unusable(), "reason"
    ) == [("corrupt",)]


@pytest.mark.parametrize("max_inline_bytes", [0, 10**6])
def test_archive_members_are_read_by_multiple_tasks(spark, tmp_path, max_inline_bytes):
    members = {
        f"é{number}.csv": HEADER + f"{TRIP_ROW_PREFIX}{number}\n" * number
        for number in range(1, 13)
    }
    (tmp_path / "a.zip").write_bytes(make_zip(members))
    unpacked = unpack_files(
        read_files(spark, [str(tmp_path)], max_inline_bytes), all_members=True
    )
    counts_df = unpacked.records.groupBy("member_name", "station_text").count()
    assert_rows(
        counts_df, [(f"é{number}.csv", str(number), number) for number in range(1, 13)]
    )
    assert len(unpacked.summaries.inputFiles()) > 3
