"""Generators for small input tables with a high density of edge cases.

All rows are synthetic, including the deliberately corrupted files and documents. Random timestamps
use a coarse granularity so that ties and exact boundary values are common.
"""

import gzip
import json
import math
import random
from datetime import datetime, timedelta

from tests.building import at, ride, make_status_document, make_zip

STATIONS = (417, 417, 417, 417, 9, 10, 4170, -3, 2**40)
MEMBER_TYPES = (
    "member",
    "casual",
    " Casual ",
    "casual\t",
    "",
    "day_pass",
    "STAFF",
    "caf\u00e9",
    "cafe\u0301",
)
MICROSECOND = 1 / 6e7
LIMIT_MINUTES = tuple(
    limit + offset
    for limit in (0, 0.5, 1, 480, 1440)
    for offset in (-MICROSECOND, 0, MICROSECOND)
)


def _random_timestamp(rng: random.Random, start_date: str, days: int) -> datetime:
    return at(start_date) + timedelta(
        days=rng.randrange(days), hours=rng.choice((0, 7, 8, 8, 8.5, 9, 17, 23.5))
    )


def trips_raw() -> list[tuple]:
    rng = random.Random(1)
    rides = [
        ride(
            ride_id,
            _random_timestamp(rng, "2025-06-02", 25),
            rng.choice((1, 1 + MICROSECOND, 12.25, 30, 30, 60, 90, 1440)),
            rng.choice(STATIONS + tuple(range(20, 32))),
            rng.choice(STATIONS + (777,)),
            rng.choice(MEMBER_TYPES),
        )
        for ride_id in range(700)
    ]
    return [row[:6] for row in rides]


def trip_feed() -> list[tuple]:
    rng, rows = random.Random(2), []
    for ride_id in range(680, 2600):
        row = ride(
            ride_id,
            _random_timestamp(rng, "2025-06-20", 74),
            rng.choice(LIMIT_MINUTES + (7, 12.5, 30) * 15),
            rng.choice(STATIONS),
            rng.choice(STATIONS),
            rng.choice(MEMBER_TYPES),
            rng.choice((-1, 0, 0.5, 1, 1, 1, 1, 24, 48, 48.5, 900)),
        )
        null_index = rng.randrange(60)
        rows.append(
            tuple(
                None if index == null_index and index < 6 else value
                for index, value in enumerate(row)
            )
        )
        if rng.random() < 0.1:
            redelivered_at = row[6] + timedelta(hours=rng.choice((0, 0, 3, 700)))
            rows.append(
                (*row[:5], rng.choice((row[5], "member", "Member")), redelivered_at)
            )
    rows += [(*row, at("2025-07-01")) for row in trips_raw()[:5]]
    rows += [ride(5000, "2025-08-20 08:00", origin=417)] * 40
    rows += [
        ride(5001, "2025-08-29 08:00", origin=55),
        ride(5002, "2025-03-09 02:30", origin=9),
    ]
    return rows


def status_snapshots() -> list[tuple]:
    rng, rows = random.Random(3), []
    for _ in range(400):
        ts = _random_timestamp(rng, "2025-05-30", 70)
        entries = [
            {
                "station_id": rng.choice(
                    [str(station) for station in STATIONS]
                    + ["0417", None, 9, {"id": 9}]
                ),
                "num_bikes_available": rng.choice(
                    (0, 0, 0, 0, 3, 7, 12, -1, None, "5", 2.5, True, 2**40)
                ),
                "num_docks_available": rng.choice((4, 9, None, "many", [1])),
                "is_renting": rng.choice((1, 0, True, False, None, 2, "true")),
                "is_returning": rng.choice((1, False)),
                "last_reported": rng.choice(
                    [
                        int((ts - at("1970-01-01")).total_seconds()) - age
                        for age in (0, 86400, 86401)
                    ]
                    + [10**17, "now"]
                ),
                "Extra": {"station_id": "417"},
            }
            for _ in range(rng.randrange(6))
        ]
        partial_entries = [
            {key: value for key, value in entry.items() if rng.random() < 0.9}
            for entry in entries
        ]
        rows += [(ts, make_status_document(*partial_entries))] * rng.choice(
            (1, 1, 1, 2)
        )
    valid_doc = make_status_document(("417", 1))
    edge_case_docs = [
        *(
            None,
            "",
            " ",
            "<html>down</html>",
            valid_doc[:-3],
            valid_doc + " x",
            valid_doc + valid_doc,
            valid_doc + "]",
            "1,2",
        ),
        *(
            "null",
            "7",
            '"417"',
            "[]",
            '{"data": {"stations": {"0": 1}}}',
            '{"last_updated": "5", "data": null}',
        ),
        make_status_document(None, 5, "417", [], ("417", 4)),
        valid_doc.replace("417", "\\u0034\\u0031\\u0037"),
        json.dumps(json.loads(valid_doc), indent=2) + "\n",
    ]
    rows += [
        (at("2025-07-31 23:59:59.999999"), document) for document in edge_case_docs
    ]
    return rows + [
        (at("2025-08-01"), valid_doc),
        (at("2025-07-01"), valid_doc),
        (at("2025-12-01"), "{"),
    ]


def weather_data() -> list[tuple]:
    rng = random.Random(4)
    rows = [
        (
            _random_timestamp(rng, "2025-06-01", 95)
            + timedelta(minutes=rng.choice((0, 0, 29.9))),
            rng.choice((64.9, 65.0, 72.5, 80.0, None, math.nan)),
            rng.choice((0.0, 0.49, 0.5, None, math.nan)),
            rng.choice((3.0, 11.5, None, math.nan)),
        )
        for _ in range(900)
    ]
    return rows + rows[:20] + [(None, 70.0, 0.1, 1.0)]


def predict_requests() -> list[tuple]:
    rng = random.Random(5)
    formats = (
        "%Y-%m-%d",
        "%Y-%m-%dT%H:%M",
        "%Y-%m-%d %H:%M:%S",
        "%Y-%m-%dT%H:%M:59.999999999Z",
        "%Y-%m-%dT%H:%M-04:00",
    )
    time_strings = [
        _random_timestamp(rng, "2025-06-15", 130).strftime(rng.choice(formats))
        for _ in range(300)
    ]
    time_strings += [
        None,
        "",
        "soon",
        " 2025-07-01",
        "2025-07-01\n",
        "2025-02-30",
        "2025-07-01T24:00",
        "2025-07-01T08",
    ]
    time_strings += [
        "2025-07-01T08:00:60",
        "2025-7-1",
        "0000-01-01",
        "2025-07-01Z",
        "2025-07-01T08:00+0400",
        "x" * 5000,
    ]
    time_strings += [
        "2024-02-29T23:59:59+23:59",
        "1969-12-31T23:30",
        "2025-03-09T02:30",
        "0001-01-01",
        "9999-12-31T23:59",
    ]
    rows = [
        (
            request_id,
            _random_timestamp(rng, "2025-06-25", 80),
            rng.choice(STATIONS + (None, 123456)),
            time_string,
        )
        for request_id, time_string in enumerate(time_strings)
    ]
    return rows + rows[::7]


def training_runs() -> list[tuple]:
    rng, rows = random.Random(6), []
    for run_number in range(60):
        finished_at = _random_timestamp(rng, "2025-07-01", 20) + timedelta(
            days=rng.choice((0, 40))
        )
        feature_names = rng.sample(
            ["hour", "Hour", "is_weekend", "prev_hour_trips", "wind speed"], 3
        )
        metrics = {
            "rmse": rng.choice(
                (95, 95.01, 120, 94.0, 60.5, 59, 58, 56, None, "1", True)
            ),
            "mae": 1.5,
            "r2": -2e-3,
            "feature_importance": rng.choice(
                [
                    {
                        name: rng.choice((0.25, 0.25, 1, None, "high"))
                        for name in feature_names
                    }
                ]
                * 5
                + [{}, [0.5], None]
            ),
            "timestamp": rng.choice(
                (
                    "2025-07-01T02:30:00.123456",
                    "2025-07-01T02:30:00+02:00",
                    "late",
                    None,
                )
            ),
        }
        metrics_json = json.dumps(metrics, indent=2)
        document = rng.choice(
            [metrics_json] * 12
            + [None, metrics_json[:40], metrics_json + "}", "[1]", ""]
        )
        baseline = rng.choice((100.0, 100.0, 100.0, 60.0, None, math.nan))
        rows.append(
            (
                f"{rng.choice('aB')}{run_number}",
                finished_at - timedelta(hours=1),
                finished_at,
                baseline,
                document,
            )
        )
    return rows + [
        ("january", at("2026-01-31"), at("2026-01-31 01:00"), 100.0, '{"rmse": 0}')
    ]


_MODERN = (
    "ride_id,started_at,ended_at,start_station_name,start_station_id,end_station_id\n"
    'a,2025-07-05 08:00:00,2025-07-05 08:10:00,"Pier, ""North""\nGate",00417,9\n'
    'b,2025-07-05 08:59:59.9999999,7/5/2025 9:19,5" Street,417,NULL\n'
    "\n"
    'c,2025-07-05 11:00:00,2025-07-05 11:00:30,x,"417 ",9\n'
    "d,2025-07-05 11:05:00,2025-07-05 11:05:29.999,x,417,9\n"
    "e,2025-07-06 23:30:00,2025-07-07 07:30:00,x,417,9,surplus\n"
    "f,2025-07-07 00:00:00,2025-07-07 08:00:01,x,417,9\n"
    "g,2025-02-30 00:00:00,2025-07-07 00:20:00,x,417,9\n"
    'h,2025-07-07 01:00:00,2025-07-07 01:05:00,named,"N/A",9\n'
    "i,2025-07-07T02:00:00,2025-07-07 02:05:00,x,417,9\n"
    "j,7/7/2025 24:00,7/8/2025 0:10,x,417,9\n"
    "k,2025-07-07 03:00:00\n"
    " \n"
)
_LEGACY = (
    '"tripduration","starttime","stoptime","start station id"\r\n'
    '"600","7/5/2025 8:00:05","junk","417"\r\n"","7/5/2025 8:01","7/5/2025 8:30","417"\r\n\r\n'
    '"29.5","7/5/2025 8:01","7/5/2025 8:30","9"\r\n"28800","12/31/2025 23:59","1/1/2026 0:00","417.0"'
)
_TITLED = "Trip Duration,Start Time,Stop Time,Start Station Name\n60,7/5/2025 8:00,7/5/2025 8:20,Café Square\n"


def _make_corrupt_member_zip() -> bytes:
    archive = bytearray(make_zip({"a-tripdata.csv": _MODERN * 3, "b.csv": _TITLED}))
    archive[100] ^= 0xFF
    return bytes(archive)


def trip_archives() -> list[tuple]:
    july = at("2025-07-10")
    september = at("2025-09-15 02:00")
    zip_members = {
        "b.csv": _TITLED,
        "x-TripData_2.csv": _LEGACY,
        "x-TripData_1.CSV": _MODERN,
        "d/": "",
        "e.csv": "",
    }
    files = [
        ("202506-north-tripdata.csv.zip", july, make_zip(zip_members)),
        ("202506-north-tripdata.zip", at("2025-07-03"), make_zip({"old.csv": _LEGACY})),
        (
            "202508-north-tripdata.zip",
            september,
            make_zip({"folder/b.csv": _MODERN, "folder/B.csv": _LEGACY}),
        ),
        (
            "202508-north-tripdata.csv.zip",
            september + timedelta(seconds=1),
            make_zip({"a.csv": _TITLED}),
        ),
        ("202511-north-tripdata.zip", at("2025-12-05"), make_zip({"a.csv": _MODERN})),
        (
            "202507-south-tripdata.csv.zip",
            at("2025-08-12"),
            make_zip({"a.csv": _MODERN})[:-30],
        ),
        ("202507-south-tripdata.zip", at("2025-08-02"), make_zip({"a.csv": _MODERN})),
        (
            "202508-south-tripdata.ZIP",
            july,
            make_zip({"__MACOSX/._tripdata.csv": b"\0\5", "tripdata.csv": _TITLED}),
        ),
        (
            "202508-east-notes.zip",
            july,
            make_zip({"readme.txt": "none", "a.csv.bak": _MODERN}),
        ),
        ("202508-east-hollow.zip", july, make_zip({})),
        ("202508-east-damaged.zip", july, _make_corrupt_member_zip()),
        ("202508-east-zero.zip", july, b""),
        ("202508-east-legacy.CSV.GZ", july, gzip.compress(_LEGACY.encode())),
        ("202508-east-cut.csv.gz", july, gzip.compress(_MODERN.encode())[:-6]),
        ("202508-east-fake.gz", july, _MODERN.encode()),
        ("202508-east-commas.csv", july, (_LEGACY + '\n"1,204",junk,junk,9').encode()),
        (
            "202508-east-bytes.txt",
            july,
            b"\xef\xbb\xbf" + _TITLED.encode().replace(b"Sq", b"S\xffq"),
        ),
        (
            "202508-east-twice.csv",
            july,
            b"\nSTARTED_AT,Ended_At,Start_Station_ID,start_station_id,starttime\n"
            b"2025-07-05 08:00:00,2025-07-05 08:05:00,first,last,1/1/2020 0:00\n",
        ),
        (
            "202508-east-nameless.csv",
            july,
            b"starttime,stoptime\n7/5/2025 8:00,7/5/2025 8:20\n",
        ),
        (
            "202508-east-endless.csv",
            july,
            b"tripduration,starttime, stoptime\n600,7/5/2025 8:00,7/5/2025 8:20\n",
        ),
        ("202508-east-header.csv", july, b"tripduration,starttime,stoptime"),
        ("202508-east-blank.csv", july, b"\r\n\n"),
        (
            "202508-east-long.csv",
            july,
            _TITLED.replace("Square", "x" * 200_000).encode(),
        ),
    ]
    return [
        (name, name.split("-")[1], published_at, content)
        for name, published_at, content in files
    ]
