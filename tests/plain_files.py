"""Unoptimized pure-Python reference parser for trip files, used to verify the Spark jobs."""

import gzip
import io
import re
import statistics
import zipfile
from collections import defaultdict
from datetime import datetime

COLUMN_ALIASES = {
    "start": ["started_at", "starttime", "start time"],
    "end": ["ended_at", "stoptime", "stop time"],
    "station": [
        "start_station_id",
        "start station id",
        "start_station_name",
        "start station name",
    ],
    "end_station": ["end_station_id", "end station id"],
    "duration": ["tripduration"],
}

_FIELD_PATTERN = re.compile(r'(?:"((?:[^"]|"")*)"|([^,\r\n]*))(,|\r?\n|\Z)')


class ParsedCsv:
    """A parsed CSV with its header, column mapping, raw fields and per-record validation outcomes."""

    def __init__(self, content: bytes):
        self.header, *self.records = _split_csv_records(
            content.decode("utf-8", "ignore").removeprefix("\ufeff")
        ) or [None]
        self.positions = {}
        for canonical_name, aliases in COLUMN_ALIASES.items():
            for alias in reversed(aliases):
                for position, header_name in enumerate(self.header or []):
                    if header_name.lower() == alias:
                        self.positions[canonical_name] = position
        self.usable = "start" in self.positions and "end" in self.positions
        self.fields = [
            [self._field(record, canonical_name) for canonical_name in COLUMN_ALIASES]
            for record in self.records
            if self.usable
        ]
        self.uses_seconds = "duration" in self.positions and all(
            seconds is None or re.fullmatch(r"-?\d+(\.\d+)?", seconds)
            for *_, seconds in self.fields
        )
        validation_results = [self._judge(*fields) for fields in self.fields]
        self.outcomes = [outcome for outcome, _ in validation_results]
        self.trips = {
            row_number: trip
            for row_number, (outcome, trip) in enumerate(validation_results, 1)
            if outcome == "kept"
        }

    def header_of(self, canonical_name: str) -> str | None:
        return (
            self.header[self.positions[canonical_name]]
            if canonical_name in self.positions
            else None
        )

    def _field(self, record: list[str], canonical_name: str) -> str | None:
        value = dict(enumerate(record)).get(self.positions.get(canonical_name))
        return None if value in ("", "NULL", "null", "NA", "N/A", "NaN") else value

    def _judge(self, start, end, station, _, seconds) -> tuple[str, tuple | None]:
        started_at = _parse_timestamp(start)
        ended_at = _parse_timestamp(end)
        if started_at is None:
            return "no_start", None
        if (seconds if self.uses_seconds else ended_at) is None:
            return "no_duration", None
        minutes = (
            float(seconds)
            if self.uses_seconds
            else (ended_at - started_at).total_seconds()
        ) / 60
        if station is None:
            return "no_station", None
        return (
            "too_short" if minutes < 0.5 else "too_long" if minutes > 480 else "kept"
        ), (started_at, station, minutes)


def select_csv_member(names: list[str]) -> str | None:
    csv_names = [name for name in names if name.lower().endswith(".csv")]
    return min(
        [name for name in csv_names if "tripdata" in name.lower()] or csv_names,
        default=None,
    )


def parse_trip_file(name: str, content: bytes) -> tuple[str, ParsedCsv]:
    """Return a trip file's parse status and parsed CSV, which is empty unless the status is ``ok``."""
    try:
        if name.lower().endswith(".zip"):
            archive = zipfile.ZipFile(io.BytesIO(content))
            member = select_csv_member(archive.namelist())
            if member is None:
                return "no_csv", ParsedCsv(b"")
            content = archive.read(member)
        elif name.lower().endswith(".gz"):
            content = gzip.decompress(content)
    except Exception:
        return "corrupt", ParsedCsv(b"")
    parsed_csv = ParsedCsv(content)
    return "ok" if parsed_csv.header else "empty", parsed_csv


def features(trips: list[tuple]) -> list[tuple]:
    """Build hourly feature rows per station from ``(started_at, station, minutes)`` trips."""
    hourly_durations = defaultdict(list)
    count_history = defaultdict(list)
    rows = []
    for started_at, station, minutes in trips:
        hourly_durations[station, started_at.date(), started_at.hour].append(minutes)
    for (station, day, hour), minutes in sorted(hourly_durations.items()):
        lags = [
            (
                float(count_history[station][-lag])
                if len(count_history[station]) >= lag
                else None
            )
            for lag in (1, 24, 168)
        ]
        calendar_features = day.weekday(), int(day.weekday() > 4)
        rows.append(
            (
                station,
                str(day),
                hour,
                len(minutes),
                statistics.fmean(minutes),
                *calendar_features,
                *lags,
            )
        )
        count_history[station].append(len(minutes))
    return rows


def _split_csv_records(text: str) -> list[list[str]]:
    records, record = [], []
    for match in _FIELD_PATTERN.finditer(text):
        quoted, unquoted, separator = match.groups()
        record.append(unquoted if quoted is None else quoted.replace('""', '"'))
        if separator != ",":
            if record != [""] or quoted is not None:
                records.append(record)
            record = []
    return records


def _parse_timestamp(text: str | None) -> datetime | None:
    for fmt in (
        "%Y-%m-%d %H:%M:%S",
        "%Y-%m-%d %H:%M:%S.%f",
        "%m/%d/%Y %H:%M",
        "%m/%d/%Y %H:%M:%S",
    ):
        try:
            return datetime.strptime(re.sub(r"(\.\d{6})\d+", r"\1", text or ""), fmt)
        except ValueError:
            continue
    return None
