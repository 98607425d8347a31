"""Trip file parsing that Spark's built-in readers do not support: ZIP members and per-file headers.

These functions run inside ``mapInArrow`` tasks. They stream each file in bounded batches and emit its fields
as raw strings; all cleaning, casting and aggregation is left to Spark.
"""

import copy
import csv
import gzip
import io
import lzma
import re
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, islice
from typing import BinaryIO, Literal

import pyarrow as pa
from pyspark import cloudpickle

from dockcast.sources.blobs import open_blob

# Serialize this module with the task so that the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Lowercase header aliases for each column role in the known file layouts, in priority order.
HEADERS = {
    "start": ("started_at", "starttime", "start time"),
    "end": ("ended_at", "stoptime", "stop time"),
    "station": (
        "start_station_id",
        "start station id",
        "start_station_name",
        "start station name",
    ),
    "end_station": ("end_station_id", "end station id"),
    "duration": ("tripduration",),
}

MEMBER_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "listed": pa.bool_(),
        "member_name": pa.string(),
        "member_bytes": pa.int64(),
        "chosen": pa.bool_(),
    }
)

# Each row is either a data record (``record_no`` is set) or a CSV summary (``status`` is set).
CONTENT_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "member_name": pa.string(),
        "record_no": pa.int64(),
        **{f"{role}_text": pa.string() for role in HEADERS},
        "has_duration": pa.bool_(),
        "status": pa.string(),
        "column_count": pa.int32(),
        "records": pa.int64(),
        **{f"{role}_column": pa.string() for role in HEADERS},
    }
)

# One row per CSV in a file. ``file_bytes``, if set, is a ZIP containing only that member.
PART_SCHEMA = pa.schema(
    {"file_name": pa.string(), "only_member": pa.string(), "file_bytes": pa.binary()}
)

# How much of a CSV to parse. It is always fully decompressed, because corruption may only be detected at the end.
ReadDepth = Literal["header", "count", "records"]

BATCH_RECORDS = 10_000
# The csv module ends a record at any CR, so mask lone CRs with a surrogate, which cannot occur in UTF-8 text.
_LONE_CR, _MASKED_CR = re.compile(r"\r(?!\n)"), "\udc0d"
_READ_BYTES = 1 << 20
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    gzip.BadGzipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    RuntimeError,
    ValueError,
)


def resolve_header(header: Sequence[str]) -> dict[str, int]:
    """Map each role in the header to its column position, ignoring case. For duplicate names, use the last."""
    positions = {name.lower(): position for position, name in enumerate(header)}
    candidates = {
        role: [positions[name] for name in aliases if name in positions]
        for role, aliases in HEADERS.items()
    }
    return {role: matches[0] for role, matches in candidates.items() if matches}


def main_member(names: Iterable[str]) -> list[str]:
    """Select an archive's main CSV: the first by name, preferring names that contain ``tripdata``."""
    candidates = (name for name in names if name.lower().endswith(".csv"))
    return sorted(candidates, key=lambda name: ("tripdata" not in name.lower(), name))[
        :1
    ]


def all_members(names: Iterable[str]) -> list[str]:
    """Select every CSV in an archive, excluding macOS resource forks."""
    return sorted(
        {
            name
            for name in names
            if name.lower().endswith(".csv") and not name.startswith("__MACOSX/")
        }
    )


def list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each ZIP, yield one row indicating whether it could be listed, plus one row per entry."""
    for file in _files(batches):
        rows = [{"file_name": file["file_name"], "listed": True}]
        try:
            with _open(file) as stream, zipfile.ZipFile(stream) as archive:
                selected = [
                    archive.getinfo(name) for name in main_member(archive.namelist())
                ]
                rows += [
                    rows[0]
                    | {
                        "member_name": e.filename,
                        "member_bytes": e.file_size,
                        "chosen": e in selected,
                    }
                    for e in archive.infolist()
                ]
        except _CORRUPT_FILE_ERRORS:
            rows[0]["listed"] = False
        yield pa.RecordBatch.from_pylist(rows, MEMBER_SCHEMA)


def split_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each ZIP into one row per CSV, without decompressing, so that tasks can read them in parallel."""
    for file in _files(batches):
        try:
            with _open(file) as stream, zipfile.ZipFile(stream) as archive:
                names = (
                    all_members(archive.namelist())
                    if file["file_name"].lower().endswith(".zip")
                    else []
                )
        except _CORRUPT_FILE_ERRORS:
            names = []
        if len(names) < 2:
            yield pa.RecordBatch.from_pylist([file], PART_SCHEMA)
            continue
        for name in names:
            content = file["file_bytes"] and _member_as_archive(
                file["file_bytes"], archive, name
            )
            yield pa.RecordBatch.from_pylist(
                [file | {"only_member": name, "file_bytes": content}], PART_SCHEMA
            )


def read_contents(
    batches: Iterator[pa.RecordBatch],
    pick_members: Callable[[list[str]], list[str]],
    depth: ReadDepth,
) -> Iterator[pa.RecordBatch]:
    """Yield a summary for every CSV and, if requested, the records of CSVs that have both time columns.

    Records are emitted before their summary, so callers must drop those of any CSV later marked ``corrupt``.
    """
    csv.field_size_limit(sys.maxsize)
    for file in _files(batches):
        origin = {"file_name": file["file_name"], "member_name": ""}
        with _open(file) as stream:
            try:
                openers = _csv_sources(file["file_name"].lower(), stream, pick_members)
            except _CORRUPT_FILE_ERRORS:
                yield _build_record_batch(1, origin | {"status": "corrupt"})
                continue
            if not openers:
                yield _build_record_batch(1, origin | {"status": "no_csv"})
            for member_name in (
                [file["only_member"]] if file.get("only_member") else openers
            ):
                member_origin = origin | {"member_name": member_name}
                try:
                    yield from _read_csv(openers[member_name](), member_origin, depth)
                except _CORRUPT_FILE_ERRORS:
                    yield _build_record_batch(1, member_origin | {"status": "corrupt"})


def _member_as_archive(
    content: bytes, archive: zipfile.ZipFile, member_name: str
) -> bytes:
    """Build a single-member ZIP from the member's stored bytes and a new central directory."""
    entry = copy.copy(archive.getinfo(member_name))
    later_offsets = (
        other.header_offset
        for other in archive.infolist()
        if other.header_offset > entry.header_offset
    )
    buffer = io.BytesIO()
    buffer.write(
        content[entry.header_offset : min(later_offsets, default=len(content))]
    )
    entry.header_offset = 0
    with zipfile.ZipFile(buffer, "w") as output_zip:
        output_zip.filelist.append(entry)
    return buffer.getvalue()


def _files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield batch.slice(row_index, 1).to_pylist()[0]


def _open(file: dict) -> BinaryIO:
    return (
        open_blob(file["file_name"])
        if file["file_bytes"] is None
        else io.BytesIO(file["file_bytes"])
    )


def _csv_sources(
    file_name: str, stream: BinaryIO, pick_members: Callable
) -> dict[str, Callable[[], BinaryIO]]:
    if file_name.endswith(".zip"):
        archive = zipfile.ZipFile(stream)
        return {
            member: partial(archive.open, member)
            for member in pick_members(archive.namelist())
        }
    if file_name.endswith(".gz"):
        return {"": partial(gzip.GzipFile, fileobj=stream, mode="rb")}
    return {"": lambda: stream}


def _read_csv(
    stream: BinaryIO, origin: dict, depth: ReadDepth
) -> Iterator[pa.RecordBatch]:
    text_stream, has_lone_cr = (
        io.TextIOWrapper(stream, "utf-8-sig", errors="ignore", newline="\n"),
        False,
    )

    def read_masked_blocks() -> Iterator[io.StringIO]:
        nonlocal has_lone_cr
        while block := text_stream.read(_READ_BYTES) + text_stream.readline():
            masked_block, num_replaced = _LONE_CR.subn(_MASKED_CR, block)
            has_lone_cr |= num_replaced > 0
            yield io.StringIO(masked_block, newline="\n")

    def unmask_cr(values: list[str | None]) -> list[str | None]:
        return (
            [value and value.replace(_MASKED_CR, "\r") for value in values]
            if has_lone_cr
            else values
        )

    records = filter(None, csv.reader(chain.from_iterable(read_masked_blocks())))
    header = unmask_cr(next(records, []))
    if not header:
        yield _build_record_batch(1, origin | {"status": "empty"})
        return

    role_positions = resolve_header(header)
    summary = origin | {
        f"{role}_column": header[position] for role, position in role_positions.items()
    }
    summary |= {"status": "ok", "column_count": len(header)}
    if depth == "header":
        while stream.read(_READ_BYTES):
            pass
        yield _build_record_batch(1, summary)
        return

    record_count = 0
    while chunk := list(islice(records, BATCH_RECORDS)):
        if depth == "records" and "start" in role_positions and "end" in role_positions:
            fields = {
                f"{role}_text": unmask_cr(
                    [
                        record[position] if position < len(record) else None
                        for record in chunk
                    ]
                )
                for role, position in role_positions.items()
            }
            fields["record_no"] = range(record_count + 1, record_count + len(chunk) + 1)
            yield _build_record_batch(
                len(chunk),
                origin | {"has_duration": "duration" in role_positions},
                fields,
            )
        record_count += len(chunk)
    yield _build_record_batch(1, summary | {"records": record_count})


def _build_record_batch(
    num_rows: int, constants: dict, values: dict | None = None
) -> pa.RecordBatch:
    """Build a ``CONTENT_SCHEMA`` batch. Columns missing from both ``constants`` and ``values`` are null."""
    arrays = [
        (
            pa.array(values[column.name], column.type)
            if values and column.name in values
            else pa.repeat(pa.scalar(constants.get(column.name), column.type), num_rows)
        )
        for column in CONTENT_SCHEMA
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=CONTENT_SCHEMA)
