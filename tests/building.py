"""Helpers for building synthetic test rows, files and tables."""

import io
import json
import os
import zipfile
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockcast.sources.tables import SCHEMAS


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def ride(
    ride_id: int | None,
    start: str | datetime,
    minutes: float = 10,
    origin: int | None = 1,
    destination: int | None = 2,
    member_type: str | None = "member",
    delay_hours: float = 1,
) -> tuple:
    """Build a ride feed row. Its first six values form a trip table row."""
    started_at = at(start) if isinstance(start, str) else start
    ended_at = started_at + timedelta(minutes=minutes)
    received_at = started_at + timedelta(hours=delay_hours)
    return ride_id, started_at, ended_at, origin, destination, member_type, received_at


def make_status_document(*entries) -> str:
    """Build a JSON status response. A (station ID, bike count) tuple is shorthand for a minimal entry."""
    stations = [
        (
            {"station_id": entry[0], "num_bikes_available": entry[1]}
            if isinstance(entry, tuple)
            else entry
        )
        for entry in entries
    ]
    return json.dumps({"last_updated": 1751328000, "data": {"stations": stations}})


def make_zip(members: dict[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_arrow_table(schema: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table. ``schema`` is an input table name or a DDL string. Naive timestamps are UTC."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, schema: str, rows: Sequence[tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(SCHEMAS.get(schema, schema))
    )


def write_table(path: Path, schema: str, rows: Sequence[tuple]) -> None:
    pq.write_table(make_arrow_table(schema, rows), path)


def append_table_file(data_dir: Path, table: str, rows: Sequence[tuple]) -> None:
    """Atomically add a Parquet file to a table directory, with a later mtime than the existing files."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    staging_path = data_dir / "draft"
    write_table(staging_path, table, rows)
    os.utime(staging_path, (1_750_000_000 + part_number,) * 2)
    staging_path.rename(table_dir / f"part-{part_number}.parquet")


def get_file_mtimes(root: Path) -> dict[str, int]:
    """Return the modification time of every file under a directory, keyed by relative path."""
    return {
        str(path.relative_to(root)): path.stat().st_mtime_ns
        for path in root.rglob("*")
        if path.is_file()
    }
