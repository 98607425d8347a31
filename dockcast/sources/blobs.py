"""Whole-file I/O from within tasks, which Spark's data sources do not support."""

import hashlib
import shutil
import sys
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext, cloudpickle

# Serialize this module with the task so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Map Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

WRITE_RESULT_SCHEMA = pa.schema(
    {"path": pa.string(), "size_bytes": pa.int64(), "sha256": pa.string()}
)


def open_blob(path: str) -> BinaryIO:
    """Open a fully qualified Hadoop path for random-access reads."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def write_blobs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write each row's content to its ``path`` and yield the size and SHA-256 digest of the stored file.

    The second column holds either the bytes or the path of a source file. Writes are atomic and are
    skipped when the target already has the same content.
    """
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch.column(1), strict=True
        ):
            filesystem, fs_path = _resolve_filesystem(path)
            digest = _stored_digest(filesystem, fs_path)
            if digest is None or digest != _digest(_open_content(content)):
                _write_atomically(filesystem, fs_path, _open_content(content))
                digest = _stored_digest(filesystem, fs_path)
            write_result = {
                "path": path,
                "size_bytes": filesystem.get_file_info(fs_path).size,
                "sha256": digest,
            }
            yield pa.RecordBatch.from_pylist([write_result], WRITE_RESULT_SCHEMA)


def _open_content(content: pa.Scalar) -> BinaryIO:
    return (
        open_blob(content.as_py())
        if isinstance(content, pa.StringScalar)
        else pa.BufferReader(content.as_buffer())
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, location = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
    )


def _stored_digest(filesystem: fs.FileSystem, fs_path: str) -> str | None:
    return (
        _digest(filesystem.open_input_file(fs_path))
        if filesystem.get_file_info(fs_path).is_file
        else None
    )


def _digest(stream: BinaryIO) -> str:
    with stream:
        return hashlib.file_digest(stream, "sha256").hexdigest()


def _write_atomically(
    filesystem: fs.FileSystem, fs_path: str, content: BinaryIO
) -> None:
    folder, _, base_name = fs_path.rpartition("/")
    # Concurrent task attempts use separate temp files, while a rerun overwrites one left by an interrupted run.
    temp_path = f"{folder}/.{base_name}.{TaskContext.get().attemptNumber()}.draft"
    filesystem.create_dir(folder)
    with content, filesystem.open_output_stream(temp_path, compression=None) as stream:
        shutil.copyfileobj(content, stream, 1 << 20)
    filesystem.move(temp_path, fs_path)
