"""Shared scratch storage for intermediate results that must survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from dockcast.errors import DockcastError
from dockcast.sources.storage import remove_owned_folder

# Small row groups allow a file written by one task to be read in parallel.
_ROW_GROUP_BYTES = 4 << 20

_materialized_paths: ContextVar[list[str]] = ContextVar("materialized")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave that unset. It then gets a temporary folder that lasts until exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise DockcastError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = _create_temp_folder()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, purpose: str, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to a new scratch path as Parquet and read them back.

    This truncates the lineage. The result survives executor loss, is repartitioned by size on read, and
    gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        path, "errorifexists", compression=compression
    )
    _materialized_paths.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the folders that ``materialize`` created inside this block.

    Use it for work whose results are written or displayed before the block ends, such as a micro-batch.
    """
    created_paths = []
    token = _materialized_paths.set(created_paths)
    try:
        yield
    finally:
        _materialized_paths.reset(token)
        for folder in created_paths:
            remove_owned_folder(spark, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _create_temp_folder() -> str:
    temp_folder = tempfile.mkdtemp(prefix="dockcast-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    return temp_folder
