"""Copy each publisher's latest monthly archive to the landing directory for the feature job."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.errors import NoArchiveError
from dockcast.functions.times import as_utc
from dockcast.operators.archives import filter_by_month_prefix, resolve_archives
from dockcast.operators.planning import broadcast_if_small
from dockcast.scratch import materialize
from dockcast.session import create_small_dataframe
from dockcast.sources.trip_files import safe_join_path, write_files

LANDED_PREFIX = "trips-"


def land_archives(files: DataFrame, run_time: datetime, landing_dir: str) -> DataFrame:
    """Copy the archives selected for ``run_time`` to ``landing_dir``, byte for byte, on the executors.

    Returns one row per publisher with its status (``landed`` or ``not_found``) and the copy's ``path``, size and
    hash. Reruns skip intact copies. Raises ``NoArchiveError`` if no publisher has an eligible archive.
    """
    spark = files.sparkSession
    run_time = as_utc(run_time)
    run = create_small_dataframe(
        spark, [{"started_at": run_time}], "run_id STRING, started_at TIMESTAMP"
    )
    landed_name = F.concat(F.lit(LANDED_PREFIX), "file_name")
    archives_with_paths = resolve_archives(run, files).withColumns(
        {
            "landed_name": landed_name,
            "path": safe_join_path(spark, landing_dir, landed_name),
        }
    )
    resolved_archives = materialize(archives_with_paths, "chosen-archives")
    available_archives = resolved_archives.filter(F.col("file_name").isNotNull())
    months = available_archives.agg(F.collect_set("archive_month")).first()[0]
    if not months:
        raise NoArchiveError(
            f"No publisher has an archive for the two months before {run_time:%Y-%m-%d}."
        )

    targets = broadcast_if_small(available_archives.select("file_name", "path"))
    write_results = write_files(
        filter_by_month_prefix(files, months).join(targets, "file_name")
    )
    return resolved_archives.join(write_results, "path", "left").select(
        "publisher",
        F.when(F.col("file_name").isNull(), "not_found")
        .otherwise("landed")
        .alias("status"),
        "file_name",
        "archive_month",
        "landed_name",
        "size_bytes",
        "sha256",
        "path",
    )
