"""Read published trip files (ZIP, gzip or plain CSV) into DataFrames of files, ZIP members and raw records.

Input DataFrames have ``file_name`` and ``file_bytes`` columns and come from the archive table or from
``read_files``. CSVs are unpacked in parallel, with each one streamed by a single task.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dockcast.errors import MissingColumnsError
from dockcast.operators.archives import extract_publisher
from dockcast.operators.planning import broadcast_if_small
from dockcast.scratch import materialize
from dockcast.session import create_small_dataframe
from dockcast.sources import blobs, unpack
from dockcast.sources.storage import Folder, find_empty_files, total_bytes

# Field values that are treated as null.
NULL_TOKENS = ("", "NULL", "null", "NA", "N/A", "NaN")

# A CSV is identified by its file name and ZIP member name. The member name is empty for non-ZIP files.
ORIGIN_COLUMNS = ("file_name", "member_name")
TEXT_COLUMNS = tuple(f"{role}_text" for role in unpack.HEADERS)
HEADER_COLUMNS = tuple(f"{role}_column" for role in unpack.HEADERS)

MAX_INLINE_BYTES = 128 << 20
_TASK_BYTES = 16 << 20
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


@dataclass(frozen=True)
class UnpackResult:
    """The result of unpacking trip files: one summary per CSV, and the records of the usable CSVs."""

    summaries: DataFrame
    records: DataFrame

    def unusable(self) -> DataFrame:
        """Return rejected inputs with the reason: ``corrupt``, ``no_csv``, ``empty`` or ``no_time_columns``."""
        return self.summaries.where(~F.col("usable")).select(*ORIGIN_COLUMNS, "reason")


def read_files(
    spark: SparkSession, paths: Sequence[str], max_inline_bytes: int = MAX_INLINE_BYTES
) -> DataFrame:
    """Read files from the given paths, folders or glob patterns, using the full path as ``file_name``.

    Files larger than ``max_inline_bytes`` have null ``file_bytes``. They are streamed from storage when
    unpacked, so their size is not bounded by memory or by Spark's 2 GiB limit on a single value.
    """
    scan_df = spark.read.format("binaryFile").load(list(paths))
    small_df = scan_df.where(F.col("length") <= max_inline_bytes)
    large_df = scan_df.where(F.col("length") > max_inline_bytes).drop("content")
    # Spark's file open cost is several megabytes, so each partition holds only a few small files. The scan is sorted
    # by size, so coalescing groups the largest files and a shuffle is needed to redistribute them. Catalyst removes
    # a coalesce directly before a repartition, so each side of the union is coalesced separately.
    num_tasks = max(
        2 * spark.sparkContext.defaultParallelism,
        sum(total_bytes(spark, p) for p in paths) // _TASK_BYTES,
    )
    if needs_repartition := scan_df.rdd.getNumPartitions() > num_tasks:
        small_df = small_df.coalesce(2 * num_tasks)
        large_df = large_df.coalesce(num_tasks)
    files_df = _as_files(small_df.unionByName(large_df, allowMissingColumns=True))
    if needs_repartition:
        files_df = files_df.repartition(num_tasks, "file_name")
    empty_files = [
        {"file_name": name, "published_at": modified_at, "file_bytes": b""}
        for path in paths
        for name, modified_at in find_empty_files(spark, path).items()
    ]
    return (
        files_df.unionByName(
            create_small_dataframe(spark, empty_files, files_df.schema)
        )
        if empty_files
        else files_df
    )


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder of published files in the archive table's format, with a ``source`` path instead of content.

    ``publisher`` is parsed from the file name, so only files named like monthly archives are included.
    """
    base_name = F.substring_index("file_name", "/", -1)
    listing_df = read_files(spark, [folder], max_inline_bytes=0).select(
        base_name.alias("file_name"),
        extract_publisher(base_name).alias("publisher"),
        "published_at",
        F.col("file_name").alias("source"),
    )
    return listing_df.where(F.col("publisher").isNotNull())


def stream_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream non-empty files as they arrive in a folder. Tasks read them by path, so there is no size limit."""
    scan_df = (
        spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(folder)
    )
    return _as_files(scan_df.withColumn("content", F.lit(None).cast("binary")))


def write_files(files_df: DataFrame) -> DataFrame:
    """Eagerly copy each row's ``file_bytes`` or ``source`` file to its ``path``; return the path, size and hash."""
    blobs_df = files_df.select(
        "path", "source" if "source" in files_df.columns else "file_bytes"
    )
    return materialize(
        blobs_df.mapInArrow(
            blobs.write_blobs, from_arrow_schema(blobs.WRITE_RESULT_SCHEMA)
        ),
        "receipts",
    )


def safe_join_path(spark: SparkSession, folder: str, name: Column) -> Column:
    """Join ``name`` to ``folder``, escaping names that could cause path traversal or act as glob patterns."""
    escaped = F.replace(F.url_encode(name), F.lit("*"), F.lit("%2A"))
    is_unsafe = name.rlike("[" + re.escape("/\\:*?[]{}%") + "]")
    return F.concat(
        F.lit(f"{Folder(spark, folder).path}/"),
        F.when(is_unsafe, escaped).otherwise(name),
    )


def packing(file_name: Column) -> Column:
    """Infer the compression format (``zip``, ``gzip`` or ``plain``) from the file extension, ignoring case."""
    name = F.lower(file_name)
    return (
        F.when(name.endswith(".zip"), "zip")
        .when(name.endswith(".gz"), "gzip")
        .otherwise("plain")
    )


def filter_zip_files(files_df: DataFrame) -> DataFrame:
    """Return only the ZIP archives in ``files_df``."""
    return files_df.where(packing(F.col("file_name")) == "zip")


def select_main_members(files_df: DataFrame) -> DataFrame:
    """Return one row per ZIP with its entry count, CSV count and main CSV."""
    members_df = _select_content_columns(filter_zip_files(files_df)).mapInArrow(
        unpack.list_members, from_arrow_schema(unpack.MEMBER_SCHEMA)
    )
    archives_df = members_df.groupBy("file_name", "listed").agg(
        F.count("member_name").cast("int").alias("members"),
        F.count_if(F.lower("member_name").endswith(".csv"))
        .cast("int")
        .alias("csv_members"),
        F.max(F.when(F.col("chosen"), F.col("member_name"))).alias("chosen_member"),
        F.max(F.when(F.col("chosen"), F.col("member_bytes"))).alias("chosen_bytes"),
    )
    is_listed = F.col("listed")
    status = (
        F.when(~is_listed, "corrupt")
        .when(F.col("chosen_member").isNull(), "no_csv")
        .otherwise("ok")
    )
    count_columns = [
        F.when(is_listed, F.col(name)).alias(name)
        for name in ("members", "csv_members")
    ]
    return archives_df.select(
        "file_name",
        status.alias("status"),
        *count_columns,
        "chosen_member",
        "chosen_bytes",
    )


def inspect_files(files_df: DataFrame, count_records: bool = True) -> DataFrame:
    """Return one summary per file with its read status, column and record counts, and header for each role."""
    return _extract_summaries(
        _read_contents(
            files_df, all_members=False, depth="count" if count_records else "header"
        )
    )


def unpack_files(files_df: DataFrame, all_members: bool = False) -> UnpackResult:
    """Unpack each file once. For a ZIP, read the main CSV, or every CSV if ``all_members`` is set.

    The required fields are eagerly materialized in the shared folder. Downstream steps read that copy
    in evenly sized splits, regardless of file size skew, and never decompress the source again.
    """
    contents_df = materialize(
        _read_contents(files_df, all_members, depth="records"), "unpacked"
    )
    text_columns = [_normalize_nulls(F.col(name)).alias(name) for name in TEXT_COLUMNS]
    corrupt_df = broadcast_if_small(
        contents_df.where(F.col("status") == "corrupt").select(*ORIGIN_COLUMNS)
    )
    records_df = contents_df.where(F.col("record_no").isNotNull()).join(
        corrupt_df, list(ORIGIN_COLUMNS), "anti"
    )
    return UnpackResult(
        _extract_summaries(contents_df),
        records_df.select(*ORIGIN_COLUMNS, "record_no", *text_columns, "has_duration"),
    )


def table_to_records(df: DataFrame) -> DataFrame:
    """Convert a DataFrame in one of the known file layouts to raw records, as if read from a single file."""
    role_positions = unpack.resolve_header(df.columns)
    if "start" not in role_positions or "end" not in role_positions:
        raise MissingColumnsError(
            f"Trips need a start and an end time column; found {df.columns}."
        )
    positional_df = df.toDF(*(f"_{position}" for position in range(len(df.columns))))
    fields = {
        role: (
            F.col(f"_{role_positions[role]}") if role in role_positions else F.lit(None)
        )
        for role in unpack.HEADERS
    }
    return positional_df.select(
        *(F.lit("").alias(name) for name in ORIGIN_COLUMNS),
        F.lit(None).cast("bigint").alias("record_no"),
        *(
            _normalize_nulls(field.cast("string")).alias(f"{role}_text")
            for role, field in fields.items()
        ),
        F.lit("duration" in role_positions).alias("has_duration"),
    )


def _as_files(scan_df: DataFrame) -> DataFrame:
    return scan_df.select("path", "modificationTime", "content").toDF(
        "file_name", "published_at", "file_bytes"
    )


def _select_content_columns(files_df: DataFrame) -> DataFrame:
    return files_df.select("file_name", "file_bytes")


def _read_contents(
    files_df: DataFrame, all_members: bool, depth: unpack.ReadDepth
) -> DataFrame:
    parts_df = _select_content_columns(files_df)
    pick_members = unpack.all_members if all_members else unpack.main_member
    if all_members:
        # Set the partition count explicitly: a row may hold only a path, so shuffle size does not reflect the work.
        num_tasks = int(files_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        members_df = parts_df.mapInArrow(
            unpack.split_members, from_arrow_schema(unpack.PART_SCHEMA)
        )
        parts_df = members_df.repartition(num_tasks, "file_name", "only_member")
    read_batches = partial(unpack.read_contents, pick_members=pick_members, depth=depth)
    return parts_df.mapInArrow(read_batches, from_arrow_schema(unpack.CONTENT_SCHEMA))


def _extract_summaries(contents_df: DataFrame) -> DataFrame:
    is_usable = F.col("start_column").isNotNull() & F.col("end_column").isNotNull()
    reason = F.when(F.col("status") != "ok", F.col("status")).when(
        ~is_usable, "no_time_columns"
    )
    return contents_df.where(F.col("status").isNotNull()).select(
        *ORIGIN_COLUMNS,
        packing(F.col("file_name")).alias("packing"),
        "status",
        "column_count",
        "records",
        *HEADER_COLUMNS,
        is_usable.alias("usable"),
        reason.alias("reason"),
    )


def _normalize_nulls(text: Column) -> Column:
    return F.when(~text.isin(*NULL_TOKENS), text)
