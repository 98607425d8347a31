"""Select the monthly archive for each run from file names and dates, without reading file content."""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Suffixes that follow ``YYYYMM-<publisher>`` in a monthly archive name, in order of preference.
ARCHIVE_SUFFIXES = ("-tripdata.csv.zip", "-tripdata.zip")

# A run uses the last complete month, falling back to the month before if it is not yet published.
LOOKBACK_MONTHS = (1, 2)


def extract_publisher(file_name: Column) -> Column:
    """Extract the publisher from a monthly archive name, or return null if the name does not match."""
    suffix_pattern = "|".join(map(re.escape, ARCHIVE_SUFFIXES))
    return F.nullif(
        F.regexp_extract(file_name, rf"(?s)\A\d{{6}}-(.+)(?:{suffix_pattern})\z", 1),
        F.lit(""),
    )


def monthly_archives(files: DataFrame) -> DataFrame:
    """Filter to monthly archives by name, adding ``archive_month`` and a ``preference`` rank (1 is best)."""
    month = F.regexp_extract("file_name", r"\A(\d{6})-", 1)
    expected_names = [
        F.concat(month, F.lit("-"), "publisher", F.lit(suffix))
        for suffix in ARCHIVE_SUFFIXES
    ]
    return files.select(
        "publisher",
        "file_name",
        "published_at",
        month.alias("archive_month"),
        F.array_position(F.array(*expected_names), F.col("file_name")).alias(
            "preference"
        ),
    ).filter((F.col("archive_month") != "") & (F.col("preference") > 0))


def best_monthly_archives(files: DataFrame) -> DataFrame:
    """Return the preferred ``file_name`` for each ``publisher`` and ``archive_month``."""
    grouped = monthly_archives(files).groupBy("publisher", "archive_month")
    return grouped.agg(F.min_by("file_name", "preference").alias("file_name"))


def resolve_archives(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Return the best archive published by ``started_at`` for each run and publisher, or nulls if there is none.

    All runs in a month share at most four candidates per publisher, so candidates are ranked once per month
    and joined to the runs on that month.
    """
    runs_with_month = runs.select(
        "run_id",
        "started_at",
        F.trunc(F.to_date("started_at"), "month").alias("run_month"),
    )
    run_months = runs_with_month.agg(F.collect_set("run_month")).scalar()
    publishers = (
        files.select("publisher").distinct().withColumn("run_months", run_months)
    )
    candidate_months = (
        publishers.select("publisher", F.explode("run_months").alias("run_month"))
        .withColumn("months_back", F.explode(F.lit(list(LOOKBACK_MONTHS))))
        .withColumn(
            "archive_month", months_before(F.col("run_month"), F.col("months_back"))
        )
    )
    candidate = F.struct(
        "months_back", "preference", "file_name", "archive_month", "published_at"
    )
    ranked = (
        candidate_months.join(
            monthly_archives(files), ["publisher", "archive_month"], "left"
        )
        .groupBy("publisher", "run_month")
        .agg(F.sort_array(F.collect_list(candidate)).alias("candidates"))
    )
    best_candidate = F.get(
        F.filter(
            "candidates", lambda file: file["published_at"] <= F.col("started_at")
        ),
        0,
    )
    return (
        ranked.join(runs_with_month, "run_month")
        .withColumn("choice", best_candidate)
        .select(
            "run_id",
            "publisher",
            F.to_date("started_at").alias("run_date"),
            "choice.file_name",
            "choice.archive_month",
            "choice.months_back",
        )
    )


def filter_by_month_prefix(files: DataFrame, months: Sequence[str]) -> DataFrame:
    """Keep files whose name starts with one of the ``YYYYMM`` months, so the reader can skip loading the rest."""
    return files.filter(
        reduce(
            or_,
            (F.col("file_name").startswith(month) for month in months),
            F.lit(False),
        )
    )


def months_before(date: Column, months: Column) -> Column:
    """Subtract ``months`` calendar months from ``date`` and format the result as ``YYYYMM``."""
    return F.date_format(F.add_months(date, -months), "yyyyMM")
