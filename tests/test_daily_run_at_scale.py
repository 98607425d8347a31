"""Tests that the daily job scans many files in few tasks and shuffles only the status documents it must compare."""

from dockcast.jobs import status_log
from dockcast.jobs.status_log import StatusLog
from dockcast.session import temporarily
from dockcast.sources.trip_files import read_files
from tests.building import at, make_dataframe, make_status_document
from tests.comparing import collect_sorted_rows
from tests.watching import count_tasks_per_stage


def test_small_file_scan_has_bounded_task_count(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for i in range(40 * cores):
        (tmp_path / f"{i}.csv").write_bytes(b"x")
    with temporarily(spark, {"spark.sql.files.maxPartitionBytes": "16m"}):
        files_df = read_files(spark, [str(tmp_path)])
        assert max(count_tasks_per_stage(spark, files_df.collect)) <= 6 * cores
        assert files_df.count() == 40 * cores


def test_append_missing_compares_documents_only_for_partially_loaded_days(
    spark, tmp_path, monkeypatch
):
    # All documents, including the malformed one, are synthetic.
    existing_row, late_row, new_row = (
        (at(f"2025-07-0{day_hour}"), make_status_document(("1", 2)))
        for day_hour in ("1 08", "1 09", "2 08")
    )
    malformed_row = (at("2025-07-02 09"), "{")
    log = StatusLog(spark, str(tmp_path))
    log.append(make_dataframe(spark, "status_snapshots", [existing_row]))
    original_repeat_rows = status_log.repeat_rows
    compared_counts = []
    monkeypatch.setattr(
        status_log,
        "repeat_rows",
        lambda df, copies: compared_counts.append(df.count())
        or original_repeat_rows(df, copies),
    )

    for _ in range(2):
        log.append_missing(
            make_dataframe(
                spark,
                "status_snapshots",
                [existing_row, existing_row, late_row, new_row, new_row, malformed_row],
            )
        )
    assert compared_counts == [2]
    assert collect_sorted_rows(log.snapshots.read()) == collect_sorted_rows(
        make_dataframe(
            spark,
            "status_snapshots",
            [existing_row, existing_row, late_row, new_row, new_row],
        )
    )
    assert collect_sorted_rows(log.rejected.read(), "json_doc") == [("{",)]
