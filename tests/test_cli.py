"""End-to-end CLI tests that invoke commands as a scheduler would."""

import json
import os
from datetime import UTC

import pyarrow.parquet as pq
import pytest

from dockcast.cli import main
from dockcast.sources.versioned import read_table
from tests.building import make_status_document, make_zip


@pytest.fixture
def run(spark, capsys):
    def run_command(command_line, status=0):
        assert main(command_line.split()) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def test_pipeline_from_archives_to_predictions(spark, small_dir, tmp_path, run):
    features_arg = f"--features {tmp_path}/features"
    registry_arg = f"--registry {tmp_path}/registry"
    assert "landed" in run(
        f"land --data {small_dir} --run-date 2025-09-15 --out {tmp_path}/landing"
    )
    feature_summary = json.loads(
        run(f"features --files {tmp_path}/landing --out {tmp_path}/features")
    )
    metrics = json.loads(
        run(f"train {features_arg} --model {tmp_path}/model --trees 2 --max-depth 2")
    )
    assert metrics["feature_rows"] == feature_summary["feature_rows"] > 0

    # The stream scores with the model that was active at request time, so the run must predate all requests.
    promote_cmd = (
        f"promote --model {tmp_path}/model {registry_arg} --run-date 2025-06-01"
    )
    assert json.loads(run(f"{promote_cmd} --run-id strict --baseline 0.000001")) == {
        "in_service": None
    }
    assert "No model has been published" in run(
        f"model-status {registry_arg}", status=1
    )
    run(f"{promote_cmd} --run-id lenient --baseline 9999")
    assert json.loads(run(f"model-status {registry_arg}"))["run_id"] == "lenient"

    run(
        f"score --requests {small_dir}/predict_requests.parquet {features_arg} {registry_arg} --out {tmp_path}/batch"
    )
    run(
        f"stream --job scoring --data {small_dir} {features_arg} {registry_arg} --out {tmp_path}/streamed"
    )
    batch_rows, streamed_rows = (
        sorted(
            read_table(spark, f"{tmp_path}/{name}")
            .select("request_id", "status", "predicted_trips")
            .collect()
        )
        for name in ("batch", "streamed")
    )
    assert batch_rows == streamed_rows and any(
        row.predicted_trips for row in batch_rows
    )

    top_row = (
        read_table(spark, f"{tmp_path}/batch")
        .orderBy("predicted_trips", ascending=False)
        .first()
    )
    predict_cmd = (
        f"predict --station {top_row.station_id} {features_arg} {registry_arg} --time"
    )
    assert json.loads(run(f"{predict_cmd} {top_row.hour_ts.isoformat()}")) == {
        "predicted_trips": top_row.predicted_trips
    }
    assert "not an ISO time" in run(f"{predict_cmd} tomorrow", status=1)


def test_daily_run_from_archive_folder_matches_archive_table(small_dir, tmp_path, run):
    (tmp_path / "archives").mkdir()
    for archive in pq.read_table(f"{small_dir}/trip_archives.parquet").to_pylist():
        path = tmp_path / "archives" / archive["file_name"]
        path.write_bytes(archive["file_bytes"])
        os.utime(path, (archive["published_at"].replace(tzinfo=UTC).timestamp(),) * 2)
    daily_cmd = f"daily-run --data {small_dir} --run-date 2025-08-15 --baseline 9999 --trees 2 --max-depth 2"
    from_table = json.loads(run(f"{daily_cmd} --out {tmp_path}/table"))
    from_folder = json.loads(
        run(f"{daily_cmd} --archives {tmp_path}/archives --out {tmp_path}/folder")
    )
    assert from_folder == pytest.approx(from_table) and from_folder["published"]


def test_pipeline_from_trip_feed_to_hourly_stats(spark, small_dir, tmp_path, run):
    load_cmd = f"load-trips --feed {small_dir}/trip_feed.parquet --table {tmp_path} --name july"
    assert "nothing was loaded" in run(f"{load_cmd} --mode strict", status=1)
    load_summary = json.loads(
        run(f"{load_cmd} --start-from {small_dir}/trips_raw.parquet")
    )
    run(f"hourly-stats --trips {tmp_path}/trips --out {tmp_path}/stats")
    folders = json.loads(run(f"folders --table {tmp_path}/stats"))["current"]
    assert (
        spark.read.parquet(*folders).groupBy().sum("trips").first()[0]
        == load_summary["trips"]
    )


def test_raw_status_files_are_ingested_exactly_once(spark, tmp_path, run):
    (tmp_path / "fetched").mkdir()
    for file_number in (1, 2):
        (tmp_path / "fetched" / f"{file_number}.json").write_text(
            make_status_document(("417", file_number))
        )
        run(
            f"stream --job status-log --loose-files --data {tmp_path}/fetched --out {tmp_path}/log"
        )
        assert read_table(spark, f"{tmp_path}/log/snapshots").count() == file_number


def test_raw_trip_files_are_ingested_exactly_once(spark, tmp_path, run):
    (tmp_path / "landed").mkdir()
    for file_number in (1, 2):
        csv_text = f"starttime,stoptime,start station id\n7/{file_number}/2025 8:00,7/{file_number}/2025 8:10,417"
        (tmp_path / "landed" / f"{file_number}.zip").write_bytes(
            make_zip({"trips.csv": csv_text})
        )
        run(
            f"stream --job published-trips --loose-files --data {tmp_path}/landed --out {tmp_path}/out"
        )
        assert read_table(spark, f"{tmp_path}/out/trips").count() == file_number


def test_query_command_prints_or_writes_result(spark, small_dir, tmp_path, run):
    assert "day_share" in run(f"query --name busiest_stations_daily --data {small_dir}")
    run(
        f"query --name naive_baseline_metrics --data {small_dir} --out {tmp_path}/result"
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 3
