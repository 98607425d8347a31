"""Tests for model training, evaluation and scoring on held-out data."""

import json
import math
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockcast.errors import NoArchiveError, TooFewRowsError
from dockcast.jobs.daily_run import run_daily, read_run_history
from dockcast.jobs.features import build_features_from_feed
from dockcast.jobs.status_log import StatusLog
from dockcast.ml.baselines import forecast_day_ahead
from dockcast.ml.experiments import backtest
from dockcast.ml.forest import ForestSettings
from dockcast.ml.sampling import TEST, random_split, time_split
from dockcast.operators.features import FORECAST_INPUTS, MODEL_INPUTS, STATION_HOUR
from dockcast.plans import models, requests
from dockcast.plans.files import ingest_trip_archives
from dockcast.plans.inputs import feature_rows, station_hours
from dockcast.sources.tables import load_table
from dockcast.sources.versioned import read_table
from tests.building import (
    at,
    make_dataframe,
    make_status_document,
    write_table,
    make_zip,
)
from tests.comparing import assert_rows, collect_sorted_rows

TINY_FOREST_SETTINGS = ForestSettings(trees=4)
RUN_TIME = at("2025-09-15 02:00")
VALID_SNAPSHOTS = "FROM status_snapshots WHERE json_valid(json_doc)"


@pytest.fixture(scope="module")
def demand(spark, medium_dir):
    """Return trip counts keyed by (station, hour)."""
    return {
        row[:2]: row[2] for row in collect_sorted_rows(station_hours(spark, medium_dir))
    }


def rmse(predicted, actual):
    return math.sqrt(np.mean(np.subtract(predicted, actual) ** 2))


def is_about_a_fifth(count, total, tolerance_factor=2):
    return abs(count - total / 5) <= tolerance_factor * math.sqrt(total)


def test_split_is_balanced_across_groups_and_independent_of_partitioning(
    spark, medium_dir, demand
):
    rows = collect_sorted_rows(models.train_test_split(spark, medium_dir))
    assert {row[:2]: row[2] for row in rows} == demand and len(rows) == len(demand)
    splits_by_group = defaultdict(list)
    for station, hour, trips, split in rows:
        for group in "all", ("station", station), hour.date(), ("trips", trips):
            splits_by_group[group].append(split)
    assert all(
        is_about_a_fifth(splits.count("test"), len(splits))
        for splits in splits_by_group.values()
    )

    repartitioned_df = feature_rows(spark, medium_dir).repartition(3)
    assert (
        collect_sorted_rows(
            repartitioned_df.select(*STATION_HOUR, "trips", random_split())
        )
        == rows
    )
    assert (
        collect_sorted_rows(models.train_test_split(spark, medium_dir, seed=1)) != rows
    )


def test_trained_model_meets_holdout_metric_thresholds(spark, medium_dir, demand):
    result = models.train_demand_model(spark, medium_dir).first()
    assert result[:3] == (len(demand), len({station for station, _ in demand}), 7)
    assert result.train_rows + result.test_rows == len(demand) and is_about_a_fifth(
        result.test_rows, len(demand)
    )
    assert 0 < result.mae <= result.rmse and result.r2 > 0.3
    assert (
        result.cv_rmse_mean == pytest.approx(result.rmse, rel=0.15)
        and 0 < result.cv_rmse_std < 0.3
    )


def test_holdout_predictions_beat_mean_baseline(spark, medium_dir, demand):
    rows = models.holdout_predictions(spark, medium_dir).toPandas()
    train = rows[rows.split == "train"]
    test = rows[rows.split == "test"]
    assert (
        len(rows) == len(demand)
        and rows.prediction.between(train.trips.min(), train.trips.max()).all()
    )
    assert rmse(train.prediction, train.trips) < rmse(test.prediction, test.trips)
    assert rmse(test.prediction, test.trips) < 0.85 * rmse(
        train.trips.mean(), test.trips
    )


def test_feature_importances_are_ranked_and_sum_to_one(spark, medium_dir):
    ranked = collect_sorted_rows(
        models.feature_importance(spark, medium_dir),
        "importance_rank",
        "input_name",
        "importance",
    )
    ranks, names, scores = zip(*ranked)
    assert ranks == tuple(range(1, 8)) and set(names) == set(MODEL_INPUTS)
    assert (
        sum(scores) == pytest.approx(1)
        and list(scores) == sorted(scores, reverse=True)
        and min(scores) >= 0
    )
    assert max(names.index("hour"), names.index("prev_hour_trips")) < names.index(
        "is_weekend"
    )


def test_backtest_beats_per_cutoff_mean_baseline(spark, medium_dir, demand):
    rows = collect_sorted_rows(models.forecast_backtest(spark, medium_dir))
    test_keys = [key for key in demand if at("2025-08-11") <= key[1] < at("2025-09-01")]
    assert sorted(row[1:3] for row in rows) == test_keys
    assert all(
        timedelta(0) <= hour.date() - cutoff < timedelta(days=7)
        for cutoff, _, hour, *_ in rows
    )
    cutoffs, _, _, actual, predicted = zip(*rows)
    means = {
        day: np.mean([n for (_, hour), n in demand.items() if hour.date() < day])
        for day in set(cutoffs)
    }
    assert rmse(predicted, actual) < 0.85 * rmse(
        [means[cutoff] for cutoff in cutoffs], actual
    )


def test_forecasts_do_not_leak_future_labels(spark, odd_dir):
    origin = at("2025-08-18")
    features_df = feature_rows(spark, odd_dir)
    corrupted_df = features_df.withColumn(
        "trips", F.when(time_split(origin) == TEST, 999).otherwise(F.col("trips"))
    )
    assert_rows(
        forecast_day_ahead(corrupted_df, origin),
        collect_sorted_rows(forecast_day_ahead(features_df, origin)),
    )
    expected_df, actual_df = (
        backtest(df, FORECAST_INPUTS, TINY_FOREST_SETTINGS, [origin])
        for df in (features_df, corrupted_df)
    )
    assert collect_sorted_rows(
        expected_df, *STATION_HOUR, "prediction"
    ) == collect_sorted_rows(actual_df, *STATION_HOUR, "prediction")


def test_base_and_weather_models_use_same_split(spark, medium_dir, demand):
    train, test = (
        [n for (_, hour), n in demand.items() if (hour >= at("2025-08-18")) == is_test]
        for is_test in (0, 1)
    )
    base, weather = collect_sorted_rows(models.weather_model_lift(spark, medium_dir))
    split_stats = len(train), len(test), pytest.approx(rmse(np.mean(train), test))
    assert base[:5] == ("base", 6, *split_stats) and weather[:5] == (
        "weather",
        9,
        *split_stats,
    )
    assert all(
        mae <= model_rmse < 0.85 * baseline_rmse
        for *_, baseline_rmse, model_rmse, mae in (base, weather)
    )


def test_tuning_reuses_folds_and_selects_lowest_mean_rmse(spark, odd_dir):
    folds = models.forest_tuning(spark, odd_dir).toPandas()
    assert list(folds.max_depth[::5]) == [5, 10, 20]
    row_count = feature_rows(spark, odd_dir).count()
    for _, group in folds.groupby("max_depth"):
        assert list(group.fold) == [1, 2, 3, 4, 5] and list(group.fold_rows) == list(
            folds.fold_rows[:5]
        )
        assert group.fold_rows.sum() == row_count and set(group.feature_rows) == {
            row_count
        }
        assert np.allclose(
            group[["cv_rmse_mean", "cv_rmse_std"]],
            [group.rmse.mean(), group.rmse.std(ddof=0)],
        )
    assert (
        list(folds.chosen) == list(folds.cv_rmse_mean == folds.cv_rmse_mean.min())
        and folds.chosen.sum() == 5
    )


def test_day_ahead_forecast_correlates_with_actual_demand(spark, medium_dir, demand):
    origin = at("2025-08-28")
    rows = collect_sorted_rows(models.next_day_forecast(spark, medium_dir))
    stations = sorted({station for station, hour in demand if hour < origin})
    assert [row[:3] for row in rows] == [
        (s, origin + timedelta(hours=h), h + 1) for s in stations for h in range(24)
    ]
    *_, forecasts, actual = zip(*rows)
    assert list(actual) == [demand.get(row[:2], 0) for row in rows]
    assert min(forecasts) >= 0 and np.corrcoef(forecasts, actual)[0, 1] > 0.6


def test_constant_weekday_demand_is_forecast_exactly(spark):
    hourly_rows = [
        (1, at("2025-08-04 08:00") + timedelta(days=day), 6)
        for day in range(21)
        if day % 7 < 5
    ]
    history_df = make_dataframe(
        spark, "start_station_id BIGINT, hour_ts TIMESTAMP, trips BIGINT", hourly_rows
    )
    forecast_df = forecast_day_ahead(history_df, at("2025-08-25"))
    assert_rows(
        forecast_df.select("horizon", "forecast"),
        [(hour + 1, 6.0 * (hour == 8)) for hour in range(24)],
    )


def assert_beats_mean_baseline(predictions, demand):
    matched_pairs = [
        (value, demand[key]) for key, value in predictions if key in demand
    ]
    predicted, actual = zip(*matched_pairs)
    assert rmse(predicted, actual) < 0.9 * rmse(np.mean(list(demand.values())), actual)
    assert len(set(predictions)) == len(
        dict(predictions)
    ), "equal requests must get equal answers"
    assert all(
        min(demand.values()) <= value <= max(demand.values())
        for _, value in predictions
    )


def test_batch_scoring_returns_one_row_per_request(spark, medium_dir, demand):
    valid_requests = {
        row[0]: row[1:3]
        for row in collect_sorted_rows(requests.request_features(spark, medium_dir))
    }
    rows = collect_sorted_rows(requests.batch_score(spark, medium_dir))
    assert [row[:2] for row in rows] == [
        row[:2]
        for row in collect_sorted_rows(requests.request_validate(spark, medium_dir))
    ]
    for request_id, station, status, hour, raw, rounded in rows:
        if request_id in valid_requests:
            assert (status, (station, hour), rounded) == (
                "ok",
                valid_requests[request_id],
                round(raw),
            )
        else:
            assert (status, hour, raw, rounded) == ("bad_request", None, None, None)
    assert_beats_mean_baseline(
        [(valid_requests[row[0]], row[4]) for row in rows if row[0] in valid_requests],
        demand,
    )


def test_availability_forecast_uses_past_readings_from_similar_hours(
    spark, tmp_path, empty_dir
):
    mondays = [at("2025-08-18") - timedelta(weeks=weeks) for weeks in range(1, 46)]
    readings = [
        (day + timedelta(hours=hour), bikes)
        for day in mondays
        for hour, bikes in ((8, 0), (18, 20))
    ]
    readings += [(at("2025-08-18 08:10"), 90), (at("2025-08-18 08:40"), 91)]
    snapshots = [
        (timestamp, make_status_document(("7", bikes))) for timestamp, bikes in readings
    ]
    request_params = [
        (7, "2025-08-18T08:30"),
        (7, "2025-08-19T18:00"),
        (9, "2025-08-18T08:00"),
        (7, "soon"),
    ]
    write_table(
        tmp_path / "status_snapshots.parquet",
        "status_snapshots",
        [*snapshots, (RUN_TIME, "{")],
    )
    write_table(
        tmp_path / "predict_requests.parquet",
        "predict_requests",
        [(n, RUN_TIME, *x) for n, x in enumerate(request_params)],
    )
    forecast_df = requests.bike_availability_forecast(spark, str(tmp_path)).drop(
        "station_id", "hour_ts"
    )
    assert_rows(
        forecast_df,
        [
            (0, "ok", 0, 90.5),
            (1, "ok", 19, None),
            (2, "ok", 10, None),
            (3, "bad_request", None, None),
        ],
    )
    with pytest.raises(TooFewRowsError):
        requests.bike_availability_forecast(spark, empty_dir)


@pytest.fixture
def daily(spark, medium_dir, tmp_path):
    archives_df, snapshots_df = (
        load_table(spark, medium_dir, name)
        for name in ("trip_archives", "status_snapshots")
    )

    def run(run_time=RUN_TIME, baseline=9999, files=archives_df):
        return run_daily(
            files, snapshots_df, run_time, baseline, str(tmp_path), TINY_FOREST_SETTINGS
        )

    return run


def test_next_run_logs_late_arriving_snapshots_and_duplicates(spark, tmp_path):
    def run(day, snapshots):
        with pytest.raises(NoArchiveError):
            snapshots_df = make_dataframe(
                spark,
                "status_snapshots",
                [(at(timestamp), doc) for timestamp, doc in snapshots],
            )
            run_daily(
                make_dataframe(spark, "trip_archives", []),
                snapshots_df,
                at(day),
                9999,
                str(tmp_path),
            )

    first_batch = [("2025-03-01", "{}"), ("2025-07-01", "{}"), ("2025-07-01", "{")]
    second_batch = [
        *first_batch,
        ("2025-07-01", "{}"),
        ("2025-06-30", "[]"),
        ("2025-07-02 12:00", "{}"),
        ("2025-07-04", "{}"),
    ]
    run("2025-07-02", first_batch)
    log = StatusLog(spark, f"{tmp_path}/status_log")
    assert log.apply_retention() == ["2025-03"]
    run("2025-07-03", second_batch)
    assert collect_sorted_rows(
        read_run_history(spark, str(tmp_path)), "snapshots", "new_snapshots"
    ) == [(2, 2), (4, 3)]
    assert collect_sorted_rows(log.rejected.read(), "json_doc") == [("{",)]


def test_daily_run_with_default_forest_settings(spark, tmp_path):
    start_hours = [f"8/{day}/2025 8" for day in range(1, 29)] * 2
    csv_text = "starttime,stoptime,start station id\n" + "".join(
        f"{start}:00,{start}:10,417\n" for start in start_hours
    )
    archive = (
        "202508-a-tripdata.zip",
        "a",
        at("2025-09-03"),
        make_zip({"trips.csv": csv_text}),
    )
    write_table(tmp_path / "trip_archives.parquet", "trip_archives", [archive])
    write_table(
        tmp_path / "status_snapshots.parquet",
        "status_snapshots",
        [(RUN_TIME, "{}"), (at("2025-09-16"), "{}")],
    )
    expected = RUN_TIME.date(), 1, 56, 28, 1, 1, 0.0, 9999.0, "register", True
    assert_rows(models.daily_retrain_run(spark, str(tmp_path)), [expected])
