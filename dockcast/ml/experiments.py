"""Model selection experiments: backtesting, feature set comparison and depth tuning.

Each experiment fits its models concurrently and expects a feature DataFrame that is cheap to re-read.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.functions import times
from dockcast.ml import metrics
from dockcast.ml.forest import ForestSettings
from dockcast.ml.model import LABEL, DemandModel
from dockcast.ml.sampling import TRAIN, time_split
from dockcast.ml.training import (
    cross_validate_depths,
    fit_and_score,
    mean_and_deviation,
)
from dockcast.session import run_concurrently, create_small_dataframe


def backtest(
    df: DataFrame,
    feature_cols: Sequence[str],
    settings: ForestSettings,
    cutoffs: Sequence[datetime],
    horizon_days: int = 7,
) -> DataFrame:
    """For each cutoff, fit a model on earlier rows only and predict the next ``horizon_days`` days."""

    def fit_and_predict(cutoff: datetime) -> DataFrame:
        model = DemandModel.fit(
            df.filter(time_split(cutoff) == TRAIN), feature_cols, settings
        )
        test_df = df.filter(
            times.in_time_range(
                "hour_ts", cutoff, cutoff + timedelta(days=horizon_days)
            )
        )
        return model.predict(test_df).withColumn(
            "cutoff", F.lit(times.as_utc(cutoff).date())
        )

    prediction_dfs = run_concurrently(
        df.sparkSession, *(partial(fit_and_predict, cutoff) for cutoff in cutoffs)
    )
    return reduce(DataFrame.unionByName, prediction_dfs)


def compare_feature_sets(
    df: DataFrame,
    feature_sets: Mapping[str, Sequence[str]],
    settings: ForestSettings,
    cutoff: datetime,
) -> DataFrame:
    """Fit one model per feature set and return its test errors, with the RMSE of a training-mean baseline."""
    spark = df.sparkSession
    is_training = time_split(cutoff) == TRAIN
    train_df = df.filter(is_training)
    test_df = df.filter(~is_training)
    train_count, train_mean = train_df.agg(F.count("*"), F.avg(LABEL)).first()
    test_count, baseline_rmse = test_df.agg(
        F.count("*"), metrics.rmse(F.lit(train_mean))
    ).first()
    common_metrics = {
        "train_rows": train_count,
        "test_rows": test_count,
        "mean_rmse": baseline_rmse,
    }

    trials = [
        partial(fit_and_score, train_df, test_df, feature_cols, settings)
        for feature_cols in feature_sets.values()
    ]
    trial_results = run_concurrently(spark, *trials)
    results = [
        {
            "variant": name,
            "inputs": len(feature_cols),
            **common_metrics,
            "rmse": score.rmse,
            "mae": score.mae,
        }
        for (name, feature_cols), (_, score) in zip(
            feature_sets.items(), trial_results, strict=True
        )
    ]
    return create_small_dataframe(
        spark,
        results,
        "variant STRING, inputs INT, train_rows BIGINT, test_rows BIGINT, mean_rmse DOUBLE, rmse DOUBLE, mae DOUBLE",
    )


def tune_depth(
    df: DataFrame,
    feature_cols: Sequence[str],
    settings: ForestSettings,
    depths: Sequence[int],
) -> tuple[DemandModel, DataFrame]:
    """Cross-validate each depth on the same folds. Return the best model, refitted on all rows, and per-fold errors."""
    candidates = {depth: replace(settings, max_depth=depth) for depth in sorted(depths)}
    fold_scores = cross_validate_depths(df, feature_cols, settings, list(candidates))
    rmse_stats = {
        depth: mean_and_deviation([score.rmse for score in fold_scores[depth]])
        for depth in fold_scores
    }
    best_depth = min(
        rmse_stats,
        key=lambda depth: (
            math.inf if rmse_stats[depth][0] is None else rmse_stats[depth][0]
        ),
    )

    results = [
        {
            "max_depth": depth,
            "fold": fold,
            "feature_rows": sum(fold_score.rows for fold_score in fold_scores[depth]),
            "fold_rows": score.rows,
            "rmse": score.rmse,
            "cv_rmse_mean": mean,
            "cv_rmse_std": stddev,
            "chosen": depth == best_depth,
        }
        for depth, (mean, stddev) in rmse_stats.items()
        for fold, score in enumerate(fold_scores[depth], 1)
    ]
    schema = (
        "max_depth INT, fold INT, feature_rows BIGINT, fold_rows BIGINT, "
        "rmse DOUBLE, cv_rmse_mean DOUBLE, cv_rmse_std DOUBLE, chosen BOOLEAN"
    )
    return DemandModel.fit(
        df, feature_cols, candidates[best_depth]
    ), create_small_dataframe(df.sparkSession, results, schema)
