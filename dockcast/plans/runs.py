"""Queries over the training run history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.ml.registry import Registry
from dockcast.operators import runs
from dockcast.scratch import new_scratch_path
from dockcast.sources.tables import load_table


def run_metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each run's metrics JSON into the typed runs table."""
    stored_runs = _build_registry(spark, data_dir).runs.read()
    feature_count = F.array_size(F.map_keys("feature_importance"))
    return stored_runs.select(
        "run_id", "status", *runs.METRICS, "trained_at", feature_count.alias("inputs")
    )


def promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's stored promotion decision. Promotion requires an RMSE at least 5% below baseline."""
    return (
        _build_registry(spark, data_dir)
        .runs.read()
        .select("run_id", "rmse", "baseline_rmse", "threshold", "decision")
    )


def publish_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest registered run and report which model was serving after each run."""
    registry = _build_registry(spark, data_dir)
    published = registry.publish()
    is_current = F.col("run_id").eqNullSafe(published.run_id if published else None)
    return runs.service_history(registry.runs.read()).withColumn(
        "is_current", is_current
    )


def importance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track feature importance across runs to detect shifts in the features the model relies on."""
    return runs.importance_history(_load_runs(spark, data_dir))


def ratchet_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the promotion gate using the serving model as the baseline instead of a manually set value."""
    return runs.ratchet(_load_runs(spark, data_dir))


def _build_registry(spark: SparkSession, data_dir: str) -> Registry:
    registry = Registry(spark, new_scratch_path(spark, "registry"))
    registry.record(_load_runs(spark, data_dir))
    return registry


def _load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "training_runs")
