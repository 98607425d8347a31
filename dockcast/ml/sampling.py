"""Deterministic assignment of station-hours to train/test splits and cross-validation folds.

Random assignment uses a hash of the row key and the seed. Unlike ``randomSplit``, it is independent of row order
and partitioning, so a retried task produces the same result.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockcast.functions.times import as_utc

TEST_FRACTION = 0.2
TRAIN, TEST = "train", "test"

_ROW_KEY = ("start_station_id", "ds", "hour")
_NUM_HASH_BUCKETS = 1_000_000


def random_split(seed: int = 42, test_fraction: float = TEST_FRACTION) -> Column:
    """Assign about ``test_fraction`` of the feature rows to ``test`` and the rest to ``train``."""
    return F.when(
        _hash_bucket("split", seed, _NUM_HASH_BUCKETS)
        < test_fraction * _NUM_HASH_BUCKETS,
        TEST,
    ).otherwise(TRAIN)


def time_split(cutoff: datetime) -> Column:
    """Assign rows with ``hour_ts`` before the cutoff to ``train`` and the rest to ``test``."""
    return F.when(F.col("hour_ts") < F.lit(as_utc(cutoff)), TRAIN).otherwise(TEST)


def random_fold(num_folds: int, seed: int = 42) -> Column:
    """Assign each feature row to a fold from 1 to ``num_folds``, independently of the train/test split."""
    return (_hash_bucket("fold", seed, num_folds) + 1).cast("int")


def _hash_bucket(salt: str, seed: int, num_buckets: int) -> Column:
    key_cols = [F.col(name).cast("string") for name in _ROW_KEY]
    return F.pmod(F.xxhash64(F.lit(f"{salt}-{seed}"), *key_cols), F.lit(num_buckets))
