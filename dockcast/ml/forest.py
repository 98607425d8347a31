"""Random forest regression on a ``point`` column (an array of non-null doubles) and a ``label`` column.

Each tree is trained on its own bootstrap sample of the full training set. The size of a deep tree scales with the
data, so a forest is stored as a table with one row per tree. Training, saving and scoring run on the executors, and
no single process holds the whole forest.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.errors import DockcastError, NoModelError, TooFewRowsError
from dockcast.ml.binning import (
    bin_keys,
    bin_matrix,
    bin_features,
    find_thresholds,
    serialize_arrays,
    to_bins,
    deserialize_arrays,
)
from dockcast.ml.growing import TREE_SCHEMA, grow_trees
from dockcast.ml.trees import MAX_DEPTH, ForestSettings, route_samples
from dockcast.scratch import materialize
from dockcast.sources.storage import Folder

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Lightweight settings for jobs that fit many models or score many small batches.
LIGHT_FOREST = ForestSettings(trees=20, max_depth=8, batch_trees=20)

SCORING_BLOCK_CELLS = 200_000

_FILE_NAME = "forest.json"


@dataclass(frozen=True)
class Tree:
    """A single tree collected to the driver for inspection. Member names follow MLlib's tree API."""

    depth: int
    featureImportances: list[float]
    nodes: bytes
    thresholds: list[list[float]]

    def predict(self, features: Sequence[float]) -> float:
        return float(
            _predict_tree(
                self.nodes, to_bins(self.thresholds, np.array(list(features))[:, None])
            )[0]
        )


@dataclass(frozen=True)
class TreeBatch:
    trees: list[Tree]


@dataclass(frozen=True)
class Forest:
    """A stored table of equally weighted trees, with the feature bin edges and the training label range."""

    table: DataFrame
    trees: int
    batch_trees: int
    thresholds: list[list[float]]
    lowest: float
    highest: float

    @classmethod
    def fit(cls, df: DataFrame, settings: ForestSettings) -> "Forest":
        """Fit a forest. The same data and settings give the same result, regardless of row order or partitioning.

        The trees are written to scratch storage, so save the forest if it must outlive a ``scratch_scope``.
        """
        if min(settings.trees, settings.batch_trees, settings.min_leaf_rows) < 1:
            raise DockcastError(
                "trees, batch_trees and min_leaf_rows must be at least 1."
            )
        if not 0 <= settings.max_depth <= MAX_DEPTH:
            raise DockcastError(f"max_depth must be from 0 to {MAX_DEPTH}.")
        label = F.coalesce(F.col("label").cast("double"), F.lit(math.nan))
        distinct_count, min_label, max_label = df.agg(
            F.approx_count_distinct(F.xxhash64(*df.columns)), F.min(label), F.max(label)
        ).first()
        if not distinct_count:
            raise TooFewRowsError("There are no rows to fit a model on.")
        if not math.isfinite(max_label - min_label):
            raise DockcastError("Every training row needs a finite label.")
        thresholds = find_thresholds(df, distinct_count)
        binned_df = df.select(
            bin_features(thresholds).alias("bins"), label.alias("label")
        )
        trees_df = grow_trees(
            binned_df,
            distinct_count,
            len(thresholds),
            (min_label + max_label) / 2,
            settings,
        )
        return cls(
            trees_df,
            settings.trees,
            settings.batch_trees,
            thresholds,
            min_label,
            max_label,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        folder = Folder(spark, path)
        if not folder.has(_FILE_NAME):
            raise NoModelError(
                f"{path} holds no forest that this version can read. Train the model again."
            )
        return cls(
            spark.read.schema(TREE_SCHEMA).parquet(f"{path}/trees"),
            **folder.read_json(_FILE_NAME),
        )

    @property
    def batches(self) -> Iterator[TreeBatch]:
        """Yield the trees for inspection, collecting one batch at a time."""
        for start in range(0, self.trees, self.batch_trees):
            rows = sorted(
                self.table.filter(
                    F.col("tree").between(start, start + self.batch_trees - 1)
                ).collect()
            )
            yield TreeBatch(
                [
                    Tree(row.depth, row.importances, row.nodes, self.thresholds)
                    for row in rows
                ]
            )

    def importances(self) -> list[float]:
        """Return each feature's share of the squared error reduction, averaged over all trees."""
        importance_sums = np.sum(
            [
                row.importances
                for row in sorted(self.table.select("tree", "importances").collect())
            ],
            axis=0,
        )
        return (importance_sums / (importance_sums.sum() or 1)).tolist()

    def predict(
        self, df: DataFrame, depth: int = MAX_DEPTH, keep_point: bool = True
    ) -> DataFrame:
        """Add a ``prediction`` column with the mean over all trees, each truncated at ``depth``.

        Binned feature vectors are deduplicated, split into blocks and cross-joined with the trees. The summed
        predictions are then joined back. If ``keep_point`` is false, ``point`` is dropped to avoid storing and
        shuffling it.
        """
        output_cols = [name for name in df.columns if keep_point or name != "point"]
        binned_df = materialize(
            df.select(*output_cols, bin_features(self.thresholds).alias("_bins")),
            "binned-rows",
        )
        to_blocks = partial(_split_into_blocks, SCORING_BLOCK_CELLS)
        blocks_df = (
            binned_df.select("_bins").distinct().mapInArrow(to_blocks, "bins BINARY")
        )
        blocks_df = materialize(
            blocks_df.withColumn("block", F.sha2("bins", 256)),
            "point-blocks",
            "uncompressed",
        )
        # Multiples of this step sum exactly in floating point, so the result is independent of summation order.
        step = 2 * math.ulp(self.trees * max(abs(self.lowest), abs(self.highest)))
        totals_df = (
            blocks_df.crossJoin(self.table.select("nodes").hint("shuffle_replicate_nl"))
            .mapInArrow(
                partial(_sum_tree_predictions, step, depth),
                "block STRING, bins BINARY, totals BINARY",
            )
            .groupBy("block")
            .applyInArrow(_merge_partial_predictions, "_bins BINARY, _total DOUBLE")
        )
        clipped_mean = F.least(
            F.greatest(F.col("_total") / self.trees, F.lit(self.lowest)),
            F.lit(self.highest),
        )
        return binned_df.join(totals_df, "_bins").select(
            *output_cols, clipped_mean.alias("prediction")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.table.write.parquet(
            f"{path}/trees", "errorifexists", compression="uncompressed"
        )
        metadata = {
            name: value for name, value in vars(self).items() if name != "table"
        }
        Folder(spark, path).create_json(_FILE_NAME, metadata)


def _predict_tree(nodes: bytes, bins: np.ndarray, depth: int = MAX_DEPTH) -> np.ndarray:
    split_features, split_bins, values = deserialize_arrays(nodes)
    return values.take(route_samples(split_features, split_bins, bins, depth))


def _split_into_blocks(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch["_bins"])
        if sum(map(len, buffer)) >= size:
            yield _build_block(buffer)
            buffer = []
    if buffer:
        yield _build_block(buffer)


def _build_block(keys: list[pa.Array]) -> pa.RecordBatch:
    """Serialize bin keys into one block. Sorting improves compression and groups rows with the same tree path."""
    return pa.record_batch(
        {"bins": [serialize_arrays(bin_matrix(pa.chunked_array(keys).sort()))]}
    )


def _sum_tree_predictions(
    step: float, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    )
    for (block, serialized_bins), block_rows in groupby(
        rows, itemgetter("block", "bins")
    ):
        [bins] = deserialize_arrays(serialized_bins)
        totals = (
            sum(
                np.rint(_predict_tree(row["nodes"], bins, depth) / step)
                for row in block_rows
            )
            * step
        )
        yield pa.record_batch(
            {
                "block": [block],
                "bins": [serialized_bins],
                "totals": [serialize_arrays(totals)],
            }
        )


def _merge_partial_predictions(parts: pa.Table) -> pa.Table:
    [bins] = deserialize_arrays(parts["bins"][0].as_py())
    return pa.table(
        {
            "_bins": bin_keys(bins),
            "_total": sum(
                next(deserialize_arrays(part.as_py())) for part in parts["totals"]
            ),
        }
    )
