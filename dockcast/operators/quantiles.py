"""Exact order statistics for groups of any size."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockcast.operators.planning import broadcast_if_small, lookup


def values_at_positions(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: dict[str, Callable[[Column], Column]],
    bin_width: int,
) -> DataFrame:
    """Return one row per group with the integer ``value_col`` at the given positions in ascending order.

    ``positions`` maps each output column to a function from the group size to a 1-based position.
    Keys and values must not be null.

    Spark's exact ``percentile`` holds a whole group in one buffer. Here the first pass builds a histogram and
    finds the bins containing the positions. The second ranks only the distinct values in those bins, at most
    ``bin_width`` per bin.
    """
    binned = df.select(
        *keys, value_col, F.floor(F.col(value_col) / bin_width).alias("_bin")
    )
    row_count = F.count("*").alias("_rows")

    def contains_position(name: str) -> Column:
        return positions[name](F.col("_size")).between(
            F.col("_before") + 1, F.col("_before") + F.col("_rows")
        )

    group_window = Window.partitionBy(*keys)
    rows_before_bin = F.sum("_rows").over(group_window.orderBy("_bin")) - F.col("_rows")
    target_bins = (
        binned.groupBy(*keys, "_bin")
        .agg(row_count)
        .withColumns(
            {"_before": rows_before_bin, "_size": F.sum("_rows").over(group_window)}
        )
        .filter(reduce(or_, map(contains_position, positions)))
        .drop("_rows")
    )

    offset_in_bin = F.sum("_rows").over(
        Window.partitionBy(*keys, "_bin").orderBy(value_col)
    ) - F.col("_rows")
    return (
        lookup(binned, broadcast_if_small(target_bins), [*keys, "_bin"], "inner")
        .groupBy(*keys, "_bin", "_before", "_size", value_col)
        .agg(row_count)
        .withColumn("_before", F.col("_before") + offset_in_bin)
        .groupBy(*keys)
        .agg(
            *(
                F.max(F.when(contains_position(name), F.col(value_col))).alias(name)
                for name in positions
            )
        )
    )
