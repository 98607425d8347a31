"""Running aggregates and forward fills over arbitrarily long histories."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockcast.functions.times import DAY, SECOND
from dockcast.operators.planning import broadcast_if_small, lookup
from dockcast.scratch import materialize

AggregateFunction = Callable[[str], Column]

# Skew threshold in rows per key and day. Larger days split into buckets of 1% of this, assuming evenly spaced rows.
CROWDED_DAY_ROWS = 50_000


def with_running_aggregates_by_time(
    rows: DataFrame,
    keys: Sequence[str],
    micros: Column,
    totals: dict[str, tuple[AggregateFunction, Column]],
    tie_break: Sequence[Column] = (),
    include_current: bool = True,
    skew_threshold: int = CROWDED_DAY_ROWS,
) -> DataFrame:
    """Apply ``with_running_aggregates`` in time order to input pre-aggregated to a few rows per key and timestamp.

    Buckets default to one day and shrink as a key's daily row count grows, to a minimum of one second.
    The input is materialized first because bucket sizing, aggregation and sorting each scan it.
    """
    dated = materialize(rows, "timeline").withColumn("_day", F.floor(micros / DAY))
    bucket_width = F.greatest(
        F.floor(DAY * (skew_threshold / 100) / F.col("count")), F.lit(SECOND)
    )
    skewed = (
        dated.groupBy(*keys, "_day").count().filter(F.col("count") > skew_threshold)
    )
    joined = lookup(
        dated,
        broadcast_if_small(skewed.select(*keys, "_day", bucket_width.alias("_length"))),
        [*keys, "_day"],
    )
    bucket_start = micros - F.pmod(micros, F.lit(DAY)) % F.coalesce(
        "_length", F.lit(DAY)
    )
    return with_running_aggregates(
        joined, keys, [micros, *tie_break], bucket_start, totals, include_current
    ).drop("_day", "_length")


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    bucket: Column,
    totals: dict[str, tuple[AggregateFunction, Column]],
    include_current: bool = True,
) -> DataFrame:
    """Add running aggregates per key without processing a key's entire history in a single task.

    ``totals`` maps each new column to ``F.sum``, ``F.min`` or ``F.max`` and the value to aggregate. The running
    maximum of ``struct(time, value)`` forward-fills the latest value, so this also supports as-of lookups.

    ``bucket`` splits the rows into consecutive ranges, such as days, and must be non-decreasing in ``order_by``.
    Rows are sorted only within a bucket. Each bucket starts with a seed row holding the aggregate of all
    preceding buckets, computed from one partial aggregate per bucket.
    """
    bucketed = rows.withColumns(
        {"_bucket": bucket} | {name: value for name, (_, value) in totals.items()}
    )
    agg_exprs = {name: agg_fn(name) for name, (agg_fn, _) in totals.items()}

    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(
            {name: expr.over(preceding_buckets) for name, expr in agg_exprs.items()}
        )
    )

    running_window = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy("_is_row", *order_by)
        .rowsBetween(
            Window.unboundedPreceding, Window.currentRow if include_current else -1
        )
    )
    return (
        bucketed.withColumn("_is_row", F.lit(True))
        .unionByName(
            seed_rows.withColumn("_is_row", F.lit(False)), allowMissingColumns=True
        )
        .withColumns(
            {name: expr.over(running_window) for name, expr in agg_exprs.items()}
        )
        .filter("_is_row")
        .drop("_bucket", "_is_row")
    )
