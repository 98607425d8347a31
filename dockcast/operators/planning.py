"""DataFrame helpers that keep query plans efficient on large or skewed input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 100_000

_REPEAT_BLOCK = 100_000


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns, evaluating each expression once per row.

    After ``withColumns``, predicate pushdown inlines an expression into every downstream filter that
    references it. Catalyst cannot inline a generator's output, so a generator prevents re-evaluation.
    """
    passthrough_columns = [name for name in rows.columns if name not in columns]
    computed = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(*passthrough_columns, F.inline(F.array(computed)))


def lookup(
    rows: DataFrame, lookup_table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to ``lookup_table``, which has one row per key.

    AQE splits a skewed partition only if both sides come directly from a shuffle. An aggregate on the join
    keys would reuse its existing partitioning instead, so the keys are re-derived to force that shuffle.
    """
    return rows.join(
        with_columns_evaluated_once(lookup_table, **{key: F.col(key) for key in keys}),
        list(keys),
        how,
    )


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Eagerly collect narrow ``rows`` and add a broadcast hint, or return them unchanged if over ``max_rows``.

    Catalyst estimates an aggregate of a large table to be large, and would shuffle the other side of the join
    before the actual size is known.
    """
    arrow_table = rows.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return rows
    return F.broadcast(rows.sparkSession.createDataFrame(arrow_table, rows.schema))


def repeat_rows(rows: DataFrame, count: str) -> DataFrame:
    """Repeat each row according to its ``count`` column. Large counts are spread across partitions in blocks."""
    block_starts = F.sequence(F.lit(1), count, F.lit(_REPEAT_BLOCK))
    blocks = rows.filter(F.col(count) > 0).withColumn("_start", F.explode(block_starts))
    repartitioned = blocks.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, *blocks.columns
    )
    repeat_indices = F.sequence(
        "_start", F.least(count, F.col("_start") + (_REPEAT_BLOCK - 1))
    )
    return repartitioned.withColumn("_start", F.explode(repeat_indices)).drop(
        "_start", count
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive per-row work, but only if it has fewer partitions than cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
