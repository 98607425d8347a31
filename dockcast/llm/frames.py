"""Shared DataFrame helpers for the corpus operators. All transformations run in the JVM."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.scratch import materialize
from dockcast.session import temporarily

# monotonically_increasing_id stores the row offset in this many low bits and the partition id in the upper bits.
_ROW_BITS = 33


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in shared scratch storage, clean up its upstream shuffle files, and read it back."""
    with temporarily(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df, label, compression="zstd")


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct named ``row`` to avoid name collisions with an operator's own columns."""

    def to_parquet_column(name: str, dtype: str) -> Column:
        column = F.col(f"`{name.replace('`', '``')}`")
        # Parquet does not support the void type of an untyped null.
        return (column.cast("string") if dtype == "void" else column).alias(name)

    return F.struct(
        *(to_parquet_column(name, dtype) for name, dtype in df.dtypes)
    ).alias("row")


def unpacked(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the fields of the ``row`` struct, then ``extra_columns``, which replace any fields of the same name."""
    field_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in field_names), *extra_columns
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, replacing any of the same name. Evaluated once per row."""
    columns = F.inline(F.array(struct_col))
    return df.drop(*df.select(columns).columns).select("*", columns)


def with_row_id(df: DataFrame, label: str) -> DataFrame:
    """Add a unique ``row_id`` and materialize the result so that ids stay stable across downstream task retries."""
    return stored(df.withColumn("row_id", F.monotonically_increasing_id()), label)


def partition_id_of(row_id_col: str) -> Column:
    """Extract the original partition id from a ``monotonically_increasing_id`` column."""
    return F.shiftright(row_id_col, _ROW_BITS).cast("int")


def partition_offset_of(row_id_col: str) -> Column:
    """Extract the row's offset within its original partition from a ``monotonically_increasing_id`` column."""
    return F.col(row_id_col).bitwiseAND((1 << _ROW_BITS) - 1)


def partition_sizes(df: DataFrame, row_id_col: str) -> dict[int, int]:
    """Return each partition's row count at the time the ids were assigned, ordered by partition id."""
    return dict(sorted(df.groupBy(partition_id_of(row_id_col)).count().collect()))


def with_global_rank(df: DataFrame, *sort_columns: str) -> DataFrame:
    """Add a zero-based global ``rank``. Range partitions are sorted independently, so no task processes all rows."""
    sorted_df = df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
    indexed_df = stored(
        sorted_df.withColumn("rank", F.monotonically_increasing_id()), "ranks"
    )
    sizes = partition_sizes(indexed_df, "rank")
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=0,
    )
    return indexed_df.withColumn(
        "rank",
        typed_literal(list(offsets), "ARRAY<BIGINT>")[partition_id_of("rank")]
        + partition_offset_of("rank"),
    )


def typed_literal(value: list | dict, dtype: str) -> Column:
    """Convert a nested Python value to a single literal of the given Spark SQL type."""
    return F.from_json(F.lit(json.dumps(value)), dtype)


def create_lookup_table(
    spark: SparkSession, rows: Sequence[Sequence[int]], *column_names: str
) -> DataFrame:
    """Create a broadcast lookup table from rows of integers. The caller must bound the row count."""
    values = typed_literal(list(rows), "ARRAY<ARRAY<BIGINT>>")
    exploded_df = spark.range(1, numPartitions=1).select(F.explode(values).alias("row"))
    return F.broadcast(
        exploded_df.select(
            *(
                F.col("row")[index].alias(name)
                for index, name in enumerate(column_names)
            )
        )
    )


def training_sample(
    examples_df: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> DataFrame:
    """Return a reproducible random sample of distinct examples, limited by row count and total ``text`` bytes."""
    sample_hash = F.xxhash64(F.lit(seed), *examples_df.columns)
    text_size = F.octet_length("text")
    eligible_df = examples_df.filter(text_size <= max_bytes)
    # Sample the rows with the smallest hashes. Prefilter to about twice the rows needed to limit the shuffle and sort.
    distinct_count = eligible_df.agg(F.approx_count_distinct(sample_hash)).first()[0]
    fraction = (2 * max_rows + 100) / max(distinct_count, 1)
    candidates_df = stored(
        eligible_df.filter(sample_hash / 2.0**64 + 0.5 <= fraction).distinct(), "sample"
    )
    sampled_rows = (
        candidates_df.select(sample_hash.alias("lot"), text_size.alias("size"))
        .orderBy("lot")
        .limit(max_rows)
        .collect()
    )
    selected_hashes = [
        row.lot
        for row, total_bytes in zip(
            sampled_rows, accumulate(row.size for row in sampled_rows)
        )
        if total_bytes <= max_bytes
    ]
    return candidates_df.filter(
        sample_hash <= selected_hashes[-1] if selected_hashes else F.lit(False)
    )
