"""Uniform random shuffle into exactly sized shards, using a hypergeometric communication matrix (Gustedt, 2003).

In a uniform shuffle, the row counts sent from each input partition to each shard follow a multivariate
hypergeometric distribution, so those counts are sampled first. Each partition then permutes its rows and assigns
them to shards accordingly, and each shard permutes the rows it receives. Rows never leave the JVM.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockcast.llm.frames import (
    create_lookup_table,
    with_row_id,
    partition_id_of,
    partition_sizes,
    partition_offset_of,
    unpacked,
    row_struct,
)

# Size limit for both broadcast tables: partitions x shards, and shards x buckets (the ``lane`` column).
MAX_MATRIX_CELLS = 1 << 20


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, numbered consecutively from 0.

    Shard sizes differ by at most one row. Assignment ignores row content, so nulls and long texts need no special
    handling and duplicate rows are scattered. Existing ``shard`` and ``slot`` columns are replaced. With fewer
    rows than shards, the last shards are empty. The result is deterministic for a given input, partitioning and
    ``seed``.
    """
    if not 0 < num_shards <= MAX_MATRIX_CELLS:
        raise ValueError(f"The number of shards must be from 1 to {MAX_MATRIX_CELLS}.")
    source_df = df.select(row_struct(df)).coalesce(MAX_MATRIX_CELLS // num_shards)
    keyed = source_df.withColumn(
        "lot", F.xxhash64(F.lit(seed), F.lit("source"), F.monotonically_increasing_id())
    )
    permuted = with_row_id(keyed.sortWithinPartitions("lot").drop("lot"), "permuted")

    sizes = partition_sizes(permuted, "row_id")
    matrix = communication_matrix(list(sizes.values()), num_shards, seed)
    shard_ranges = [
        (source, shard, end - count, end)
        for source, counts in zip(sizes, matrix)
        for shard, (count, end) in enumerate(zip(counts, accumulate(counts)))
        if count
    ]
    shard_lookup = create_lookup_table(
        df.sparkSession, shard_ranges, "source", "shard", "start", "end"
    )
    in_range = partition_offset_of("row_id").between(F.col("start"), F.col("end") - 1)
    join_condition = (partition_id_of("row_id") == F.col("source")) & in_range
    sharded = permuted.join(shard_lookup, join_condition).select(
        "row", "row_id", F.col("shard").cast("int")
    )
    return unpacked(_with_slots(sharded, num_shards, seed), "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new ``path``. Within a shard, file name order matches slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def communication_matrix(
    source_sizes: Sequence[int], num_shards: int, seed: int
) -> list[list[int]]:
    """Sample the number of rows that each source partition sends to each shard.

    Matrix rows sum to ``source_sizes``, and columns sum to balanced shard sizes.
    """
    rng = np.random.default_rng(seed)
    total = sum(source_sizes)
    capacity = [
        total // num_shards + (shard < total % num_shards)
        for shard in range(num_shards)
    ]
    matrix = []
    for remaining_rows in source_sizes:
        counts, remaining_capacity = [], sum(capacity)
        for shard in range(num_shards):
            remaining_capacity -= capacity[shard]
            counts.append(
                _hypergeometric(
                    rng, capacity[shard], remaining_capacity, remaining_rows
                )
            )
            capacity[shard] -= counts[-1]
            remaining_rows -= counts[-1]
        matrix.append(counts)
    return matrix


def _hypergeometric(
    rng: np.random.Generator, ngood: int, nbad: int, nsample: int
) -> int:
    """Sample from the hypergeometric distribution. NumPy's own sampler is limited to a billion items.

    Counts more than twelve standard deviations from the mean are omitted, as their probability is negligible
    in double precision.
    """
    mean = nsample * ngood // max(ngood + nbad, 1)
    radius = 12 * math.isqrt(mean) + 50
    support = np.arange(
        max(0, nsample - nbad, mean - radius),
        min(nsample, ngood, mean + radius) + 1,
        dtype=np.float64,
    )
    k = support[:-1]
    log_ratios = np.log(
        (ngood - k) * (nsample - k) / ((k + 1) * (nbad - nsample + k + 1))
    )
    log_weights = np.concatenate(([0], np.cumsum(log_ratios)))
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return int(support[np.searchsorted(cumulative, rng.random() * cumulative[-1])])


def _with_slots(sharded: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Add a random ``slot`` within each shard. Random buckets are sorted separately, so no task holds a whole shard."""
    num_partitions = int(sharded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(
        math.ceil(8 * num_partitions / num_shards), MAX_MATRIX_CELLS // num_shards
    )
    sort_key = F.xxhash64(F.lit(seed), F.lit("shard"), "row_id")
    bucketed = sharded.withColumn("lane", F.pmod(sort_key, F.lit(num_buckets)))

    preceding_rows = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - F.col("count")
    offsets = (
        bucketed.groupBy("shard", "lane")
        .count()
        .select("shard", "lane", preceding_rows.alias("first_slot"))
    )
    position = (
        F.row_number().over(
            Window.partitionBy("shard", "lane").orderBy(sort_key, "row_id")
        )
        - 1
    )
    return bucketed.join(F.broadcast(offsets), ["shard", "lane"]).withColumn(
        "slot", F.col("first_slot") + position
    )
