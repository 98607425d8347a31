"""Tests that shuffling into shards gives exact shard sizes, preserves all rows and permutes uniformly."""

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from dockcast.llm.sharding import (
    communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)


@pytest.mark.parametrize(
    "sizes", [[], [0, 0], [3], [1000, 0, 7, 333], [5 * 10**9, 3 * 10**9 + 1]]
)
def test_communication_matrix_has_exact_marginals(sizes):
    matrix = np.array(communication_matrix(sizes, 7, seed=1), np.int64).reshape(-1, 7)
    assert (
        matrix.sum(axis=1).tolist() == sizes
        and np.ptp(matrix.sum(axis=0)) <= 1
        and (matrix >= 0).all()
    )


def test_communication_matrix_entry_is_hypergeometric():
    frequencies = Counter(
        communication_matrix([4, 6, 5], 3, seed)[1][1] for seed in range(3000)
    )
    for count in range(6):
        assert frequencies[count] / 3000 == pytest.approx(
            math.comb(5, count) * math.comb(10, 6 - count) / math.comb(15, 6), abs=0.03
        )


@pytest.mark.parametrize("copies, shards", [(0, 40), (1, 40), (20, 7)])
def test_preserves_edge_case_rows_and_assigns_contiguous_slots(spark, copies, shards):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, generate_text(0, 20_000)),
    ] * copies
    sharded_rows = shuffle_into_shards(
        with_clashing_columns(documents(spark, rows)), shards
    ).collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert sorted(row.slot * shards + row.shard for row in sharded_rows) == list(
        range(len(rows))
    )
    assert all(
        row.row_id == row.source == row["a.b c"] == "theirs" for row in sharded_rows
    )


def test_shuffle_is_deterministic_and_uncorrelated_with_input_order(spark):
    def get_assignments(seed):
        return np.array(
            shuffle_into_shards(spark.range(8000, numPartitions=5), 4, seed)
            .orderBy("id")
            .collect()
        ).T

    ids, shards, slots = first_run = get_assignments(1)
    assert (first_run == get_assignments(1)).all() and (
        shards == get_assignments(2)[1]
    ).mean() == pytest.approx(1 / 4, abs=0.03)
    assert (
        abs(np.corrcoef(ids, shards)[0, 1]) < 0.05
        and abs(np.corrcoef(ids, slots)[0, 1]) < 0.05
    )
    assert (shards[1:] == shards[:-1]).mean() == pytest.approx(1 / 4, abs=0.03)


def test_writes_shards_in_slot_order(spark, tmp_path):
    write_shards(shuffle_into_shards(spark.range(300), 3), str(tmp_path / "out"))
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(100))
