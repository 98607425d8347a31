"""Tests for versioned tables and the shared scratch folder."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from dockcast.errors import ConstraintError, DockcastError, NoTableError
from dockcast.operators.constraints import require_unique
from dockcast.scratch import materialize, scratch_scope, get_shared_folder
from dockcast.session import run_concurrently, temporarily
from dockcast.sources.storage import Folder, Journal
from dockcast.sources.versioned import (
    GRACE_SETTING,
    MAX_PARTITION_FOLDERS,
    Load,
    OutputTable,
    VersionedTable,
    read_table,
    overwrite_table,
)
from tests.building import SimulatedCrash, get_file_mtimes, make_dataframe
from tests.comparing import assert_rows


@pytest.fixture
def rows(spark):
    return lambda *values: make_dataframe(spark, "month STRING, n INT", values)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark,
        str(tmp_path / "table"),
        F.col("month"),
        check=partial(require_unique, keys=["n"]),
    )


def test_table_is_readable_only_after_creation(spark, table, rows):
    with pytest.raises(NoTableError):
        table.read()
    with pytest.raises(NoTableError):
        read_table(spark, table.path)
    assert table.create("month STRING, n INT").read().dtypes == [
        ("month", "string"),
        ("n", "int"),
    ]
    table.append(rows(("06", 1), (None, 2)))
    assert_rows(read_table(spark, table.path), [("06", 1), (None, 2)])


def test_append_is_idempotent_per_load_id(table, rows):
    for i, load_id in enumerate(
        [Load("a", 0), Load("a", 1), Load("a", 1), Load("a", 0), Load("b", 0)]
    ):
        table.append(rows(("06", i)), load_id)
    assert_rows(table.read(), [("06", 0), ("06", 1), ("06", 4)])

    table.compact()
    table.append(rows(("06", 9)), Load("a", 1))
    assert len(table.folders()) == 1 and table.read().count() == 3


def test_writes_are_atomic_and_preserve_existing_files(
    table, rows, interrupt, tmp_path
):
    table.replace(rows(("06", 1), ("07", 2)))
    snapshot_df = table.read()
    mtimes_before = get_file_mtimes(tmp_path)

    interrupt("table")
    with pytest.raises(SimulatedCrash):
        table.replace(rows(("08", 3)))
    with pytest.raises(ConstraintError):
        table.replace(rows(("08", 3), ("08", 3)))
    assert_rows(table.read(), [("06", 1), ("07", 2)])

    table.replace_partitions(rows(("07", 4)), ["07"])
    assert_rows(table.read(), [("06", 1), ("07", 4)])
    assert_rows(snapshot_df, [("06", 1), ("07", 2)])
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert sorted(Path(folder).name for folder in table.unused_folders()) == [
        "period=07",
        "period=08",
        "period=08",
    ]


def test_writer_reclaims_only_its_own_superseded_folders(spark, table, rows, tmp_path):
    VersionedTable(spark, table.path, F.col("month")).append(rows(("05", 0)))
    other_writer_folders = table.folders()
    table.append(rows(("06", 1), ("07", 2)))
    table.drop_partitions(["05", "06"])
    assert len(table.unused_folders()) == 2

    table.reclaim(grace_seconds=0)
    assert table.unused_folders() == other_writer_folders and table.file_counts() == {
        "05": 1,
        "07": 1,
    }
    assert_rows(table.read(), [("07", 2)])


def test_small_loads_are_compacted_without_rewriting_large_load(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), key=["id"])
    table.append(spark.range(20_000).withColumn("n", F.xxhash64("id")))
    [large_folder] = table.folders()
    with temporarily(spark, {GRACE_SETTING: "0"}):
        for i in range(20):
            table.append(make_dataframe(spark, "id BIGINT, n BIGINT", [(i % 3, i)]))
            assert len(list((tmp_path / "_data").iterdir())) <= MAX_PARTITION_FOLDERS
    stored_df = read_table(spark, table.path)
    assert table.folders()[0] == large_folder and stored_df.count() == 20_000
    assert_rows(stored_df.where("id < 3"), [(0, 18), (1, 19), (2, 17)])


def test_plain_parquet_readers_see_only_current_rows_after_overwrite(
    spark, rows, tmp_path
):
    (tmp_path / "_notes.txt").write_text("not ours")
    overwrite_table(rows(("06", 1), ("06", 2)), str(tmp_path))
    overwrite_table(rows(("07", 3)), str(tmp_path))
    assert_rows(spark.read.parquet(str(tmp_path)), [("07", 3)])
    assert (
        pd.read_parquet(tmp_path).values.tolist() == [["07", 3]]
        and (tmp_path / "_notes.txt").exists()
    )
    assert_rows(
        spark.read.parquet(*VersionedTable(spark, str(tmp_path)).unused_folders()),
        [("06", 1), ("06", 2)],
    )


def test_output_interrupted_during_file_moves_is_readable_and_completes_on_retry(
    spark, rows, tmp_path, monkeypatch
):
    new_rows = [("07", 3), ("07", 4)]
    original_move = Folder.move

    def crash_after_first_parquet_move(folder, name, new_name):
        original_move(folder, name, new_name)
        if name.endswith(".parquet"):
            raise SimulatedCrash(name)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "move", crash_after_first_parquet_move)
        OutputTable(spark, str(tmp_path)).replace(rows(*new_rows), Load("run"))
    assert_rows(read_table(spark, str(tmp_path)), new_rows)
    OutputTable(spark, str(tmp_path)).replace(rows(), Load("run"))
    assert_rows(spark.read.parquet(str(tmp_path)), new_rows)


def test_journal_record_cannot_be_overwritten(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    journal.write(1, {"writer": "first"})
    with pytest.raises(FileExistsError):
        journal.write(1, {"writer": "second"})
    assert journal.read(journal.last_number()) == {"writer": "first"}


def test_new_journal_instance_finds_latest_record_number(spark, tmp_path):
    for record_no in range(1, 20):
        Journal(spark, str(tmp_path)).write(record_no, {})
        assert Journal(spark, str(tmp_path)).last_number() == record_no


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    files = materialize(rows(("06", 1)), "test").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_removes_only_tables_created_inside_it(spark, rows):
    outer_df = materialize(rows(("06", 1)), "kept")
    mtimes_before = get_file_mtimes(Path(get_shared_folder(spark)))
    with scratch_scope(spark):
        [scoped_df] = run_concurrently(spark, partial(materialize, outer_df, "removed"))
        assert scoped_df.count() == 1
    assert (
        get_file_mtimes(Path(get_shared_folder(spark))) == mtimes_before
        and outer_df.count() == 1
    )


def test_checkpoint_dir_is_required_except_in_local_mode():
    checkpoint_dirs = []

    def make_fake_session(master):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(sparkContext=context, conf={})

    with pytest.raises(DockcastError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn"))
    assert [
        get_shared_folder(make_fake_session("local[2]"))
    ] == checkpoint_dirs and Path(checkpoint_dirs[0]).is_dir()
