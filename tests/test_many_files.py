"""Tests for reading directories with many small files."""

from dockcast.session import temporarily
from dockcast.sources.trip_files import read_archive_folder, read_files
from tests.comparing import collect_sorted_rows


def test_small_files_are_packed_into_few_partitions_without_data_loss(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    contents = {f"202508-p{i}-tripdata.zip": b"x" * i for i in range(20 * cores)}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    with temporarily(spark, {"spark.sql.files.maxPartitionBytes": "16m"}):
        files_df = read_files(spark, [str(tmp_path)])
        listing_df = read_archive_folder(spark, str(tmp_path))
        assert (
            max(files_df.rdd.getNumPartitions(), listing_df.rdd.getNumPartitions())
            <= 3 * cores
        )
        assert {
            path.rpartition("/")[2]: data
            for path, data in collect_sorted_rows(files_df, "file_name", "file_bytes")
        } == contents
        assert collect_sorted_rows(listing_df, "file_name") == [
            (name,) for name in sorted(contents)
        ]
