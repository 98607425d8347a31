"""Loader for the corpus tables.

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
- ``labels``: ``doc_id``, ``quality`` and ``toxic`` (0 or 1), for a subset of the documents
- ``benchmark``: ``item_id``, ``text``
- ``embeddings``: ``vec_id``, ``embedding``
"""

from pyspark.sql import DataFrame, SparkSession

from dockcast.session import configure


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory, using its stored schema."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")
