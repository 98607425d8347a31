"""Change detection between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def with_outcome(
    after: DataFrame, before: DataFrame, keys: Sequence[str], compared: Sequence[str]
) -> DataFrame:
    """Add each row's change type as ``outcome`` and its old ``compared`` values as ``previous``.

    The value comparison is null-safe.
    """
    values = F.struct(*compared)
    previous = F.col("previous")
    outcome = (
        F.when(previous.isNull(), INSERTED)
        .when(previous == values, UNCHANGED)
        .otherwise(UPDATED)
    )
    joined = after.join(
        before.select(*keys, values.alias("previous")), list(keys), "left"
    )
    return joined.select(*after.columns, outcome.alias("outcome"), previous)
