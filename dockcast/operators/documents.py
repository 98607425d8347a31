"""Strict parsing of JSON string columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.functions.documents import field
from dockcast.operators.planning import with_columns_evaluated_once


def with_document(df: DataFrame, text_column: str) -> DataFrame:
    """Add the parsed ``document`` and an ``is_json`` flag, true if the text is exactly one complete JSON value.

    ``try_parse_json`` stops after the first value and ignores trailing content. To detect this, the text is
    wrapped in an array, followed by its own hash as a sentinel. The sentinel is parsed as the second element
    only if the text is a single value.
    """
    sentinel = F.xxhash64(text_column)
    wrapped = F.concat(
        F.lit("["), text_column, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    parsed = with_columns_evaluated_once(
        df, _pair=F.try_parse_json(wrapped), _marker=sentinel
    )
    is_json = F.try_variant_get("_pair", "$[1]", "bigint").eqNullSafe(F.col("_marker"))
    document = F.when(is_json, field("_pair", "$[0]"))
    return parsed.withColumns({"is_json": is_json, "document": document}).drop(
        "_pair", "_marker"
    )
