"""Strictly typed accessors for JSON stored as ``VARIANT``.

Spark's variant casts are lenient: they coerce ``"7"``, ``7.9`` and ``true`` to integers. These functions
return null unless the JSON value has the expected type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive bounds, in epoch seconds, of the years 1 to 9999.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)

# Maps the three-letter prefix of each Spark type that parsed JSON can have to its JSON type.
_JSON_TYPES = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "VOI": "null",
    "ARR": "array",
    "OBJ": "object",
}


def field(document: Column | str, path: str) -> Column:
    """Return the value at a JSON path such as ``$.data.stations``, or null if it is missing."""
    return F.try_variant_get(document, path, "variant")


def json_type(value: Column) -> Column:
    """Return the JSON type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    type_map = F.create_map(
        *(F.lit(text) for pair in _JSON_TYPES.items() for text in pair)
    )
    return type_map[F.substring(F.schema_of_variant(value), 1, 3)]


def as_number(value: Column) -> Column:
    """Cast a JSON number to a double."""
    return F.when(json_type(value) == "number", value.try_cast("double"))


def as_long(value: Column) -> Column:
    """Cast a JSON integer to a long if it fits in 64 bits."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_int(value: Column) -> Column:
    """Cast a JSON integer to an int if it fits in 32 bits."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def as_text(value: Column) -> Column:
    """Cast a JSON string or integer to a string."""
    return F.when(
        F.schema_of_variant(value).isin("STRING", "BIGINT"), value.try_cast("string")
    )


def as_flag(value: Column) -> Column:
    """Cast to a boolean: true for ``1`` or ``true``, false for ``0`` or ``false``."""
    # Cast via string, because a direct cast would treat every nonzero integer as true.
    return F.when(
        F.schema_of_variant(value).isin("BIGINT", "BOOLEAN"),
        value.cast("string").try_cast("boolean"),
    )


def as_instant(value: Column) -> Column:
    """Convert integer epoch seconds to a timestamp."""
    seconds = as_long(value)
    return F.timestamp_seconds(F.when(seconds.between(*_EPOCH_SECONDS_RANGE), seconds))
