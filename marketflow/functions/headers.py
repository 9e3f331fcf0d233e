"""Record headers: an ordered list of names and binary values that allows duplicate names."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_position, col, get, lit, struct


def get_first_header(name: str) -> Column:
    """Return the first header value with this exact name as a string, or null if absent or null."""
    position = array_position("headers.header_key", name).cast("int")
    return get("headers.header_value", position - 1).cast("string")


def make_headers(header_columns: dict[str, str]) -> Column:
    """Build a header array from a mapping of header names to string value columns."""
    entries = [
        struct(
            lit(name).alias("header_key"),
            col(value_col).cast("binary").alias("header_value"),
        )
        for name, value_col in header_columns.items()
    ]
    return array(*entries)
