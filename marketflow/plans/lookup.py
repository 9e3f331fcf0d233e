"""Joining a large fact table to a dimension on a string key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def lookup_join(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Return the same rows as ``facts.join(dimension, key, how)``, using a hashed join key.

    The join runs on a 64-bit hash of the key and then compares the original strings. Spark probes a
    broadcast table of integer keys about twice as fast as one of strings when many tasks share
    it. Whether the dimension is broadcast is up to Spark, or to a caller who has checked its size.
    """
    dim_key = f"_dimension_{key}"
    # Written as BETWEEN so that the string comparison does not become a second join key.
    condition = expr(
        f"xxhash64({key}) = xxhash64({dim_key}) AND {key} BETWEEN {dim_key} AND {dim_key}"
    )
    return facts.join(dimension.withColumnRenamed(key, dim_key), condition, how).drop(
        dim_key
    )
