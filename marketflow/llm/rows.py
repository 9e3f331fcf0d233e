"""Column and DataFrame helpers shared by the corpus operators."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    isnull,
    length,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from marketflow.plans.staging import stage, get_staged_bytes

# Broadcast join thresholds, in rows and stored bytes. Larger tables are shuffled.
BROADCAST_ROWS = 300_000
BROADCAST_BYTES = 16 << 20
# Oversample to compensate for rows dropped by the length filter and deduplication.
_OVERSAMPLING_FACTOR = 8

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def row_key(*extra_cols: Column) -> Column:
    """Build a non-null key from id, text and ``extra_cols``, tolerating null or duplicate ids."""
    content_hash = xxhash64(sanitize_text(), *extra_cols, *map(isnull, extra_cols))
    return F.struct(col("doc_id").cast("long").alias("id"), content_hash.alias("hash"))


def unique_column_name() -> str:
    """Generate a column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def quoted(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating the struct once regardless of downstream use."""
    temp_col = unique_column_name()
    df = df.withColumn(temp_col, explode(array(struct)))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_results(docs: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join ``results_df`` on :func:`row_key`. It must have at most one row per ``key``."""
    key_col = unique_column_name()
    result_col = unique_column_name()
    fields = results_df.drop("key").columns
    packed_df = results_df.select(
        col("key").alias(key_col), F.struct(*fields).alias(result_col)
    )
    joined_df = docs.withColumn(key_col, row_key()).join(packed_df, key_col, "left")
    return joined_df.withColumns(
        {field: col(result_col)[field] for field in fields}
    ).drop(key_col, result_col)


def anti_join_keys(
    docs: DataFrame, join_key: Column, excluded_df: DataFrame
) -> DataFrame:
    """Return the rows of ``docs`` whose ``join_key`` matches no ``key`` in ``excluded_df``."""
    key_col = unique_column_name()
    keys_df = broadcast_if_small(stage(excluded_df.select(col("key").alias(key_col))))
    return docs.join(keys_df, join_key == col(key_col), "left_anti")


def broadcast_if_small(staged_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a staged DataFrame if its measured size is within the thresholds."""
    is_small = (
        get_staged_bytes(staged_df) <= BROADCAST_BYTES
        and staged_df.count() <= BROADCAST_ROWS
    )
    return broadcast(staged_df) if is_small else staged_df


def bounded_sample(
    df: DataFrame, column: str, max_rows: int, max_chars: int
) -> list[str]:
    """Collect a deterministic training sample of distinct texts, limited in count and length."""
    texts_df = df.select(sanitize_text(column).alias("text"))
    short_texts_df = texts_df.filter(length("text").between(1, max_chars))
    # Pre-sample by hash; otherwise every task would contribute a full sample to the final limit.
    modulus = max(df.count() // (_OVERSAMPLING_FACTOR * max_rows), 1)
    candidates_df = short_texts_df.filter(
        pmod(xxhash64("text"), lit(modulus)) == 0
    ).distinct()
    sample_df = stage(candidates_df.orderBy(xxhash64("text")).limit(max_rows))
    return sorted(row.text for row in sample_df.collect())
