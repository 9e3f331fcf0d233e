"""UTC dates, time buckets and event ordering, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def time_bucket_id(bucket_seconds: int, ts_col: str = "ts") -> Column:
    """Return the number of buckets between the epoch and ``ts_col``, rounded down."""
    bucket_micros = bucket_seconds * MICROS_PER_SECOND
    return expr(
        f"(unix_micros({ts_col}) - pmod(unix_micros({ts_col}), {bucket_micros})) DIV {bucket_micros}"
    )


def time_bucket_to_timestamp(bucket_seconds: int, bucket_id_col: str) -> Column:
    """Convert a :func:`time_bucket_id` to the bucket's start timestamp."""
    return expr(f"timestamp_seconds({bucket_id_col} * {bucket_seconds}L)")


def time_bucket_to_date(bucket_seconds: int, bucket_id_col: str) -> Column:
    """Convert a :func:`time_bucket_id` to the bucket's UTC date."""
    if DAY % bucket_seconds:
        raise ValueError(f"Slots of {bucket_seconds} seconds would cross midnight.")
    return expr(
        f"date_from_unix_date(int(floor({bucket_id_col} / {DAY // bucket_seconds})))"
    )


def time_bucket_start(bucket_seconds: int, ts_col: str = "ts") -> Column:
    """Truncate ``ts_col`` to the start of its time bucket."""
    bucket_micros = bucket_seconds * MICROS_PER_SECOND
    return expr(
        f"timestamp_micros(unix_micros({ts_col}) - pmod(unix_micros({ts_col}), {bucket_micros}))"
    )


def utc_date(ts_col: str = "ts") -> Column:
    """Return the UTC date of ``ts_col``."""
    return date_from_unix_date(time_bucket_id(DAY, ts_col).cast("int"))


def event_order_key() -> Column:
    """Build a numeric sort key on ``ts``, then ``seq``, for ``min_by`` and ``max_by``.

    A struct would give the same ordering, but it forces a sort-based aggregation of all input rows.
    """
    return expr(f"cast(unix_micros(ts) AS decimal(18, 0)) * {1 << 64}BD + seq")
