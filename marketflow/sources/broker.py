"""Kafka log source and sink helpers. Requires the Spark Kafka connector on the classpath."""

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import array, coalesce, col, concat, lit
from pyspark.sql.streaming import DataStreamReader

from marketflow.functions.headers import make_headers
from marketflow.sources import schemas

SCHEME = "kafka://"
_CONNECTOR_HEADERS = "array<struct<key: string, value: binary>>"
ENVELOPE_SCHEMA = (
    f"topic string, key binary, value binary, headers {_CONNECTOR_HEADERS}"
)

# Kafka assigns its own offsets and timestamps, so these headers preserve the original values.
_ORIGIN_HEADERS = {
    "SourceLog": "source_log",
    "SourceSeq": "_seq",
    "SourceMicros": "_micros",
}


def read_log(reader: DataFrameReader | DataStreamReader, location: str) -> DataFrame:
    """Read log records from ``kafka://host:port[,...]/topic[,...][?option=value&...]``.

    The ``partitions`` option is passed to :func:`from_envelope`; all others go to the connector.
    """
    url = urlsplit(location)
    options = {
        "kafka.bootstrap.servers": url.netloc,
        "subscribe": url.path.strip("/"),
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        **dict(parse_qsl(url.query)),
    }
    max_partitions = int(options.pop("partitions", 1))
    return from_envelope(reader.load(format="kafka", **options), max_partitions)


def from_envelope(envelopes: DataFrame, max_partitions: int = 1) -> DataFrame:
    """Convert Kafka rows to log records, for topics with at most ``max_partitions`` partitions.

    Partition offsets are interleaved into ``seq``, which identifies each record and preserves
    per-key ordering. Ordering across keys holds only within a partition. A record from an
    out-of-range partition raises an error, since its ``seq`` could collide with another record's
    and be dropped as a duplicate.
    """
    error_expr = f"raise_error(concat('Topic ', topic, ' has more partitions than {max_partitions}.'))"
    return envelopes.selectExpr(
        f"if(`partition` < {max_partitions}, `offset` * {max_partitions} + `partition`, {error_expr}) AS seq",
        "`timestamp` AS ts",
        "topic",
        "string(key) AS record_key",
        "value AS payload",
        f"cast(headers AS {schemas.HEADERS}) AS headers",
    )


def to_envelope(records: DataFrame) -> DataFrame:
    """Convert log records to the schema expected by the Kafka sink."""
    headers = col("headers") if "headers" in records.columns else lit(None)
    return records.select(
        "topic",
        col("record_key").cast("binary").alias("key"),
        col("payload").alias("value"),
        headers.cast(_CONNECTOR_HEADERS).alias("headers"),
    )


def with_origin_headers(records: DataFrame) -> DataFrame:
    """Append each record's ``source_log``, sequence number and timestamp to its headers."""
    origin_df = records.selectExpr(
        "*", "string(seq) AS _seq", "string(unix_micros(ts)) AS _micros"
    )
    headers = concat(coalesce("headers", array()), make_headers(_ORIGIN_HEADERS))
    return origin_df.withColumn("headers", headers).drop("_seq", "_micros")


def from_origin_headers(envelopes: DataFrame) -> DataFrame:
    """Restore records from Kafka rows tagged by :func:`with_origin_headers`, keeping other columns."""
    log, seq, micros = (
        f"string(element_at(headers, {index}).value)" for index in (-3, -2, -1)
    )
    return envelopes.selectExpr(
        f"{log} AS source_log",
        f"bigint({seq}) AS seq",
        f"timestamp_micros(bigint({micros})) AS ts",
        "string(key) AS record_key",
        "value AS payload",
        f"cast(slice(headers, 1, size(headers) - {len(_ORIGIN_HEADERS)}) AS {schemas.HEADERS}) AS headers",
        "* EXCEPT (key, value, headers)",
    )
