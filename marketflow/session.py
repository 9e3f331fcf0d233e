"""Build a SparkSession tuned for the jobs. The library also works with any other session."""

from contextlib import suppress

from pyspark import SparkConf
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike legacy INT96, this type has Parquet statistics, enabling data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A micro-batch can generate more classes than the default 100, and the next batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# IDs, offsets and timestamps suit delta encoding: consecutive values are close but rarely repeat.
_DELTA_COLUMNS = (
    "correlation_id",
    "headers.list.element.header_value",
    "micros",
    "deadline",
    "body",
    "reply.seq",
    "reply.ts",
    "reply.body",
)
# Compression settings for jobs that store each record multiple times as text with IDs and headers.
COMPACT_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "9",
    # The Parquet v2 writer uses delta encoding for columns that are not dictionary-encoded.
    "parquet.writer.version": "v2",
    **{f"parquet.enable.dictionary#{name}": "false" for name in _DELTA_COLUMNS},
    "parquet.page.row.count.limit": "100000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Records compress to about ten bytes each, so default-sized partitions would spill.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    # Tasks that write to at most this many topics can skip sorting their records.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


def build_session(
    app_name: str = "marketflow",
    master: str | None = None,
    overrides: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset when using ``spark-submit``."""
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list({**SETTINGS, **(overrides or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def clone_session(spark: SparkSession, overrides: dict[str, str]) -> SparkSession:
    """Create a session with the same SparkContext and config, then apply ``overrides``."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items() - inherited_conf.items():
        # A builder can leave cluster-level configs in a session, and they cannot be set at runtime.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, value in overrides.items():
        session.conf.set(key, value)
    return session
