"""Tests for the size limit on Arrow batches sent to Python workers."""

from marketflow.llm.batches import (
    MAX_BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    limit_arrow_batch_size,
)


def test_limits_batch_size_unless_already_configured(spark):
    session = spark.newSession()
    session.conf.unset(BATCH_BYTES_CONFIG_KEY)
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == str(MAX_BATCH_BYTES)

    session.conf.set(BATCH_BYTES_CONFIG_KEY, "1m")
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "1m"
