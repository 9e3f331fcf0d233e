"""Context managers that persist a DataFrame for the duration of a block."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse by the actions in the context. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def kept_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`cached`, but persist to executor disk only, which suits data of any size.

    Unlike staging, this preserves the partitioning.
    """
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()
