"""Base classes and helpers for starting streaming jobs, processing backlogs and resuming."""

import logging
import time
import uuid
from abc import ABC, abstractmethod
from dataclasses import replace
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_millis
from pyspark.sql.streaming import StreamingQuery

from marketflow.market import Market
from marketflow.plans.caching import cached
from marketflow.plans.staging import scratch_scope
from marketflow.session import clone_session
from marketflow.sources.files import Folder
from marketflow.sources.tables import VersionedTable

logger = logging.getLogger(__name__)

_PAIRING_FILE = "_pairing"
# Each state partition writes a file per batch, so keep the count low for a few thousand keys.
STATE_PARTITIONS = 8


class StreamJob(ABC):
    """A streaming job that writes its micro-batches to tables under one ``output`` directory.

    On restart, Spark retries the unfinished batch with the same batch ID. Every write is keyed by
    that ID, which gives exactly-once semantics.
    """

    output_mode: ClassVar[str] = "append"

    def __init__(self, market: Market, output: str):
        self.market = market
        self.spark = market.spark
        self.output = output

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame to consume."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, even if interrupted at any point."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's results so far from its stored outputs."""

    def start(
        self, checkpoint_path: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job, storing its checkpoint at ``checkpoint_path``.

        With an ``interval`` such as ``"10 seconds"`` it runs until stopped. Without one it
        terminates after processing all currently available data.
        """
        self._pair_with(Folder(self.spark, checkpoint_path))
        writer = (
            self.source()
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger(interval))
        )
        return writer.foreachBatch(self._step).start(checkpointLocation=checkpoint_path)

    def catch_up(self, checkpoint_path: str) -> None:
        """Process all currently available data and block until done."""
        self.start(checkpoint_path).awaitTermination()

    def close(self) -> None:
        """Write any end-of-input results. The job can still be resumed."""

    def run(self, checkpoint_path: str) -> None:
        """Process all currently available data, treating it as the complete input."""
        self.catch_up(checkpoint_path)
        self.close()

    def batch_time(self, batch_id: int) -> Column:
        """Return the batch's processing time, persisted on the first call so retries reuse it."""
        timestamps_dir = Folder(self.spark, f"{self.output}/_times")
        if not timestamps_dir.exists(str(batch_id)):
            timestamps_dir.write_text(str(batch_id), str(time.time_ns() // 1_000_000))
        return timestamp_millis(lit(int(timestamps_dir.read_text(str(batch_id)))))

    def _step(self, batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        with scratch_scope():
            self.process(batch_df, batch_id)
        elapsed_seconds = time.monotonic() - start_time
        logger.info(
            "Stored batch %d in %s after %.1f s.",
            batch_id,
            self.output,
            elapsed_seconds,
        )

    def _pair_with(self, checkpoint_dir: Folder) -> None:
        """Link the checkpoint and output directories with a shared token.

        Another output's checkpoint is rejected, as its batch IDs would cause writes to be skipped.
        """
        output_dir = Folder(self.spark, self.output)
        output_token, checkpoint_token = (
            folder.read_text(_PAIRING_FILE) if folder.exists(_PAIRING_FILE) else None
            for folder in (output_dir, checkpoint_dir)
        )
        if output_token is None and not checkpoint_dir.exists("offsets"):
            token = checkpoint_token or uuid.uuid4().hex
            for folder in (checkpoint_dir, output_dir):
                if not folder.exists(_PAIRING_FILE):
                    folder.write_text(_PAIRING_FILE, token)
        elif output_token is None or output_token != checkpoint_token:
            raise ValueError(
                f"{checkpoint_dir.path} does not hold the progress of {output_dir.path}."
            )


class UpsertJob(StreamJob):
    """A streaming aggregation whose changed rows are upserted into the table ``output/table``.

    The state and the table are partitioned by key into ``state_partitions`` buckets, a count that
    is fixed on the first run. Each batch rewrites only the buckets that contain changed rows.
    """

    output_mode = "update"
    schema: ClassVar[str]
    key: ClassVar[tuple[str, ...]]
    # If a changed row fails this predicate, its key is deleted from the table.
    keep_if: ClassVar[str] = "true"

    def __init__(
        self, market: Market, output: str, state_partitions: int = STATE_PARTITIONS
    ):
        super().__init__(market, output)
        schema = f"{self.schema}, bucket int"
        self.table = VersionedTable(
            self.spark, f"{output}/table", schema, partition_by="bucket"
        )
        # The state partition count comes from the session config, so use a dedicated session.
        stream_session = clone_session(
            self.spark, {"spark.sql.shuffle.partitions": str(state_partitions)}
        )
        self.market = replace(market, spark=stream_session)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            # Spark commits aggregation state only when the batch is consumed, even on a retry.
            batch_df.write.save(format="noop", mode="append")
            return
        with cached(batch_df.withColumn("bucket", spark_partition_id())) as updates_df:
            changed_buckets = [
                str(bucket)
                for (bucket,) in updates_df.select("bucket").distinct().collect()
            ]
            existing_df = self.table.read(partitions=changed_buckets)
            merged_df = existing_df.join(
                updates_df, list(self.key), "left_anti"
            ).unionByName(updates_df)
            self.table.replace(
                merged_df.filter(self.keep_if), batch_id, changed_buckets
            )

    def rows(self) -> DataFrame:
        """Return the stored table without its bucket column."""
        return self.table.read().drop("bucket")

    def result(self) -> DataFrame:
        return self.rows()


def trigger(interval: str | None) -> dict[str, object]:
    """Return trigger options: ``processingTime`` if an interval is given, else ``availableNow``."""
    return {"processingTime": interval} if interval else {"availableNow": True}


def union_tagged_streams(**streams: DataFrame) -> DataFrame:
    """Union streams so that they share a checkpoint, tagging each row's source in ``feed``."""
    union_df, *other_dfs = (
        df.withColumn("feed", lit(name)) for name, df in streams.items()
    )
    for df in other_dfs:
        union_df = union_df.unionByName(df, allowMissingColumns=True)
    return union_df


def select_feed(batch_df: DataFrame, feed_name: str) -> DataFrame:
    """Return one stream's rows from a batch of :func:`union_tagged_streams` output."""
    return batch_df.filter(col("feed") == feed_name).drop("feed")
