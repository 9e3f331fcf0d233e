"""File-based keyed record logs. Each topic has a directory that is also a standalone log table."""

from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession

from marketflow.functions.text import folder_name
from marketflow.plans import packing
from marketflow.sources import schemas
from marketflow.sources.tables import AppendTable, VersionedTable

RECORD_KEY = ("topic", "seq")


def repartition_by_seq_range(df: DataFrame, *columns: str) -> DataFrame:
    """Range-partition by ``columns`` and then ``seq``, giving tasks ordered, disjoint ranges.

    In a write partitioned by those columns, a rare value produces one file rather than one per
    task, while a hot value is still spread across many tasks.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(num_partitions, *columns, "seq")


class TopicLog(AppendTable):
    """Append-only topic logs. Set ``many_topics`` if a batch can span hundreds of topics.

    With ``in_order``, batches partitioned by :func:`repartition_by_seq_range` reach any reader in
    ascending ``seq`` order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str = schemas.TOPIC_RECORDS,
        many_topics: bool = False,
        in_order: bool = False,
    ):
        super().__init__(spark, path, f"{schema}, log string", "log", in_order=in_order)
        self.many_topics = many_topics
        # Create the directory up front so consumers can start before the first record is written.
        self.folder.create()

    def read(self) -> DataFrame:
        return super().read().drop("log")

    def append(
        self, df: DataFrame, batch_id: int, depends_on: Future | None = None
    ) -> None:
        # Rebalancing gives a small topic one file instead of one per task, and splits skewed topics.
        balanced_df = packing.rebalance(df, "topic") if self.many_topics else df
        output_df = balanced_df.withColumn("log", folder_name("topic"))
        if self.in_order:
            output_df = output_df.sortWithinPartitions("log", "seq")
        super().append(output_df, batch_id, depends_on)

    def next_position(self, batch_id: int) -> int:
        """Return the first ``seq`` available to a batch, assuming ``seq`` increases with batch ID."""
        previous_ids = [
            stored_id for stored_id in self.batches() if stored_id < batch_id
        ]
        if not previous_ids:
            return 0
        return (
            self.read_batches(previous_ids[-1:]).selectExpr("max(seq) + 1").first()[0]
        )


class LogSnapshot:
    """Topic logs that are fully replaced on each write, such as a backfill or a compacted copy."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark, path, schemas.TOPIC_RECORDS, partition_by="log"
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def replace(self, records: DataFrame) -> None:
        self.table.replace(records.withColumn("log", folder_name("topic")))
