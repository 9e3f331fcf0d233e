"""Exactly-once log ingestion that drops redelivered records no matter how late they arrive.

No watermark can bound that delay, and one state store entry per record would grow without limit.
Instead, each batch's new records are appended to a landing table, which the job then reads from.
The min/max ``seq`` ranges of each stored batch are persisted for data skipping, so a later batch
reads only the batches whose ranges contain one of its records. For a log that arrives in order,
that means no reads for new records and one batch per redelivery.
"""

import json
import math
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, pmod, xxhash64

from marketflow.plans.caching import cached
from marketflow.plans.copies import drop_duplicate_rows
from marketflow.plans.packing import has_duplicates
from marketflow.sources.tables import AppendTable

# Maximum number of key hashes (eight bytes each) to broadcast.
_BROADCAST_KEYS = 2_000_000
# Each topic has its own sequence, so topics are hashed into this many buckets and each stored
# batch tracks one range per bucket.
_TOPIC_SETS = 64

# Maps each stored batch ID to its [min, max] ranges.
_Spans = dict[int, list[list[int]]]


class _DeduplicatingTable(AppendTable):
    """An append table that deduplicates each batch, shuffling it only if ``seq`` has duplicates."""

    def _draft(self, df: DataFrame, name: str) -> str:
        staging_path = super()._draft(df, f"{name}/arrived")
        staged_df = self.spark.read.schema(df.schema).parquet(
            (self.folder / staging_path).path
        )
        if has_duplicates(staged_df, "seq"):
            return super()._draft(drop_duplicate_rows(staged_df), f"{name}/distinct")
        return staging_path


class LandingTable:
    """A log's ingested records, keyed by ``seq`` and the columns in ``topic``.

    Set ``wide`` for records that cost more to shuffle than to write. Each batch is then written
    first, and only its ``seq`` column is checked for duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        topic: Sequence[str] = (),
        wide: bool = False,
    ):
        self.table = (_DeduplicatingTable if wide else AppendTable)(spark, path, schema)
        self.topic, self.wide = topic, wide
        self._noted: dict[str, _Spans] = {}

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate the batch against earlier batches, then store and return the new records."""
        stored_batch_ids = self.table.batches()
        if not stored_batch_ids or batch_id in stored_batch_ids:
            return self.store(batch_df, batch_id)
        join_keys = [*self.topic, "seq"]
        with cached(batch_df):
            existing_keys_df = self.around(batch_df, join_keys, "seq", batch_id).select(
                *join_keys
            )
            return self.store(
                batch_df.join(existing_keys_df, join_keys, "left_anti"), batch_id
            )

    def store(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the batch's distinct records without checking earlier batches."""
        self.table.append(
            batch_df if self.wide else drop_duplicate_rows(batch_df), batch_id
        )
        return self.table.read_batches([batch_id])

    def around(
        self,
        probe_df: DataFrame,
        keys: Sequence[str],
        column: str,
        batch_id: int,
        below: int = 0,
        above: int = 0,
    ) -> DataFrame:
        """Return candidate matches for the probe rows from batches before ``batch_id``.

        A row matches if it has a probe row's ``keys`` and its integer ``column`` lies in
        ``[probe - below, probe + above]``. All matches are returned, possibly with false positives.
        """
        search_ranges = [
            (stored_id, low - above, high + below)
            for stored_id, ranges in self._spans(column, batch_id).items()
            for low, high in ranges
        ]
        probe_stats = _summarize_probes_by_range(
            probe_df, column, [(low, high) for _, low, high in search_ranges]
        )
        upper_bounds = [max_value for _, max_value, _ in probe_stats]

        def contains_probe(low: int, high: int) -> bool:
            index = bisect_left(upper_bounds, low)
            return index < len(upper_bounds) and probe_stats[index][0] <= high

        candidate_ids = sorted(
            {
                stored_id
                for stored_id, *bounds in search_ranges
                if contains_probe(*bounds)
            }
        )
        stored_df = self.table.read_batches(candidate_ids)
        if not candidate_ids:
            return stored_df
        low, high = probe_stats[0][0], upper_bounds[-1]
        probes_in_range_df = probe_df.filter(col(column).between(low, high))
        key_hashes_df = probes_in_range_df.select(xxhash64(*keys).alias("wanted"))
        if sum(row_count for *_, row_count in probe_stats) <= _BROADCAST_KEYS:
            key_hashes_df = broadcast(key_hashes_df)
        candidates_df = stored_df.filter(col(column).between(low - below, high + above))
        return candidates_df.join(
            key_hashes_df, xxhash64(*keys) == col("wanted"), "left_semi"
        )

    def highest(self, column: str, batch_id: int) -> int | None:
        """Return an integer column's maximum before ``batch_id``, or None if there are no rows."""
        return max(
            (high for _, high in self.extents(column, batch_id).values()), default=None
        )

    def since(self, column: str, batch_id: int, min_value: int) -> DataFrame:
        """Return the rows before ``batch_id`` whose integer ``column`` is at least ``min_value``."""
        batch_ids = [
            n
            for n, (_, high) in self.extents(column, batch_id).items()
            if high >= min_value
        ]
        return self.table.read_batches(batch_ids).filter(f"{column} >= {min_value}")

    def extents(self, column: str, batch_id: int) -> dict[int, tuple[int, int]]:
        """Return the column's min and max for each non-empty batch before ``batch_id``."""
        return {
            stored_id: (min(low for low, _ in ranges), max(high for _, high in ranges))
            for stored_id, ranges in self._spans(column, batch_id).items()
        }

    def _spans(self, column: str, batch_id: int) -> _Spans:
        """Return the ranges of each earlier non-empty batch, computed once and then persisted."""
        stats_dir = self.table.folder / f"_ranges/{column}"
        cache = self._noted.setdefault(column, {})
        topic_bucket = pmod(F.hash(lit(0), *self.topic), lit(_TOPIC_SETS))
        for stored_id in self.table.batches():
            if stored_id < batch_id and stored_id not in cache:
                if not stats_dir.exists(str(stored_id)):
                    grouped = self.table.read_batches([stored_id]).groupBy(topic_bucket)
                    stats = grouped.agg(F.min(column), F.max(column)).collect()
                    stats_dir.write_text(
                        str(stored_id), json.dumps([bounds for _, *bounds in stats])
                    )
                cache[stored_id] = json.loads(stats_dir.read_text(str(stored_id)))
        return {
            stored_id: ranges
            for stored_id, ranges in cache.items()
            if ranges and stored_id < batch_id
        }


def _summarize_probes_by_range(
    probe_df: DataFrame, column: str, ranges: list[tuple[int, int]]
) -> list[tuple]:
    """Bucket probe values by the range boundaries and return (min, max, count) per bucket."""
    if not ranges:
        return []
    boundaries = sorted(
        boundary for low, high in ranges for boundary in (low, high + 1)
    )
    splits = [-math.inf, *sorted(set(map(float, boundaries))), math.inf]
    in_range_df = probe_df.select(column).filter(
        col(column).between(boundaries[0], boundaries[-1] - 1)
    )
    bucketed_df = Bucketizer(
        splits=splits, inputCol=column, outputCol="cluster"
    ).transform(in_range_df)
    stats_df = bucketed_df.groupBy("cluster").agg(
        F.min(column), F.max(column), count("*")
    )
    return sorted(tuple(row)[1:] for row in stats_df.collect())
