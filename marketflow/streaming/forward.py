"""Forward stored logs to a Kafka broker, for consumers outside Spark, or to a file sink."""

import json
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from marketflow import topics
from marketflow.market import Market
from marketflow.plans.running import Sum, with_running_aggregates
from marketflow.plans.staging import stage
from marketflow.sources import broker, schemas
from marketflow.sources.files import Folder
from marketflow.sources.logs import repartition_by_seq_range
from marketflow.sources.tables import AppendTable
from marketflow.streaming.job import StreamJob, union_tagged_streams
from marketflow.streaming.landing import LandingTable

FILE_SINK_FORMAT = "parquet"
LOGS = ("trade_log", "shares_log", "metric_log", "reply_log")

# Topic names for the logs whose records do not include a topic.
_TOPICS = {"trade_log": topics.TRADES, "shares_log": topics.SHARES}
_MAX_CHUNKS_PER_BATCH = 10**9


class LogForwarder(StreamJob):
    """Forward each log record to its topic, preserving its key, payload, timestamp and headers.

    ``sink_format`` is a Spark connector such as ``kafka`` (at-least-once delivery) or ``parquet``
    for a file sink (exactly-once). ``sink_options`` are connector options in ``name=value`` form;
    the file sink's ``path`` defaults to ``output/sent``. Redelivered input records are dropped.

    Consumers treat the last record for a key as its current value. To preserve per-key order, a
    backlog is sent in consecutive chunks of about ``portion_rows`` records, and within each chunk
    a single task sends all records for a given key.
    """

    def __init__(
        self,
        market: Market,
        output: str,
        logs: Sequence[str] = LOGS,
        sink_format: str = FILE_SINK_FORMAT,
        sink_options: Sequence[str] = (),
        portion_rows: int = 5_000_000,
    ):
        super().__init__(market.unpaced(), output)
        self.logs = logs
        self.sink_format = sink_format
        self.portion_rows = portion_rows
        self.sink_options = dict(option.split("=", 1) for option in sink_options)
        landing_schema = f"{schemas.MESSAGES}, source_log string"
        self.landing = LandingTable(
            self.spark, f"{output}/landed", landing_schema, ["source_log", "topic"]
        )
        path = self.sink_options.get("path", f"{output}/sent")
        self.sent = AppendTable(
            self.spark, path, f"{broker.ENVELOPE_SCHEMA}, portion bigint, line bigint"
        )

    def source(self) -> DataFrame:
        def read_log_stream(log_name: str) -> DataFrame:
            df = self.market.stream(log_name)
            if "headers" not in df.columns:
                df = df.withColumn("headers", lit(None).cast(schemas.HEADERS))
            return (
                df.withColumn("topic", lit(_TOPICS[log_name]))
                if log_name in _TOPICS
                else df
            )

        logs_df = union_tagged_streams(
            **{log_name: read_log_stream(log_name) for log_name in self.logs}
        )
        return logs_df.withColumnRenamed("feed", "source_log")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        chunks = self._portions(self.landing.admit(batch_df, batch_id), batch_id)
        for chunk_id, chunk_df in enumerate(chunks, batch_id * _MAX_CHUNKS_PER_BATCH):
            sorted_df = chunk_df.repartition(
                "topic", "record_key"
            ).sortWithinPartitions("seq")
            self._send(
                broker.to_envelope(broker.with_origin_headers(sorted_df)), chunk_id
            )

    def result(self) -> DataFrame:
        """Return the file sink's records as text, with per-key send order in ``key_position``."""
        key = struct("source_log", "topic", "record_key")
        sent_df = broker.from_origin_headers(self.sent.read()).withColumns(
            {"lane": key, "one": lit(1)}
        )
        ranked_df = with_running_aggregates(
            sent_df, ["lane"], ["portion", "line"], {"key_position": Sum("one")}
        )
        header_expr = "h -> nvl(h.header_key, 'null') || '=' || nvl(string(h.header_value), 'null')"
        return ranked_df.selectExpr(
            "source_log",
            "topic",
            "seq",
            "ts",
            "record_key",
            "hex(payload) AS payload_hex",
            f"array_join(transform(headers, {header_expr}), ';') AS headers_text",
            "key_position",
        )

    def _portions(self, batch_df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Split a batch into ``seq`` ranges, persisting the boundaries so retries reuse them."""
        boundaries_dir = Folder(self.spark, f"{self.output}/_cuts")
        sorted_df = stage(
            repartition_by_seq_range(batch_df).sortWithinPartitions("seq")
        )
        if not boundaries_dir.exists(str(batch_id)):
            num_chunks = math.ceil(sorted_df.count() / self.portion_rows)
            fractions = lit([i / num_chunks for i in range(1, num_chunks)]).cast(
                "array<double>"
            )
            quantiles = percentile_approx("seq", fractions, 100 * max(num_chunks, 1))
            boundaries_dir.write_text(
                str(batch_id), json.dumps(sorted_df.select(quantiles).first()[0] or [])
            )
        boundaries = json.loads(boundaries_dir.read_text(str(batch_id)))
        lower_filters = [lit(True), *[col("seq") > boundary for boundary in boundaries]]
        upper_filters = [
            *[col("seq") <= boundary for boundary in boundaries],
            lit(True),
        ]
        return (
            sorted_df.filter(lower & upper)
            for lower, upper in zip(lower_filters, upper_filters)
        )

    def _send(self, envelopes_df: DataFrame, chunk_id: int) -> None:
        markers_dir = Folder(self.spark, f"{self.output}/_done")
        if self.sink_format == FILE_SINK_FORMAT:
            order_columns = {
                "portion": expr(f"{chunk_id}L"),
                "line": monotonically_increasing_id(),
            }
            self.sent.append(envelopes_df.withColumns(order_columns), chunk_id)
        elif not markers_dir.exists(str(chunk_id)):
            envelopes_df.write.save(
                format=self.sink_format, mode="append", **self.sink_options
            )
            markers_dir.write_text(str(chunk_id), "")


def forward_log(
    spark: SparkSession,
    log_path: str,
    checkpoint_path: str,
    sink_options: dict[str, str],
    interval: str | None = None,
    sink_format: str = "kafka",
) -> StreamingQuery:
    """Start a :class:`LogForwarder` for the single log at ``log_path``, written by any job."""
    # Read it as the reply log, whose schema covers every column that an output log can have.
    market = Market(spark, log_path, {"reply_log": log_path})
    options = [f"{name}={value}" for name, value in sink_options.items()]
    job = LogForwarder(
        market, f"{checkpoint_path}/taken", ["reply_log"], sink_format, options
    )
    return job.start(f"{checkpoint_path}/stream", interval)
