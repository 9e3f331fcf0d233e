"""Trade submission: add request headers, route and acknowledge requests, and match replies.

A request is a trade record whose first correlation id and first reply topic headers are both
non-null. A reply matches requests with the same correlation id whose reply topic it was written to.
"""

from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    expr,
    lit,
)

from marketflow import topics
from marketflow.functions.clock import MICROS_PER_SECOND
from marketflow.functions.headers import get_first_header, make_headers
from marketflow.functions.text import shortest_decimal, topic_name
from marketflow.functions.trade_json import decode_trade, encode_trade
from marketflow.operators.records import filter_accepted_trades, decode_trade_log
from marketflow.plans.as_of import as_of
from marketflow.plans.lookup import lookup_join
from marketflow.plans.parallel import run_in_parallel
from marketflow.plans.running import Max, Min, with_sliced_running_aggregates
from marketflow.plans.slicing import assign_slices
from marketflow.plans.staging import stage

DEFAULT_TIMEOUT_SECONDS = 60
CORRELATION_KEY = ["correlation_id", "reply_topic"]


def get_correlation_id_prefix(client: str) -> str:
    """Return the correlation id prefix unique to ``client``."""
    return f"{quote(client, safe='')}/"


def correlation_id(client: str) -> Column:
    """Build the correlation id of a client's request from the ``topic`` and ``seq`` columns."""
    return concat(
        lit(get_correlation_id_prefix(client)), concat_ws("/", "topic", "seq")
    )


def with_request_headers(records: DataFrame, client: str = "client") -> DataFrame:
    """Turn trade records into requests by adding correlation id and reply topic headers.

    The id is ``client/topic/seq``, so it is unique across clients and feeds, and deterministic
    across task retries and job reruns.
    """
    with_header_values = records.withColumns(
        {
            "_id": correlation_id(client),
            "_reply_to": concat("topic", lit(topics.REPLY_SUFFIX)),
        }
    )
    headers = {topics.CORRELATION_HEADER: "_id", topics.REPLY_TOPIC_HEADER: "_reply_to"}
    return with_header_values.withColumn("headers", make_headers(headers)).drop(
        *headers.values()
    )


def extract_requests(trade_log: DataFrame) -> DataFrame:
    """Return a trade log's requests, regardless of payload, with both headers as columns."""
    headers = {
        "correlation_id": get_first_header(topics.CORRELATION_HEADER),
        "reply_topic": get_first_header(topics.REPLY_TOPIC_HEADER),
    }
    has_required_headers = "correlation_id IS NOT NULL AND reply_topic IS NOT NULL"
    return trade_log.withColumns(headers).filter(has_required_headers).drop("headers")


def extract_accepted_requests(
    trade_log: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Decode the requests in a trade log and return those that contain a valid trade."""
    return filter_accepted_trades(
        decode_trade_log(extract_requests(trade_log), instruments)
    )


def extract_replies(reply_log: DataFrame) -> DataFrame:
    """Return every reply log record with its text body and nullable correlation id."""
    return reply_log.select(
        get_first_header(topics.CORRELATION_HEADER).alias("correlation_id"),
        col("topic").alias("reply_topic"),
        "seq",
        "ts",
        "record_key",
        col("payload").cast("string").alias("body"),
    )


def build_routed_records(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Encode accepted trades as JSON records with a null key, routed to their company's topic."""
    destinations = instruments.select("symbol", topic_name("company").alias("topic"))
    return lookup_join(trades.drop("topic"), destinations, "symbol").select(
        "seq",
        "ts",
        "topic",
        lit(None).cast("string").alias("record_key"),
        encode_trade().alias("payload"),
    )


def compute_destination_totals(routed: DataFrame) -> DataFrame:
    """Compute totals per destination topic using only :func:`build_routed_records` output."""
    return (
        decode_trade(routed)
        .groupBy(col("topic").alias("destination"))
        .agg(
            count("*").alias("trade_count"),
            count_distinct("code").alias("instrument_count"),
            F.sum("volume").alias("volume"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def find_retried_submissions(requests: DataFrame) -> DataFrame:
    """Return correlation keys with multiple attempts in the deduplicated, accepted ``requests``.

    The receiver routes a retry like any other request, so each of these reached a company more
    than once. ``extra_volume`` is the total volume of all attempts after the first.
    """
    return (
        requests.groupBy(*CORRELATION_KEY)
        .agg(
            count("*").alias("attempts"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            expr("sum(volume) - min_by(volume, seq)").alias("extra_volume"),
        )
        .filter("attempts > 1")
    )


def build_acknowledgements(requests: DataFrame) -> DataFrame:
    """Build a reply record for each accepted request, reusing its ``seq``, timestamp and key."""
    body_prefix_sql = "concat('Submitted: Trade{symbol=', code, ', volume=', string(volume), ', price=')"
    body = concat(expr(body_prefix_sql), shortest_decimal("price"), lit("}"))
    return requests.select(
        "seq",
        "ts",
        col("reply_topic").alias("topic"),
        "record_key",
        body.cast("binary").alias("payload"),
        make_headers({topics.CORRELATION_HEADER: "correlation_id"}).alias("headers"),
    )


def stage_requests_and_replies(
    trade_log: DataFrame, reply_log: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated requests and replies from two stored logs, without payloads.

    Both are staged, so the wide logs are scanned and their headers parsed only once.
    """
    columns = [*CORRELATION_KEY, "seq", "ts"]
    requests, replies = run_in_parallel(
        trade_log.sparkSession,
        lambda: stage(extract_requests(trade_log).select(*columns).distinct()),
        lambda: stage(extract_replies(reply_log).select(*columns).distinct()),
    )
    return requests, replies


def match_replies(
    requests: DataFrame,
    replies: DataFrame,
    timeout_seconds: int = DEFAULT_TIMEOUT_SECONDS,
    packed: bool = False,
) -> DataFrame:
    """Add each request's ``status``, its ``reply`` as a struct, and ``latency_ms``.

    A request matches the earliest reply between its timestamp and its timeout, inclusive, and times
    out if there is none. Retries are matched independently and may share a reply.
    Set ``packed`` if the replies include their body, to shuffle them as compressed blocks.
    """
    replies_with_id = replies.filter("correlation_id IS NOT NULL")
    latency_micros = "(unix_micros(reply.ts) - unix_micros(ts))"
    within_timeout = f"{latency_micros} <= {timeout_seconds * MICROS_PER_SECOND}"
    matched = as_of(
        requests, replies_with_id, CORRELATION_KEY, "reply", forward=True, packed=packed
    )
    return matched.withColumns(
        {
            "status": expr(f"if({within_timeout}, 'replied', 'timed_out')"),
            "latency_ms": expr(
                f"if({within_timeout}, {latency_micros} DIV 1000, NULL)"
            ),
            "reply": expr(f"if({within_timeout}, reply, NULL)"),
        }
    )


def audit_replies(
    requests: DataFrame,
    replies: DataFrame,
    timeout_seconds: int = DEFAULT_TIMEOUT_SECONDS,
) -> DataFrame:
    """Classify each reply as ``no_id``, ``foreign``, ``used``, ``duplicate`` or ``untimely``.

    A reply matched to any request is also matched to the latest preceding request. It is therefore
    ``used`` if it is the first reply since that request and arrives within the timeout.
    """
    columns = [*CORRELATION_KEY, "seq", "unix_micros(ts) AS micros"]
    request_events = requests.selectExpr(
        *columns, "0 AS is_reply", "unix_micros(ts) AS asked"
    )
    reply_events = replies.filter("correlation_id IS NOT NULL").selectExpr(
        *columns, "1 AS is_reply", "unix_micros(ts) AS answered"
    )
    order_cols = ["micros", "is_reply", "seq"]
    events = request_events.unionByName(reply_events, allowMissingColumns=True)
    timeline = assign_slices(events, order_cols, CORRELATION_KEY)
    lookback_aggs = {
        "last_asked": Max("asked"),
        "last_answered": Max("answered", exclusive=True),
    }
    lookahead_aggs = {"next_asked": Min("asked")}
    enriched = with_sliced_running_aggregates(
        timeline, CORRELATION_KEY, order_cols, lookback_aggs
    )
    enriched = with_sliced_running_aggregates(
        enriched,
        CORRELATION_KEY,
        order_cols,
        lookahead_aggs,
        backward=True,
        digest=timeline,
    )

    verdict_sql = f"""
        CASE WHEN last_asked IS NULL AND next_asked IS NULL THEN 'foreign'
             WHEN micros - last_asked <= {timeout_seconds * MICROS_PER_SECOND}
             THEN if(last_answered >= last_asked, 'duplicate', 'used')
             ELSE 'untimely' END"""
    output_cols = ["reply_topic AS topic", "seq", "correlation_id"]
    replies_with_id = enriched.filter("is_reply = 1").selectExpr(
        *output_cols, f"{verdict_sql} AS verdict"
    )
    replies_without_id = replies.filter("correlation_id IS NULL").selectExpr(
        *output_cols, "'no_id' AS verdict"
    )
    return replies_with_id.unionByName(replies_without_id)
