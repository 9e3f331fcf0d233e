"""Rebuild logs and summaries from stored history. A rerun overwrites the previous result."""

from functools import reduce

from pyspark.sql import DataFrame

from marketflow import topics
from marketflow.market import Market
from marketflow.operators import boards, metrics, records, sketches, submissions
from marketflow.operators.capitalisation import cap_changelog, union_cap_events
from marketflow.operators.indexes import level_series
from marketflow.operators.worth import (
    compute_running_metrics,
    stage_summaries_and_closes,
)
from marketflow.plans.parallel import run_in_parallel
from marketflow.plans.slicing import ensure_global_slices, assign_slices
from marketflow.sources.logs import LogSnapshot
from marketflow.sources.tables import VersionedTable


def backfill_metrics(market: Market, output: str) -> DataFrame:
    """Backfill every record of all six metric logs from the stored trades and share counts.

    Logs are written to ``output/trades`` (worth, high, low and total), ``output/caps`` and
    ``output/indexes``, each partitioned by topic. All three reuse the same trade slices and one
    small table of partial aggregates per slice and symbol.
    """
    trades_df = ensure_global_slices(market.trades)
    members_df = market.members
    summaries_df, closes_df = stage_summaries_and_closes(trades_df)

    def write_metric_log(name: str, metrics_df: DataFrame) -> DataFrame:
        snapshot = LogSnapshot(market.spark, f"{output}/{name}")
        snapshot.replace(records.encode_metric_records(metrics_df))
        return snapshot.read()

    def backfill_trade_metrics() -> DataFrame:
        running_df, _ = compute_running_metrics(
            trades_df, compounded=False, summaries=summaries_df
        )
        return write_metric_log(
            "trades",
            metrics.trade_metrics(running_df, {topics.TOTAL_WORTH: "total_worth"}),
        )

    def backfill_index_metrics() -> DataFrame:
        levels_df = level_series(trades_df, members_df, closes_df)
        return write_metric_log("indexes", metrics.index_metrics(levels_df, members_df))

    def backfill_cap_metrics() -> DataFrame:
        updates_df = assign_slices(market.read("share_updates"), ["seq"], ["symbol"])
        changelog_df = cap_changelog(
            union_cap_events(trades_df, updates_df),
            digest=union_cap_events(closes_df, updates_df),
        )
        return write_metric_log(
            "caps", metrics.cap_metrics(changelog_df, market.instruments)
        )

    log_dfs = run_in_parallel(
        market.spark,
        backfill_trade_metrics,
        backfill_index_metrics,
        backfill_cap_metrics,
    )
    return reduce(DataFrame.unionByName, log_dfs)


def compact_metric_log(market: Market, output: str) -> DataFrame:
    """Write a compacted copy of the metric logs with only the latest record per topic and key."""
    snapshot = LogSnapshot(market.spark, f"{output}/log")
    snapshot.replace(
        records.encode_metric_records(boards.latest_by_key(market.read("metric_log")))
    )
    return snapshot.read()


def summarise_requests(market: Market, output: str) -> DataFrame:
    """Store a sketch of correlation ids per reply topic and date, and estimate distinct counts."""
    table = VersionedTable(market.spark, f"{output}/table", sketches.ID_SKETCH_COLUMNS)
    table.replace(
        sketches.build_request_id_sketches(
            submissions.extract_requests(market.read("trade_log"))
        )
    )
    return sketches.estimate_distinct_requests(table.read())
