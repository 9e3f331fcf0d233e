"""Tests that jobs sensitive to record order do not depend on file arrival order."""

import pyarrow.compute as pc
import pytest

from marketflow import Market, topics
from marketflow.operators.boards import latest_by_key
from marketflow.streaming import aggregator, caps, indexes
from tests.support import markets
from tests.support.ahead import prefetch_results
from tests.support.compare import assert_tables_equal, run_expected_sql

JOBS = {
    "stream_total_worth": aggregator.LiveTotalWorth,
    "stream_new_extremes": aggregator.ExtremeAlerts,
    "per_trade_metrics_job": aggregator.PerTradeMetrics,
    "index_calculator_job": indexes.IndexCalculator,
    "stream_index_levels": indexes.FeedIndexCalculator,
    "stream_market_cap_changelog": caps.LiveCapChangelog,
}


@pytest.fixture(scope="module")
def disordered_jobs(request, spark, awkward_rows, tmp_path_factory):
    """Feed each job the first half of the records, then the rest out of order over two restarts."""
    base_dir = tmp_path_factory.mktemp("disorder")
    first_half, second_half = markets.deliveries(awkward_rows, 2, in_order=True)
    batches = markets.deliveries(first_half, 2, in_order=False)
    batches += markets.deliveries(second_half, 4, in_order=False)

    def run_job(name: str):
        input_dir = markets.write_tables(base_dir / name / "input", markets.DIMENSIONS)
        for batch_pair in zip(batches[::2], batches[1::2]):
            for batch in batch_pair:
                markets.write_tables(input_dir, batch)
            job = JOBS[name](
                Market(spark, input_dir, files_per_batch=1), f"{base_dir}/{name}/out"
            )
            job.catch_up(f"{base_dir}/{name}/progress")
        return job

    yield from prefetch_results(request, run_job, "name")


@pytest.mark.parametrize("name", list(JOBS)[:-1])
def test_late_records_are_reordered(disordered_jobs, awkward_tables, name):
    assert_tables_equal(
        disordered_jobs[(name,)].result().result(),
        run_expected_sql(awkward_tables, name),
    )


@pytest.mark.parametrize(
    ("name", "topic"),
    [
        ("stream_market_cap_changelog", topics.MARKET_CAP),
        ("per_trade_metrics_job", topics.WORTH),
    ],
)
def test_latest_log_value_per_key_matches_expected(
    disordered_jobs, awkward_tables, name, topic
):
    log_df = disordered_jobs[(name,)].result().log.read()
    latest_df = latest_by_key(log_df.filter(log_df.topic == topic)).filter(
        "metric_value IS NOT NULL"
    )
    expected = run_expected_sql(awkward_tables, "trade_aggregator_job")
    assert_tables_equal(
        latest_df.drop("seq", "ts"), expected.filter(pc.field("topic") == topic)
    )
