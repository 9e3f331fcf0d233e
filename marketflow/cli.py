"""Command-line interface: one subcommand per job, plus ``query`` for the predefined queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from marketflow.jobs import (
    backfill,
    daily_stats,
    feed_to_board,
    ingest,
    publish,
    repairs,
)
from marketflow.jobs.submissions import route_requests, submit_feed, submit_trades
from marketflow.market import Market
from marketflow.plans.staging import scratch_scope
from marketflow.queries import catalog
from marketflow.session import build_session
from marketflow.sources import schemas
from marketflow.sources.files import write_files
from marketflow.sources.tables import resolve_current_paths
from marketflow.streaming import (
    aggregator,
    archive,
    bars,
    boards,
    caps,
    indexes,
    submissions,
)
from marketflow.streaming.forward import LogForwarder, forward_log
from marketflow.streaming.publisher import FeedPublisher, FeedToIndexBoard

BATCH_JOBS = {
    "publish-trades": publish.publish_trades,
    "publish-shares": publish.publish_shares,
    "ingest-trade-feed": ingest.ingest_trade_feed,
    "ingest-trade-log": ingest.ingest_trade_log,
    "ingest-shares-log": ingest.ingest_shares_log,
    "ingest-metric-log": ingest.ingest_metric_log,
    "backfill-metrics": backfill.backfill_metrics,
    "compact-metric-log": backfill.compact_metric_log,
    "summarise-requests": backfill.summarise_requests,
    "route-requests": route_requests,
    "submit-trades": submit_trades,
    "submit-feed": submit_feed,
    "reconcile-metrics": repairs.reconcile_metrics,
    "replay-quarantine": repairs.replay_quarantine,
    "merge-daily-stats": daily_stats.merge_daily_stats,
    "feed-to-board": feed_to_board.feed_to_board,
}

STREAM_JOBS = {
    "feed-publisher": FeedPublisher,
    "feed-to-index-board": FeedToIndexBoard,
    "log-forwarder": LogForwarder,
    "trade-aggregator": aggregator.TradeAggregator,
    "per-trade-metrics": aggregator.PerTradeMetrics,
    "index-calculator": indexes.IndexCalculator,
    "feed-index-calculator": indexes.FeedIndexCalculator,
    "index-snapshot": indexes.IndexSnapshot,
    "symbol-board": boards.SymbolBoard,
    "index-board": boards.IndexBoard,
    "worth-report": boards.WorthReport,
    "latest-by-key": boards.LatestByKey,
    "feed-submitter": submissions.FeedSubmitter,
    "submission-receiver": submissions.SubmissionReceiver,
    "submission-client": submissions.SubmissionClient,
    "trade-archive": archive.TradeArchive,
    "symbol-stats": aggregator.LiveSymbolStats,
    "total-worth": aggregator.LiveTotalWorth,
    "extreme-alerts": aggregator.ExtremeAlerts,
    "market-cap": caps.LiveMarketCap,
    "cap-changelog": caps.LiveCapChangelog,
    "minute-bars": bars.MinuteBars,
    "sliding-leaders": bars.SlidingLeaders,
    "trading-bursts": bars.TradingBursts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("marketflow").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"marketflow {args.command}"
    )
    with scratch_scope():
        args.run(spark, args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, exposing each job's optional parameters as CLI options."""
    parser = argparse.ArgumentParser(
        "marketflow", description="Market-data analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    for name, job in BATCH_JOBS.items():
        _add_job_parser(subparsers, name, job).set_defaults(run=_run_batch_job)
    for name, job in STREAM_JOBS.items():
        job_parser = _add_job_parser(subparsers, name, job)
        job_parser.add_argument(
            "--files-per-batch", type=int, help="most input files per micro-batch"
        )
        _add_stream_options(job_parser)
        job_parser.set_defaults(run=_run_stream_job)

    forward_parser = subparsers.add_parser(
        "forward", help="Send a written log on to a Kafka broker."
    )
    forward_parser.add_argument("--log", required=True, help="folder of the log")
    forward_parser.add_argument(
        "--brokers", required=True, help="host:port[,host:port...]"
    )
    forward_parser.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="for the connector",
    )
    _add_stream_options(forward_parser)
    forward_parser.set_defaults(run=_run_forward)

    query_help = "\n".join(
        f"  {name:28}{_get_doc_summary(query)}" for name, query in catalog().items()
    )
    query_parser = subparsers.add_parser(
        "query",
        help="Run a ready-made query.",
        epilog=f"queries:\n{query_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument("name", choices=catalog(), metavar="NAME")
    query_parser.add_argument(
        "--input", required=True, help="folder of the <table>.parquet inputs"
    )
    query_parser.add_argument(
        "--output", help="new folder for the result; without it, print a preview"
    )
    query_parser.set_defaults(run=_run_query)

    show_parser = subparsers.add_parser(
        "show", help="Print the current rows of a table that a job keeps."
    )
    show_parser.add_argument("path", help="folder of the table")
    show_parser.add_argument("--format", choices=["parquet", "text"], default="parquet")
    show_parser.add_argument("--rows", type=int, default=20)
    show_parser.set_defaults(run=_run_show)
    return parser


def _add_job_parser(subparsers, name: str, job: Callable) -> argparse.ArgumentParser:
    job_parser = subparsers.add_parser(
        name, help=_get_doc_summary(job), description=inspect.getdoc(job)
    )
    job_parser.add_argument(
        "--input", required=True, help="folder of the <table>.parquet inputs"
    )
    job_parser.add_argument(
        "--table",
        action="append",
        default=[],
        type=_parse_table_location,
        metavar="NAME=LOCATION",
        help="take one input from another folder or a kafka:// address",
    )
    job_parser.add_argument(
        "--output", required=True, help="folder for all that the job writes"
    )
    for option, default in _get_job_options(job).items():
        kwargs_by_type = {tuple: {"nargs": "+"}, bool: {"action": "store_true"}}
        option_kwargs = kwargs_by_type.get(type(default), {"type": type(default)})
        flag = f"--{option.replace('_', '-')}"
        job_parser.add_argument(
            flag, default=default, help="default: %(default)s", **option_kwargs
        )
    job_parser.set_defaults(job=job)
    return job_parser


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--progress", required=True, help="folder for the stream's checkpoint"
    )
    parser.add_argument(
        "--interval",
        help="keep running at this pace, such as '10 seconds'; else catch up and end",
    )


def _parse_table_location(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if name not in schemas.TABLES or not location:
        raise argparse.ArgumentTypeError(
            f"expected one of {', '.join(schemas.TABLES)}=LOCATION"
        )
    return name, location


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")


def _get_job_options(job: Callable) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def _run_batch_job(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {name: getattr(args, name) for name in _get_job_options(args.job)}
    args.job(Market(spark, args.input, dict(args.table)), args.output, **options)


def _run_stream_job(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {name: getattr(args, name) for name in _get_job_options(args.job)}
    market = Market(spark, args.input, dict(args.table), args.files_per_batch)
    job = args.job(market, args.output, **options)
    if args.interval:
        job.start(args.progress, args.interval).awaitTermination()
    else:
        job.run(args.progress)


def _run_forward(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {"kafka.bootstrap.servers": args.brokers}
    options |= dict(option.split("=", 1) for option in args.option)
    forward_log(
        spark, args.log, args.progress, options, args.interval
    ).awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = catalog()[args.name](spark, args.input)
    if args.output:
        write_files(result_df, args.output)
    else:
        result_df.show(truncate=False)


def _run_show(spark: SparkSession, args: argparse.Namespace) -> None:
    spark.read.load(resolve_current_paths(spark, args.path), args.format).show(
        args.rows, truncate=False
    )
