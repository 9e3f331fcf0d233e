"""Tests for the CLI and for reading from and writing to a Kafka broker."""

from unittest import mock

import pytest
from pyspark.sql import DataFrameReader

from marketflow import Market, cli
from marketflow.sources import broker
from marketflow.streaming.forward import forward_log
from tests.support.compare import assert_tables_equal, run_expected_sql
from tests.support.markets import timestamp_at

KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp,"
    " headers array<struct<key: string, value: binary>>"
)


@pytest.mark.parametrize(
    "command", [*cli.BATCH_JOBS, *cli.STREAM_JOBS, "forward", "query", ""]
)
def test_every_command_has_help(capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(f"{command} --help".split())
    assert exc_info.value.code == 0
    assert capsys.readouterr().out.startswith(f"usage: marketflow {command}")


def test_job_output_is_readable_by_downstream_job(spark, awkward_tables, tmp_path):
    cli.main(
        f"publish-trades --input {awkward_tables} --output {tmp_path}/a --topic mine".split()
    )
    cli.main(
        f"""trade-archive --input {awkward_tables} --table trade_log={tmp_path}/a/log/log=mine
        --output {tmp_path}/b --progress {tmp_path}/progress""".split()
    )
    trades = Market(spark, awkward_tables).trades
    archive = spark.read.parquet(f"{tmp_path}/b/archive")
    assert_tables_equal(archive.select(*trades.columns), trades.toArrow())


def test_query_writes_result_and_rejects_existing_output_path(
    spark, awkward_tables, tmp_path
):
    command = f"query max_drawdown --input {awkward_tables} --output {tmp_path}/result".split()
    cli.main(command)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        cli.main(command)
    assert_tables_equal(
        spark.read.parquet(f"{tmp_path}/result"),
        run_expected_sql(awkward_tables, "max_drawdown"),
    )


def test_show_prints_current_table(spark, awkward_tables, tmp_path, capsys):
    path_args = f"--input {awkward_tables} --output {tmp_path}/out --progress {tmp_path}/progress"
    cli.main(f"symbol-stats {path_args}".split())
    cli.main(["show", f"{tmp_path}/out/table"])
    assert "|.CED.B" in capsys.readouterr().out


def test_stream_rejects_missing_input_path(spark, tmp_path):
    path_args = f"--input {tmp_path}/nothing --output {tmp_path}/out --progress {tmp_path}/progress"
    with pytest.raises(FileNotFoundError, match="no metric_log"):
        cli.main(f"index-board {path_args}".split())


def test_rejects_unknown_table_name(capsys):
    with pytest.raises(SystemExit):
        cli.main("publish-trades --input a --output b --table trade=c".split())
    assert "trade_log" in capsys.readouterr().err


def test_broker_url_is_read_with_kafka_connector(spark):
    rows = [
        (b"ASH", None, "t-a", partition, 7, timestamp_at(1), None)
        for partition in (0, 1)
    ]
    # The host names are placeholders.
    broker_url = "kafka://one:9092,two:9092/t-a,t-b?partitions=2&minPartitions=50"
    market = Market(spark, "unused", {"shares_log": broker_url})
    envelopes = spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA)
    with mock.patch.object(
        DataFrameReader, "load", return_value=envelopes
    ) as mock_load:
        records = market.read("shares_log")
    assert_tables_equal(
        records,
        [(14, timestamp_at(1), "ASH", None), (15, timestamp_at(1), "ASH", None)],
    )
    assert mock_load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "t-a,t-b",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "minPartitions": "50",
    }


def test_envelope_conversion_round_trips(spark):
    envelopes = spark.createDataFrame(
        [(b"ASH", b"{}", "t", 0, 7, timestamp_at(1), [("id", b"a")])],
        KAFKA_RECORD_SCHEMA,
    )
    records = broker.from_envelope(envelopes)
    assert_tables_equal(
        records.drop("headers"), [(7, timestamp_at(1), "t", "ASH", b"{}")]
    )
    assert broker.to_envelope(records).collect() == [
        ("t", b"ASH", b"{}", [("id", b"a")])
    ]


def test_from_envelope_rejects_more_partitions_than_configured(spark):
    envelopes = spark.createDataFrame(
        [(None, None, "t", 1, 7, timestamp_at(1), None)], KAFKA_RECORD_SCHEMA
    )
    with pytest.raises(Exception, match="more partitions than 1"):
        broker.from_envelope(envelopes).collect()


def test_forward_log_sends_new_records_in_per_key_order(spark, market_of, tmp_path):
    sink = {"path": f"{tmp_path}/sent"}
    for seqs in ([3, 1, 2], []):
        market = market_of(
            metric_log=[(n, timestamp_at(0), "t", "ASH", bytes([n])) for n in seqs]
        )
        log_path = market.location("metric_log")
        query = forward_log(
            spark, log_path, f"{tmp_path}/progress", sink, sink_format="parquet"
        )
        query.awaitTermination()
    sent = spark.read.parquet(sink["path"]).collect()
    assert [row.value for row in sent] == [b"\1", b"\2", b"\3"]
