"""Tests for how the Kafka source and sink configure Spark. No broker is used; names are fake."""

from unittest.mock import MagicMock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import StructType

from scorewire.cli.main import build_parser, main
from scorewire.cli.options import call_with_options
from scorewire.records.pairs import PAIR_ID_COLUMNS, serialize_pairs
from scorewire.sources.topics import MESSAGE_SCHEMA, KafkaTopic, from_kafka_records
from scorewire.streaming.sinks import KafkaSink
from scorewire.streaming.totals import read_year_totals
from tests.compare import assert_rows
from tests.inputs import (
    START_TIME,
    Archive,
    b64,
    delete_last_commit,
    make_profile_message,
)

KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "timestampType int"
)
KAFKA_HEADERS_SCHEMA = "headers array<struct<key: string, value: binary>>"


def test_kafka_records_are_mapped_to_message_schema(spark):
    records_df = spark.createDataFrame(
        [(b"k", b"v", "scores", 3, 2**40, START_TIME, 1)], KAFKA_RECORD_SCHEMA
    )
    messages_df = from_kafka_records(records_df)
    assert messages_df.schema == StructType.fromDDL(MESSAGE_SCHEMA)
    assert_rows(messages_df, [(2**40, 3, "scores", b"k", b"v", START_TIME, 1)])


def test_topic_is_read_from_earliest_offset(spark):
    session = MagicMock()
    KafkaTopic("broker.example:9092", "scores", max_batch_messages=500).stream(session)
    session.readStream.format.assert_called_once_with("kafka")
    options = session.readStream.format.return_value.options
    assert options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "scores",
        "startingOffsets": "earliest",
    }
    options.return_value.option.assert_called_once_with("maxOffsetsPerTrigger", 500)


def test_sink_sets_broker_and_topic_options():
    writer = MagicMock()
    KafkaSink("broker.example:9092", "joined", {"kafka.acks": "all"}).start(writer)
    assert writer.start.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.example:9092",
        "topic": "joined",
        "kafka.acks": "all",
    }


def test_rows_without_value_column_are_published_as_json(spark):
    sink = KafkaSink("broker.example:9092", "joined")
    df = spark.createDataFrame([("ann", "1950")], "email string, birthYear string")
    assert_rows(sink.prepare(df), [('{"email":"ann","birthYear":"1950"}',)])
    assert_rows(sink.prepare(df.toDF("key", "value")), [("ann", "1950")])


def test_extra_columns_are_published_as_headers(spark):
    df = spark.createDataFrame(
        [(7, "ann", "{}")], "risk_offset int, key string, value string"
    )
    prepared_df = KafkaSink("broker.example:9092", "joined").prepare(df)
    assert_rows(prepared_df, [("ann", "{}", [("risk_offset", b"7")])])


@pytest.mark.parametrize(
    ("job", "key"),
    [("risk_kafka_payload", "ann"), ("cdc_republish", b64("Customer")), (None, "ann")],
)
def test_backfills_and_alerts_publish_to_topic(spark, tmp_path, monkeypatch, job, key):
    writes = []
    archive = (
        Archive()
        .reading("ann", -6.0)
        .change(make_profile_message("ann", "1950"))
        .write(tmp_path)
    )

    def fake_save(writer: DataFrameWriter, **options: str) -> None:
        df = writer._df
        writes.append((options["format"], options["topic"], df.columns, df.first().key))

    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    alerts_command = (
        f"stream risk_alerts --risk-topic {archive}/risk_topic.parquet --until-end"
    )
    command = (
        f"run {job} --archive {archive}"
        if job
        else f"{alerts_command} --checkpoint {tmp_path}/c"
    )
    main(
        f"--log-level ERROR {command} --output-brokers out.example:9092 --output-topic t".split()
    )
    assert writes == [("kafka", "t", ["key", "value"], key)]


def test_joined_topic_is_consumed_with_batch_size_limit(spark):
    session = MagicMock()
    args = build_parser().parse_args(
        "stream birth_year_totals --brokers in.example:9092 --joined-topic joined "
        "--table-path /shared/totals --checkpoint /shared/c --max-batch-messages 9".split()
    )
    call_with_options(lambda published: None, session, args)
    reader = session.readStream.format.return_value.options.return_value
    reader.option.assert_called_once_with("maxOffsetsPerTrigger", 9)


def test_year_totals_deduplicate_redelivered_records(spark, tmp_path, monkeypatch):
    topic_path = str(tmp_path / "topic")
    schema = f"{KAFKA_RECORD_SCHEMA}, {KAFKA_HEADERS_SCHEMA}"

    def read_parquet_stream(source: KafkaTopic, session):
        assert source.options()["includeHeaders"] == "true"
        return session.readStream.schema(schema).parquet(topic_path)

    monkeypatch.setattr(KafkaTopic, "records", read_parquet_stream)
    pair_ids = [(1, 11, 0, 0), (11, 1, 0, 0), (1, 11, 0, 1)]
    pairs_df = spark.createDataFrame(
        [(*pair_id, "ann", "2.0", "ann", "1950") for pair_id in pair_ids],
        [*PAIR_ID_COLUMNS, "customer", "score", "email", "birthYear"],
    )
    published = (
        KafkaSink("in.example:9092", "joined")
        .prepare(serialize_pairs(pairs_df))
        .collect()
    )
    first, second, third = (record.headers for record in published)
    incomplete_headers = [None, None, first[:1], first[:1]]
    deliveries = [
        ([first, second, first], 2),
        ([second, third, first], 3),
        (incomplete_headers, 7),
    ]
    for partition, (batch_headers, total) in enumerate(deliveries):
        records = [
            (
                b"ann",
                published[0].value.encode(),
                "joined",
                partition,
                offset,
                START_TIME,
                1,
                headers,
            )
            for offset, headers in enumerate(batch_headers)
        ]
        spark.createDataFrame(records, schema).write.parquet(topic_path, mode="append")
        delete_last_commit(tmp_path / "c")
        main(
            "--log-level ERROR stream birth_year_totals --brokers in.example:9092 --until-end "
            f"--joined-topic joined --table-path {tmp_path}/t --checkpoint {tmp_path}/c".split()
        )
        assert_rows(
            read_year_totals(spark, f"{tmp_path}/t"), [("1950", total, total, 2.0)]
        )


def test_topic_can_be_read_from_starting_timestamp():
    options = KafkaTopic("broker.example:9092", "scores").since(START_TIME).options()
    assert options["startingTimestamp"] == "1709510400000"


def test_brokers_and_topics_are_parsed_from_cli_arguments():
    args = build_parser().parse_args(
        "stream risk_join --brokers in.example:9092 --risk-topic scores --change-topic changes "
        "--output-brokers out.example:9092 --output-topic joined --checkpoint /shared/join "
        "--kafka-option kafka.security.protocol=SSL".split()
    )
    ssl_options = {"kafka.security.protocol": "SSL"}
    endpoints = call_with_options(
        lambda risk_topic, change_topic, sink: (risk_topic, change_topic, sink),
        None,
        args,
    )
    assert endpoints == (
        KafkaTopic("in.example:9092", "scores", None, ssl_options),
        KafkaTopic("in.example:9092", "changes", None, ssl_options),
        KafkaSink("out.example:9092", "joined", ssl_options),
    )
