"""Tests for the Kafka source that do not require a broker."""

import json

from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from tests.support import T0, make_connection, to_utc_datetime
from wireloom.settings import DEFAULT_JOBS
from wireloom.sources.feeds import (
    ALERT,
    TRAFFIC,
    BatchLimit,
    KafkaSource,
    PartitionBounds,
    Subscription,
)
from wireloom.streaming.netflow import PROTOCOL_MINUTES, ProtocolMinutesJob
from wireloom.streaming.runner import RunningJob, get_next_offsets

BROKERS = "broker.example:9092"


def test_reader_options_include_topics_group_and_batch_limit():
    subscription = Subscription(
        TRAFFIC, ["xdr", "xdrHttp"], "netflow", BatchLimit(24_000)
    )
    source = KafkaSource(BROKERS, options={"kafka.security.protocol": "SSL"})
    assert source.reader_options(subscription, []) == {
        "kafka.bootstrap.servers": BROKERS,
        "kafka.security.protocol": "SSL",
        "subscribe": "xdr,xdrHttp",
        "groupIdPrefix": "netflow",
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": "24000",
    }
    assert source.client_settings()["security.protocol"] == "SSL"


def listing(**counts):
    return [
        PartitionBounds(topic, n, 0, 99, 99)
        for topic in counts
        for n in range(counts[topic])
    ]


def test_starting_offsets_default_to_earliest_and_omit_unlisted_partitions():
    saved_offsets = {"xdr": {"1": 70, "9": 1}, "waf-alert": {"0": 5}}
    subscription = Subscription(
        TRAFFIC, ["xdr", "xdrFile"], start_offsets=saved_offsets
    )
    options = KafkaSource(BROKERS).reader_options(
        subscription, listing(xdr=2, xdrFile=1)
    )
    starting_offsets = json.loads(options["startingOffsets"])
    assert starting_offsets == {"xdr": {"0": -2, "1": 70}, "xdrFile": {"0": -2}}


def test_alert_batch_limit_scales_with_partition_count():
    subscription = Subscription(ALERT, ["alerts"], cap=DEFAULT_JOBS["IDS"].cap)
    options = KafkaSource(BROKERS).reader_options(subscription, listing(alerts=6))
    assert options["maxOffsetsPerTrigger"] == "3000"


def test_job_reads_rows_with_kafka_connector_schema(spark, store):
    value = json.dumps(make_connection()).encode()
    timestamp = to_utc_datetime(T0)

    class SingleMessageReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            return self.readBetweenOffsets(start, {"next": 1}), {"next": 1}

        def readBetweenOffsets(self, start, end):
            return iter(
                [(None, value, "xdr", 3, 7, timestamp)][start["next"] : end["next"]]
            )

    class StandIn(DataSource):
        def schema(self):
            return """key binary, value binary, topic string, partition int, offset bigint,
                timestamp timestamp"""

        def simpleStreamReader(self, schema):
            return SingleMessageReader()

    spark.dataSource.register(StandIn)
    source = KafkaSource(BROKERS, connector="StandIn")
    RunningJob(
        ProtocolMinutesJob(), source, store, batch_seconds=1, stop_after=1
    ).wait()
    assert store.read(PROTOCOL_MINUTES).collect() == [(T0, "tcp", 10, 20, 1)]
    assert get_next_offsets(store) == {"xdr": {"3": 8}}
