"""Message sources for jobs: a Kafka cluster, or Parquet files that emulate one.

There are two feeds, ``traffic`` and ``alert``. Every source returns the columns of
:data:`~wireloom.sources.tables.MESSAGE_SCHEMA`, so jobs are independent of the source type.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from wireloom.sources.tables import MESSAGE_SCHEMA, stream_parquet, table_path

TRAFFIC = "traffic"
ALERT = "alert"
FEED_TOPICS = {
    TRAFFIC: ("xdr", "xdrHttp", "xdrFile", "xdr-ssl"),
    ALERT: ("ids-alert", "vds-alert", "waf-alert"),
}

# Start offsets by topic and partition ID (a string, since it is stored as a JSON key).
Offsets = dict[str, dict[str, int]]
_EARLIEST = -2
_BYTES_DESERIALIZER = "org.apache.kafka.common.serialization.ByteArrayDeserializer"


@dataclass(frozen=True)
class BatchLimit:
    """The maximum number of messages in a batch, either per partition or in total."""

    messages: int
    per_partition: bool = False

    def __post_init__(self) -> None:
        if self.messages < 1:
            raise ValueError("an intake cap must allow at least one message")

    def admits(self, partition_counts: Sequence[int]) -> bool:
        message_count = (
            max(partition_counts, default=0)
            if self.per_partition
            else sum(partition_counts)
        )
        return message_count <= self.messages


class PartitionBounds(NamedTuple):
    """A partition's offset range and message count. ``end_offset`` is exclusive."""

    topic: str
    msg_partition: int
    first_offset: int
    end_offset: int
    messages: int


def start_offset_filter(offsets: Offsets) -> Column:
    """Build a predicate for messages at or after their partition's start offset, if it has one.

    Uses simple comparisons so that Parquet predicate pushdown can skip earlier row groups.
    """
    predicate = lit(True)
    for topic, partition_offsets in offsets.items():
        conditions = (
            f"(msg_partition != {partition_id} OR msg_offset >= {offset}L)"
            for partition_id, offset in partition_offsets.items()
        )
        predicate &= (col("topic") != topic) | expr(" AND ".join(conditions) or "true")
    return predicate


@dataclass(frozen=True)
class Subscription:
    """A job's subscription to one feed. Empty ``topics`` selects all of the feed's topics.

    Partitions without a start offset are read from the earliest offset.
    """

    feed: str
    topics: Sequence[str] = ()
    group: str = "wireloom"
    cap: BatchLimit | None = None
    start_offsets: Offsets = field(default_factory=dict)

    def covers(self) -> Column:
        """Build a predicate for stored messages that match the subscription."""
        topic_filter = col("topic").isin(*self.topics) if self.topics else lit(True)
        return topic_filter & start_offset_filter(self.start_offsets)


class MessageSource(Protocol):
    def stream(self, spark: SparkSession, subscription: Subscription) -> DataFrame:
        """Stream the subscribed messages. The job splits micro-batches that exceed its limit."""

    def bounds(
        self, spark: SparkSession, subscription: Subscription
    ) -> list[PartitionBounds]:
        """Return each subscribed partition's bounds from its start offset; reads no payloads."""


@dataclass(frozen=True)
class FileSource:
    """Reads each feed from a Parquet file or an append-only directory."""

    paths: Mapping[str, str]

    @classmethod
    def of_tables(cls, data_dir: str) -> "FileSource":
        return cls(
            {feed: table_path(data_dir, f"{feed}_messages") for feed in FEED_TOPICS}
        )

    def stream(self, spark: SparkSession, subscription: Subscription) -> DataFrame:
        messages = stream_parquet(spark, self.paths[subscription.feed], MESSAGE_SCHEMA)
        return messages.where(subscription.covers())

    def retained(self, spark: SparkSession, subscription: Subscription) -> DataFrame:
        """Read the subscription's currently available messages as a batch DataFrame."""
        messages = spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.paths[subscription.feed]
        )
        return messages.where(subscription.covers())

    def bounds(
        self, spark: SparkSession, subscription: Subscription
    ) -> list[PartitionBounds]:
        partitions = self.retained(spark, subscription).groupBy(
            "topic", "msg_partition"
        )
        bounds_df = partitions.agg(
            F.min("msg_offset"), F.max("msg_offset") + 1, count("*")
        )
        return sorted(PartitionBounds(*row) for row in bounds_df.collect())


@dataclass(frozen=True)
class KafkaSource:
    """Reads messages from Kafka. Requires Spark's Kafka connector on the classpath.

    ``options``, such as security settings, are passed to the connector unchanged.
    """

    brokers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def stream(self, spark: SparkSession, subscription: Subscription) -> DataFrame:
        needs_bounds = subscription.cap or subscription.start_offsets
        partitions = self.bounds(spark, subscription) if needs_bounds else []
        # Without minPartitions, a single task would parse an entire hot partition.
        reader = spark.readStream.option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        options = self.reader_options(subscription, partitions)
        kafka_df = reader.options(**options).load(format=self.connector)
        return kafka_df.selectExpr(
            "`offset` AS msg_offset",
            "topic",
            "`partition` AS msg_partition",
            "`timestamp` AS arrived_at",
            "CAST(key AS string) AS msg_key",
            "CAST(value AS string) AS payload",
        )

    def bounds(
        self, spark: SparkSession, subscription: Subscription
    ) -> list[PartitionBounds]:
        """Fetch partition bounds from the brokers using the connector's bundled Kafka client."""
        kafka = spark.sparkContext._jvm.org.apache.kafka
        consumer = kafka.clients.consumer.KafkaConsumer(self.client_settings())
        try:
            partitions = [
                kafka.common.TopicPartition(topic, partition_info.partition())
                for topic in _subscribed_topics(subscription)
                for partition_info in consumer.partitionsFor(topic) or ()
            ]
            beginning_offsets = consumer.beginningOffsets(partitions)
            end_offsets = consumer.endOffsets(partitions)
        finally:
            consumer.close()
        partition_bounds = []
        for partition in partitions:
            topic, partition_id, end = (
                partition.topic(),
                partition.partition(),
                end_offsets[partition],
            )
            requested_start = subscription.start_offsets.get(topic, {}).get(
                str(partition_id), 0
            )
            start = min(max(beginning_offsets[partition], requested_start), end)
            partition_bounds.append(
                PartitionBounds(topic, partition_id, start, end, end - start)
            )
        return sorted(partition_bounds)

    def client_settings(self) -> dict[str, str]:
        return {
            "bootstrap.servers": self.brokers,
            "key.deserializer": _BYTES_DESERIALIZER,
            "value.deserializer": _BYTES_DESERIALIZER,
            "allow.auto.create.topics": "false",
        } | {
            name.removeprefix("kafka."): value
            for name, value in self.options.items()
            if name.startswith("kafka.")
        }

    def reader_options(
        self, subscription: Subscription, partitions: Sequence[PartitionBounds]
    ) -> dict[str, str]:
        """Build the reader options. Spark requires start offsets for all ``partitions`` or none."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": ",".join(_subscribed_topics(subscription)),
            "groupIdPrefix": subscription.group,
            "startingOffsets": "earliest",
            # Fail if unread messages expire. On restart, the job records the skipped offsets.
            "failOnDataLoss": "true",
        }
        if subscription.start_offsets:
            starting_offsets: Offsets = {}
            for topic, partition_id, *_ in partitions:
                requested_offsets = subscription.start_offsets.get(topic, {})
                starting_offsets.setdefault(topic, {})[str(partition_id)] = (
                    requested_offsets.get(str(partition_id), _EARLIEST)
                )
            options["startingOffsets"] = json.dumps(starting_offsets, sort_keys=True)
        if batch_limit := subscription.cap:
            multiplier = max(len(partitions), 1) if batch_limit.per_partition else 1
            options["maxOffsetsPerTrigger"] = str(batch_limit.messages * multiplier)
        return options | dict(self.options)


def _subscribed_topics(subscription: Subscription) -> Sequence[str]:
    return subscription.topics or FEED_TOPICS[subscription.feed]
