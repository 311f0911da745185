"""The event topic: message encoding and the Kafka sink and source.

Messages are keyed by user_id and carry a JSON object with all fifteen event
fields, NULLs written out as JSON null so that consumers see every key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.sources.schemas import EVENT_FIELDS


def encode_events(raw: DataFrame) -> DataFrame:
    """Typed raw events -> (key, value) topic messages with explicit JSON nulls."""
    value = F.to_json(F.struct(*[F.col(c) for c in EVENT_FIELDS]), {"ignoreNullFields": "false"})
    return raw.select(F.col("user_id").cast("string").alias("key"), value.alias("value"))


def publish_events(raw: DataFrame, write: Callable[[DataFrame], None]) -> None:
    """Encode typed raw events and hand the messages to ``write``, for example :func:`write_topic` with its topic bound."""
    write(encode_events(raw))


def write_topic(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish (key, value) messages to a Kafka topic.

    Needs the spark-sql-kafka package on the classpath.
    """
    (
        messages.write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """The topic as a stream in the landing layout (needs spark-sql-kafka).

    ``offset`` is unique only within a partition, so the arrival sequence
    combines partition (below 2**20) and offset.
    """
    src = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
    return src.select(
        (F.col("offset") * F.lit(1 << 20) + F.col("partition")).alias("arrival_seq"),
        F.col("partition").alias("topic_partition"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("published_at"),
    )
