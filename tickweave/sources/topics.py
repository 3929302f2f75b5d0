"""Message topics backed by Kafka or UTF-8 text files. Kafka requires Spark's ``spark-sql-kafka`` package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

MAX_BATCH_RECORDS = 20_000_000


def write_lines(messages: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with one ``payload`` per line and read the messages back."""
    messages.select("payload").write.mode("overwrite").text(path)
    return messages.sparkSession.read.text(path).toDF("payload")


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, keyed by symbol so duplicate ticks stay ordered within one partition."""
    return messages.select(
        col("symbol").cast("binary").alias("key"),
        col("payload").cast("binary").alias("value"),
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages.

    Offsets are unique only within a partition, so ``arrival`` also includes the timestamp and partition.
    """
    return records.select(
        col("offset").alias("message_id"),
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("payload"),
        struct("timestamp", "partition", "offset").alias("arrival"),
    )


def write_topic(messages: DataFrame, servers: str, topic: str) -> None:
    """Send messages to a Kafka topic."""
    to_kafka_records(messages).write.format("kafka").option(
        "kafka.bootstrap.servers", servers
    ).option("topic", topic).save()


def stream_topic(
    spark: SparkSession, servers: str, topic: str, max_records: int = MAX_BATCH_RECORDS
) -> DataFrame:
    """Stream a Kafka topic from the earliest offsets, with at most ``max_records`` messages per micro-batch."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    return from_kafka_records(
        spark.readStream.format("kafka")
        .options(maxOffsetsPerTrigger=max_records, **options)
        .load()
    )
