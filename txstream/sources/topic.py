"""The sales topic as a source and a sink.

Online, the topic is Kafka: :func:`read_kafka_stream` subscribes from the
earliest offset and maps Kafka's columns to the message schema, and
:func:`publish_kafka` writes keyed messages. Offline, a landed message table
(one row per message, as ``sale_messages``) stands in for the topic:
:func:`read_log_stream` reads it in place as a stream. The order in which its
files come says nothing about arrival, and no job relies on it.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txstream.schema import MESSAGE_SCHEMA, SALES_TOPIC

_KAFKA_TO_MESSAGE = {
    "topic": "topic_name",
    "partition": "topic_partition",
    "offset": "msg_offset",
    "timestamp": "msg_time",
    "key": "msg_key",
    "value": "msg_value",
}


def kafka_messages(kafka_frame: DataFrame) -> DataFrame:
    """Kafka source columns renamed to the message schema."""
    return kafka_frame.select(*[F.col(k).alias(v) for k, v in _KAFKA_TO_MESSAGE.items()])


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = SALES_TOPIC,
    max_offsets_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """Subscribe to ``topic`` from the earliest offset (needs the Kafka connector)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    return kafka_messages(reader.load())


def publish_kafka(messages: DataFrame, bootstrap_servers: str, topic: str = SALES_TOPIC) -> None:
    """Write ``(msg_key, msg_value)`` rows to ``topic``; Kafka partitions by key."""
    (
        messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def publish_files(messages: DataFrame, path: str, topic: str = SALES_TOPIC, partitions: int = 12) -> None:
    """Append ``(msg_key, msg_value)`` rows to a file-backed topic folder.

    The key's hash picks one of ``partitions`` topic partitions, so that all
    versions of one transaction land in one partition, as with Kafka. Every task
    writes its own rows, so a topic partition can be written by many.
    """
    keyed = messages.select(
        F.lit(topic).alias("topic_name"),
        F.pmod(F.xxhash64("msg_key"), F.lit(partitions)).cast("int").alias("topic_partition"),
        "msg_key",
        "msg_value",
    )
    keyed.write.mode("append").partitionBy("topic_partition").parquet(path)


def append_log(messages: DataFrame, root: str) -> None:
    """Append landed messages to a replay log; every task writes its own file."""
    messages.select(*MESSAGE_SCHEMA.names).write.mode("append").parquet(root)


def read_log_stream(
    spark: SparkSession, root: str, max_bytes: int = 1 << 30, max_files: int | None = None
) -> DataFrame:
    """Read landed messages, a Parquet file or folder, as a stream in batches of about ``max_bytes``.

    ``max_files`` bounds a batch by its number of files instead.
    """
    limit = ("maxFilesPerTrigger", str(max_files)) if max_files else ("maxBytesPerTrigger", str(max_bytes))
    stream = spark.readStream.schema(MESSAGE_SCHEMA).option(*limit).option("maxFileAge", "3650d")
    # A file stream takes a folder or a pattern; this pattern matches just ``root``, which may be one file.
    root = root.rstrip("/")
    return stream.parquet(f"{root[:-1]}[{root[-1]}]").select(*MESSAGE_SCHEMA.names)
