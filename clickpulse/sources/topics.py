"""Topic records in and out.

Records have the columns ``topic, topic_partition, record_offset,
received_at, value``.  Offline they come from Parquet files of that shape
(a file stream for the streaming jobs); on a cluster the same code reads
Kafka, whose ``topic, partition, offset, timestamp, value`` columns are
renamed to match.  Publishing writes one JSON message per event to its
topic, or, offline, one folder per topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("record_offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)


def kafka_subscribe_pattern(prefix: str = "events") -> str:
    """Java regex for the topics ``prefix`` (literal), a dot, then anything."""
    return "\\Q" + prefix + "\\E\\..*"


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        "topic",
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("received_at"),
        "value",
    )


def stream_source(
    spark: SparkSession,
    path: str | None = None,
    prefix: str = "events",
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    kafka_servers: str | None = None,
    max_records_per_trigger: int = 10_000_000,
) -> DataFrame:
    """Streaming records of every topic matching ``prefix``.

    With ``kafka_servers`` it subscribes by pattern (starting from the
    earliest offsets, so a new checkpoint does not skip the backlog), at most
    ``max_records_per_trigger`` records in one batch;
    otherwise it streams Parquet record files arriving in ``path``.
    """
    if kafka_servers:
        raw = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("subscribePattern", kafka_subscribe_pattern(prefix))
            .option("startingOffsets", "earliest")
            .option("maxOffsetsPerTrigger", max_records_per_trigger)
            .load()
        )
        return _from_kafka(raw)
    reader = spark.readStream.schema(RECORD_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).filter(F.col("topic").startswith(prefix + "."))


def publish(messages: DataFrame, path: str | None = None, kafka_servers: str | None = None) -> None:
    """Write ``topic, value`` messages: to Kafka, or to one folder per topic
    under ``path`` as JSON-text records."""
    if kafka_servers:
        messages.select("topic", "value").write.format("kafka").option(
            "kafka.bootstrap.servers", kafka_servers
        ).save()
        return
    messages.select("topic", "value").write.mode("append").partitionBy("topic").parquet(path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Messages written by ``publish`` to ``path``: ``topic, value``."""
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField("topic", T.StringType())])
    return spark.read.option("basePath", path).schema(schema).parquet(path)
