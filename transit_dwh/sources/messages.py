"""Telemetry message sources: the broker topic or files of delivered messages.

Either way the result has the raw message columns ``kafka_partition``,
``kafka_offset``, ``received_at`` and ``payload``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_dwh.schemas import RAW_POSITION_MESSAGES


def as_stream_path(path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a glob of itself."""
    trimmed = path.rstrip("/")
    if trimmed.endswith(".parquet"):
        return trimmed[:-1] + "[" + trimmed[-1] + "]"
    return trimmed


def message_files_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files of delivered messages (new files are picked up as they land)."""
    reader = spark.readStream.schema(RAW_POSITION_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(as_stream_path(path))


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """Stream the telemetry topic (needs the Spark Kafka connector on the classpath)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("payload"),
    )
