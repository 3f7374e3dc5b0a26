"""Streaming readers for the message feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline


def read_file_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream messages from Parquet files as they land in a directory."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def read_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, schema: str
) -> DataFrame:
    """Stream messages from a Kafka-compatible broker. Requires Spark's Kafka connector on the classpath."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    return parse_kafka_records(
        spark.readStream.format("kafka").options(**options).load(), schema
    )


def parse_kafka_records(records_df: DataFrame, schema: str) -> DataFrame:
    """Parse the JSON `value` of each Kafka record into the feed's columns."""
    envelope = from_json(col("value").cast("string"), schema, {"mode": "FAILFAST"})
    return records_df.select(inline(array(envelope)))
