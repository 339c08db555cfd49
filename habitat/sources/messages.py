"""Message envelopes: Kafka topics (bounded or streaming) and Parquet topic dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from habitat.schemas import ENVELOPE_SCHEMA
from habitat.sources.tables import table_path


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: str,
                 starting_offsets: str = "earliest", fail_on_data_loss: bool = True) -> DataFrame:
    """Unbounded read of one or more topics (comma-separated) from Kafka."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topics)
            .option("startingOffsets", starting_offsets)
            .option("failOnDataLoss", str(fail_on_data_loss).lower())
            .load())


def kafka_batch(spark: SparkSession, bootstrap_servers: str, topics: str) -> DataFrame:
    """Bounded read of topics from the earliest to the latest offsets."""
    return (spark.read.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topics)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load())


def envelope_file_stream(spark: SparkSession, folder: str, name: str = "planet_messages",
                         files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet topic dump ``<folder>/<name>.parquet`` with the envelope
    schema declared up front.  The dump is a folder, whose part files are read
    as they are added, or a single file."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    if status.isDirectory():
        return reader.parquet(table_path(folder, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
