"""Publishing records to a Kafka topic.

The Kafka sink batches messages per partition; every record must be
acknowledged by all in-sync replicas, and a failed send fails the write (and
with it the job) instead of being skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.compression.type": "gzip",
    "kafka.retries": "3",
}


def publish(messages: DataFrame, bootstrap_servers: str, topic: str | None = None,
            options: dict[str, str] | None = None) -> None:
    """Send (key, value[, topic]) rows to Kafka."""
    writer = messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    for k, v in {**PRODUCER_OPTIONS, **(options or {})}.items():
        writer = writer.option(k, v)
    if topic is not None:
        writer = writer.option("topic", topic)
    writer.save()
