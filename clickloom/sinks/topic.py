"""Publishing wire-format click lines."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as text files (one line per click),
    replacing earlier output at ``path``."""
    lines.select("line").write.mode("overwrite").text(path)


def publish_lines(lines: DataFrame, bootstrap_servers: str, topic: str = "ads_log") -> None:
    """Send the ``line`` column to a Kafka topic, keyed by nothing, so the
    broker spreads records over the topic's partitions (needs the
    ``spark-sql-kafka`` package)."""
    (lines.selectExpr("CAST(line AS STRING) AS value")
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .save())
