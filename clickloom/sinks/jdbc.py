"""Relational sinks over JDBC.

Batch results are appended with Spark's JDBC writer, which opens one
connection per partition and sends rows in batches of ``batchsize``.
Streaming counts are written per micro-batch by :class:`JdbcBatchWriter`,
which records the batch id in the target rows so that a replay adds only what
is missing.

These writers need a JDBC driver on the classpath and a reachable database;
neither is part of this repository's test setup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stamp_task_id(df: DataFrame, task_id: str) -> DataFrame:
    """Add one run's task id to every row (one id per run, given by the caller)."""
    return df.select(F.lit(task_id).alias("task_id"), *df.columns)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batchsize: int = 1000, num_partitions: int | None = None) -> None:
    """Append rows to a table, one connection per partition, batched inserts."""
    writer = (df.write.format("jdbc").mode("append")
              .option("url", url).option("dbtable", table)
              .option("batchsize", str(batchsize)))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


class JdbcBatchWriter:
    """``foreachBatch`` writer of absolute counts to a relational table.

    Each micro-batch appends its changed keys with their absolute counts and
    the batch id.  Partitions commit one by one, so a failed batch may be half
    there: its replay reads the keys it already wrote and appends the rest.
    Readers take, per key, the row of the highest batch id (see :meth:`current`).
    """

    def __init__(self, url: str, table: str, key_cols, properties: dict[str, str] | None = None):
        self.url = url
        self.table = table
        self.key_cols = list(key_cols)
        self.properties = dict(properties or {})

    def _read(self, spark, query: str) -> DataFrame:
        reader = spark.read.format("jdbc").option("url", self.url).option("query", query)
        for key, value in self.properties.items():
            reader = reader.option(key, value)
        return reader.load()

    def written(self, spark, batch_id: int) -> DataFrame:
        """Keys of a batch that are in the table."""
        return self._read(spark, f"SELECT {', '.join(self.key_cols)} FROM {self.table} "
                                 f"WHERE batch_id = {int(batch_id)}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        # Appending nothing creates the table if there is none yet, so an error
        # in the read below is a real one.
        append_jdbc(rows.limit(0), self.url, self.table, self.properties)
        written = self.written(batch.sparkSession, batch_id).alias("w")
        same = [F.col(f"r.{k}").eqNullSafe(F.col(f"w.{k}")) for k in self.key_cols]
        append_jdbc(rows.alias("r").join(written, same, "left_anti"),
                    self.url, self.table, self.properties)

    def current(self, spark) -> DataFrame:
        rows = self._read(spark, f"SELECT * FROM {self.table}")
        values = [c for c in rows.columns if c not in self.key_cols + ["batch_id"]]
        latest = rows.groupBy(*self.key_cols).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
        return latest.select(*self.key_cols, *[F.col("_v")[c].alias(c) for c in values])
