"""Running a streaming query: its folders, its state, and logs of its updates.

Running totals live in Spark's state store, which every micro-batch commits
together with the offsets it read.  They are read back from there, so a result
is exact after any restart and nothing is kept twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BatchSink = Callable[[DataFrame, int], None]

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class StreamRun:
    """Folders of one deployment of a job: outputs, side outputs, checkpoints."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.folder}/_checkpoints/{name}"


def start(df: DataFrame, run: StreamRun, name: str, trigger: dict, sink: BatchSink | None = None,
          mode: str = "update") -> StreamingQuery:
    """Start a query whose micro-batches go to ``sink``; without one, the
    query only keeps its state."""
    writer = (df.writeStream.queryName(f"{name}-{run.folder.rsplit('/', 1)[-1]}")
              .option("checkpointLocation", run.checkpoint(name)).outputMode(mode).trigger(**trigger))
    return (writer.foreachBatch(sink) if sink else writer.format("noop")).start()


def start_files(df: DataFrame, run: StreamRun, name: str, trigger: dict) -> StreamingQuery:
    """Start a query that writes its rows to Parquet files, each exactly once."""
    return (df.writeStream.queryName(f"{name}-{run.folder.rsplit('/', 1)[-1]}").format("parquet")
            .option("path", run.path(name)).option("checkpointLocation", run.checkpoint(name))
            .outputMode("append").trigger(**trigger).start())


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, the only store for
    operators with several state variables.  A query copies the settings when it
    starts, so the session's own choice then comes back for all others."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def wait_for(queries: Sequence[StreamingQuery]) -> None:
    """Block until every query has stopped; re-raise a query's failure."""
    for query in queries:
        query.awaitTermination()
    for query in queries:
        if query.exception() is not None:
            raise RuntimeError(f"streaming query {query.name} failed: {query.exception()}")


def running_totals(spark: SparkSession, run: StreamRun, name: str, batch_id: int | None = None) -> DataFrame:
    """Keys and values of a query's running aggregation, as of its last
    committed micro-batch or an earlier one.  A count is called ``count``."""
    # The aggregation comes last in the plan, and so first among its stateful operators.
    reader = spark.read.format("statestore").option("operatorId", 0)
    if batch_id is not None:
        reader = reader.option("batchId", batch_id)
    return reader.load(run.checkpoint(name)).select("key.*", "value.*")


def totals_after(batch: DataFrame, batch_id: int, run: StreamRun, name: str, keys: Sequence[str]) -> DataFrame:
    """Within a micro-batch: the totals it leaves, from those committed before
    it and the new ones of the ``click_count`` it changed."""
    if batch_id == 0:
        return batch
    before = running_totals(batch.sparkSession, run, name, batch_id - 1).withColumnRenamed("count", "click_count")
    return before.join(batch.select(*keys), list(keys), "left_anti").unionByName(batch)


class UpdateLog:
    """``foreachBatch`` sink that appends each micro-batch's new values to
    Parquet files.  A replayed batch appends the same values again."""

    def __init__(self, folder: str, keys: Sequence[str]):
        self.folder = folder
        self.keys = list(keys)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(int(batch_id)).cast("long")).write.mode("append").parquet(self.folder)

    def current(self, spark: SparkSession) -> DataFrame:
        """The newest values of every key."""
        rows = spark.read.parquet(self.folder)
        values = [c for c in rows.columns if c not in (*self.keys, "batch_id")]
        newest = F.max_by(F.struct(*values), "batch_id").alias("newest")
        return rows.groupBy(*self.keys).agg(newest).select(*self.keys, "newest.*")
