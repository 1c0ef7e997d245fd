"""Spark session settings and scratch locations for the analyses.

The analyses are plain DataFrame plans; the settings here only make sure that
Spark may re-plan them at run time (adaptive execution coalesces small shuffle
partitions, splits skewed join partitions and turns a join into a broadcast
join once the real size of a side is known) and that times are shown in UTC.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every session running these jobs should have.  The skew settings
# matter for the joins keyed by session_id or user_id: one crawler session or
# one fraud account can hold a large share of all rows.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "clickloom",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``conf`` entries override the defaults, e.g. the number of shuffle
    partitions, which should be sized to the cluster and data volume.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.ui.enabled"] = "false"
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from ``spark.checkpoint.dir`` (or the directory set with
    ``SparkContext.setCheckpointDir``).  Streaming checkpoints, result tables
    of streaming jobs and lineage cuts all live below it, so they survive the
    loss of an executor.  A cluster without such a setting is an error: its
    machines share no folder that could be guessed.  Only a session that runs
    on one machine (a ``local`` master) falls back to its warehouse folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_clickloom"
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Shuffle ``df`` by ``keys`` into all of the session's shuffle partitions.

    Adaptive execution merges partitions by their compressed size.  Where the
    next step takes many times that in memory, this keeps its tasks small.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where several branches of one plan read the same expensive input
    (the rows a task keeps, one row per session): without the cut every
    branch would scan and shuffle the source again.  The checkpoint is
    reliable, so a lost executor does not lose it.  The session's
    checkpoint directory is used; only when none is set is one chosen with
    :func:`checkpoint_root`.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession) + "/lineage")
    return df.checkpoint(eager=True)
