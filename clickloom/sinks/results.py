"""Result tables of task runs, where a task's later run replaces its earlier one.

A run adds its rows to the table and then, once they are all there, an entry to
the list of finished runs.  Readers see each task's newest finished run.
Nothing is deleted or rewritten, so a run that fails half-way leaves the last
good result in place.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ResultTable:
    """One analysis' results of all tasks, stored as Parquet in ``folder``.

    ``columns`` declares the analysis' own columns, such as ``"page_id long"``.
    """

    def __init__(self, spark: SparkSession, folder: str, columns: str):
        self.spark = spark
        self.rows, self.runs = f"{folder}/rows", f"{folder}/runs"
        self.schema = f"{columns}, task_id string, run long"

    def store(self, rows: DataFrame, task_id: str) -> None:
        """Make ``rows`` the task's result."""
        names = {"task_id": F.lit(task_id), "run": F.lit(time.time_ns())}
        rows.withColumns(names).write.mode("append").partitionBy("task_id", "run").parquet(self.rows)
        self.spark.range(1).select(*(c.alias(n) for n, c in names.items())).write.mode("append").parquet(self.runs)

    def current(self, task_id: str) -> DataFrame:
        """The result of the task's newest finished run.  Only its files are read."""
        finished = self.spark.read.schema("task_id string, run long").parquet(self.runs)
        newest = finished.where(F.col("task_id") == task_id).agg(F.max("run")).first()[0]
        return (self.spark.read.schema(self.schema).parquet(self.rows)
                .where((F.col("task_id") == task_id) & (F.col("run") == F.lit(newest))).drop("run"))
