"""Writing results to catalog tables and Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame


def overwrite_partitioned_table(df: DataFrame, name: str, partition_col: str | None = None,
                                path: str | None = None,
                                file_format: str = "parquet") -> DataFrame:
    """Replace a catalog table with ``df`` and return the table as stored.

    The write replaces the whole table (mode ``overwrite``), so running a job
    twice leaves one copy.  With ``partition_col`` the table is stored
    partitioned by that column, so readers filtering on it prune
    partitions; rows with a null partition value are kept in Spark's
    default partition.  Each value's rows are gathered first, in pieces of a
    good file size, so that no task writes a small file for every value.  ``path`` makes the table external at that location.
    """
    rows = df.hint("rebalance", partition_col) if partition_col else df
    writer = rows.write.mode("overwrite").format(file_format)
    if partition_col:
        writer = writer.partitionBy(partition_col)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name).select(*df.columns)