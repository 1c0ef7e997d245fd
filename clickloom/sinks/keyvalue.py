"""Writing to a key-value store outside Spark, such as running counts,
rankings and sets that a web page reads.

Rows are sent from the executors, with one client per partition.  Streaming
jobs hand each micro-batch's absolute values to these functions, so a replayed
batch sets the same values again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_to_client(df: DataFrame, client_factory: Callable[[], object],
                    write_rows: Callable[[object, Iterable], None]) -> None:
    """Send every partition of ``df`` through one client per partition.

    ``client_factory`` runs on the executors and must build a fresh client
    (a connection pool is not shared across processes); ``write_rows``
    receives the client and an iterator of rows, and should pipeline or
    batch its writes.  Writes must be idempotent (absolute values, set
    additions), because a failed task is retried.
    """
    def push(rows):
        client = client_factory()
        try:
            write_rows(client, rows)
        finally:
            close = getattr(client, "close", None)
            if close is not None:
                close()

    df.foreachPartition(push)


def hash_field_rows(df: DataFrame, key_prefix: str, field_cols: Sequence[str],
                    value_col: str, key_cols: Sequence[str] = ()) -> DataFrame:
    """Rows of (key, field, value) text for a hash store.

    Fields join their columns with ``_``; values stay text.  The fields are
    only written, never split back into columns, so an ``_`` inside a city
    name cannot shift anything.
    """
    key = F.concat_ws(":", F.lit(key_prefix), *[F.col(c).cast("string") for c in key_cols])
    field = F.concat_ws("_", *[F.col(c).cast("string") for c in field_cols])
    return df.select(key.alias("key"), field.alias("field"),
                     F.col(value_col).cast("string").alias("value"))


def write_hash(df: DataFrame, key_prefix: str, field_cols: Sequence[str], value_col: str,
               client_factory: Callable[[], object], key_cols: Sequence[str] = ()) -> None:
    """Set hash fields in an external store: for every row,
    ``HSET <prefix>[:<key cols>] <field cols joined by _> <value>``.

    The client must offer ``hset(key, field, value)`` and may offer
    ``pipeline()`` (a Redis client does); writes are absolute values, so a
    retried task sets the same fields again.
    """
    rows = hash_field_rows(df, key_prefix, field_cols, value_col, key_cols)

    def write_rows(client, batch):
        target = client.pipeline() if hasattr(client, "pipeline") else client
        for row in batch:
            target.hset(row["key"], row["field"], row["value"])
        if target is not client:
            target.execute()

    write_to_client(rows, client_factory, write_rows)
