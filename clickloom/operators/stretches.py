"""Stretches of events that follow each other without a longer pause.

Events less than a pause apart belong together, so all that fall into one
time bucket of the pause's length do.  Callers first combine each bucket to one
row with its first and last time, a plain aggregation, and only these rows are
put in order here.  An endless session or a bot's history is then a short list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.session import spread


def number_stretches(buckets: DataFrame, keys: Sequence[str], pause_ms: int, into: str = "stretch") -> DataFrame:
    """Number the stretches of each key from 1.

    ``buckets`` has at most one row per key and bucket of ``pause_ms``, with
    the first and last time in it as ``first_ms`` and ``last_ms``.  A stretch
    ends where the next event comes more than ``pause_ms`` later.
    """
    own = Window.partitionBy(*keys).orderBy("first_ms")
    opens = F.coalesce(F.col("first_ms") - F.lag("last_ms").over(own) > pause_ms, F.lit(True))
    return spread(buckets, *keys).withColumn(into, opens.cast("int")).withColumn(into, F.sum(into).over(own))
