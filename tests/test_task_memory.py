"""Steps whose rows grow in memory keep their tasks small."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from clickloom.operators.stretches import number_stretches
from clickloom.plans.ads import sliding_windows


def test_sliding_windows_are_made_without_repeating_counts(spark, capsys):
    counts = [("bj", 1, 0, 2), ("bj", 1, 20_000, 3), ("bj", 1, 50_000, 1), ("bj", 1, 200_000, 4), ("bj", 2, 20_000, 5),
              (None, 1, -10_000, 6)]
    buckets = spark.createDataFrame(counts, "city string, ad_id long, _bucket_ms long, click_count long")
    want = Counter()
    for city, ad, bucket, clicks in counts:
        for k in range(6):
            want[bucket - k * 10_000, city, ad] += clicks
    found = sliding_windows(buckets)
    start, end = F.unix_millis("window_start"), F.unix_millis("window_end")
    rows = found.select(start, end, "city", "ad_id", "click_count").collect()
    assert all(r[1] - r[0] == 60_000 for r in rows) and len(rows) == len(want)
    assert {(r[0], r[2], r[3]): r[4] for r in rows} == want
    # Nothing is left to add up once the windows are made.
    found.explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and "HashAggregate" not in plan


def test_stretches_use_all_shuffle_partitions(spark):
    buckets = spark.range(100).select("id", F.lit(0).alias("first_ms"), F.lit(1).alias("last_ms"))
    assert number_stretches(buckets, ["id"], 10).rdd.getNumPartitions() == int(
        spark.conf.get("spark.sql.shuffle.partitions"))
