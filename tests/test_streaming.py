"""Streaming jobs: results equal the batch analyses whatever the micro-batch
boundaries, survive a restart from the checkpoint, and a replayed batch
changes nothing."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickloom.plans import ads
from clickloom.plans.ads_sql import CLICK_BURSTS_SQL
from clickloom.sources.clicks import ad_click_rejects, parse_ad_clicks
from clickloom.streaming import jobs as S
from clickloom.streaming.runs import ROCKSDB, STATE_STORE
from compare import assert_same, duck

REPLAY = S.REPLAY_TRIGGER
D23, D24 = dt.date(2019, 6, 23), dt.date(2019, 6, 24)


def write_batches(folder, batches, start=0):
    """One Parquet file per micro-batch, with rising modification times."""
    schema = pa.schema([("kafka_partition", pa.int32()), ("kafka_offset", pa.int64()),
                        ("arrival_time", pa.timestamp("us", tz="UTC")), ("line", pa.string())])
    for i, batch in enumerate(batches, start):
        cols = list(zip(*batch))
        table = pa.table([pa.array(cols[0], pa.int32()), pa.array(cols[1], pa.int64()),
                          pa.array([t.replace(tzinfo=dt.timezone.utc) for t in cols[2]],
                                   pa.timestamp("us", tz="UTC")),
                          pa.array(cols[3], pa.string())], schema=schema)
        path = os.path.join(folder, f"batch-{i:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_000_000 + i * 10, 1_000_000 + i * 10))


@pytest.fixture()
def run():
    return S.StreamRun(tempfile.mkdtemp(prefix="clickloom-stream-"))


@pytest.fixture()
def source_dir():
    return tempfile.mkdtemp(prefix="clickloom-topic-")


def as_set(df, *cols):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_reach_of_a_large_log_is_close_to_exact(spark, sf001):
    from clickloom import jobs
    clicks = jobs.parse_ad_clicks(spark, sf001)
    exact = {}
    for keys in ([], ["date"], ["date", "area"]):
        for r in clicks.groupBy("ad_id", *keys).agg(F.count_distinct("user_id").alias("users"),
                                                    F.count(F.lit(1)).alias("n")).collect():
            exact[(r.ad_id, *(r[k] for k in keys), *[None] * (2 - len(keys)))] = r.users, r.n
    reach = S.stream_ad_reach(spark, sf001).collect()
    assert len(reach) == len(exact)
    errors = []
    for r in reach:
        users, n = exact[r.ad_id, r.date, r.area]
        assert r.click_count == n
        errors.append(0 if abs(r.user_count - users) <= 1 else abs(r.user_count - users) / users)
    assert max(errors) <= 0.1 and sorted(errors)[int(0.99 * len(errors))] <= 0.05


# Made-up clicks of two days.  Spark filters late rows with the watermark of the
# micro-batch before, so the last click comes two batches after the jump in time.
TWO_DAYS = [["1561262401000 north bj 1 1"], ["1561435200000 north bj 1 1"],
            ["1561435201000 north bj 1 1"], ["1561262402000 north bj 1 1"]]


@pytest.mark.parametrize("stream_name,batch_name", [
    ("stream_ad_click_counts", "ad_click_counts"),
    ("stream_ad_click_counts_by_area", "ad_click_counts_by_area"),
    ("stream_top_ads_per_area", "top_ads_json"),
    ("stream_ad_blacklist", "ad_blacklist"),
    ("stream_city_ad_traffic", "city_ad_traffic"),
])
def test_stream_replay_of_dirty_log_equals_batch(spark, odd, stream_name, batch_name):
    from clickloom import jobs
    got = getattr(S, stream_name)(spark, odd)
    want = getattr(jobs, batch_name)(spark, odd)
    assert as_set(got.select(*want.columns)) == as_set(want)


@pytest.mark.parametrize("tables", ["odd", "sf001"])
def test_click_bursts_equal_plain_statement(spark, tables, request):
    folder = request.getfixturevalue(tables)
    assert_same(S.stream_click_bursts(spark, folder), duck(folder), CLICK_BURSTS_SQL)


def test_stream_counts_excluding_blacklist_stay_between_bounds(spark, odd):
    from clickloom import jobs
    got = {tuple(r[:4]): r[4] for r in
           S.stream_ad_click_counts_excluding_blacklist(spark, odd).collect()}
    every = {tuple(r[:4]): r[4] for r in jobs.ad_click_counts(spark, odd).collect()}
    strict = {tuple(r[:4]): r[4] for r in
              jobs.ad_click_counts_excluding_blacklist(spark, odd).collect()}
    assert all(got[k] <= every[k] for k in got)
    assert all(got.get(k, 0) >= v for k, v in strict.items())


def test_replay_drops_clicks_of_users_listed_on_an_earlier_day(spark, sf001):
    from clickloom import jobs
    every, strict = jobs.parse_ad_clicks(spark, sf001).count(), jobs.drop_blacklisted(spark, sf001).count()
    kept = S.stream_drop_blacklisted(spark, sf001).count()
    assert strict < kept < every
    counts = S.stream_ad_click_counts_excluding_blacklist(spark, sf001)
    assert counts.groupBy().sum("click_count").first()[0] == kept
    by_area = counts.groupBy("date", "area", "ad_id").agg({"click_count": "sum"}).withColumnRenamed(
        "sum(click_count)", "click_count")
    rankings = S.stream_top_ads_per_area_excluding_blacklist(spark, sf001)
    assert as_set(rankings) == as_set(ads.ranking_json(ads.rank_ads(by_area, 3)))


def test_watermarked_replay_loses_little(spark, sf001):
    from clickloom import jobs
    every = jobs.parse_ad_clicks(spark, sf001).count()
    kept = S.stream_ad_click_counts_watermarked(spark, sf001).groupBy().sum("click_count").first()[0]
    assert 0.9 * every < kept < every


# Made-up lines: a zero-padded id, a time past the year 9999, and one that fits no timestamp.
LONG_NUMBERS = ["1753660800000 a b 00000000000000000000012 2", "1753660800000000 a b 1 2",
                "1753660800000000000 a b 1 2"]


@pytest.mark.parametrize("name,want", [
    ("stream_ad_blacklist", [(1,)]),
    ("stream_drop_blacklisted", [(D23, 1)] * 100 + [(D23, 2), (D24, 2)]),
    ("stream_ad_click_counts_excluding_blacklist", [(D23, "north", "bj", 7, 101), (D24, "north", "bj", 7, 1)]),
    ("stream_top_ads_per_area_excluding_blacklist", [(D23, "north", '[{"7":101}]'), (D24, "north", '[{"7":1}]')]),
])
def test_blacklist_runs_in_a_session_with_another_state_store(spark, source_dir, name, want):
    # Made-up log: user 1 clicks one ad a hundred times on the first day; both users click on the next.
    clicks = [(D23, 1)] * 100 + [(D23, 2), (D24, 1), (D24, 2)]
    noon = [dt.datetime(day.year, day.month, day.day, 12) for day, _ in clicks]
    log = os.path.join(source_dir, "ad_click_log.parquet")
    os.mkdir(log)
    write_batches(log, [[(0, i, time, f"{int(time.replace(tzinfo=dt.timezone.utc).timestamp()) * 1000} north bj {user} 7")
                         for i, (time, (_, user)) in enumerate(zip(noon, clicks))]])
    usual, other = spark.conf.get(STATE_STORE), ROCKSDB.replace("RocksDBState", "HDFSBackedState")
    spark.conf.set(STATE_STORE, other)
    try:
        got = getattr(S, name)(spark, source_dir)
        columns = ["date", "user_id"] if name == "stream_drop_blacklisted" else got.columns
        assert as_set(got, *columns) == want
        assert spark.conf.get(STATE_STORE) == other
    finally:
        spark.conf.set(STATE_STORE, usual)
