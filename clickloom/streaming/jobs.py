"""Structured Streaming forms of the ad-click jobs.

Every job reads topic records as a stream and removes the copies of a record
stored twice (the seen (partition, offset) keys live in the state store; with
``dedupe=False``, for a live topic that delivers each offset once, none are kept).
Lines that do not fit the wire format go to a side output of their own query.

* Running counts are streaming aggregations.  Each micro-batch emits the
  absolute counts of the keys it changed, so any sink can upsert them; the
  result is read from the state store.
* Rankings and the trend cannot run on a stream directly: each micro-batch
  ranks the (date, area) groups it touched anew, over all their counts.
* The blacklist is a stateful operator keyed by blocks of users
  (:mod:`clickloom.streaming.blacklist`).  The clicks that pass it are files,
  which further queries read as a stream.

State and outputs live in one run folder below the cluster's shared checkpoint
folder; each query has its own checkpoint there, and so its own topic offsets.
``start_*`` functions return running queries (trigger every 5 seconds by
default); the ``stream_*`` functions replay stored records to the end with an
``availableNow`` trigger and return the final result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.columns import epoch_millis, floor_millis, interval_millis, utc_date
from clickloom.operators.stretches import number_stretches
from clickloom.plans import ads
from clickloom.schemas import AD_CLICK, AD_CLICK_RECORD
from clickloom.session import run_folder
from clickloom.sources.clicks import RECORD_KEY, ad_click_rejects, parse_ad_clicks
from clickloom.sources.tables import CLICK_LOG, table_path
from clickloom.streaming.blacklist import BlacklistProcessor
from clickloom.streaming.runs import (BatchSink, StreamRun, UpdateLog, rocksdb_state, running_totals, start,
                                      start_files, totals_after, wait_for)
from clickloom.streaming.source import click_records_from_files

LIVE_TRIGGER = {"processingTime": "5 seconds"}
TREND_TRIGGER = {"processingTime": "10 seconds"}
REPLAY_TRIGGER = {"availableNow": True}

COUNT_KEYS = ["date", "area", "city", "ad_id"]
AREA_KEYS = ["date", "area", "ad_id"]


# ---- side output --------------------------------------------------------------

def start_rejects(records: DataFrame, run: StreamRun, trigger: dict = LIVE_TRIGGER,
                  dedupe: bool = True) -> StreamingQuery:
    """Write records whose line is not a valid click to ``rejects``."""
    return start_files(ad_click_rejects(records, dedupe), run, "rejects", trigger)


def rejects_result(spark: SparkSession, run: StreamRun) -> DataFrame:
    return spark.read.parquet(run.path("rejects"))


# ---- running counts -----------------------------------------------------------

def start_running_counts(clicks: DataFrame, run: StreamRun, keys: Sequence[str], name: str,
                         trigger: dict = LIVE_TRIGGER, sink: BatchSink | None = None) -> StreamingQuery:
    """Running click counts per key.  ``sink`` gets the new absolute counts of
    each micro-batch, to upsert them into a store outside Spark."""
    return start(clicks.groupBy(*keys).agg(F.count(F.lit(1)).alias("click_count")), run, name, trigger, sink)


def running_counts_result(spark: SparkSession, run: StreamRun, name: str) -> DataFrame:
    return running_totals(spark, run, name).withColumnRenamed("count", "click_count")


def start_ad_click_counts(records: DataFrame, run: StreamRun, trigger: dict = LIVE_TRIGGER,
                          dedupe: bool = True, sink: BatchSink | None = None) -> StreamingQuery:
    """Running clicks per (date, area, city, ad); no blacklist applied."""
    return start_running_counts(parse_ad_clicks(records, dedupe), run, COUNT_KEYS, "ad_click_counts",
                                trigger, sink)


def start_ad_click_counts_by_area(records: DataFrame, run: StreamRun, trigger: dict = LIVE_TRIGGER,
                                  dedupe: bool = True, sink: BatchSink | None = None) -> StreamingQuery:
    """Running clicks per (date, area, ad), cities summed."""
    return start_running_counts(parse_ad_clicks(records, dedupe), run, AREA_KEYS, "ad_click_counts_by_area",
                                trigger, sink)


def _closed_days(run: StreamRun) -> UpdateLog:
    # The day a click is counted under until the watermark closes it is part of the key.
    return UpdateLog(run.path("ad_click_counts_watermarked"), ["date", "closing_day", "area", "city", "ad_id"])


def start_ad_click_counts_watermarked(records: DataFrame, run: StreamRun, delay: str = "1 hour",
                                      trigger: dict = LIVE_TRIGGER,
                                      dedupe: bool = True) -> StreamingQuery:
    """Running clicks per (date, area, city, ad) with bounded state.

    A click is timed by its event or its arrival, whichever is earlier, so a
    device whose clock runs ahead cannot close days for all others.  Once the
    watermark (the latest such time less ``delay``) passes the end of a day,
    the counts gathered under it are final and leave the state store, and
    clicks for it that arrive later are dropped (Spark tests lateness against
    the watermark of the previous micro-batch).  The day is part of the
    duplicate-removal key, so the seen record keys leave with it.  The counts
    themselves are kept in files, as the state forgets them.
    """
    clicks = (parse_ad_clicks(records, dedupe=False)
              .withColumn("closing", F.least("event_time", "arrival_time"))
              .withWatermark("closing", delay))
    clicks = clicks.withColumn("day", F.window("closing", "1 day")).drop("closing")
    if dedupe:
        clicks = clicks.dropDuplicates([*RECORD_KEY, "day"])
    counts = (clicks.groupBy("day", "date", "area", "city", "ad_id")
              .agg(F.count(F.lit(1)).alias("click_count"))
              .select("date", utc_date(F.col("day.start")).alias("closing_day"), "area", "city", "ad_id",
                      "click_count"))
    return start(counts, run, "ad_click_counts_watermarked", trigger, _closed_days(run))


def watermarked_counts_result(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Clicks per (date, area, city, ad) over all closing days."""
    return (_closed_days(run).current(spark).groupBy(*COUNT_KEYS)
            .agg(F.sum("click_count").alias("click_count")))


def _bucket_start(bucket: str):
    return F.timestamp_millis(floor_millis(F.unix_millis("event_time"), interval_millis(bucket)))


def start_city_ad_traffic(records: DataFrame, run: StreamRun, slide: str = "10 seconds",
                          trigger: dict = LIVE_TRIGGER, dedupe: bool = True) -> StreamingQuery:
    """Running clicks per (event-time bucket, city, ad); late clicks still
    count, since no watermark closes a bucket.  The state holds one row per
    bucket; the sliding windows are made of them on reading."""
    clicks = parse_ad_clicks(records, dedupe).withColumn("bucket_start", _bucket_start(slide))
    return start_running_counts(clicks, run, ["bucket_start", "city", "ad_id"], "city_ad_traffic", trigger)


def city_ad_traffic_result(spark: SparkSession, run: StreamRun, window: str = "60 seconds",
                           slide: str = "10 seconds") -> DataFrame:
    """Clicks per (sliding window, city, ad) from the running buckets."""
    buckets = running_counts_result(spark, run, "city_ad_traffic")
    return ads.sliding_windows(
        buckets.select(F.unix_millis("bucket_start").alias("_bucket_ms"), "city", "ad_id", "click_count"),
        window, slide)


# ---- reach --------------------------------------------------------------------

# Size of the sketches that count users, as a power of two: 8,192 registers
# give an error of about 1.2 % (standard deviation).
SKETCH_SIZE = 13


def start_ad_reach(records: DataFrame, run: StreamRun, trigger: dict = LIVE_TRIGGER,
                   dedupe: bool = True) -> StreamingQuery:
    """Keep clicks and a sketch of the clicking users per (date, area, ad).

    Sketches take a few kilobytes whatever the number of users, and merge: a
    user who clicks in two areas or on two days is still counted once.
    """
    reach = (parse_ad_clicks(records, dedupe).groupBy(*AREA_KEYS)
             .agg(F.count(F.lit(1)).alias("click_count"), F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("users")))
    return start(reach, run, "ad_reach", trigger)


def ad_reach_result(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Clicks and different users of each ad: per date and area, per date (area
    null) and overall (date and area null)."""
    none = F.lit(None)
    levels = F.array(F.struct("date", "area"), F.struct("date", none.cast("string").alias("area")),
                     F.struct(none.cast("date").alias("date"), none.cast("string").alias("area")))
    state = running_totals(spark, run, "ad_reach")
    users = F.hll_sketch_estimate(F.hll_union_agg("buf", F.lit(False)))
    return (state.select("ad_id", "count", "buf", F.inline(levels)).groupBy("ad_id", "date", "area")
            .agg(F.sum("count").alias("click_count"), users.alias("user_count")))


# ---- bursts -------------------------------------------------------------------

DEFAULT_PAUSE = "5 minutes"


def start_click_bursts(records: DataFrame, run: StreamRun, pause: str = DEFAULT_PAUSE,
                       trigger: dict = LIVE_TRIGGER, dedupe: bool = True) -> StreamingQuery:
    """Keep what bursts of clicks are made of: clicks with their first and last
    time per user, ad and time bucket of ``pause``.  Late clicks still count."""
    ms = F.unix_millis("event_time")
    clicks = (parse_ad_clicks(records, dedupe)
              .select("user_id", "ad_id", floor_millis(ms, interval_millis(pause)).alias("bucket"), ms.alias("ms")))
    pieces = clicks.groupBy("user_id", "bucket", "ad_id").agg(F.count(F.lit(1)), F.min("ms"), F.max("ms"))
    return start(pieces, run, "click_bursts", trigger)


def click_bursts_result(spark: SparkSession, run: StreamRun, pause: str = DEFAULT_PAUSE,
                        min_clicks: int = 10) -> DataFrame:
    """Bursts of at least ``min_clicks`` clicks of one user on any ads, each at
    most ``pause`` after the one before; ``pause`` is that of the running query."""
    pieces = running_totals(spark, run, "click_bursts")
    # The ads that a user clicks within one pause fit one row.
    buckets = pieces.groupBy("user_id", "bucket").agg(
        F.min("min").alias("first_ms"), F.max("max").alias("last_ms"),
        F.collect_list(F.struct("ad_id", "count", "min", "max")).alias("ads"))
    bursts = number_stretches(buckets, ["user_id"], interval_millis(pause), "burst")
    return (bursts.select("user_id", "burst", F.inline("ads")).groupBy("user_id", "burst", "ad_id")
            .agg(F.sum("count").alias("count"), F.min("min").alias("min"), F.max("max").alias("max"))
            .groupBy("user_id", "burst")
            .agg(F.timestamp_millis(F.min("min")).alias("start_time"), F.timestamp_millis(F.max("max")).alias("end_time"),
                 F.sum("count").alias("click_count"), F.count(F.lit(1)).alias("ad_count"))
            .where(F.col("click_count") >= min_clicks).drop("burst"))


# ---- rankings -----------------------------------------------------------------

def _rankings(run: StreamRun, name: str) -> UpdateLog:
    return UpdateLog(run.path(name), ["date", "area"])


def _start_rankings(clicks: DataFrame, run: StreamRun, name: str, n: int | None, trigger: dict,
                    sink: BatchSink | None) -> StreamingQuery:
    """Rank the ads of every (date, area) that a micro-batch touches anew, and
    hand the new rankings to the log ``name`` and to ``sink``."""
    log = _rankings(run, name)
    query = f"{name}_counts"

    def rank(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            counts = totals_after(batch, batch_id, run, query, AREA_KEYS)
            touched = batch.select("date", "area").distinct()
            rankings = ads.ranking_json(ads.rank_ads(counts.join(touched, ["date", "area"], "left_semi"), n))
            for write in (log, sink):
                if write is not None:
                    write(rankings, batch_id)
        finally:
            batch.unpersist()

    return start_running_counts(clicks, run, AREA_KEYS, query, trigger, rank)


def start_top_ads_per_area(records: DataFrame, run: StreamRun, n: int | None = 3,
                           trigger: dict = LIVE_TRIGGER, dedupe: bool = True,
                           sink: BatchSink | None = None) -> StreamingQuery:
    """Keep one JSON ranking of the top ``n`` ads per (date, area)."""
    return _start_rankings(parse_ad_clicks(records, dedupe), run, "top_ads_json", n, trigger, sink)


def top_ads_json_result(spark: SparkSession, run: StreamRun, name: str = "top_ads_json") -> DataFrame:
    return _rankings(run, name).current(spark)


# ---- trend --------------------------------------------------------------------

def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def trend_from_buckets(buckets: DataFrame, as_of, span: str) -> DataFrame:
    """Bucket counts inside ``[as_of - span, as_of)``, sorted by bucket."""
    end = epoch_millis(as_of)
    ms = F.unix_millis("bucket_start")
    return (buckets.where((ms >= F.lit(end - interval_millis(span))) & (ms < F.lit(end)))
            .select("bucket_start", "click_count").orderBy("bucket_start"))


def start_ad_click_trend(records: DataFrame, run: StreamRun, span: str = "60 seconds",
                         bucket: str = "10 seconds", clock: Callable[[], object] = _now,
                         trigger: dict = TREND_TRIGGER, dedupe: bool = True,
                         out: Callable[[str], None] | None = None) -> StreamingQuery:
    """Refresh the last-minute trend every 10 seconds.

    Clicks are counted per event-time bucket in the state store; after each
    micro-batch the buckets of ``[clock() - span, clock())`` are written,
    sorted by bucket start, as that refresh's output.  With ``out`` each
    refresh is also printed as ``(<bucket start>,<count>)`` lines (at most
    span / bucket of them).
    """
    log = UpdateLog(run.path("trend_refreshes"), ["bucket_start"])

    def refresh(batch: DataFrame, batch_id: int) -> None:
        buckets = totals_after(batch, batch_id, run, "ad_click_trend", ["bucket_start"])
        trend = trend_from_buckets(buckets, clock(), span)
        log(trend, batch_id)
        for row in refresh_lines(trend) if out else ():
            out(row)

    clicks = parse_ad_clicks(records, dedupe).withColumn("bucket_start", _bucket_start(bucket))
    return start_running_counts(clicks, run, ["bucket_start"], "ad_click_trend", trigger, refresh)


def refresh_lines(refresh: DataFrame) -> list[str]:
    """A refresh as ``(<bucket start in UTC>,<count>)`` text lines, in bucket
    order; a refresh holds at most span / bucket rows."""
    rows = refresh.select(F.unix_millis("bucket_start").alias("ms"), "click_count").collect()
    return [f"({dt.datetime.fromtimestamp(r['ms'] / 1000, dt.timezone.utc):%Y-%m-%d %H:%M:%S},"
            f"{r['click_count']})" for r in rows]


def ad_click_trend_result(spark: SparkSession, run: StreamRun, as_of, span: str = "60 seconds") -> DataFrame:
    return trend_from_buckets(running_counts_result(spark, run, "ad_click_trend"), as_of, span)


# ---- blacklist ------------------------------------------------------------------

# Blocks into which users are dealt; a checkpoint keeps to the number that it began with.
USER_BLOCKS = 1024


def start_blacklist(records: DataFrame, run: StreamRun, threshold: int = ads.DEFAULT_THRESHOLD,
                    trigger: dict = LIVE_TRIGGER, dedupe: bool = True) -> StreamingQuery:
    """Drop the clicks of listed users, and list every user who clicks one ad
    ``threshold`` times on one day.  The other clicks go to ``kept_clicks``."""
    block = F.pmod(F.xxhash64("user_id"), F.lit(USER_BLOCKS))
    kept = parse_ad_clicks(records, dedupe).withColumn("block", block).groupBy("block").transformWithStateInPandas(
        BlacklistProcessor(int(threshold)), AD_CLICK, "Append", "None")
    with rocksdb_state(records.sparkSession):
        return start_files(kept, run, "kept_clicks", trigger)


def _blacklist_state(spark: SparkSession, run: StreamRun, variable: str) -> DataFrame:
    return (spark.read.format("statestore").option("operatorId", 0).option("stateVarName", variable)
            .load(run.checkpoint("kept_clicks")))


def blacklist_result(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The users on the list."""
    return _blacklist_state(spark, run, "listed").select(F.explode("value.users").alias("user_id"))


def user_clicks_result(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Clicks per (date, ad, user) that the blacklist has counted."""
    days = _blacklist_state(spark, run, "days").select("user_map_key.date", "user_map_value.*")
    return (days.select("date", F.inline(F.arrays_zip("ads", "users", "clicks")))
            .toDF("date", "ad_id", "user_id", "click_count"))


def kept_clicks_result(spark: SparkSession, run: StreamRun) -> DataFrame:
    return spark.read.parquet(run.path("kept_clicks"))


def kept_clicks(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The clicks that passed the blacklist, as a stream for further queries."""
    return spark.readStream.schema(AD_CLICK).parquet(run.path("kept_clicks"))


def start_kept_click_counts(clicks: DataFrame, run: StreamRun, trigger: dict = LIVE_TRIGGER,
                            sink: BatchSink | None = None) -> StreamingQuery:
    """Running clicks per (date, area, city, ad) of :func:`kept_clicks`."""
    return start_running_counts(clicks, run, COUNT_KEYS, "kept_click_counts", trigger, sink)


def start_kept_top_ads(clicks: DataFrame, run: StreamRun, n: int | None = 3, trigger: dict = LIVE_TRIGGER,
                       sink: BatchSink | None = None) -> StreamingQuery:
    """One JSON ranking of the top ``n`` ads per (date, area) of :func:`kept_clicks`."""
    return _start_rankings(clicks, run, "kept_top_ads_json", n, trigger, sink)


# ---- replays of stored records ----------------------------------------------------

# Files of a stored log that one micro-batch of a replay reads at most.
REPLAY_FILES = 1000


def _replay(spark: SparkSession, folder: str, label: str,
            begin: Callable[..., StreamingQuery], **options) -> StreamRun:
    """Run a query over the stored log to its end, with its rejects beside it."""
    run = StreamRun(run_folder(spark, label))
    records = click_records_from_files(spark, table_path(folder, CLICK_LOG), REPLAY_FILES)
    wait_for([begin(records, run, trigger=REPLAY_TRIGGER, **options),
              start_rejects(records, run, REPLAY_TRIGGER)])
    return run


def _replay_in_order(spark: SparkSession, folder: str, label: str, begin: Callable[..., StreamingQuery],
                     hours: int = 24) -> StreamRun:
    """Like :func:`_replay`, for queries whose result depends on the order in
    which clicks came in: a micro-batch reads about ``hours`` of arrivals."""
    run = StreamRun(run_folder(spark, label))
    log = spark.read.schema(AD_CLICK_RECORD).parquet(table_path(folder, CLICK_LOG))
    period = F.floor(F.unix_millis("arrival_time") / F.lit(hours * 3_600_000))
    periods = [r.period for r in log.select(period.alias("period")).distinct().orderBy("period").collect()]
    landed = run.path("landed")
    if not periods:
        log.write.parquet(landed)
    # The file source takes the files in the order in which they were written.
    for each in periods:
        log.where(period.eqNullSafe(F.lit(each))).write.mode("append").parquet(landed)
    files = len(spark.read.parquet(landed).inputFiles())
    records = click_records_from_files(spark, landed, -(-files // max(len(periods), 1)) or 1)
    wait_for([begin(records, run, trigger=REPLAY_TRIGGER), start_rejects(records, run, REPLAY_TRIGGER)])
    return run


def stream_ad_click_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the click log through the running-count job; final clicks per
    (date, area, city, ad)."""
    run = _replay(spark, folder, "stream_ad_click_counts", start_ad_click_counts)
    return running_counts_result(spark, run, "ad_click_counts")


def stream_ad_click_counts_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Replay through the per-area running counts; final clicks per (date,
    area, ad)."""
    run = _replay(spark, folder, "stream_ad_click_counts_by_area", start_ad_click_counts_by_area)
    return running_counts_result(spark, run, "ad_click_counts_by_area")


def stream_ad_click_counts_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """Replay through the watermarked day counts; final clicks per (date,
    area, city, ad) that arrived before their day was closed."""
    # A watermark takes effect two micro-batches later, so these are half a day each.
    run = _replay_in_order(spark, folder, "stream_ad_click_counts_watermarked",
                           start_ad_click_counts_watermarked, hours=12)
    return watermarked_counts_result(spark, run)


def stream_city_ad_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Replay through the sliding-window job; final clicks per (60 s window
    sliding by 10 s, city, ad)."""
    run = _replay(spark, folder, "stream_city_ad_traffic", start_city_ad_traffic)
    return city_ad_traffic_result(spark, run)


def stream_ad_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Replay through the reach job; clicks and different users of each ad per
    date and area, per date, and overall."""
    return ad_reach_result(spark, _replay(spark, folder, "stream_ad_reach", start_ad_reach))


def stream_click_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Replay through the burst job; users who click ten times or more without
    a pause of over five minutes."""
    return click_bursts_result(spark, _replay(spark, folder, "stream_click_bursts", start_click_bursts))


def stream_top_ads_per_area(spark: SparkSession, folder: str) -> DataFrame:
    """Replay through the ranking job; final JSON top-3 ranking per (date,
    area)."""
    return top_ads_json_result(spark, _replay(spark, folder, "stream_top_ads_per_area", start_top_ads_per_area, n=3))


# The moment the replayed trend is read at.
STREAM_TREND_AS_OF = "2025-07-28 12:00:00"


def stream_ad_click_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Replay through the trend job and read the last minute before the
    trend moment in 10-second buckets."""
    run = _replay(spark, folder, "stream_ad_click_trend", start_ad_click_trend, clock=lambda: STREAM_TREND_AS_OF)
    return ad_click_trend_result(spark, run, STREAM_TREND_AS_OF)


def stream_ad_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    """Replay through the blacklist; the users on the list at the end."""
    return blacklist_result(spark, _replay(spark, folder, "stream_ad_blacklist", start_blacklist))


def stream_drop_blacklisted(spark: SparkSession, folder: str) -> DataFrame:
    """Replay through the blacklist; the clicks that passed the list as it
    stood before their micro-batch."""
    return kept_clicks_result(spark, _replay_in_order(spark, folder, "stream_drop_blacklisted", start_blacklist))


def stream_ad_click_counts_excluding_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    """Replay through the blacklist; running clicks per (date, area, city, ad)
    of the clicks that passed the list."""
    run = _replay_in_order(spark, folder, "stream_ad_click_counts_excluding_blacklist", start_blacklist)
    wait_for([start_kept_click_counts(kept_clicks(spark, run), run, REPLAY_TRIGGER)])
    return running_counts_result(spark, run, "kept_click_counts")


def stream_top_ads_per_area_excluding_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    """Replay through the blacklist; JSON top-3 ranking per (date, area) of
    the clicks that passed the list."""
    run = _replay_in_order(spark, folder, "stream_top_ads_per_area_excluding_blacklist", start_blacklist)
    wait_for([start_kept_top_ads(kept_clicks(spark, run), run, 3, REPLAY_TRIGGER)])
    return top_ads_json_result(spark, run, "kept_top_ads_json")
