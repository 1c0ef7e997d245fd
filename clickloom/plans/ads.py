"""Ad-click analyses over valid clicks (see :mod:`clickloom.sources.clicks`).

All of them take a DataFrame of valid clicks, batch or streaming where the
operation allows it, so the batch jobs and the streaming jobs share one
definition.  Counting is always a ``groupBy`` with partial aggregation, so
the fraud account that sends a large share of all clicks is combined in the
map tasks before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.columns import epoch_millis, floor_millis, interval_millis
from clickloom.operators.ranking import top_n_per_group
from clickloom.session import spread

DEFAULT_THRESHOLD = 100


def ad_user_daily_clicks(clicks: DataFrame) -> DataFrame:
    """Valid clicks per (date, ad, user): the state behind the blacklist."""
    return (clicks.groupBy("date", "ad_id", "user_id")
            .agg(F.count(F.lit(1)).alias("click_count")))


def ad_blacklist(clicks: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Users with at least ``threshold`` clicks on one ad on one day."""
    daily = ad_user_daily_clicks(clicks)
    return daily.where(F.col("click_count") >= F.lit(int(threshold))).select("user_id").distinct()


def drop_blacklisted(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Clicks of users not on the blacklist (all clicks of listed users go).

    The blacklist is usually tiny, and adaptive execution broadcasts it once
    its size is measured; when it is large both sides are shuffled on
    user_id and the skewed partition of a heavy user is split.
    """
    return clicks.join(blacklist.select("user_id"), "user_id", "left_anti") \
        .select(*clicks.columns)


def ad_click_counts(clicks: DataFrame) -> DataFrame:
    """Valid clicks per (date, area, city, ad)."""
    return (clicks.groupBy("date", "area", "city", "ad_id")
            .agg(F.count(F.lit(1)).alias("click_count")))


def ad_click_counts_by_area(clicks: DataFrame) -> DataFrame:
    """Valid clicks per (date, area, ad), cities summed."""
    return (clicks.groupBy("date", "area", "ad_id")
            .agg(F.count(F.lit(1)).alias("click_count")))


def ad_order():
    """Ads by count descending, then ad id ascending."""
    return [F.col("click_count").desc(), F.col("ad_id").asc()]


def rank_ads(area_counts: DataFrame, n: int | None = 3) -> DataFrame:
    """Rank per-(date, area, ad) counts within each (date, area)."""
    ranked = top_n_per_group(area_counts, ["date", "area"], ad_order(), n)
    return ranked.select("date", "area", "ad_id", "click_count", "rank")


def top_ads_per_area(clicks: DataFrame, n: int | None = 3) -> DataFrame:
    """The first ``n`` ads by clicks of each (date, area), ties by ad id."""
    return rank_ads(ad_click_counts_by_area(clicks), n)


def ranking_json(ranked: DataFrame) -> DataFrame:
    """One JSON ranking per (date, area) from ranked ad rows.

    The text is an array, in rank order, of one-entry objects from the ad id
    to its count: ``[{"17":40},{"3":12}]``.  A group holds at most n rows.
    """
    entries = F.array_sort(F.collect_list(F.struct("rank", "ad_id", "click_count")))
    as_json = F.to_json(F.transform(
        entries, lambda e: F.create_map(e["ad_id"].cast("string"), e["click_count"])))
    return ranked.groupBy("date", "area").agg(as_json.alias("top_ads_json"))


def top_ads_json(clicks: DataFrame, n: int | None = 3) -> DataFrame:
    """The top ``n`` ads of each (date, area) as JSON ranking text."""
    return ranking_json(top_ads_per_area(clicks, n))


def _bucket_start(ms, bucket_ms: int):
    return F.timestamp_millis(floor_millis(ms, bucket_ms))


def ad_click_trend(clicks: DataFrame, as_of, span="60 seconds",
                   bucket="10 seconds") -> DataFrame:
    """Clicks per bucket over ``[as_of - span, as_of)`` by event time.

    Buckets are aligned to multiples of ``bucket`` from the Unix epoch;
    empty buckets are absent.  Choosing by event time makes the trend
    replayable: the same log always gives the same answer.
    """
    span_ms, bucket_ms = interval_millis(span), interval_millis(bucket)
    end = F.lit(epoch_millis(as_of))
    ms = F.unix_millis("event_time")
    return (clicks.where((ms >= end - F.lit(span_ms)) & (ms < end))
            .groupBy(_bucket_start(ms, bucket_ms).alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("click_count")))


def ad_click_trend_by_arrival(clicks: DataFrame, as_of, span="60 seconds",
                              bucket="10 seconds") -> DataFrame:
    """Clicks chosen by arrival time in ``[as_of - span, as_of)``, bucketed
    by event time; late or early clicks give buckets outside the span."""
    span_ms, bucket_ms = interval_millis(span), interval_millis(bucket)
    end = F.lit(epoch_millis(as_of))
    arrival = F.unix_millis("arrival_time")
    ms = F.unix_millis("event_time")
    return (clicks.where((arrival >= end - F.lit(span_ms)) & (arrival < end))
            .groupBy(_bucket_start(ms, bucket_ms).alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("click_count")))


def bucket_counts(clicks: DataFrame, bucket_ms: int, keys: tuple[str, ...] = ()) -> DataFrame:
    """Clicks per (keys, bucket start in epoch ms)."""
    ms = F.unix_millis("event_time")
    return (clicks.groupBy(*keys, floor_millis(ms, bucket_ms).alias("_bucket_ms"))
            .agg(F.count(F.lit(1)).alias("click_count")))


def ad_click_trend_history(clicks: DataFrame, span="60 seconds",
                           slide="10 seconds") -> DataFrame:
    """Every refresh of the last-minute trend over the whole log.

    Clicks are counted once per bucket, then each non-empty bucket is
    repeated for the span / slide refreshes whose window covers it.
    """
    span_ms, slide_ms = interval_millis(span), interval_millis(slide)
    if span_ms % slide_ms:
        raise ValueError("span must be a multiple of slide")
    per_bucket = bucket_counts(clicks, slide_ms)
    refreshes = per_bucket.select(
        "_bucket_ms", "click_count",
        F.explode(F.sequence(F.lit(1), F.lit(span_ms // slide_ms))).alias("_k"))
    return refreshes.select(
        F.timestamp_millis(F.col("_bucket_ms") + F.col("_k") * F.lit(slide_ms)).alias("window_end"),
        F.timestamp_millis("_bucket_ms").alias("bucket_start"),
        "click_count")


def city_ad_traffic(clicks: DataFrame, window="60 seconds", slide="10 seconds") -> DataFrame:
    """Clicks per (sliding window, city, ad).

    Windows are ``[s, s + window)`` with ``s`` a multiple of ``slide``.  The
    clicks are first counted per (slide bucket, city, ad), and the windows are
    made of these counts.
    """
    window_ms, slide_ms = interval_millis(window), interval_millis(slide)
    if window_ms % slide_ms:
        raise ValueError("window must be a multiple of slide")
    return sliding_windows(bucket_counts(clicks, slide_ms, ("city", "ad_id")), window, slide)


def sliding_windows(per_bucket: DataFrame, window="60 seconds", slide="10 seconds") -> DataFrame:
    """Clicks per (sliding window, city, ad) from counts per slide bucket
    (``_bucket_ms``), city and ad, each once.

    Each window is made at the first of its buckets that has clicks, from the
    few buckets that follow, so counts need not be repeated for every window
    that they fall into.
    """
    window_ms, slide_ms = interval_millis(window), interval_millis(slide)
    bucket, reach = F.col("_bucket_ms"), window_ms - slide_ms
    own = Window.partitionBy("city", "ad_id").orderBy("_bucket_ms")
    ahead = F.collect_list(F.struct("_bucket_ms", "click_count")).over(own.rangeBetween(0, reach))
    # Windows that start earlier have the bucket before this one as their first.
    earliest = F.greatest(bucket - F.lit(reach), F.lag("_bucket_ms").over(own) + F.lit(slide_ms))

    def clicks_from(start):
        inside = F.filter("_ahead", lambda b: b["_bucket_ms"] < start + F.lit(window_ms))
        return F.aggregate(inside, F.lit(0).cast("long"), lambda total, b: total + b["click_count"])

    windows = F.transform(F.sequence("_earliest", bucket, F.lit(slide_ms).cast("long")),
                          lambda start: F.struct(start.alias("_start_ms"), clicks_from(start).alias("click_count")))
    return (spread(per_bucket, "city", "ad_id")
            .select("city", "ad_id", "_bucket_ms", ahead.alias("_ahead"), earliest.alias("_earliest"))
            .select("city", "ad_id", F.inline(windows))
            .select(F.timestamp_millis("_start_ms").alias("window_start"),
                    F.timestamp_millis(F.col("_start_ms") + F.lit(window_ms)).alias("window_end"),
                    "city", "ad_id", "click_count"))
