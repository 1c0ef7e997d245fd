"""Laws of the results, and operators against brute-force versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from clickloom import jobs
from clickloom.operators.ranking import rank_all
from clickloom.sources.clicks import ad_click_rejects, parse_ad_clicks, with_wire_fields
from clickloom.sources.tables import read_table


def test_parsed_and_rejected_records_split_the_log(spark, odd):
    log = read_table(spark, odd, "ad_click_log")
    valid = {(r[0], r[1]) for r in parse_ad_clicks(log).select("kafka_partition",
                                                               "kafka_offset").collect()}
    bad = {(r[0], r[1]) for r in ad_click_rejects(log).select("kafka_partition",
                                                              "kafka_offset").collect()}
    every = {(r[0], r[1]) for r in log.select("kafka_partition", "kafka_offset")
             .distinct().collect()}
    assert not valid & bad and valid | bad == every


def test_encoded_lines_parse_back_to_the_same_clicks(spark, odd):
    encoded = jobs.encode_ad_clicks(spark, odd)
    again = parse_ad_clicks(encoded.withColumn("arrival_time", F.current_timestamp()))
    cols = ["kafka_partition", "kafka_offset", "event_time", "area", "city", "user_id", "ad_id"]
    first = sorted(map(tuple, jobs.parse_ad_clicks(spark, odd).select(*cols).collect()))
    assert sorted(map(tuple, again.select(*cols).collect())) == first
    # A line with exactly five fields comes back unchanged.
    plain = (with_wire_fields(read_table(spark, odd, "ad_click_log")).where("valid")
             .where(F.size(F.split("line", " ", -1)) == 5)
             .select("kafka_partition", "kafka_offset", "line").distinct())
    joined = plain.join(encoded.withColumnRenamed("line", "out"),
                        ["kafka_partition", "kafka_offset"])
    assert joined.where("line <> out").count() == 0


def test_blacklist_grows_as_the_threshold_falls(spark, sf0001):
    from clickloom.plans.ads import ad_blacklist
    clicks = jobs.parse_ad_clicks(spark, sf0001)
    sets = [{r[0] for r in ad_blacklist(clicks, t).collect()} for t in (2, 5, 20, 100)]
    assert sets[0] >= sets[1] >= sets[2] >= sets[3]


def test_transition_rates_sum_to_at_most_one(spark, odd):
    matrix = jobs.page_transition_matrix(spark, odd)
    sums = matrix.groupBy("from_page").agg(F.sum("rate").alias("s")).collect()
    assert all(r["s"] <= 1 + 1e-9 for r in sums)
    conversion = {(r[0], r[1]): r[2] for r in jobs.page_conversion(spark, odd).collect()}
    every = {(r[0], r[1]): r[2] for r in matrix.collect()}
    assert all(every[k] == v for k, v in conversion.items())


def _brute_hops(rows):
    """Successor by sorting each whole session in Python."""
    sessions_ = defaultdict(list)
    for s, t, p in rows:
        if t is not None:
            sessions_[s].append((t, p))
    jumps, dwell = Counter(), defaultdict(lambda: [0, 0])
    paths = Counter()
    for acts in sessions_.values():
        acts.sort()
        for (_, p1), (_, p2), (_, p3) in zip(acts, acts[1:], acts[2:]):
            paths[(p1, p2, p3)] += 1
        for (t1, p1), (t2, p2) in zip(acts, acts[1:]):
            jumps[(p1, p2)] += 1
            dwell[p1][0] += int((t2 - t1).total_seconds() * 1000)
            dwell[p1][1] += 1
    return jumps, {p: tuple(v) for p, v in dwell.items()}, paths


def test_rank_all_numbers_rows_like_a_full_sort(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randrange(0, 50), rnd.randrange(0, 5)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, a long, b long").repartition(7)
    ranked = rank_all(df, [F.col("a").desc(), F.col("b").asc(), F.col("id").asc()])
    got = {r["id"]: r["rank"] for r in ranked.collect()}
    want = {row[0]: i + 1 for i, row in enumerate(sorted(rows, key=lambda r: (-r[1], r[2], r[0])))}
    assert got == want


def test_results_do_not_depend_on_the_session_time_zone(spark, sf0001):
    def run():
        return [sorted(map(repr, job(spark, sf0001).collect())) for job in
                (jobs.normalize_actions, jobs.session_summary, jobs.ad_click_trend_history,
                 jobs.sample_sessions, jobs.top_categories_per_day)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    utc = run()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        elsewhere = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert elsewhere == utc


def test_rank_all_with_many_small_partitions(spark):
    # Many shuffle partitions with little data invite adaptive coalescing.
    rows = [(i, i % 13) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, a long").repartition(50)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "64")
        ranked = rank_all(df, [F.col("a").asc(), F.col("id").desc()])
        got = sorted((r["rank"], r["id"]) for r in ranked.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    want = [(i + 1, row[0]) for i, row in enumerate(sorted(rows, key=lambda r: (r[1], -r[0])))]
    assert got == want
