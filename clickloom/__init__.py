"""clickloom: e-commerce clickstream and ad-click analytics on Spark.

Batch analyses rank categories, sessions and regional products, profile and
sample sessions, and measure page conversion and dwell time over the user
action table.  Ad-click analyses parse the click topic, keep a click-fraud
blacklist, count clicks by day, area, city and ad, rank ads and follow the
click trend, in batch and as Structured Streaming queries.
"""
