"""Reading the stored tables.

Tables are Parquet, one dataset per table name below a folder, or catalog
tables.  Nothing is read eagerly: the returned DataFrames are scans that
Catalyst prunes to the columns a plan uses and filters with the pushed-down
predicates (the date range reaches the scan as a Parquet filter, or as
partition pruning when the table is partitioned by date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACTIONS = "user_visit_action"
USERS = "user_info"
PRODUCTS = "product_info"
CITIES = "city_info"
CLICK_LOG = "ad_click_log"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder laid out as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_catalog_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """A table of the session catalog, optionally in a given database."""
    return spark.table(f"{database}.{name}" if database else name)
