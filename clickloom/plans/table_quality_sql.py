"""DuckDB statement stating what the table check returns."""

from clickloom.schemas import AD_CLICK_RECORD, CITY_INFO, PRODUCT_INFO, RAW_ACTION, USER_INFO
from clickloom.sources.actions_sql import utc_time_sql
from clickloom.sources.clicks_sql import VALID_CLICKS_SQL

_COLUMNS = {"user_visit_action": RAW_ACTION.names, "user_info": USER_INFO.names, "product_info": PRODUCT_INFO.names,
            "city_info": CITY_INFO.names, "ad_click_log": AD_CLICK_RECORD.names}
_NOT_AN_ID = """len(list_filter(string_split({0}, ','), lambda x:
  trim(x) <> '' AND NOT (regexp_full_match(trim(x), '-?[0-9]+') AND TRY_CAST(trim(x) AS BIGINT) IS NOT NULL))) > 0"""
_UNREADABLE = {"date": "try_strptime(date, '%Y-%m-%d') IS NULL",
               "action_time": f"{utc_time_sql('action_time')} IS NULL",
               **{c: _NOT_AN_ID.format(c) for c in ("order_category_ids", "order_product_ids", "pay_category_ids",
                                                    "pay_product_ids")}}
_KNOWN = {"user_id": "SELECT user_id FROM user_info", "city_id": "SELECT city_id FROM city_info",
          "click_product_id": "SELECT product_id FROM product_info"}


def _check(table: str, column: str, problem: str, bad: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{problem}' AS problem, "
            f"count(*) AS row_count, {bad} AS bad_count FROM {table}")


def _rows(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


TABLE_QUALITY_REPORT_SQL = VALID_CLICKS_SQL + " UNION ALL ".join(
    [_check(t, c, "missing", _rows(f"{c} IS NULL")) for t, columns in _COLUMNS.items() for c in columns]
    + [_check("user_visit_action", c, "unreadable", _rows(f"{c} IS NOT NULL AND {bad}"))
       for c, bad in _UNREADABLE.items()]
    + [_check("ad_click_log", "line", "unreadable", _rows(
        "line IS NOT NULL AND (kafka_partition, kafka_offset) NOT IN (SELECT (kafka_partition, kafka_offset) "
        "FROM clicks)"))]
    + [_check("user_visit_action", c, "unknown", _rows(f"{c} IS NOT NULL AND {c} <> -1 AND {c} NOT IN ({known})"))
       for c, known in _KNOWN.items()]
    + [_check(t, "*", "repeated", f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))")
       for t in _COLUMNS])
