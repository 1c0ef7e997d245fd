"""DuckDB statements stating how raw action rows are read.

``ids_sql`` is the id-list rule (split on commas, trim, keep base-10
integers, keep order and repeats, null stays null), shared by every
statement over the action table.
"""


def ids_sql(column: str) -> str:
    """DuckDB expression: a comma-joined id list as a list of BIGINT."""
    item = "trim(x)"
    parsed = (f"list_transform(string_split({column}, ','), lambda x: "
              f"CASE WHEN regexp_full_match({item}, '-?[0-9]+') "
              f"THEN TRY_CAST({item} AS BIGINT) END)")
    return (f"CASE WHEN {column} IS NULL THEN NULL ELSE "
            f"list_filter({parsed}, lambda y: y IS NOT NULL) END")


def utc_time_sql(column: str) -> str:
    return f"try_strptime({column}, '%Y-%m-%d %H:%M:%S')"


CLICK_ID = "CASE WHEN click_category_id <> -1 THEN click_category_id END"

NORMALIZE_ACTIONS_SQL = f"""
WITH typed AS (
  SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, user_id, session_id, page_id,
         {utc_time_sql('action_time')} AS action_time, search_keyword,
         {CLICK_ID} AS click_category_id,
         CASE WHEN click_product_id <> -1 THEN click_product_id END AS click_product_id,
         {ids_sql('order_category_ids')} AS order_category_ids,
         {ids_sql('order_product_ids')} AS order_product_ids,
         {ids_sql('pay_category_ids')} AS pay_category_ids,
         {ids_sql('pay_product_ids')} AS pay_product_ids,
         city_id
  FROM user_visit_action
)
SELECT *, CASE WHEN click_category_id IS NOT NULL THEN 'click'
               WHEN len(order_category_ids) > 0 THEN 'order'
               WHEN len(pay_category_ids) > 0 THEN 'pay'
               WHEN search_keyword IS NOT NULL THEN 'search' END AS action_kind
FROM typed
"""
