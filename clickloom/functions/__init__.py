"""Column expressions: id lists, wire fields, epoch-based time helpers."""

from clickloom.functions.columns import (
    id_list,
    integer_or_null,
    interval_millis,
    present_id,
    text_date,
    utc_date,
    utc_date_of_millis,
    utc_hour,
    utc_time,
)

__all__ = [
    "id_list", "integer_or_null", "interval_millis", "present_id", "text_date",
    "utc_date", "utc_date_of_millis", "utc_hour", "utc_time",
]
