"""Column expressions shared by the analyses.

Everything here builds built-in Spark expressions, so it runs inside
whole-stage code generation on the executors and never calls back into
Python.  Times are handled as epoch values so the results do not depend on
the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A base-10 integer: optional minus sign, then digits, nothing else.
INTEGER_PATTERN = r"\A-?[0-9]+\z"

# Format of action_time and date in the action table.
ACTION_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"

MS_PER_DAY = 86_400_000


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_or_null(text: Column) -> Column:
    """The text as a bigint when it is a base-10 integer that fits, else null.

    The cast runs first (it is cheap and rejects most bad text); the pattern
    then rules out what a cast tolerates, such as surrounding white space.
    """
    number = text.try_cast("bigint")
    return F.when(number.isNotNull() & text.rlike(INTEGER_PATTERN), number)


def id_list(text: Column | str) -> Column:
    """A comma-joined id list as array<bigint>.

    Elements are trimmed; empty and non-integer elements are dropped; order
    and repeats are kept.  Null stays null.
    """
    text = as_col(text)
    parts = F.transform(F.split(text, ",", -1), lambda x: integer_or_null(F.trim(x)))
    return F.when(text.isNotNull(), F.filter(parts, lambda x: x.isNotNull()))


def present_id(c: Column | str) -> Column:
    """A click id with the absent markers (null, -1) turned into null."""
    c = as_col(c)
    return F.when(c != -1, c)


def utc_time(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text read as a UTC instant; null if unreadable.

    The explicit zero offset makes the reading independent of the session
    time zone.
    """
    text = as_col(text)
    return F.try_to_timestamp(F.concat(text, F.lit("Z")),
                              F.lit(ACTION_TIME_FORMAT + "X"))


def text_date(text: Column | str) -> Column:
    """``yyyy-MM-dd`` text as a date; null if unreadable."""
    return F.try_to_date(as_col(text), DATE_FORMAT)


def utc_date_of_millis(ms: Column) -> Column:
    """The UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def floor_millis(ms: Column, step_ms: int) -> Column:
    """Epoch milliseconds rounded down to a multiple of ``step_ms``."""
    return ms - F.pmod(ms, F.lit(step_ms))


def utc_hour(ts: Column) -> Column:
    """Hour of the day (0-23) of an instant, in UTC."""
    return (F.pmod(F.unix_seconds(ts), F.lit(86_400)) / 3600).cast("int")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return utc_date_of_millis(F.unix_millis(ts))


def interval_millis(span: str | int | float) -> int:
    """A duration given as milliseconds, seconds or text like '60 seconds'."""
    if isinstance(span, (int, float)):
        return int(span * 1000)
    amount, _, unit = span.strip().partition(" ")
    unit = unit.strip().lower().rstrip("s") or "second"
    factor = {
        "millisecond": 1, "ms": 1, "second": 1000, "sec": 1000,
        "minute": 60_000, "min": 60_000, "hour": 3_600_000, "day": 86_400_000,
    }[unit]
    return int(float(amount) * factor)


def epoch_millis(moment) -> int:
    """Epoch milliseconds of a point in time given by the caller.

    Accepts epoch milliseconds, a ``datetime`` (naive ones are UTC) or ISO
    text such as ``2025-07-28 12:00:00`` (UTC unless it names an offset).
    """
    if isinstance(moment, (int, float)):
        return int(moment)
    if isinstance(moment, str):
        moment = _dt.datetime.fromisoformat(moment.strip().replace("Z", "+00:00"))
    if isinstance(moment, _dt.date) and not isinstance(moment, _dt.datetime):
        moment = _dt.datetime(moment.year, moment.month, moment.day)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=_dt.timezone.utc)
    return int(round(moment.timestamp() * 1000))


def literal_rows(spark, rows, schema):
    """A small DataFrame of parameter rows, built inside the JVM.

    ``schema`` is a StructType; rows are tuples in its order.  The rows
    become a literal array exploded from a one-row range, so no Python
    worker runs to produce them.
    """
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name)
                          for v, f in zip(row, schema.fields)]) for row in rows]
    if not structs:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                       for f in schema.fields])
    return spark.range(1).select(F.inline(F.array(*structs)))
