"""Records of the ad-click topic: parsing, rejects and the wire format.

The producer sends one text line per click::

    <epoch ms> <area> <city> <user id> <ad id>

separated by single spaces.  A line is cut at each single space, so a doubled
space or a city name with a space shifts the fields and makes the line
invalid.  Fields after the fifth are ignored.  A record stored twice at the
same (partition, offset) is one click.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.columns import integer_or_null, utc_date_of_millis

RECORD_KEY = ["kafka_partition", "kafka_offset"]


# A valid line: an integer, two fields without spaces, two integers, then
# the end of the line or a space before further fields.  A time of up to 15
# digits always fits a timestamp and an id of up to 18 a bigint; lines with
# longer numbers (zero-padded ones, say) are checked by casting.
_LINE = r"\A-?[0-9]{time} [^ ]* [^ ]* -?[0-9]{id} -?[0-9]{id}(?: |\z)"
WIRE_LINE_PATTERN = _LINE.format(time="{1,15}", id="{1,18}")
WIRE_LINE_PATTERN_LONG = _LINE.format(time="+", id="+")

# Epoch milliseconds beyond this do not fit a timestamp.
LATEST_MS = (2**63 - 1) // 1000


def with_wire_fields(records: DataFrame) -> DataFrame:
    """Add the five wire fields and a ``valid`` flag to topic records.

    Validity is one pattern match on the raw line, so a filter on it (which
    Catalyst evaluates before the projection) never splits the line; the
    line is split once, in the projection, for the fields.
    """
    line = F.col("line")
    parts = F.split(line, " ", -1)
    fielded = records.select(
        *records.columns,
        F.get(parts, 0).try_cast("bigint").alias("event_ms"),
        F.get(parts, 1).alias("area"),
        F.get(parts, 2).alias("city"),
        F.get(parts, 3).try_cast("bigint").alias("user_id"),
        F.get(parts, 4).try_cast("bigint").alias("ad_id"))
    # Only a line with a long number reaches the casts.
    time = F.get(parts, 0).try_cast("bigint")
    long_ok = (line.rlike(WIRE_LINE_PATTERN_LONG) & time.between(-LATEST_MS, LATEST_MS)
               & F.get(parts, 3).try_cast("bigint").isNotNull()
               & F.get(parts, 4).try_cast("bigint").isNotNull())
    return fielded.withColumn("valid", F.coalesce(line.rlike(WIRE_LINE_PATTERN) | long_ok,
                                                  F.lit(False)))


def typed_clicks(df: DataFrame) -> DataFrame:
    """Valid rows of :func:`with_wire_fields` in the typed click layout."""
    return df.select(
        "kafka_partition", "kafka_offset", "arrival_time",
        F.timestamp_millis("event_ms").alias("event_time"),
        utc_date_of_millis(F.col("event_ms")).alias("date"),
        "area", "city", "user_id", "ad_id",
    )


def _one_per_record(rows: DataFrame) -> DataFrame:
    """Rows without the further copies of a record.

    Copies agree in every column.  On stored records a plain ``distinct``
    therefore does it, which needs no sort and lets filters on the result pass
    below it; on a stream the state store keeps only the record keys.
    """
    return rows.dropDuplicates(RECORD_KEY) if rows.isStreaming else rows.distinct()


def parse_ad_clicks(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Valid clicks, one per distinct (kafka_partition, kafka_offset).

    Works on batch and streaming records alike.  ``dedupe=False`` is for
    sources without copies, such as a live topic: a query reads each of its
    offsets once.

    ``event_time`` is the first field as UTC epoch milliseconds and ``date``
    its UTC calendar date, however late the record arrived.  Area and city
    are verbatim; the text ``null`` is a value.
    """
    clicks = typed_clicks(with_wire_fields(records).where("valid"))
    return _one_per_record(clicks) if dedupe else clicks


def ad_click_rejects(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Records whose line does not fit the wire format, for quarantine."""
    rejects = (with_wire_fields(records).where(~F.col("valid"))
               .select("kafka_partition", "kafka_offset", "arrival_time", "line"))
    return _one_per_record(rejects) if dedupe else rejects


def encode_ad_clicks(clicks: DataFrame) -> DataFrame:
    """Valid clicks back in the wire format, one line per record.

    The line is epoch milliseconds, area, city, user id and ad id as plain
    base-10 text joined by single spaces; parsing it again gives the same
    five fields.
    """
    line = F.concat_ws(
        " ",
        F.unix_millis("event_time").cast("string"),
        F.col("area"), F.col("city"),
        F.col("user_id").cast("string"), F.col("ad_id").cast("string"))
    return clicks.select("kafka_partition", "kafka_offset", line.alias("line"))


def ad_click_rejects_by_kind(records: DataFrame) -> DataFrame:
    """Rejected records per arrival day (UTC) and kind, for monitoring.

    The kind is the first rule a line breaks: ``empty`` (no text),
    ``short`` (fewer than five fields, heartbeats included), ``bad_time``,
    ``bad_user`` or ``bad_ad`` (the field is not an integer, as when a space
    inside a city name shifts the fields).  Copies of a record count once.
    """
    parts = F.split(F.col("line"), " ", -1)
    kind = (F.when(F.col("line") == "", F.lit("empty"))
            .when(F.size(parts) < 5, F.lit("short"))
            .when(~F.coalesce(integer_or_null(F.get(parts, 0)).between(-LATEST_MS, LATEST_MS),
                              F.lit(False)), F.lit("bad_time"))
            .when(integer_or_null(F.get(parts, 3)).isNull(), F.lit("bad_user"))
            .otherwise(F.lit("bad_ad")))
    rejects = ad_click_rejects(records)
    return (rejects.groupBy(utc_date_of_millis(F.unix_millis("arrival_time")).alias("arrival_date"),
                            kind.alias("kind"))
            .agg(F.count(F.lit(1)).alias("record_count")))
