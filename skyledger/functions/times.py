"""Parsing, formatting and calendar arithmetic for `timestamp_ntz` values in UTC.

`date_trunc`, `date_format` and `to_timestamp` convert these values through the session time zone,
which shifts times that fall within a DST transition. The expressions here avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.domain import LOCAL_ZONE

# Message times are day/month-year-hour:minute and may be unpadded. Log times add padded seconds.
MESSAGE_TIME_PATTERN = r"^ *(\d\d?)/(\d\d?)-(?!0000)(\d{4})-(\d\d?:\d\d?)\z"
LOG_TIME_PATTERN = r"^(\d\d)/(\d\d)-(?!0000)(\d{4})-(\d\d:\d\d:\d\d)\z"
ISO_TIME_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"

SECONDS_FROM_YEAR_ONE_TO_1970 = 62_135_596_800


def _parse_day_first(text: Column, pattern: str) -> Column:
    reordered = F.regexp_replace(text, pattern, "$3-$2-$1 $4")
    return F.when(text.rlike(pattern), reordered.try_cast("timestamp_ntz"))


def parse_wire_time(text: Column) -> Column:
    """Parse a message timestamp, or return null if it is malformed or out of range."""
    return _parse_day_first(text, MESSAGE_TIME_PATTERN)


def parse_log_time(text: Column) -> Column:
    """Parse a log timestamp, or return null if it is truncated or invalid."""
    return _parse_day_first(text, LOG_TIME_PATTERN)


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp to UTC, or return null if invalid. A missing offset means UTC."""
    with_offset = F.when(
        text.rlike(ISO_TIME_PATTERN + r"(Z|[+-]\d\d:\d\d)\z"), text
    ).when(text.rlike(ISO_TIME_PATTERN + r"\z"), F.concat(text, F.lit("Z")))
    return utc_time(with_offset.try_cast("timestamp_ltz"))


def utc_time(instant: Column) -> Column:
    """Convert a `timestamp_ltz` to a `timestamp_ntz` in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def _format_day_first(time: Column) -> Column:
    return F.date_format(time.cast("date"), "dd/MM-yyyy")


def _format_time_of_day(time: Column, time_format: str) -> Column:
    return F.substring_index(time.cast("string"), " ", -1).substr(1, len(time_format))


def format_wire_time(time: Column) -> Column:
    """Format as `dd/MM-yyyy-HH:mm`, truncating seconds."""
    return F.concat(
        _format_day_first(time), F.lit("-"), _format_time_of_day(time, "HH:mm")
    )


def format_log_time(time: Column) -> Column:
    """Format as `dd/MM-yyyy-HH:mm:ss`, truncating fractional seconds."""
    return F.concat(
        _format_day_first(time), F.lit("-"), _format_time_of_day(time, "HH:mm:ss")
    )


def format_display_time(time: Column) -> Column:
    """Format as `HH:mm dd/MM-yyyy` for display on the web page."""
    return F.concat(
        _format_time_of_day(time, "HH:mm"), F.lit(" "), _format_day_first(time)
    )


def format_iso_time(time: Column) -> Column:
    """Format as `yyyy-MM-ddTHH:mm:ss`, adding six-digit microseconds only if they are nonzero."""
    text = F.translate(time.cast("string"), " ", "T")
    width = len("yyyy-MM-ddTHH:mm:ss.SSSSSS")
    return F.when(text.contains("."), F.rpad(text, width, "0")).otherwise(text)


def hour_label(hour: Column) -> Column:
    """Format an hour of the day (0 to 23) as `HH:00:00`."""
    return F.get(F.lit([f"{h:02}:00:00" for h in range(24)]), hour)


def add_hours(time: Column, hours: Column | int) -> Column:
    """Add the given number of hours to a timestamp."""
    return F.timestamp_add("HOUR", F.lit(hours), time)


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return add_hours(time.cast("date").cast("timestamp_ntz"), F.hour(time))


def epoch_hours(time: Column) -> Column:
    """Return whole hours since the Unix epoch, for arithmetic and window range frames."""
    return F.unix_date(time.cast("date")).cast("bigint") * 24 + F.hour(time)


def month_start(time: Column) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return F.trunc(time.cast("date"), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, rounded down; negative if `end` is earlier."""
    return F.floor((end - start).cast("decimal(18,6)")).cast("bigint")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the minutes from `start` to `end`, rounded down."""
    return F.floor(seconds_between(start, end) / 60)


def local_time(time: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert a UTC timestamp to wall-clock time in `zone`.

    Equivalent to `convert_timezone`, which re-parses both zone names for every row and is several
    times slower than adding the offset derived from `from_utc_timestamp`.
    """
    year_one = F.lit("0001-01-01").cast("timestamp_ntz")
    epoch_seconds = (time - year_one).cast("bigint") - SECONDS_FROM_YEAR_ONE_TO_1970
    offset = (
        F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(epoch_seconds), zone))
        - epoch_seconds
    )
    return time + offset.cast("interval second")


def hours_in_local_day(day: Column, zone: str = LOCAL_ZONE) -> Column:
    """Return the number of hours in a local day: 23, 24 or 25, depending on DST."""
    start, end = (
        F.convert_timezone(F.lit(zone), F.lit("UTC"), midnight.cast("timestamp_ntz"))
        for midnight in (day, F.date_add(day, 1))
    )
    return F.round(seconds_between(start, end) / 3600).cast("int")
