"""Publisher log analysis: event counts, broker outages and lost readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.arguments import is_blank
from skyledger.functions.times import parse_log_time, seconds_between
from skyledger.operators.joins import with_city_name
from skyledger.operators.ordered import assign_range_blocks, with_preceding_aggregates

# Event names as the publishers log them.
CONNECTED = "MQTT Connected"
CONNECT_ATTEMPT = "MQTT Connect Attempt"
FETCH_FAILED = "API Fetch Failed"
CONNECTION_LOSS_EVENTS = (
    "MQTT Disconnected",
    "MQTT Connection Failed",
    "MQTT Publish Failed",
    "MQTT Publish Exception",
    "Shutdown",
)

# Events that indicate a lost reading, mapped to a cause and a regex for the city in `details`.
BEFORE_FIRST_COLON = r"(?s)^(.*?): "
LOSS_EVENTS = {
    FETCH_FAILED: ("fetch_failed", BEFORE_FIRST_COLON),
    "API Data Invalid": ("data_invalid", BEFORE_FIRST_COLON),
    "Queue Full": ("queue_full", r"(?s)^Dropping data for (.*)"),
    "MQTT Publish Exception": ("publish_failed", BEFORE_FIRST_COLON),
    "MQTT Publish Failed": ("publish_failed", r"(?s)^(.*) RC="),
}


def _log_time() -> Column:
    return parse_log_time(F.col("logged_at"))


def _reject_reason() -> Column:
    return F.when(is_blank(F.col("event")), "no_event").when(
        _log_time().isNull(), "bad_time"
    )


def get_rejected_lines(log: DataFrame) -> DataFrame:
    """Return log lines with a blank event or an unparseable timestamp, with `reject_reason`."""
    return log.withColumn("reject_reason", _reject_reason()).dropna(
        subset=["reject_reason"]
    )


def get_valid_lines(log: DataFrame) -> DataFrame:
    """Return deduplicated valid log lines with their parsed `time`."""
    lines = log.filter(_reject_reason().isNull())
    return lines.select(
        "line_id", "publisher_id", _log_time().alias("time"), "event"
    ).distinct()


def count_events(log: DataFrame) -> DataFrame:
    """Count log lines per publisher, UTC day and event, with the first and last timestamps."""
    day = F.to_date("time").alias("log_date")
    return (
        get_valid_lines(log)
        .groupBy("publisher_id", day, "event")
        .agg(
            F.count("*").alias("line_count"),
            F.min("time").alias("first_at"),
            F.max("time").alias("last_at"),
        )
    )


def find_outages(log: DataFrame) -> DataFrame:
    """Find broker outages, each from a publisher's first connection loss to its next connection.

    Successful connections split a publisher's log into spans with at most one outage each.
    """
    event = F.col("event")
    is_disconnect = event.isin(list(CONNECTION_LOSS_EVENTS))
    is_connect = event == CONNECTED
    is_attempt = event == CONNECT_ATTEMPT
    order_cols = ["time", "line_id"]
    lines = with_preceding_aggregates(
        assign_range_blocks(
            get_valid_lines(log.filter(is_disconnect | is_connect | is_attempt)),
            ["publisher_id", *order_cols],
        ),
        ["publisher_id"],
        order_cols,
        span=(F.sum, F.when(is_connect, 1)),
        link=(
            F.max,
            F.when(~is_attempt, F.struct(*order_cols, is_disconnect.alias("down"))),
        ),
    )
    return (
        lines.groupBy("publisher_id", "span")
        .agg(
            F.min(F.when(is_disconnect, F.struct(*order_cols, event))).alias("start"),
            F.max(F.when(is_connect, F.col("time"))).alias("ended_at"),
            F.count_if(is_attempt & F.col("link.down")).alias("attempts"),
        )
        .filter(F.col("start").isNotNull())
        .select(
            F.col("start.line_id").alias("start_line_id"),
            "publisher_id",
            F.col("start.time").alias("started_at"),
            F.col("start.event").alias("cause"),
            "ended_at",
            seconds_between(F.col("start.time"), F.col("ended_at")).alias(
                "seconds_down"
            ),
            "attempts",
        )
    )


def extract_losses(log: DataFrame) -> DataFrame:
    """Extract deduplicated lost-reading events with `city`, `cause` and `time` (if parseable)."""
    event, details = F.col("event"), F.col("details")
    causes, city_names = [], []
    for event_name, (cause, pattern) in LOSS_EVENTS.items():
        causes.append(F.when(event == event_name, cause))
        city_names.append(
            F.when(event == event_name, F.regexp_extract_all(details, F.lit(pattern)))
        )
    return log.select(
        "line_id",
        _log_time().alias("time"),
        F.coalesce(*causes).alias("cause"),
        F.explode(F.coalesce(*city_names)).alias("city"),
    ).distinct()


def extract_failed_fetches(log: DataFrame) -> DataFrame:
    """Return the failed fetches from `extract_losses` that have a parseable timestamp."""
    return extract_losses(log.filter(F.col("event") == FETCH_FAILED)).dropna(
        subset=["time"]
    )


def loss_counts(log: DataFrame) -> DataFrame:
    """Count lost readings per logged city name, with a column for each cause."""
    causes = dict.fromkeys(cause for cause, _ in LOSS_EVENTS.values())
    counts = (F.count_if(F.col("cause") == cause).alias(cause) for cause in causes)
    return extract_losses(log).groupBy("city").agg(*counts)


def summarise_losses_by_city(
    log: DataFrame, readings: DataFrame, cities: DataFrame
) -> DataFrame:
    """Join `loss_counts` to the number of stored readings for each city name."""
    stored_counts = (
        with_city_name(readings.groupBy("city_id").count(), cities, "city")
        .groupBy("city")
        .agg(F.sum("count").alias("stored_readings"))
    )
    return (
        loss_counts(log)
        .join(stored_counts, "city", "left")
        .fillna(0, ["stored_readings"])
    )
