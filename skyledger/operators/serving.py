"""What the web page asks for, answered for a whole table of requests at once.

Each distinct answer is computed once and then joined to the requests. A request with bad
arguments gets status 400 and never affects another.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.domain import LOCAL_ZONE
from skyledger.functions.arguments import (
    date_value,
    integer_value,
    is_blank,
    is_integer,
)
from skyledger.functions.numbers import display_number
from skyledger.functions.times import (
    format_display_time,
    format_iso_time,
    local_time,
    seconds_between,
)
from skyledger.operators.joins import filter_known_cities, lookup_join
from skyledger.operators.local_days import (
    build_any_city_curves,
    compute_chart_slots,
    build_city_curves,
    empty_curve,
    with_local_time,
)
from skyledger.operators.ordered import as_of_join
from skyledger.operators.readings import latest_readings
from skyledger.periods import DaySpan, utc_days_for_local_day
from skyledger.schemas import MEASURE_TYPE

# The routes of the web page that take arguments.
GRAPH_ROUTE = "/api/getgraphdata"
LATEST_ROUTE = "/api/latest_weather_for_city"
MONTHLY_ROUTE = "/api/monthly_report"

NOT_AVAILABLE = "N/A"


def _http_status(found: Column) -> Column:
    return (
        F.when(~F.col("valid"), 400)
        .when(found, 200)
        .otherwise(404)
        .alias("http_status")
    )


def get_graph_request_days(
    requests: DataFrame, zone: str = LOCAL_ZONE
) -> Collection[date]:
    """The span of UTC days whose readings the graph requests may need."""
    day = date_value(F.col("date_arg"))
    first, last = (
        requests.filter(F.col("route") == GRAPH_ROUTE)
        .agg(F.min(day), F.max(day))
        .first()
    )
    return (
        DaySpan(
            min(utc_days_for_local_day(first, zone)),
            max(utc_days_for_local_day(last, zone)),
        )
        if first
        else ()
    )


def answer_graph_requests(
    requests: DataFrame, readings: DataFrame, cities: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """The 24 `temperatures` of the local day that each request names, for its city or any."""
    day = date_value(F.col("date_arg"))
    city = F.col("city_id_arg")
    asked = requests.filter(F.col("route") == GRAPH_ROUTE).select(
        "request_id",
        day.alias("local_date"),
        is_blank(city).alias("any_city"),
        F.when(is_blank(city), 0).otherwise(integer_value(city)).alias("city_id"),
        (day.isNotNull() & (is_blank(city) | is_integer(city))).alias("valid"),
    )
    wanted = asked.filter("valid")
    # One row per calendar day, however many requests there are.
    days = F.broadcast(wanted.select("local_date").distinct())
    slots = compute_chart_slots(
        with_local_time(readings, zone=zone).join(days, "local_date", "left_semi")
    )
    of_one = build_city_curves(
        slots.join(wanted, ["city_id", "local_date"], "left_semi"), cities
    )
    of_one = of_one.withColumn("any_city", F.lit(False))
    of_any = build_any_city_curves(slots, cities).withColumns(
        {"any_city": F.lit(True), "city_id": F.lit(0)}
    )
    key = ["local_date", "any_city", "city_id"]
    return lookup_join(asked, of_one.unionByName(of_any), key, "left").select(
        "request_id",
        _http_status(found=F.lit(True)),
        F.when(F.col("valid"), F.coalesce("curve", empty_curve())).alias(
            "temperatures"
        ),
    )


def _parse_latest_requests(requests: DataFrame) -> DataFrame:
    city = F.col("city_id_arg")
    return requests.filter(F.col("route") == LATEST_ROUTE).select(
        "request_id",
        "requested_at",
        integer_value(city).alias("city_id"),
        is_integer(city).alias("valid"),
    )


def answer_latest_requests(
    requests: DataFrame, readings: DataFrame, cities: DataFrame
) -> DataFrame:
    """The newest reading of each request's city; 404 if it has none."""
    latest = latest_readings(readings, cities)
    return lookup_join(
        _parse_latest_requests(requests), latest, "city_id", "left"
    ).select(
        "request_id",
        _http_status(found=F.col("weather_data_id").isNotNull()),
        "weather_data_id",
        format_iso_time(F.col("recorded_at")).alias("recorded_at"),
        F.col("temperature_celsius").cast("double"),
        F.col("wind_speed_ms").cast("double"),
        "weather_status",
    )


def answer_monthly_requests(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """The rows of `monthly_reports` for each request's year and month; 404 if there are none."""
    year = F.col("year_arg")
    month = integer_value(F.col("month_arg"))
    asked = requests.filter(F.col("route") == MONTHLY_ROUTE).select(
        "request_id",
        integer_value(year).alias("year"),
        month.alias("month"),
        (is_integer(year) & month.between(1, 12).eqNullSafe(True)).alias("valid"),
    )
    dated = reports.withColumns(
        {"year": F.year("report_month"), "month": F.month("report_month")}
    )
    return lookup_join(asked, dated, ["year", "month"], "left").select(
        "request_id",
        _http_status(found=F.col("report_month").isNotNull()),
        *reports.columns,
    )


def union_answers(graph: DataFrame, latest: DataFrame, monthly: DataFrame) -> DataFrame:
    """The answers of the three routes as one table, in the store's own types."""

    def of_route(answers: DataFrame, route: str, *values: Column | str) -> DataFrame:
        return answers.select(
            "request_id", F.lit(route).alias("route"), "http_status", *values
        )

    measures = (
        F.col(name).cast(MEASURE_TYPE)
        for name in ("temperature_celsius", "wind_speed_ms")
    )
    reading = F.col("recorded_at").cast("timestamp_ntz"), *measures, "weather_status"
    report = (
        "weather_status",
        "avg_temp",
        "min_city",
        "min_temp",
        "max_city",
        "max_temp",
    )
    return (
        of_route(graph, GRAPH_ROUTE, "temperatures")
        .unionByName(of_route(latest, LATEST_ROUTE, *reading), allowMissingColumns=True)
        .unionByName(
            of_route(monthly, MONTHLY_ROUTE, *report), allowMissingColumns=True
        )
    )


def compute_freshness(
    requests: DataFrame, readings: DataFrame, cities: DataFrame
) -> DataFrame:
    """For each latest-weather request, the reading that was newest at that moment, and its age."""
    asked = filter_known_cities(_parse_latest_requests(requests), cities).select(
        "city_id",
        F.col("requested_at").alias("time"),
        F.col("request_id").alias("row_id"),
    )
    shown = readings.select(
        "city_id",
        F.col("recorded_at").alias("time"),
        F.col("link_id").alias("row_id"),
        "weather_data_id",
        "temperature_celsius",
    )
    return as_of_join(asked, shown, "city_id").select(
        F.col("row_id").alias("request_id"),
        "city_id",
        "latest.weather_data_id",
        F.col("latest.time").alias("recorded_at"),
        "latest.temperature_celsius",
        seconds_between(F.col("latest.time"), F.col("time")).alias("age_seconds"),
    )


def build_city_markers(cities: DataFrame) -> DataFrame:
    """The records that place the markers on the map."""
    return cities.select(
        "id",
        "name",
        F.col("latitude").cast("double").alias("lat"),
        F.col("longitude").cast("double").alias("lon"),
    )


def build_city_panels(
    readings: DataFrame, cities: DataFrame, day: date, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Every city's pop-up: labels for its newest reading, and the chart of one local day."""
    curves = build_city_curves(
        compute_chart_slots(with_local_time(readings, day, zone)), cities
    )
    labels = {
        "temperature_label": display_number(F.col("temperature_celsius")),
        "wind_label": F.concat(display_number(F.col("wind_speed_ms")), F.lit(" m/s")),
        "status_label": F.col("weather_status"),
        "updated_label": format_display_time(local_time(F.col("recorded_at"), zone)),
    }
    zero = F.lit(0).cast(MEASURE_TYPE)
    chart = F.transform(
        F.coalesce("curve", empty_curve()), lambda slot: F.coalesce(slot, zero)
    )
    return (
        cities.select(F.col("id").alias("city_id"), F.col("name").alias("city_name"))
        .join(latest_readings(readings, cities), "city_id", "left")
        .join(curves, "city_id", "left")
        .select(
            "city_id",
            "city_name",
            *(
                F.coalesce(text, F.lit(NOT_AVAILABLE)).alias(name)
                for name, text in labels.items()
            ),
            chart.alias("chart"),
        )
    )


def monthly_records(reports: DataFrame) -> DataFrame:
    """`monthly_reports` with its dates and times as ISO text."""
    times = {
        name: format_iso_time(F.col(name))
        for name in ("min_recorded_at", "max_recorded_at")
    }
    return reports.withColumns(
        {"report_month": F.col("report_month").cast("string"), **times}
    )
