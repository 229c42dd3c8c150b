"""Test approximate quantiles and distinct counts against exact values."""

from bisect import bisect_left, bisect_right

import pytest

from skyledger.plans import messages, trends
from tests.comparing import run_sql


@pytest.fixture(params=["medium", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate, values, quantile, tolerance):
    """Assert that the estimate is an input value whose rank is within tolerance of the quantile."""
    values = sorted(value for value in values if value is not None)
    if not values:
        assert estimate is None
        return
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    rank_tolerance = tolerance * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - rank_tolerance
        <= quantile * len(values)
        <= max_rank + rank_tolerance
    )


def test_arrival_lag(spark, folder):
    reference_sql = messages.ALL_ARRIVAL_LAGS_SQL
    actual = sorted(messages.approx_arrival_lag(spark, folder).collect())
    for row, (day, lags) in zip(actual, run_sql(folder, reference_sql), strict=True):
        assert (row.arrival_date, row.messages, row.max_lag) == (
            day,
            len(lags),
            max(lags),
        )
        for estimate, quantile in [
            (row.p50_lag, 0.5),
            (row.p99_lag, 0.99),
            (row.p999_lag, 0.999),
        ]:
            assert_near_quantile(estimate, lags, quantile, 0.0005)


def test_weather_quantiles(spark, folder):
    reference_sql = trends.ALL_MONTHLY_MEASURES_SQL
    actual = sorted(trends.approx_weather_quantiles(spark, folder).collect())
    for row, (*exact_fields, temperatures, wind_speeds) in zip(
        actual, run_sql(folder, reference_sql), strict=True
    ):
        assert list(row[:4]) == exact_fields
        for estimate, quantile in [
            (row.temp_p05, 0.05),
            (row.temp_p50, 0.5),
            (row.temp_p95, 0.95),
        ]:
            assert_near_quantile(estimate, temperatures, quantile, 0.01)
        assert_near_quantile(row.wind_p95, wind_speeds, 0.95, 0.01)


def test_cities_per_status(spark, folder):
    reference_sql = trends.EXACT_CITIES_PER_STATUS_SQL
    actual = sorted(trends.approx_cities_per_status(spark, folder).collect())
    for row, (*exact_fields, city_count) in zip(
        actual, run_sql(folder, reference_sql), strict=True
    ):
        assert list(row[:4]) == exact_fields
        assert row.cities == pytest.approx(city_count, rel=0.05, abs=2)
