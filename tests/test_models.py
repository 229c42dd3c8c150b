"""Tests that validate models against an independent fit or by accuracy on held-out readings."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from math import isfinite, pi, sin
from random import Random
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.models.temperature_ahead import predict_ahead
from skyledger.models.weather_status import predict_status
from skyledger.plans import predictions
from tests.builders import cities, make_df, make_store_tables
from tests.comparing import assert_same_rows, run_sql

CUTOFF = predictions.TRAINING_CUTOFF


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_daily_cycle_fit_matches_numpy_least_squares(spark, request, tables):
    folder = request.getfixturevalue(tables)
    series_by_city = defaultdict(list)
    for city_id, hour, temperatures in run_sql(
        folder, predictions.REAL_TEMPERATURES_SQL
    ):
        elapsed_days = (hour - datetime(2024, 10, 1)) / timedelta(days=1)
        series_by_city[city_id].append(
            (elapsed_days, float(mean(temperatures)), hour.hour)
        )
    expected = {}
    for city_id, points in series_by_city.items():
        x, y, hours = np.transpose(points)
        if len(x) >= 48 and len(set(hours)) >= 6:
            design_matrix = np.stack(
                [np.ones(len(x)), x, np.cos(2 * np.pi * x), np.sin(2 * np.pi * x)], 1
            )
            coeffs = np.linalg.lstsq(design_matrix, y)[0]
            rmse = np.sqrt(np.mean((design_matrix @ coeffs - y) ** 2))
            expected[city_id] = pytest.approx(
                (len(x), *coeffs[:2], np.hypot(*coeffs[2:]), rmse), 1e-9
            )
    actual = predictions.city_temperature_model(spark, folder).collect()
    assert expected and {row.city_id: row[1:] for row in actual} == expected


@pytest.mark.parametrize("tables", ["small", "medium"])
def test_temperature_forecast_beats_persistence_baseline(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = predictions.predict_temperature_ahead(spark, folder).collect()
    expected_sql = predictions.HOURS_TO_PREDICT_SQL
    assert_same_rows([row[:4] for row in rows], run_sql(folder, expected_sql))
    model_mae = mean(abs(row.predicted_temp - float(row.actual_temp)) for row in rows)
    persistence_mae = mean(
        abs(float(row.earlier_temp - row.actual_temp)) for row in rows
    )
    assert model_mae <= 0.85 * persistence_mae


def test_temperature_forecast_learns_daily_cycle_despite_invalid_rows(
    spark, snapshot_of
):
    rng, start = Random(9), datetime(2024, 10, 20)
    times = [
        start + timedelta(hours=hour) for hour in range(24 * 25) if rng.random() < 0.9
    ]
    sine_readings = [
        (1, time, round(5 * sin(time.hour * pi / 12)), None, None) for time in times
    ]
    invalid_readings = [
        (1, time, rng.choice([None, -273]), None, None) for time in times[::3]
    ]
    orphaned_readings = [(2, time, 50, None, None) for time in times]
    snapshot = snapshot_of(
        city=cities("A"),
        **make_store_tables(sine_readings + invalid_readings + orphaned_readings),
    )
    rows = predictions.predict_temperature_ahead(spark, snapshot.folder).collect()
    assert {row.city_id for row in rows} == {1}
    assert mean(abs(row.predicted_temp - float(row.actual_temp)) for row in rows) < 0.5


def test_temperature_forecast_does_not_leak_future_data(spark):
    rng = Random(8)
    start = datetime(2024, 11, 1)
    change_point = "TIMESTAMP_NTZ '2024-11-10 12:00'"
    means = [
        (1, start + timedelta(hours=hour), rng.randint(1, 9)) for hour in range(300)
    ]
    hourly_df = make_df(
        spark, "city_id bigint, hour_start timestamp_ntz, avg_temp decimal(5,2)", means
    )
    perturbed_df = hourly_df.withColumn(
        "avg_temp", F.expr(f"if(hour_start > {change_point}, -avg_temp, avg_temp)")
    )
    target_filter = f"hour_start = {change_point} + INTERVAL 6 HOUR"
    original_rows, perturbed_rows = (
        sorted(predict_ahead(df, CUTOFF).filter(target_filter).collect())
        for df in (hourly_df, perturbed_df)
    )
    assert [row.actual_temp for row in original_rows] != [
        row.actual_temp for row in perturbed_rows
    ]
    assert [row[-1] for row in original_rows] == pytest.approx(
        [row[-1] for row in perturbed_rows]
    )


@pytest.mark.parametrize("cutoff", [date(2000, 1, 1), date(2024, 4, 1)])
def test_temperature_forecast_is_finite_with_little_or_no_training_data(
    spark, odd, cutoff
):
    rows = predictions.predict_temperature_ahead(spark, odd, cutoff).collect()
    assert rows and all(isfinite(row.predicted_temp) for row in rows)


@pytest.mark.parametrize("tables", ["small", "medium"])
def test_status_model_beats_majority_class_baseline(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = predictions.predict_weather_status(spark, folder).collect()
    expected_sql = predictions.READINGS_TO_PREDICT_SQL
    assert_same_rows([row[:4] for row in rows], run_sql(folder, expected_sql))
    ((majority_status, training_statuses),) = run_sql(
        folder, predictions.TRAINING_STATUSES_SQL
    )
    assert {row.predicted_status for row in rows} <= set(training_statuses)
    labelled_rows = [row for row in rows if row.weather_status]
    accuracy = mean(row.predicted_status == row.weather_status for row in labelled_rows)
    assert (
        accuracy
        >= mean(row.weather_status == majority_status for row in labelled_rows) + 0.04
    )


def test_status_model_predicts_snow_below_freezing_despite_invalid_rows(snapshot_of):
    rng, start = Random(10), datetime(2024, 11, 1)
    temperatures = [rng.choice([-5, -2, 3, 9]) for _ in range(500)]
    true_labels = [
        "Snow" if temperature < 0 else "Rain" for temperature in temperatures
    ]
    readings = [
        (
            1,
            start + timedelta(minutes=30 * step),
            temperature,
            None,
            rng.choice([status] * 4 + [None]),
        )
        for step, (temperature, status) in enumerate(zip(temperatures, true_labels))
    ]
    edge_cases = [(2, "2024-11-08", -273, None, "Ash"), (3, "2024-11-08", 1, 1, "Hail")]
    snapshot = snapshot_of(
        city=cities("A", "Newcomer"), **make_store_tables(readings + edge_cases)
    )
    *rows, unseen_city_row = sorted(
        predict_status(snapshot.readings(), snapshot.cities(), CUTOFF).collect()
    )
    assert len(rows) > 200 and all(
        row.predicted_status == true_labels[row.link_id - 1] for row in rows
    )
    assert (
        unseen_city_row.city_id == 2 and unseen_city_row.predicted_status in true_labels
    )


def test_status_model_learns_any_label_but_requires_training_data(snapshot_of):
    fog_readings = [(1, f"2024-11-0{day}", 4, 1, "Fog") for day in range(1, 10)]
    snapshot = snapshot_of(city=cities("A"), **make_store_tables(fog_readings))
    rows = predict_status(snapshot.readings(), snapshot.cities(), CUTOFF).collect()
    assert [row.predicted_status for row in rows] == ["Fog"] * 3
    with pytest.raises(ValueError, match="before 2024-01-01"):
        predict_status(snapshot.readings(), snapshot.cities(), date(2024, 1, 1))


def test_status_model_has_no_target_leakage(snapshot_of):
    rng, start = Random(6), datetime(2024, 11, 6)
    random_label_readings = [
        (1, start + timedelta(minutes=3 * step), 1, 1, rng.choice(["Rain", "Snow"]))
        for step in range(960)
    ]
    snapshot = snapshot_of(
        city=cities("A"), **make_store_tables(random_label_readings * 2)
    )
    rows = predict_status(snapshot.readings(), snapshot.cities(), CUTOFF).collect()
    assert mean(row.predicted_status == row.weather_status for row in rows) < 0.6


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_climate_zones_converge_to_compact_clusters(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = sorted(predictions.climate_zones(spark, folder).collect())
    features_sql = predictions.CLIMATE_FEATURES_SQL
    assert_same_rows([row[:3] for row in rows], run_sql(folder, features_sql))
    points, zones = np.array([row[1:3] for row in rows]), np.array(
        [row.zone for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(zones) == {0, 1, 2, 3}
    centroids = np.array([points[zones == zone].mean(axis=0) for zone in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == zones).all()
    assert squared_distances.min(axis=1).sum() <= (points**2).sum() / 2


def test_cities_with_the_same_climate_share_one_zone(spark, snapshot_of):
    daily_reports = [(city_id, "2024-01-01", 0, 4, 2) for city_id in (1, 2, 3)]
    snapshot = snapshot_of(city=cities("A", "B", "C"), daily_report=daily_reports)
    assert [
        row.zone for row in predictions.climate_zones(spark, snapshot.folder).collect()
    ] == [0] * 3


def test_injected_outliers_get_highest_anomaly_scores(spark, snapshot_of):
    rng, start = Random(7), datetime(2024, 7, 1)
    normal_readings = [
        (
            city_id,
            time,
            base_temp + time.hour // 2 + rng.randint(-2, 2),
            rng.randint(3, 6),
            "Rain",
        )
        for city_id, base_temp in [(1, 10), (2, 14)]
        for time in (start + timedelta(minutes=10 * step) for step in range(4400))
    ]
    noon = "2024-07-10 12:05"
    outliers = [
        (1, noon, -273, 4, "Rain"),
        (1, noon, 35, 4, "Rain"),
        (2, noon, 20, 45, "Rain"),
    ]
    rare_status_reading = (2, noon, 20, 4, "Snow")
    null_reading = (2, noon, None, None, None)
    snapshot = snapshot_of(
        city=cities("A", "B"),
        **make_store_tables(
            [*outliers, rare_status_reading, null_reading, *normal_readings]
        ),
    )
    scored_df = predictions.score_suspect_readings(spark, snapshot.folder)
    rows = scored_df.orderBy(F.desc("score")).collect()
    assert len(rows) == len(normal_readings) + 5
    assert {row.link_id for row in rows if row.suspect} == {1, 2, 3}
    assert rows[3].link_id == 4
    assert [row.score for row in rows if row.link_id == 5] == [0]
