"""Harmonic regression of each city's hourly temperatures: a linear trend plus a daily cycle."""

import math
from datetime import date
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import epoch_hours

MIN_HOURS = 48
MIN_HOURS_OF_DAY = 6


def fit_daily_cycles(hourly: DataFrame, origin: date) -> DataFrame:
    """Fit `y = level + trend * x + c * cos(2 pi x) + s * sin(2 pi x)` per city by least squares.

    `y` is the unrounded hourly mean, `x` counts days since `origin`, and `swing` is the amplitude.
    A single aggregation computes each city's means and covariances, and the normal equations are
    solved from those in closed form, so a city's rows never need to be collected.
    """
    hour_start = F.col("hour_start")
    angle = F.hour(hour_start) * (2 * math.pi / 24)
    terms = {
        "x": (epoch_hours(hour_start) - F.unix_date(F.lit(origin)) * 24) / 24,
        "c": F.cos(angle),
        "s": F.sin(angle),
        "y": F.col("unrounded"),
    }
    term_pairs = list(combinations_with_replacement(terms, 2))
    hour_bit = F.call_function("shiftleft", F.lit(1), F.hour(hour_start))
    moments = (
        hourly.withColumns(terms)
        .groupBy("city_id")
        .agg(
            F.count("*").alias("hour_count"),
            F.bit_count(F.bit_or(hour_bit)).alias("hours_of_day"),
            *(F.avg(name).alias(name) for name in terms),
            *(
                F.covar_pop(left, right).alias(left + right)
                for left, right in term_pairs
            ),
        )
        .filter(
            (F.col("hour_count") >= MIN_HOURS)
            & (F.col("hours_of_day") >= MIN_HOURS_OF_DAY)
        )
    )

    # Detrending the other covariances leaves two equations for the cosine and sine coefficients.
    detrended = {
        left
        + right: F.col(left + right)
        - F.col("x" + left) * F.col("x" + right) / F.col("xx")
        for left, right in term_pairs
        if left != "x"
    }
    return (
        moments.withColumns(detrended)
        .withColumn("cosine", F.expr("(cy * ss - sy * cs) / (cc * ss - cs * cs)"))
        .withColumn("sine", F.expr("(sy * cc - cy * cs) / (cc * ss - cs * cs)"))
        .withColumn("trend", F.expr("(xy - cosine * xc - sine * xs) / xx"))
        .selectExpr(
            "city_id",
            "hour_count",
            "y - trend * x - cosine * c - sine * s AS level",
            "trend AS trend_per_day",
            "hypot(cosine, sine) AS swing",
            "sqrt(greatest(yy - cosine * cy - sine * sy, 0)) AS rmse",
        )
    )
