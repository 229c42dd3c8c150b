"""Alerts that compare each message with all earlier messages for its city, in `seq` order.

Each batch is split into range blocks, so a skewed city is spread over many tasks. A batch appends
its per-key minimums and maximums to a state table, and reads state only for the keys it contains.

A message is out of order if an earlier batch had a higher `seq` for its key, as can happen with
multiple Kafka partitions. It cannot be compared with just its predecessors, so it raises no alert
and is written to `<table>_out_of_order` instead.
"""

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.times import minutes_between, month_start
from skyledger.operators.hourly import filter_valid_temperatures
from skyledger.operators.joins import with_city_name
from skyledger.operators.ordered import assign_range_blocks, with_preceding_aggregates
from skyledger.schemas import MEASURE_TYPE
from skyledger.session import cached, run_concurrently
from skyledger.sources.changing_tables import SummaryTable
from skyledger.sources.folders import materialize, short_lived_folder
from skyledger.sources.snapshot import HistorySource
from skyledger.sources.tables import ParquetTable, Partitioning
from skyledger.streaming.batches import Batch, get_accepted_readings, start_batches

METADATA_SCHEMA = "last_seq bigint, batch string"


def _alerts_table(spark: SparkSession, path: str, extra_columns: str) -> ParquetTable:
    columns = f"seq bigint, city string, recorded_at timestamp_ntz, {extra_columns}"
    return ParquetTable(
        spark, path, columns, ("seq",), Partitioning.by_month("recorded_at")
    )


def out_of_order_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the out-of-order table for the alerts at `path`, with the `last_seq` seen on arrival."""
    return _alerts_table(spark, f"{path.rstrip('/')}_out_of_order", "last_seq bigint")


def _make_alert_handler(
    table: ParquetTable,
    state_table: ParquetTable,
    aggregates: Mapping[str, Callable[[str], Column]],
    detect_alerts: Callable[[DataFrame], DataFrame],
    initial_state: DataFrame | None = None,
) -> Callable[[Batch], None]:
    """Return a batch handler that idempotently appends the output of `detect_alerts` to a table.

    In the input batch, each column named in `aggregates` holds the message's own value. Before
    `detect_alerts` runs, it is replaced by the minimum or maximum of all preceding values with the
    same `state_table` key, starting from `initial_state`.
    """
    spark, keys, aggregates = (
        table.spark,
        list(state_table.key),
        {**aggregates, "last_seq": F.max},
    )
    out_of_order = out_of_order_table(spark, table.path)
    in_order = F.expr("(last_seq > seq) IS NOT TRUE")

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(keys).agg(
            *(agg(name).alias(name) for name, agg in aggregates.items())
        )

    summary = SummaryTable(state_table, aggregate)

    def process_batch(batch: Batch) -> None:
        state_table.finish_rewrites()
        if batch.number == 0 and initial_state is not None:
            summary.add(
                aggregate(
                    initial_state.withColumn("last_seq", F.lit(None).cast("bigint"))
                ),
                "history",
            )
        df = batch.rows.withColumn("last_seq", F.col("seq"))
        with cached(df), short_lived_folder(spark, "alerts") as temp_dir:
            batch_state = materialize(aggregate(df), temp_dir)
            is_prior_batch = ~F.col("batch").eqNullSafe(batch.name)
            stored_state = state_table.read(
                state_table.partitions_of(batch_state)
            ).filter(is_prior_batch)
            # Prior state has a null `seq`, so it sorts ahead of the batch's rows.
            prior_state = aggregate(stored_state.join(batch_state, keys, "left_semi"))
            blocks = assign_range_blocks(
                df.unionByName(prior_state, True), [*keys, "seq"], temp_dir
            )
            running_aggs = {
                name: (agg, F.col(name)) for name, agg in aggregates.items()
            }
            running_df = with_preceding_aggregates(
                blocks, keys, ["seq"], **running_aggs
            ).dropna(subset="seq")
            with cached(running_df):
                run_concurrently(
                    spark,
                    lambda: table.append_missing(
                        detect_alerts(running_df.filter(in_order))
                    ),
                    lambda: out_of_order.append_missing(running_df.filter(~in_order)),
                    lambda: summary.add(batch_state, batch.name),
                )
        if batch.compacts:
            run_concurrently(
                spark,
                lambda: summary.compact(batch.name),
                table.compact,
                out_of_order.compact,
            )

    return process_batch


def late_readings_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the output table of `start_late_readings`."""
    return _alerts_table(
        spark, path, "newest_before timestamp_ntz, minutes_behind bigint"
    )


def start_late_readings(
    envelopes: DataFrame,
    path: str,
    state: str,
    interval: str | None = None,
    tolerance: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Flag readings that lag an earlier message for the same city by more than `tolerance`."""
    spark = envelopes.sparkSession
    event_time = F.col("recorded_at")
    max_event_time = F.col("newest_before")

    def detect_alerts(df: DataFrame) -> DataFrame:
        late_df = df.filter(max_event_time - event_time > tolerance)
        return late_df.withColumn(
            "minutes_behind", minutes_between(event_time, max_event_time)
        )

    readings = get_accepted_readings(envelopes).select(
        "seq", "city", event_time, event_time.alias("newest_before")
    )
    columns = f"city string, newest_before timestamp_ntz, {METADATA_SCHEMA}"
    state_table = ParquetTable(
        spark, f"{state}/seen", columns, ("city",), Partitioning.by_hash("city")
    )
    handler = _make_alert_handler(
        late_readings_table(spark, path),
        state_table,
        {"newest_before": F.max},
        detect_alerts,
    )
    return start_batches(readings, handler, state, interval)


def monthly_records_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the output table of `start_monthly_records`."""
    extra_columns = f"kind string, temperature_celsius {MEASURE_TYPE}, previous_record {MEASURE_TYPE}"
    return _alerts_table(spark, path, extra_columns)


def start_monthly_records(
    envelopes: DataFrame,
    path: str,
    state: str,
    interval: str | None = None,
    history: HistorySource | None = None,
) -> StreamingQuery:
    """Flag each valid temperature that sets a new low or high for its city and UTC month.

    Readings in `history` seed the state, as if they preceded the stream's first message.
    """
    spark = envelopes.sparkSession
    temperature = F.col("temperature_celsius")
    month = month_start(F.col("recorded_at")).alias("period")
    is_low = temperature < F.col("low")
    is_high = temperature > F.col("high")

    def detect_alerts(df: DataFrame) -> DataFrame:
        kind = F.when(is_low, "low").otherwise("high")
        previous_record = F.when(is_low, F.col("low")).otherwise(F.col("high"))
        return df.filter(is_low | is_high).withColumns(
            {"kind": kind, "previous_record": previous_record}
        )

    initial_state = None
    if history:
        per_month = filter_valid_temperatures(history.readings()).groupBy(
            "city_id", month
        )
        ranges = per_month.agg(
            F.min(temperature).alias("low"), F.max(temperature).alias("high")
        )
        initial_state = with_city_name(ranges, history.cities(), "city").drop("city_id")

    readings = (
        filter_valid_temperatures(get_accepted_readings(envelopes))
        .select("seq", "city", "recorded_at", temperature, month)
        .withColumns({"low": temperature, "high": temperature})
    )
    columns = f"city string, period date, low {MEASURE_TYPE}, high {MEASURE_TYPE}, {METADATA_SCHEMA}"
    key = ("city", "period")
    by_month = Partitioning.by_month("period")
    state_table = ParquetTable(spark, f"{state}/seen", columns, key, by_month)
    table = monthly_records_table(spark, path)
    aggregates = {"low": F.min, "high": F.max}
    handler = _make_alert_handler(
        table, state_table, aggregates, detect_alerts, initial_state
    )
    return start_batches(readings, handler, state, interval)
