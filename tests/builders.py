"""Test data builders. Dates, timestamps and decimals may be passed as strings or numbers."""

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.domain import FORECAST_PARAMETERS
from skyledger.schemas import ENVELOPE_SCHEMA, TABLE_SCHEMAS

ARRIVAL_TIME = "2024-11-01 12:00"


def _make_arrow_array(values: list, data_type: pa.DataType) -> pa.Array:
    if pa.types.is_temporal(data_type) or pa.types.is_decimal(data_type):
        strings = [None if value is None else str(value) for value in values]
        return pa.array(strings, pa.string()).cast(data_type)
    return pa.array(values, data_type)


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    rows, arrow_schema = list(rows), to_arrow_schema(StructType.fromDDL(schema))
    columns = [
        _make_arrow_array([row[i] for row in rows], field.type)
        for i, field in enumerate(arrow_schema)
    ]
    return pa.table(columns, schema=arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_tables(folder: Path, tables: Mapping[str, list[tuple]]) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def _to_plain_value(value):
    if isinstance(value, list):
        return [_to_plain_value(element) for element in value]
    if isinstance(value, datetime):
        return str(value).removesuffix(":00")
    if isinstance(value, date):
        return str(value)
    return float(value) if isinstance(value, Decimal) else value


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as plain-value tuples for readable assertions."""
    return [
        tuple(map(_to_plain_value, row)) for row in df.select(*columns or "*").collect()
    ]


def cities(*names: str) -> list[tuple]:
    """Build city rows with sequential IDs starting at 1."""
    return [
        (city_id, name, "Denmark", 56, 8 + city_id)
        for city_id, name in enumerate(names, 1)
    ]


def make_store_tables(readings: Iterable[tuple]) -> dict[str, list[tuple]]:
    """Build fact and link table rows from (city ID, time, temperature, wind, status) tuples."""
    indexed_readings = list(enumerate(readings, 1))
    return {
        "weather_data": [
            (row_id, *reading[1:]) for row_id, reading in indexed_readings
        ],
        "weather": [
            (row_id, reading[0], row_id) for row_id, reading in indexed_readings
        ],
    }


def make_message(
    city="Aarhus", time="27/10-2024-00:10", temperature=8, **fields
) -> bytes:
    """Build a JSON payload whose default values pass the store's validation."""
    defaults = {
        "latitude": 56.15,
        "longitude": 10.21,
        "wind_speed": 3.0,
        "precipitation": "Rain",
    }
    overrides = {
        "city": city,
        "updated_time": time,
        "temperature": temperature,
        **fields,
    }
    return json.dumps(defaults | overrides).encode()


def make_envelope_rows(
    payloads: Iterable[bytes | None], first_seq: int = 1
) -> list[tuple]:
    return [
        (seq, 1, ARRIVAL_TIME, payload)
        for seq, payload in enumerate(payloads, first_seq)
    ]


def make_envelopes_df(
    spark: SparkSession, *payloads: bytes | None, first_seq: int = 1
) -> DataFrame:
    return make_df(spark, ENVELOPE_SCHEMA, make_envelope_rows(payloads, first_seq))


def make_forecast_body(kelvin=(283.4,), wind=(4.45,), code=(1,), times=()) -> str:
    """Build a response body with a list of values for each of the three forecast parameters."""
    parameter_values = zip(FORECAST_PARAMETERS, (kelvin, wind, code))
    ranges = {name: {"values": values} for name, values in parameter_values}
    return json.dumps({"domain": {"axes": {"t": {"values": times}}}, "ranges": ranges})


def list_data_files(folder: str | Path) -> set[Path]:
    """List data files recursively. Spark never reuses a file name, so any write changes the set."""
    return set(Path(folder).rglob("part-*"))
