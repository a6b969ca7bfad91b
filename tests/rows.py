"""Helpers for building small test inputs. All locations, sensors and messages are synthetic."""

import json
import os
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from plumeline.schemas import INPUT_TABLES

START = datetime(2025, 2, 10, tzinfo=UTC)


def time_at(hours: float = 0, days: int = 0) -> datetime:
    return START + timedelta(days=days, hours=hours)


def make_delivery(**overrides) -> dict:
    return {
        "ingested_at": time_at(12),
        "city": "Alder",
        "country_code": "XA",
        "location_id": 1,
        "location_name": "Mill Lane",
        "latitude": 10.5,
        "longitude": 20.25,
        "sensor_id": 100,
        "parameter": "pm25",
        "value": 10.0,
        "unit": "µg/m³",
        "measured_at": time_at(7),
    } | overrides


def payload(**overrides) -> str:
    return json.dumps(make_delivery(**overrides), default=datetime.isoformat)


def make_message(offset: int, text: str | None, **overrides) -> dict:
    position = {"topic": "readings_raw", "partition_id": 0, "msg_offset": offset}
    return (
        position
        | {"sent_at": time_at(12), "msg_key": None, "payload": text}
        | overrides
    )


def make_station(
    location_id: int, latitude: float | None, longitude: float | None
) -> dict:
    coordinates = {"latitude": latitude, "longitude": longitude}
    return {
        "location_id": location_id,
        "name": f"Site {location_id}",
        "coordinates": coordinates,
    }


def make_sensor(
    sensor_id: int, location_id: int, parameter_name: str | None = "pm25"
) -> dict:
    parameter = {"name": parameter_name, "units": "µg/m³"}
    return {"sensor_id": sensor_id, "location_id": location_id, "parameter": parameter}


def make_response(sensor_id: int, results: list[tuple], **overrides) -> dict:
    """Build a successful API response page from (value, timestamp string) pairs."""
    request = {
        "sensor_id": sensor_id,
        "polled_at": time_at(12),
        "page": 1,
        "attempt": 1,
        "status": 200,
    }
    measurements = [
        {"value": value, "period": {"datetime_to": {"utc": utc}}}
        for value, utc in results
    ]
    return (
        request
        | {"meta": {"found": str(len(results))}, "results": measurements}
        | overrides
    )


def to_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table_name]))


def make_df(
    spark: SparkSession, rows: Iterable[dict], table_name: str = "raw_measurements"
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table_name, rows))


def write_input_file(input_dir: Path, table_name: str, rows: Iterable[dict]) -> str:
    """Append a Parquet file to an input table and return the input directory.

    Each file gets a later modification time than the previous ones.
    """
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    file_path = table_dir / f"part-{file_index:03}.parquet"
    pq.write_table(to_arrow_table(table_name, rows), file_path)
    os.utime(file_path, (START.timestamp() + file_index,) * 2)
    return str(input_dir)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (all by default), sorted with nulls first.

    Return scalars for a single column and tuples otherwise.
    """
    columns = columns or df.columns
    rows = [tuple(row.values()) for row in collect_records(df.select(*columns))]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(columns) > 1 else [value for (value,) in rows]


def list_data_files(directory: str) -> set[Path]:
    """List the Parquet files in a directory recursively. A rewritten file gets a new name."""
    return set(Path(directory).rglob("*.parquet"))
