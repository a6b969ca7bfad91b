"""Declared schemas of the input tables. Every column is nullable."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Schema for a single delivery of a reading, shared by raw table rows and JSON message payloads.
RAW = _struct(
    ingested_at=TimestampType(),
    city=StringType(),
    country_code=StringType(),
    location_id=LongType(),
    location_name=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    sensor_id=LongType(),
    parameter=StringType(),
    value=DoubleType(),
    unit=StringType(),
    measured_at=TimestampType(),
)

MESSAGES = _struct(
    topic=StringType(),
    partition_id=LongType(),
    msg_offset=LongType(),
    sent_at=TimestampType(),
    msg_key=StringType(),
    payload=StringType(),
)

PAGES = _struct(
    sensor_id=LongType(),
    polled_at=TimestampType(),
    page=IntegerType(),
    attempt=IntegerType(),
    status=IntegerType(),
    meta=_struct(found=StringType()),
    results=ArrayType(
        _struct(
            value=DoubleType(), period=_struct(datetime_to=_struct(utc=StringType()))
        )
    ),
)

SENSORS = _struct(
    sensor_id=LongType(),
    location_id=LongType(),
    parameter=_struct(name=StringType(), units=StringType()),
)

STATIONS = _struct(
    location_id=LongType(),
    name=StringType(),
    coordinates=_struct(latitude=DoubleType(), longitude=DoubleType()),
)

CITIES = _struct(
    city=StringType(), lat=DoubleType(), lon=DoubleType(), country=StringType()
)

INPUT_TABLES = {
    "raw_measurements": RAW,
    "topic_messages": MESSAGES,
    "measurement_pages": PAGES,
    "sensors": SENSORS,
    "stations": STATIONS,
    "cities": CITIES,
}
