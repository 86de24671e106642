"""Lake layer schemas and warehouse table definitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def doubles(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, DOUBLE)


CITY_DAY = ("city_code", "date")
CITY_MONTH = ("city_code", "month")

# Silver column -> source daily variable in the weather API.
DAILY_VARIABLES = {
    "temp_max": "temperature_2m_max",
    "temp_min": "temperature_2m_min",
    "precip_mm": "precipitation_sum",
}
OBSERVED = tuple(DAILY_VARIABLES)
MEASURES = (*OBSERVED, "temp_avg", "temp_range")
MONTHLY_MEASURES = ("avg_temp_min", "avg_temp_max", "avg_temp_avg", "total_precip")

LOCATIONS = struct(location_id=LONG, city_code=TEXT, latitude=DOUBLE, longitude=DOUBLE)

# One row per weather API call. The status is null if no response was received.
RESPONSES = struct(
    response_id=LONG,
    location_id=LONG,
    start_date=DATE,
    end_date=DATE,
    attempt=INT,
    requested_at=TIMESTAMP_NTZ,
    status=INT,
    elapsed_ms=INT,
    body=TEXT,
)

# Parallel arrays: elements at the same index belong to the same day.
DAILY_ARRAYS = struct(
    time=ArrayType(TEXT), **dict.fromkeys(DAILY_VARIABLES.values(), ArrayType(DOUBLE))
)

PAYLOAD = struct(
    latitude=DOUBLE,
    longitude=DOUBLE,
    generationtime_ms=DOUBLE,
    utc_offset_seconds=INT,
    timezone=TEXT,
    timezone_abbreviation=TEXT,
    elevation=DOUBLE,
    daily_units=MapType(TEXT, TEXT),
    daily=DAILY_ARRAYS,
    _city_code=TEXT,
    _start_date=TEXT,
    _end_date=TEXT,
)

RAW_FILES = struct(file_id=LONG, run_folder=DATE, landed_at=TIMESTAMP_NTZ, content=TEXT)

SILVER = struct(run_date=DATE, city_code=TEXT, date=DATE, **doubles(*MEASURES))
SILVER_COLUMNS = tuple(SILVER.names)

# Silver across runs: adds each row's run folder and its position within that folder.
SILVER_HISTORY = StructType([*struct(row_id=LONG, run_folder=DATE), *SILVER])

# Silver storage schema: row order within a run is defined by source raw file, then row_id.
SILVER_FILES = StructType([*SILVER, *struct(file_id=TEXT, row_id=LONG)])


@dataclass(frozen=True)
class TableSpec:
    """Definition of a table with one row per primary key.

    Loads reject rows with a null in ``keys`` or ``required``. ``time_key`` names the key column
    that holds a date or a ``YYYY-MM`` month. Parquet tables are partitioned on it by ``period``
    (``month``, ``quarter`` or ``year``), and database reads are range-partitioned on it.
    """

    name: str
    schema: StructType
    keys: tuple[str, ...]
    required: tuple[str, ...] = ()
    time_key: str | None = None
    period: str = "quarter"

    def __post_init__(self) -> None:
        if not self.keys or not set(self.not_null) <= set(self.columns):
            raise ValueError(
                f"table {self.name} needs keys, and keys and required columns must be in its schema"
            )
        if self.time_key not in (None, *self.keys):
            raise ValueError(
                f"the time key of table {self.name} must be one of its keys"
            )

    @property
    def columns(self) -> list[str]:
        return list(self.schema.names)

    @property
    def not_null(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys((*self.keys, *self.required)))


_DAY_VALUES = doubles("temp_min", "temp_max", "temp_avg", "temp_range", "precip_mm")

SILVER_TABLE = TableSpec(
    "weather_silver",
    struct(city_code=TEXT, date=DATE, **_DAY_VALUES, run_date=DATE),
    keys=CITY_DAY,
    time_key="date",
)
DAILY_TABLE = TableSpec(
    "weather_daily",
    struct(run_date=DATE, city_code=TEXT, date=DATE, **_DAY_VALUES),
    keys=CITY_DAY,
    required=("run_date",),
    time_key="date",
)
MONTHLY_KPIS_TABLE = TableSpec(
    "weather_monthly_kpis",
    struct(run_date=DATE, city_code=TEXT, month=TEXT, **doubles(*MONTHLY_MEASURES)),
    keys=CITY_MONTH,
    required=("run_date",),
    time_key="month",
    period="year",
)
DAILY_KPIS_TABLE = TableSpec(
    "weather_daily_kpis",
    struct(
        run_date=DATE,
        city_code=TEXT,
        **doubles("avg_temp_min", "avg_temp_max", "avg_precip_mm"),
    ),
    keys=("city_code", "run_date"),
    time_key="run_date",
)

# Listed in load order.
WAREHOUSE_TABLES = (SILVER_TABLE, DAILY_TABLE, MONTHLY_KPIS_TABLE, DAILY_KPIS_TABLE)
