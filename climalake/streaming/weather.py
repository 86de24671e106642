"""Streaming jobs over incoming silver rows: daily rollups, current conditions and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from climalake.operators.columns import any_of, conform_to_schema, round_measures
from climalake.operators.gold import MAX_WINDOW_LENGTH, ROLLING_MEANS
from climalake.operators.keyed import OnConflict, first_per_key, top_n_per_key
from climalake.operators.snapshots import (
    latest_daily_records,
    earliest_first_order,
    drop_null_keys,
)
from climalake.operators.totals import (
    DAILY_MEASURES,
    DAY_TOTALS,
    merge_totals,
    daily_values,
    day_totals,
    total_types,
)
from climalake.schemas import (
    CITY_DAY,
    DATE,
    DOUBLE,
    LONG,
    OBSERVED,
    TEXT,
    TableSpec,
    doubles,
    struct,
)
from climalake.session import cached
from climalake.sources.warehouse import ParquetTable
from climalake.streaming.job import StreamJob, batch_label

# Inclusive thresholds for extreme weather, in degrees Celsius and mm.
HEAT_ALERT_THRESHOLD = 35.0
COLD_ALERT_THRESHOLD = -10.0
RAIN_ALERT_THRESHOLD = 30.0

_ROLLUP = TableSpec(
    "day_totals",
    struct(city_code=TEXT, date=DATE, **total_types(DAY_TOTALS)),
    keys=CITY_DAY,
    time_key="date",
    period="month",
)

_RECENT_DAY = struct(
    date=DATE, run_folder=DATE, file_id=TEXT, row_id=LONG, **doubles(*OBSERVED)
)
_CURRENT_CONDITIONS = TableSpec(
    "current_conditions",
    struct(
        city_code=TEXT,
        date=DATE,
        **doubles(*OBSERVED, *ROLLING_MEANS),
        recent=ArrayType(_RECENT_DAY),
    ),
    keys=("city_code",),
)

_ALERTS = TableSpec(
    "alerts",
    struct(city_code=TEXT, date=DATE, kind=TEXT, row_id=LONG, value=DOUBLE),
    keys=(*CITY_DAY, "kind"),
    time_key="date",
    period="year",
)


class DailyRollup(StreamJob):
    """Maintains gold daily aggregates by merging each batch's totals into the stored totals."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = ParquetTable.open(spark, folder, _ROLLUP)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(day_totals(batch_df)) as totals_df:
            self.table.revise(totals_df, merge_totals, batch_label(batch_id))

    def result(self) -> DataFrame:
        return round_measures(
            self.table.read().select(*CITY_DAY, "n_rows", *daily_values()),
            DAILY_MEASURES,
        )


class CurrentConditions(StreamJob):
    """Maintains each city's latest daily observations and rolling means.

    A day that has left the longest rolling window can never re-enter it, so only fourteen days of
    state are needed per city.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = ParquetTable.open(spark, folder, _CURRENT_CONDITIONS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = conform_to_schema(
            batch_df,
            StructType([_CURRENT_CONDITIONS.schema["city_code"], *_RECENT_DAY]),
        )
        self.table.revise(incoming_df, self._board, batch_label(batch_id))

    @staticmethod
    def _board(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        daily_df = latest_daily_records(
            existing_df.select("city_code", F.inline("recent")).unionByName(incoming_df)
        )
        rank = F.col("age")
        conditions_df = (
            top_n_per_key(
                daily_df, ["city_code"], [F.desc("date")], MAX_WINDOW_LENGTH, "age"
            )
            .groupBy("city_code")
            .agg(
                *[F.min_by(name, rank).alias(name) for name in ("date", *OBSERVED)],
                *[
                    F.avg(F.when(rank <= n, F.col(measure))).alias(name)
                    for name, (measure, n) in ROLLING_MEANS.items()
                ],
                F.collect_list(F.struct(*_RECENT_DAY.names)).alias("recent"),
            )
        )
        return round_measures(conditions_df, (*OBSERVED, *ROLLING_MEANS))

    def result(self) -> DataFrame:
        return self.table.read().drop("recent")


def extreme_days(silver_df: DataFrame) -> DataFrame:
    """Return one alert per city, day and alert kind, from the earliest silver row that meets the threshold."""
    rules = {
        ("heat", "temp_max"): F.col("temp_max") >= HEAT_ALERT_THRESHOLD,
        ("cold", "temp_min"): F.col("temp_min") <= COLD_ALERT_THRESHOLD,
        ("rain", "precip_mm"): F.col("precip_mm") >= RAIN_ALERT_THRESHOLD,
    }
    alert_structs = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.col(measure).alias("value"),
            is_extreme.alias("extreme"),
        )
        for (kind, measure), is_extreme in rules.items()
    ]
    alerts_df = (
        drop_null_keys(silver_df)
        .filter(any_of(rules.values()))
        .select("*", F.inline(F.array(*alert_structs)))
        .filter("extreme")
    )
    return first_per_key(
        alerts_df, _ALERTS.keys, earliest_first_order(alerts_df)
    ).select(*_ALERTS.columns)


class Alerts(StreamJob):
    """Logs an alert when an extreme day is first detected. The alert log also serves as deduplication state."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = ParquetTable.open(spark, folder, _ALERTS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(extreme_days(batch_df)) as alerts_df:
            self.table.merge(alerts_df, OnConflict.SKIP)

    def result(self) -> DataFrame:
        return self.table.read()
