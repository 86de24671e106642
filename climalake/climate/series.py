"""Daily series made easier to use: trailing figures, bridged holes and smoothing."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climalake.operators.series import (
    city_date_window,
    calendar_range_window,
    cumulative_window,
    select_complete_series,
    with_day_number,
)
from climalake.schemas import CITY_DAY

# A weight this small cannot change a double.
_NEGLIGIBLE = 1e-30


def compute_calendar_rolling_stats(days: DataFrame) -> DataFrame:
    """Trailing means and rain totals over 7 and 30 calendar days. Unlike gold's, they do not reach across gaps."""
    week = calendar_range_window(-6, 0)
    month = calendar_range_window(-29, 0)
    return with_day_number(days).select(
        *CITY_DAY,
        F.count("*").over(week).alias("n_days_7d"),
        F.count("*").over(month).alias("n_days_30d"),
        F.avg("temp_max").over(week).alias("avg_max_7d"),
        F.avg("temp_min").over(week).alias("avg_min_7d"),
        F.sum("precip_mm").over(week).alias("precip_7d"),
        F.sum("precip_mm").over(month).alias("precip_30d"),
    )


def fill_gaps(days: DataFrame, max_span: int = 8) -> DataFrame:
    """Every calendar day of each city's history, with missing temperatures interpolated and flagged.

    A hole is bridged if the values on either side are at most ``max_span`` days apart. Those values
    are looked up among the days present, and each such day then stands for the absent ones after it.
    """
    flags = {"temp_max": "max_filled", "temp_min": "min_filled"}
    later_days = (
        Window.partitionBy("city_code")
        .orderBy(F.desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    anchors = {
        f"{name}_{side}": F.last(
            F.when(F.col(name).isNotNull(), F.struct("date", name)), True
        ).over(frame)
        for side, frame in (("before", cumulative_window()), ("after", later_days))
        for name in flags
    }
    last_covered = F.coalesce(
        F.date_sub(F.lead("date").over(city_date_window()), 1), "date"
    )

    def observed(name: str) -> Column:
        return F.col(f"{name}_before.date").eqNullSafe(F.col("date"))

    def interpolated(name: str) -> Column:
        before = F.col(f"{name}_before")
        after = F.col(f"{name}_after")
        span = F.datediff(after["date"], before["date"])
        elapsed = F.datediff("date", before["date"])
        on_the_line = before[name] + (after[name] - before[name]) * elapsed / span
        return F.when(~observed(name) & (span <= max_span), on_the_line)

    return (
        days.withColumns({"last_covered": last_covered, **anchors})
        .withColumn(
            "date",
            F.explode(F.sequence(F.unix_date("date"), F.unix_date("last_covered"))),
        )
        .withColumn("date", F.date_from_unix_date("date"))
        .select(
            *CITY_DAY,
            *[
                F.when(observed(name), F.col(f"{name}_before")[name])
                .otherwise(interpolated(name))
                .alias(name)
                for name in flags
            ],
            *[
                interpolated(name).isNotNull().alias(flag)
                for name, flag in flags.items()
            ],
        )
    )


def smooth_temperature(days: DataFrame, weight: float = 0.2) -> DataFrame:
    """Each city's mean temperature, smoothed exponentially: ``weight`` times the day plus the rest of the day before.

    Unrolled, that recursion is a running sum of values scaled by growing powers, which a window can
    compute. The powers would overflow on a long series, so it is cut into blocks, each so long that
    what it inherits has decayed to nothing by its end; a block then needs only the one before it.
    """
    if not 0 < weight < 1:
        raise ValueError("weight must lie between 0 and 1")
    block_length = math.ceil(math.log(_NEGLIGIBLE) / math.log(1 - weight))
    index = F.col("index")
    step = F.col("index") % block_length
    decay = F.pow(1 - weight, step)
    contribution = F.col("temp_avg") * F.when(index == 0, 1.0).otherwise(weight)
    block_so_far = (
        Window.partitionBy("city_code", "block")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Blocks follow the dates, and naming them lets this window share the sort of the one above.
    earlier = (
        Window.partitionBy("city_code")
        .orderBy("block", "date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    inherited = F.last(F.when(step == block_length - 1, F.col("own")), True).over(
        earlier
    )
    return (
        select_complete_series(days, "temp_avg")
        .withColumn("index", F.row_number().over(city_date_window()) - 1)
        .withColumn("block", index - step)
        .withColumn("own", decay * F.sum(contribution / decay).over(block_so_far))
        .withColumn(
            "smoothed",
            F.col("own") + (1 - weight) * decay * F.coalesce(inherited, F.lit(0.0)),
        )
        .select(*CITY_DAY, "temp_avg", "smoothed")
    )
