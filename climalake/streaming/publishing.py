"""End-to-end micro-batch pipeline from incoming raw files to the warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climalake import schemas
from climalake.functions.dates import month_key
from climalake.operators.columns import any_null
from climalake.operators.flatten import to_silver_rows
from climalake.operators.keyed import OnConflict
from climalake.operators.snapshots import latest_daily_records, drop_null_keys
from climalake.operators.totals import DAY_TOTALS, merge_totals, day_totals, total_types
from climalake.plans.refresh import CurrentGold
from climalake.plans.replay import totals_by_run, kpis_by_run, oldest_day_totals
from climalake.schemas import CITY_DAY, CITY_MONTH, DATE, TEXT, TableSpec, struct
from climalake.session import cached, run_concurrently
from climalake.sources.lake import Lake
from climalake.sources.warehouse import ParquetTable, Warehouse
from climalake.streaming.cleaning import append_to_silver, decode_batch
from climalake.streaming.job import StreamJob, batch_label

_OLDEST_DAYS = TableSpec(
    "oldest_days",
    struct(city_code=TEXT, run_date=DATE, date=DATE, **total_types(DAY_TOTALS)),
    keys=("city_code", "run_date"),
)


class IncrementalPublish(StreamJob):
    """Applies each batch of raw files to silver and current gold, and upserts the four warehouse tables.

    Only the days and months affected by a batch are recomputed. Silver and gold writes are idempotent,
    and the warehouse values are read back from those layers, so a batch that fails at any point can
    safely be retried. The lake must have no silver data when the stream first starts.

    Run dates come from the data, so results do not depend on file order or batching: each day or month
    is tagged with the latest run that contains it, and every run has daily KPIs as of that run.
    """

    def __init__(self, lake: Lake, warehouse: Warehouse) -> None:
        super().__init__(lake.spark, f"{lake.root}/streams/publish")
        if not self.has_started() and lake.silver.runs():
            raise ValueError(
                f"{lake.root} has silver already, which a new stream's gold would know nothing of"
            )
        self.lake, self.gold = lake, CurrentGold(lake)
        self.oldest_days = ParquetTable.open(
            lake.spark, f"{self.folder}/oldest_days", _OLDEST_DAYS
        )
        self.tables = {
            spec.name: warehouse.table(spec) for spec in schemas.WAREHOUSE_TABLES
        }

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(decode_batch(self.lake, batch_df, batch_id)) as decoded_df:
            batch_run_dates = [
                report.run_date
                for report in append_to_silver(self.lake, decoded_df, batch_id)
                if report.rows
            ]
            if not batch_run_dates:
                return
            # A batch can only affect its own runs and later ones.
            run_dates = [
                run_date
                for run_date in self.lake.silver.runs()
                if run_date >= min(batch_run_dates)
            ]
            silver_df = to_silver_rows(decoded_df)
            rejected_sink = self.lake.rejected(schemas.SILVER_TABLE.name)
            with cached(
                drop_null_keys(silver_df).select(*CITY_DAY).distinct()
            ) as affected_days_df:
                run_concurrently(
                    self.spark,
                    lambda: rejected_sink.add_batch(
                        silver_df.filter(any_null(CITY_DAY)), batch_id
                    ),
                    lambda: self._publish_silver(affected_days_df, run_dates),
                    lambda: self._publish_gold(
                        silver_df, affected_days_df, batch_label(batch_id)
                    ),
                    lambda: self._publish_kpis(
                        silver_df, run_dates, batch_label(batch_id)
                    ),
                )

    def _upsert(self, spec: TableSpec, df: DataFrame) -> None:
        with cached(df.select(*spec.columns)) as incoming_df:
            self.tables[spec.name].merge(incoming_df, OnConflict.UPDATE)

    def _publish_silver(
        self, affected_days_df: DataFrame, run_dates: list[date]
    ) -> None:
        latest_df = latest_daily_records(self.lake.silver.rows(run_dates))
        self._upsert(
            schemas.SILVER_TABLE,
            latest_df.join(affected_days_df, list(CITY_DAY), "left_semi"),
        )

    def _publish_gold(
        self, silver_df: DataFrame, affected_days_df: DataFrame, label: str
    ) -> None:
        self.gold.add(silver_df, label)
        daily_df = self.gold.daily_enriched(around=affected_days_df).join(
            affected_days_df, list(CITY_DAY), "left_semi"
        )
        affected_months_df = affected_days_df.withColumn(
            "month", month_key(F.col("date"))
        )
        monthly_df = self.gold.monthly_kpis(around=affected_days_df).join(
            affected_months_df, list(CITY_MONTH), "left_semi"
        )
        run_concurrently(
            self.spark,
            # Deduplicate the two rows for 28 February after a leap year; they are identical in this table's columns.
            lambda: self._upsert(
                schemas.DAILY_TABLE, daily_df.dropDuplicates(list(CITY_DAY))
            ),
            lambda: self._upsert(schemas.MONTHLY_KPIS_TABLE, monthly_df),
        )

    def _publish_kpis(
        self, silver_df: DataFrame, run_dates: list[date], label: str
    ) -> None:
        """Upsert daily KPIs from each city's oldest day, which is kept in a state table to avoid a scan per batch."""
        self.oldest_days.revise(
            totals_by_run(day_totals, silver_df),
            lambda *dfs: oldest_day_totals(merge_totals(*dfs)),
            label,
        )
        self._upsert(
            schemas.DAILY_KPIS_TABLE, kpis_by_run(self.oldest_days.read(), run_dates)
        )
