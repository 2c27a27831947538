"""Streaming jobs that maintain one row per series from its latest reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandloom.columns import DATE, SERIES_KEY, SERIES_DAY_KEY
from demandloom.operators import corrections
from demandloom.operators.joins import get_latest_per_key
from demandloom.operators.planning import get_current_policies
from demandloom.operators.rolling import (
    WARM_UP_ROWS,
    build_next_row_layers,
    with_column_layers,
)
from demandloom.scratch import checkpoint_to_shared_storage
from demandloom.sources.outputs import OutputFolder, resolve_output_folder
from demandloom.sources.tables import read_panel, stream_table
from demandloom.streaming.live_table import LiveTable

_REPORTED_DAY_COLUMNS = [DATE, *corrections.PRECEDENCE, "demand_units"]


class NextDayFeatures(LiveTable):
    """Maintains each series' lag and rolling features for the day after its latest report.

    Each row also stores the series' latest 28 reported days. Reported days are never deleted, so a
    day that leaves this window cannot re-enter it and no older state is needed.
    """

    def __init__(self, folder: OutputFolder):
        super().__init__(folder)
        self.result = self.table(
            "features",
            "sku_id string, warehouse string, forecast_date date, demand_lag_1d bigint,"
            " demand_lag_7d bigint, demand_lag_14d bigint, demand_lag_28d bigint,"
            " demand_roll_mean_7d double, demand_roll_std_7d double, demand_roll_mean_28d double,"
            " demand_momentum double, is_ready boolean, recent array<struct<demand_date: date,"
            " reported_at: timestamp, report_id: bigint, demand_units: bigint>>",
            SERIES_KEY,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return corrections.usable_reports(stream).select(
            *SERIES_KEY, *_REPORTED_DAY_COLUMNS
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        affected_keys = checkpoint_to_shared_storage(
            batch.select(SERIES_KEY).distinct()
        )
        previous_state = self.result.read(before=batch_id, matching=affected_keys)
        reports = previous_state.select(*SERIES_KEY, F.inline("recent")).unionByName(
            batch
        )
        newest_first = F.sort_array(
            F.collect_list(F.struct(_REPORTED_DAY_COLUMNS)), asc=False
        )
        updated_state = (
            get_latest_per_key(reports, SERIES_DAY_KEY, corrections.PRECEDENCE)
            .groupBy(SERIES_KEY)
            .agg(F.slice(newest_first, 1, WARM_UP_ROWS).alias("recent"))
            .withColumns(
                {
                    "forecast_date": F.date_add(F.get(f"recent.{DATE}", 0), 1),
                    "is_ready": F.size(F.array_compact("recent.demand_units"))
                    == WARM_UP_ROWS,
                }
            )
        )
        features = with_column_layers(
            updated_state, build_next_row_layers(F.col("recent.demand_units"))
        )
        self.result.upsert(batch_id, features)

    def read(self) -> DataFrame:
        return self.result.read().filter("is_ready").drop("is_ready", "recent")


class ReorderWatchlist(LiveTable):
    """Tracks the series whose stock on their latest reported day is at or below the reorder point.

    Spark's state store holds one report per series and emits those updated by each micro-batch.
    Reorder points are read from the panel when the stream starts.
    """

    def __init__(self, folder: OutputFolder, panel: DataFrame):
        super().__init__(folder)
        self.policies = checkpoint_to_shared_storage(get_current_policies(panel))
        self.result = self.table(
            "watchlist",
            "sku_id string, warehouse string, demand_date date, inventory_level bigint,"
            " stockout_units bigint, reorder_point int, reorder_qty int",
            SERIES_KEY,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        reports = corrections.usable_reports(stream)
        return get_latest_per_key(reports, SERIES_KEY, [DATE, *corrections.PRECEDENCE])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Spark only commits the state store when the batch is evaluated, so a replayed batch must
        # be materialised even if its upsert was already written.
        latest_reports = checkpoint_to_shared_storage(batch)
        self.result.upsert(
            batch_id,
            latest_reports.join(self.policies, SERIES_KEY),
            delete_where="inventory_level IS NULL OR inventory_level > reorder_point",
        )


def stream_next_day_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each series' lag and rolling features for the next day's forecast."""
    table = NextDayFeatures(
        resolve_output_folder(spark, "stream_next_day_features", out_dir)
    )
    return table.run(stream_table(spark, data_dir, "stock_reports"), every)


def stream_reorder_watchlist(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a watchlist of series that need reordering, based on their latest reported stock."""
    folder = resolve_output_folder(spark, "stream_reorder_watchlist", out_dir)
    table = ReorderWatchlist(folder, read_panel(spark, data_dir))
    return table.run(stream_table(spark, data_dir, "stock_reports"), every)
