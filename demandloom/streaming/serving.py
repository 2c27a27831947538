"""Streaming job that scores new panel days with the saved model as their CSV lines arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandloom.columns import SERIES_KEY, SERIES_DAY_KEY
from demandloom.functions.dates import date_literal
from demandloom.models.saved_model import SavedModel
from demandloom.models.scoring import score_days
from demandloom.operators.corrections import days_near_changes, feature_changes
from demandloom.operators.features import filter_with_warm_up
from demandloom.operators.joins import get_latest_per_key, semi_join_keys
from demandloom.operators.series import get_date_range
from demandloom.scratch import checkpoint_to_shared_storage
from demandloom.sources.outputs import OutputFolder, resolve_output_folder
from demandloom.sources.tables import read_panel, stream_table
from demandloom.streaming.live_table import LiveTable
from demandloom.streaming.upserts import LoadedPanel


class NewDayForecasts(LiveTable):
    """Maintains the forecast and forecast error for each streamed day.

    Streamed days are stored separately and take precedence over the panel. Each micro-batch
    rescores the changed days and the 28 rows after each one, reading only the history that their
    lookback windows need.
    """

    def __init__(self, folder: OutputFolder, panel: DataFrame, model: SavedModel):
        super().__init__(folder)
        self.panel = panel
        self.model = model
        self.loaded = LoadedPanel(folder)
        self.result = self.table(
            "forecasts",
            "demand_date date, sku_id string, warehouse string, line_id bigint, actual bigint,"
            " predicted double, error_pct double",
            SERIES_DAY_KEY,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.loaded.apply(batch, batch_id)
        changed_keys = checkpoint_to_shared_storage(
            self.loaded.result.keys_changed_after(batch_id - 1)
        )
        min_date, _ = get_date_range(changed_keys)
        if min_date is None:
            return
        series_keys = checkpoint_to_shared_storage(
            changed_keys.select(SERIES_KEY).distinct()
        )
        streamed = self.loaded.result.read(matching=series_keys)
        combined = semi_join_keys(self.panel, series_keys).unionByName(
            streamed, allowMissingColumns=True
        )
        recent = filter_with_warm_up(combined, date_literal(min_date))
        days = checkpoint_to_shared_storage(
            get_latest_per_key(recent, SERIES_DAY_KEY, ["line_id"])
        )
        features = feature_changes(
            days, days_near_changes(days, changed_keys), "line_id"
        )
        affected = features.filter(F.isnotnull("line_id"))
        scored = score_days(self.model, affected, "line_id", "is_warm")
        self.result.upsert(batch_id, scored, delete_where="NOT is_warm")


def stream_score_new_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Forecast each new day in the incoming CSV files, rescoring it when earlier days change."""
    folder = resolve_output_folder(spark, "stream_score_new_days", out_dir)
    model = SavedModel.load(spark, model_dir or data_dir)
    table = NewDayForecasts(folder, read_panel(spark, data_dir), model)
    return table.run(stream_table(spark, data_dir, "panel_lines"), every)
