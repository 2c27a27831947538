"""Jobs that incrementally update stored tables from late-arriving and corrected stock reports.

Changes propagate from reports to the panel, then to the features, then to the forecasts. Each
table's version is the panel version it reflects, which makes the jobs idempotent: a rerun with the
same `out_dir` resumes where the previous run stopped, and writes nothing if there is no new data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandloom.columns import DATE, MEASURE_COLUMNS, SERIES_KEY, SERIES_DAY_KEY
from demandloom.functions.dates import date_literal
from demandloom.models.saved_model import SavedModel
from demandloom.operators import corrections
from demandloom.operators.features import build_features
from demandloom.operators.joins import MAX_PUSHDOWN_KEYS
from demandloom.operators.rolling import HISTORY_FEATURES
from demandloom.operators.series import get_latest_date
from demandloom.operators.splits import get_holdout_cutoff
from demandloom.scratch import checkpoint_to_shared_storage
from demandloom.session import (
    configured,
    use_small_partitions,
    scale_shuffle_partitions,
)
from demandloom.sources.keyed_table import IS_DELETED, KeyedTable
from demandloom.sources.outputs import OutputFolder, resolve_output_folder
from demandloom.sources.quarantine import quarantine_reports
from demandloom.sources.tables import read_panel, read_table

_ATTRIBUTE_INTERVALS_TABLE = "attribute_spells"

# Lets DataFrames that are co-partitioned by series join on series and date without another shuffle.
_COPARTITIONED_JOIN_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false"
}


def get_or_create_panel_table(panel: DataFrame, folder: OutputFolder) -> KeyedTable:
    """Return the merge target for reports, initializing it with all columns of `panel` on first use."""
    schema = corrections.unreported_panel(panel.limit(0)).schema
    panel_table = KeyedTable(folder.subfolder("panel"), schema, SERIES_DAY_KEY)
    if panel_table.version() is None:
        with use_small_partitions(folder.spark):
            folder.write(
                _ATTRIBUTE_INTERVALS_TABLE, corrections.attribute_spells(panel)
            )
            panel_table.create(corrections.unreported_panel(panel))
    return panel_table


def get_or_create_feature_table(
    panel_table: KeyedTable, folder: OutputFolder
) -> KeyedTable:
    """Return the table of all 49 feature columns, building it from the pre-merge panel on first use."""
    initial_features = build_features(panel_table.read(before=1))
    feature_table = KeyedTable(
        folder.subfolder("features"), initial_features.schema, SERIES_DAY_KEY
    )
    if feature_table.version() is None:
        with use_small_partitions(folder.spark):
            feature_table.create(initial_features)
    return feature_table


def merge_reports(
    panel_table: KeyedTable,
    reports: DataFrame,
    folder: OutputFolder,
    admit_new_series: bool = True,
) -> None:
    """Upsert reports that are not yet reflected in the panel table, and quarantine invalid ones."""
    attribute_intervals = folder.read(_ATTRIBUTE_INTERVALS_TABLE)
    rejected_reports = corrections.unusable_reports(reports)
    deduped_reports = corrections.winning_reports(reports.repartition(*SERIES_KEY))
    if not admit_new_series:
        rejected_reports = rejected_reports.unionByName(
            corrections.stray_reports(reports, attribute_intervals)
        )
        deduped_reports = deduped_reports.join(
            attribute_intervals, SERIES_KEY, "left_semi"
        )
    quarantine_reports(rejected_reports, folder)
    deduped_reports = checkpoint_to_shared_storage(deduped_reports)
    existing_rows = panel_table.read_around(
        deduped_reports.select(SERIES_DAY_KEY), together=SERIES_KEY
    )
    with configured(folder.spark, _COPARTITIONED_JOIN_SETTINGS):
        partitioned_reports = deduped_reports.repartition(*SERIES_KEY)
        changes = checkpoint_to_shared_storage(
            corrections.panel_changes(
                partitioned_reports, existing_rows, attribute_intervals
            )
        )
    if not changes.isEmpty():
        panel_table.upsert(panel_table.version() + 1, changes, rearrange=False)


def update_features(feature_table: KeyedTable, panel_table: KeyedTable) -> None:
    """Recompute the feature rows affected by panel changes, using only keys to find the days to read."""
    if feature_table.version() == panel_table.version():
        return
    upserted_rows = panel_table.rows_written_after(feature_table.version())
    changed_keys = upserted_rows.filter(F.col("outcome") != "unchanged").select(
        SERIES_DAY_KEY
    )
    changed_series = changed_keys.select(SERIES_KEY).distinct()
    # With few series, push the filter down to the scan. With many, it is cheaper to match them
    # after the daily rows have been aggregated.
    use_pushdown = (
        changed_series.limit(MAX_PUSHDOWN_KEYS + 1).count() <= MAX_PUSHDOWN_KEYS
    )
    panel_keys = panel_table.read(
        matching=changed_series if use_pushdown else None
    ).select(SERIES_DAY_KEY)
    nearby_days = checkpoint_to_shared_storage(
        corrections.days_near_changes(panel_keys, changed_keys)
    )
    panel_rows = panel_table.read_around(
        corrections.needed_days(nearby_days), together=SERIES_KEY
    )
    with use_small_partitions(panel_rows.sparkSession):
        changes = corrections.feature_changes(panel_rows, nearby_days)
        feature_table.upsert(
            panel_table.version(), changes, "NOT is_warm", rearrange=False
        )


def upsert_stock_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge new, late and corrected reports into the panel table and return each row with its outcome.

    An inserted row inherits its name, category, cost and policy from the latest preceding row of its
    series in the original panel, falling back to the series' earliest row. These attributes are null
    for series that appear only in reports.
    """
    folder = resolve_output_folder(spark, "upsert_stock_reports", out_dir)
    panel_table = get_or_create_panel_table(read_panel(spark, data_dir), folder)
    merge_reports(panel_table, read_table(spark, data_dir, "stock_reports"), folder)
    return panel_table.read().select(
        *SERIES_DAY_KEY, *MEASURE_COLUMNS, "report_id", "outcome"
    )


def refresh_changed_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the reports and recompute only the affected rows of the feature table.

    All columns are stored, but only the measures and the features derived from them are returned.
    """
    folder = resolve_output_folder(spark, "refresh_changed_features", out_dir)
    panel_table = get_or_create_panel_table(read_panel(spark, data_dir), folder)
    feature_table = get_or_create_feature_table(panel_table, folder)
    merge_reports(panel_table, read_table(spark, data_dir, "stock_reports"), folder)
    update_features(feature_table, panel_table)
    return feature_table.read().select(
        *SERIES_DAY_KEY, *MEASURE_COLUMNS, *HISTORY_FEATURES
    )


def rescore_after_corrections(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Merge the reports, update the features, rescore affected rows and show which forecasts changed.

    Forecasts cover the holdout of the pre-merge panel and extend into newly reported days. Each is
    labelled 'added', 'withdrawn', 'revised' or 'unchanged' relative to the pre-merge forecast.
    Reports for series missing from the panel are quarantined, since the model needs their attributes.
    """
    folder = resolve_output_folder(spark, "rescore_after_corrections", out_dir)
    model = SavedModel.load(spark, model_dir or data_dir)
    source_panel = read_panel(spark, data_dir)
    reports = read_table(spark, data_dir, "stock_reports")
    with scale_shuffle_partitions(source_panel):
        return _rescore_forecasts(
            get_or_create_panel_table(source_panel, folder), reports, model, folder
        )


def _rescore_forecasts(
    panel_table: KeyedTable, reports: DataFrame, model: SavedModel, folder: OutputFolder
) -> DataFrame:
    feature_table = get_or_create_feature_table(panel_table, folder)
    schema = StructType([feature_table.schema[name] for name in SERIES_DAY_KEY]).add(
        "predicted", "double"
    )
    forecast_table = KeyedTable(folder.subfolder("forecasts"), schema, SERIES_DAY_KEY)
    is_first_run = forecast_table.version() is None
    initial_snapshot = (feature_table if is_first_run else forecast_table).read(
        before=1
    )
    in_forecast_period = F.col(DATE) > date_literal(
        get_holdout_cutoff(get_latest_date(initial_snapshot))
    )
    if is_first_run:
        forecast_table.create(
            model.score(initial_snapshot.filter(in_forecast_period), SERIES_DAY_KEY)
        )

    merge_reports(panel_table, reports, folder, admit_new_series=False)
    update_features(feature_table, panel_table)
    if forecast_table.version() != feature_table.version():
        changed_features = feature_table.rows_written_after(
            forecast_table.version()
        ).filter(in_forecast_period)
        rescored = model.score(changed_features, [*SERIES_DAY_KEY, IS_DELETED])
        forecast_table.upsert(
            feature_table.version(), rescored, delete_where=IS_DELETED
        )

    actuals = (
        panel_table.read()
        .filter(in_forecast_period)
        .withColumnRenamed("demand_units", "actual")
    )
    return (
        corrections.forecast_changes(
            forecast_table.read(before=1), forecast_table.read()
        )
        .join(actuals.select(*SERIES_DAY_KEY, "actual"), SERIES_DAY_KEY)
        .select(*SERIES_DAY_KEY, "actual", "previous_pred", "predicted", "outcome")
    )
