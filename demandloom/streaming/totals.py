"""Streaming aggregations in which a correction replaces the report it corrects."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandloom.columns import DATE, SERIES_DAY_KEY
from demandloom.functions import metrics
from demandloom.functions.arithmetic import sum_or_zero
from demandloom.functions.stock import stockout_flag
from demandloom.operators import corrections
from demandloom.operators.accuracy import with_category
from demandloom.operators.joins import broadcast_if_small, semi_join_keys
from demandloom.scratch import cached, checkpoint_to_shared_storage
from demandloom.sources.keyed_table import KeyedTable
from demandloom.sources.outputs import OutputFolder, resolve_output_folder
from demandloom.sources.tables import read_table, stream_table
from demandloom.streaming.live_table import LiveTable


class RunningTotals(LiveTable):
    """Incrementally sums the latest report of each series day, grouped by the key of `result`.

    Each micro-batch adds its latest reports and retracts the `counted` reports they supersede, so
    unchanged reports are never re-aggregated. A group is deleted once it matches the `emptied`
    predicate.
    """

    counted: KeyedTable
    emptied: str

    @abstractmethod
    def countable(self, latest_reports: DataFrame) -> DataFrame:
        """Return the batch's latest reports to aggregate, with the columns of `counted`."""

    @abstractmethod
    def sums(self) -> dict[str, Column]:
        """Return the aggregates by name. They must be exact, so retractions cancel out fully."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        latest_reports = checkpoint_to_shared_storage(
            corrections.winning_reports(batch)
        )
        key = self.result.key
        counted = self.counted.read(
            before=batch_id, matching=latest_reports.select(SERIES_DAY_KEY)
        )
        aggregates = self.sums().items()
        with cached(
            corrections.superseding(self.countable(latest_reports), counted)
        ) as updates:
            superseded = updates.filter(F.isnotnull("previous")).select(
                *SERIES_DAY_KEY, "previous.*"
            )
            additions = updates.groupBy(key).agg(
                *(expr.alias(name) for name, expr in aggregates)
            )
            retractions = superseded.groupBy(key).agg(
                *((-expr).alias(name) for name, expr in aggregates)
            )
            deltas = checkpoint_to_shared_storage(additions.unionByName(retractions))
            previous_totals = self.result.read(
                before=batch_id, matching=deltas.select(key)
            )
            grouped = previous_totals.unionByName(deltas).groupBy(key)
            totals = grouped.agg(*(F.sum(name).alias(name) for name, _ in aggregates))
            self.result.upsert(batch_id, totals, delete_where=self.emptied)
            self.counted.upsert(batch_id, updates)


class CategoryDemand(RunningTotals):
    """Running totals of demand and stockouts per day and category."""

    emptied = "n_series = 0"

    def __init__(self, folder: OutputFolder, products: DataFrame):
        super().__init__(folder)
        self.categories = broadcast_if_small(products.select("sku_id", "category"))
        self.counted = self.table(
            "counted_reports",
            "demand_date date, sku_id string, warehouse string, category string, report_id bigint,"
            " reported_at timestamp, demand_units bigint, stockout_units bigint",
            SERIES_DAY_KEY,
        )
        self.result = self.table(
            "totals",
            "demand_date date, category string, n_series bigint, total_demand bigint,"
            " stockout_series bigint",
            [DATE, "category"],
        )

    def countable(self, latest_reports: DataFrame) -> DataFrame:
        return with_category(latest_reports, self.categories)

    def sums(self) -> dict[str, Column]:
        return {
            "n_series": F.count("*"),
            "total_demand": sum_or_zero("demand_units"),
            "stockout_series": F.sum(stockout_flag()),
        }


class ForecastAccuracy(RunningTotals):
    """Running accuracy of the published week's forecasts per warehouse.

    Only reports for forecast days are stored, so state size is bounded by the prediction file,
    which is read when the stream starts. The integer and fractional parts of the errors are summed
    as separate decimals, so that neither very large nor very small errors lose precision.
    """

    emptied = "n_rows = 0"

    def __init__(self, folder: OutputFolder, week_forecasts: DataFrame):
        super().__init__(folder)
        valid_forecasts = (
            week_forecasts.select(*SERIES_DAY_KEY, "multi_pred").dropna().distinct()
        )
        self.forecasts = folder.write(
            "forecasts", valid_forecasts.sortWithinPartitions(SERIES_DAY_KEY)
        )
        self.counted = self.table(
            "scored_reports",
            "demand_date date, sku_id string, warehouse string, report_id bigint,"
            " reported_at timestamp, actual bigint, multi_pred double",
            SERIES_DAY_KEY,
        )
        error_fields = [
            f"{name}_whole decimal(38, 0), {name}_fraction decimal(38, 24)"
            for name in _build_error_columns()
        ]
        fields = [
            "warehouse string, n_rows bigint, n_with_demand bigint",
            *error_fields,
        ]
        self.result = self.table("accuracy", ", ".join(fields), ["warehouse"])

    def countable(self, latest_reports: DataFrame) -> DataFrame:
        forecasts = semi_join_keys(
            self.forecasts, latest_reports.select(SERIES_DAY_KEY)
        )
        return latest_reports.withColumnRenamed("demand_units", "actual").join(
            forecasts, SERIES_DAY_KEY
        )

    def sums(self) -> dict[str, Column]:
        aggregates = {
            "n_rows": F.count("actual"),
            "n_with_demand": F.count_if(F.col("actual") > 0),
        }
        for name, error in _build_error_columns().items():
            aggregates[f"{name}_whole"] = F.sum(
                (error - error % 1).cast("decimal(38, 0)")
            )
            aggregates[f"{name}_fraction"] = F.sum((error % 1).cast("decimal(38, 24)"))
        return aggregates

    def read(self) -> DataFrame:
        def mean_error(name: str, count_col: str) -> Column:
            parts = [
                F.col(f"{name}_{part}").cast("double") for part in ("whole", "fraction")
            ]
            return F.try_divide(sum(parts), F.col(count_col))

        return self.result.read().select(
            "warehouse",
            "n_rows",
            mean_error("percentage", "n_with_demand").alias("mape"),
            mean_error("absolute", "n_rows").alias("mae"),
            F.sqrt(mean_error("squared", "n_rows")).alias("rmse"),
        )


def _build_error_columns() -> dict[str, Column]:
    error = metrics.error("multi_pred")
    error_pct = F.when(F.col("actual") > 0, metrics.error_pct("multi_pred"))
    return {"absolute": F.abs(error), "squared": error * error, "percentage": error_pct}


def stream_category_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily demand and stockout totals per category from the stock report stream."""
    folder = resolve_output_folder(spark, "stream_category_demand", out_dir)
    table = CategoryDemand(folder, read_table(spark, data_dir, "products"))
    return table.run(stream_table(spark, data_dir, "stock_reports"), every)


def stream_forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track the published week's accuracy per warehouse as demand is reported and corrected."""
    folder = resolve_output_folder(spark, "stream_forecast_accuracy", out_dir)
    table = ForecastAccuracy(folder, read_table(spark, data_dir, "week_forecasts"))
    return table.run(stream_table(spark, data_dir, "stock_reports"), every)
