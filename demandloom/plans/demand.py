"""Jobs that report historical demand, aggregated across products or for individual series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from demandloom.columns import SERIES_DAY_KEY
from demandloom.operators import explorer, overview
from demandloom.operators.explorer import DEFAULT_VIEW_START
from demandloom.operators.series import deduplicate_series_days
from demandloom.sources.outputs import resolve_output_folder
from demandloom.sources.tables import read_panel


def daily_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total demand per day and category."""
    series_days = deduplicate_series_days(
        read_panel(spark, data_dir), "category", "demand_units"
    )
    return overview.aggregate_demand_by_day_and_category(series_days)


def category_demand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's demand and its share of total demand."""
    series_days = deduplicate_series_days(
        read_panel(spark, data_dir), "category", "demand_units"
    )
    return overview.category_shares(series_days)


def sku_month_heatmap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write demand pivoted by product and month, with empty cells as 0, and return it unpivoted."""
    matrix = overview.pivot_demand_by_month(
        deduplicate_series_days(read_panel(spark, data_dir), "demand_units")
    )
    folder = resolve_output_folder(spark, "sku_month_heatmap", out_dir)
    return overview.unpivot_demand_matrix(folder.write("matrix", matrix))


def product_demand_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by total demand and flag the top ten."""
    series_days = deduplicate_series_days(
        read_panel(spark, data_dir), "product_name", "demand_units"
    )
    return overview.rank_products(series_days)


def approx_active_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of products with demand and stockouts, by warehouse and month."""
    return overview.estimate_active_products(read_panel(spark, data_dir))


def explorer_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explorer's product and warehouse filter options."""
    return explorer.get_filter_options(read_panel(spark, data_dir))


def explorer_series_view(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sku_id: str | None = None,
    warehouse: str | None = None,
    start: date | str = DEFAULT_VIEW_START,
    end: date | str | None = None,
) -> DataFrame:
    """Return one series (by default the first) over a date range and report the filter options."""
    panel = read_panel(spark, data_dir)
    resolve_output_folder(spark, "explorer_series_view", out_dir).report(
        choices=explorer.get_filter_options(panel)
    )
    series = explorer.filter_series(
        explorer.filter_date_range(panel, start, end), sku_id, warehouse
    )
    return explorer.build_series_chart_data(
        deduplicate_series_days(series, *explorer.VIEW_COLUMNS)
    )


def series_view_kpis(
    spark: SparkSession,
    data_dir: str,
    start: date | str = DEFAULT_VIEW_START,
    end: date | str | None = None,
) -> DataFrame:
    """Compute demand, promotion and stockout KPIs for each series over a date range."""
    filtered_panel = explorer.filter_date_range(read_panel(spark, data_dir), start, end)
    return explorer.series_figures(
        deduplicate_series_days(filtered_panel, *explorer.VIEW_COLUMNS)
    )


def trailing_demand_mean(
    spark: SparkSession,
    data_dir: str,
    start: date | str = DEFAULT_VIEW_START,
    end: date | str | None = None,
) -> DataFrame:
    """Return each series' demand over a date range with its 7-row trailing mean."""
    series_days = deduplicate_series_days(
        explorer.filter_date_range(read_panel(spark, data_dir), start, end),
        "demand_units",
    )
    return series_days.select(*SERIES_DAY_KEY, "demand_units", explorer.trailing_mean())


def demand_histograms(
    spark: SparkSession,
    data_dir: str,
    start: date | str = DEFAULT_VIEW_START,
    end: date | str | None = None,
) -> DataFrame:
    """Compute a 30-bin histogram of each series' daily demand over a date range."""
    filtered_panel = explorer.filter_date_range(read_panel(spark, data_dir), start, end)
    return explorer.compute_demand_distribution(
        deduplicate_series_days(filtered_panel, "demand_units")
    )


def promo_day_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each promotion day with the time interval to shade on a demand chart."""
    return explorer.promotion_bands(read_panel(spark, data_dir))
