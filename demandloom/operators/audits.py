"""Data quality checks on the panel and the prediction file, to be run before joining to them."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandloom.columns import DATE, SERIES_KEY, SERIES_DAY_KEY
from demandloom.functions.arithmetic import sum_or_zero
from demandloom.operators.ranking import with_rank
from demandloom.operators.series import explode_histories
from demandloom.operators.splits import TEST_WEEK
from demandloom.scratch import checkpoint_to_shared_storage


def summarise_panel(panel: DataFrame) -> DataFrame:
    """Return one row of counts, date range and totals. Only `n_raw_rows` includes duplicates."""
    day_struct = F.struct(DATE, "demand_units", "stockout_units")
    histories = panel.groupBy(SERIES_KEY).agg(
        F.count("*").alias("n_raw_rows"), F.collect_set(day_struct).alias("days")
    )
    per_series = (
        explode_histories(histories)
        .groupBy(*SERIES_KEY, "n_raw_rows")
        .agg(
            F.count("*").alias("n_rows"),
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
            F.sum("demand_units").alias("demand"),
            F.sum("stockout_units").alias("stockout"),
            F.count_if(F.col("stockout_units") > 0).alias("stockout_days"),
        )
    )
    return per_series.agg(
        sum_or_zero("n_raw_rows").alias("n_raw_rows"),
        sum_or_zero("n_rows").alias("n_rows"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count_distinct("sku_id").alias("n_skus"),
        F.count_distinct("warehouse").alias("n_warehouses"),
        F.count("*").alias("n_series"),
        sum_or_zero("demand").alias("total_demand"),
        sum_or_zero("stockout").alias("total_stockout"),
        (100.0 * F.sum("stockout_days") / F.sum("n_rows")).alias("stockout_day_pct"),
    )


def build_product_dimension(panel: DataFrame) -> DataFrame:
    """Return each version of a product's name and category, numbered by first appearance.

    Rows with `version_no` 1 are unique per product, so joining to them doesn't duplicate rows.
    """
    versions = checkpoint_to_shared_storage(
        panel.groupBy("sku_id", "product_name", "category").agg(
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
            F.count_distinct("warehouse").alias("n_warehouses"),
        )
    )
    ranked = with_rank(
        versions, ["first_date", "product_name", "category"], within=["sku_id"]
    )
    version_counts = versions.groupBy("sku_id").agg(F.count("*").alias("n_versions"))
    return ranked.join(version_counts, "sku_id").select(
        "sku_id",
        F.col("rank").cast("int").alias("version_no"),
        *versions.columns[1:],
        "n_versions"
    )


def audit_week_forecasts(
    panel: DataFrame, forecasts: DataFrame, latest_date: date | None
) -> DataFrame:
    """Check per series that the prediction file covers exactly the panel's last week."""
    expected = panel.filter(TEST_WEEK.of(latest_date)).select(
        *SERIES_DAY_KEY,
        F.lit(True).alias("is_expected"),
        F.col("demand_units").alias("actual")
    )
    provided = forecasts.withColumn("is_expected", F.lit(False))
    # A single aggregation deduplicates both tables and aligns them by key.
    aligned = (
        expected.unionByName(provided, allowMissingColumns=True)
        .groupBy(SERIES_DAY_KEY)
        .agg(
            F.max("is_expected").alias("is_expected"),
            (F.max("is_expected") & (F.count("multi_pred") > 0)).alias("is_matched"),
            (F.max("actual") != F.max("demand_units")).alias("differs"),
        )
    )
    counts = aligned.groupBy(SERIES_KEY).agg(
        F.count_if("is_expected").alias("expected_days"),
        F.count_if("is_matched").alias("matched_days"),
        F.count_if(~F.col("is_expected")).alias("extra_days"),
        F.count_if(F.col("is_matched") & F.col("differs")).alias("differing_actuals"),
    )
    is_aligned = (
        (F.col("matched_days") == F.col("expected_days"))
        & (F.col("extra_days") == 0)
        & (F.col("differing_actuals") == 0)
    )
    return counts.withColumn("is_aligned", is_aligned)
