"""Demand aggregates across all products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandloom.columns import DATE, SERIES_KEY
from demandloom.functions.arithmetic import sum_or_zero
from demandloom.functions.dates import year_month
from demandloom.operators.joins import collect_bounded
from demandloom.operators.ranking import with_rank
from demandloom.scratch import checkpoint_to_shared_storage

TOP_PRODUCTS = 10
MAX_MONTHS = 2400

# 2^14 registers give a standard error of 0.8%, and near-exact counts at low cardinality.
HLL_LOG_REGISTERS = 14


def monthly_totals(features_df: DataFrame) -> DataFrame:
    """Aggregate daily rows by series, product name and month, dated to the first of the month.

    Column names are preserved so that coarser rollups can read this in place of the daily rows.
    """
    return features_df.groupBy(
        *SERIES_KEY, "product_name", F.trunc(DATE, "month").alias(DATE)
    ).agg(
        F.count("*").alias("n_days"),
        F.sum("demand_units").alias("demand_units"),
        F.sum("stockout_flag").alias("stockout_flag"),
    )


def compute_overview_kpis(
    features_df: DataFrame, days_per_row: Column | int = 1
) -> DataFrame:
    series_totals_df = features_df.groupBy(SERIES_KEY).agg(
        F.sum(F.lit(days_per_row)).alias("n_days"),
        F.sum("demand_units").alias("demand"),
        F.sum("stockout_flag").alias("stockout_days"),
    )
    return series_totals_df.agg(
        sum_or_zero("demand").alias("total_demand"),
        (100.0 * F.sum("stockout_days") / F.sum("n_days")).alias("stockout_rate_pct"),
        F.count_distinct("sku_id").alias("active_skus"),
        F.count_distinct("warehouse").alias("active_warehouses"),
    )


def aggregate_demand_by_day_and_category(daily_df: DataFrame) -> DataFrame:
    return daily_df.groupBy(DATE, "category").agg(
        sum_or_zero("demand_units").alias("total_demand"),
        F.count("*").alias("n_series"),
    )


def category_shares(demand_df: DataFrame) -> DataFrame:
    totals_df = checkpoint_to_shared_storage(
        demand_df.groupBy("category").agg(
            sum_or_zero("demand_units").alias("total_demand")
        )
    )
    grand_total = totals_df.agg(F.sum("total_demand")).scalar()
    return totals_df.withColumn(
        "share_pct", F.try_divide(100.0 * F.col("total_demand"), grand_total)
    )


def pivot_demand_by_month(demand_df: DataFrame) -> DataFrame:
    """Pivot demand to one row per product and one column per month in the data, oldest first."""
    monthly_df = checkpoint_to_shared_storage(
        demand_df.groupBy("sku_id", F.trunc(DATE, "month").alias("month_start"))
        .agg(F.sum("demand_units").alias("demand"))
        .select("sku_id", year_month("month_start").alias("year_month"), "demand")
    )
    month_rows = collect_bounded(
        monthly_df.select("year_month").distinct(), MAX_MONTHS, "months"
    )
    months = sorted(row.year_month for row in month_rows)
    return (
        monthly_df.groupBy("sku_id").pivot("year_month", months).sum("demand").fillna(0)
    )


def unpivot_demand_matrix(matrix_df: DataFrame) -> DataFrame:
    """Unpivot the product-by-month matrix to long format."""
    months = matrix_df.columns[1:]
    demand_by_month = F.map_from_arrays(F.lit(months), F.array(months)).cast(
        "map<string, bigint>"
    )
    return matrix_df.select(
        "sku_id", F.explode(demand_by_month).alias("year_month", "total_demand")
    )


def rank_products(demand_df: DataFrame) -> DataFrame:
    """Rank products by total demand. A renamed product gets one row per name."""
    product_key = ["sku_id", "product_name"]
    totals_df = checkpoint_to_shared_storage(
        demand_df.groupBy(product_key).agg(
            sum_or_zero("demand_units").alias("total_demand")
        )
    )
    ranked_df = with_rank(totals_df, [F.desc("total_demand"), *product_key])
    return ranked_df.withColumn("is_top_ten", F.col("rank") <= TOP_PRODUCTS)


def estimate_active_products(panel_df: DataFrame) -> DataFrame:
    """Estimate distinct counts of products with demand and with stockouts, by warehouse and month.

    Builds HyperLogLog sketches per warehouse and month, then merges them for the coarser levels.
    """
    conditions = {
        "active_skus": F.col("demand_units") > 0,
        "stockout_skus": F.col("stockout_units") > 0,
    }
    monthly_flags_df = panel_df.groupBy(
        *SERIES_KEY, F.trunc(DATE, "month").alias("month")
    ).agg(*[F.bool_or(condition).alias(name) for name, condition in conditions.items()])
    # Hash the SKU first because HLL sketches ignore empty strings.
    sku_hash = F.xxhash64("sku_id")
    sketches_df = monthly_flags_df.groupBy("warehouse", "month").agg(
        *[
            F.hll_sketch_agg(F.when(F.col(name), sku_hash), HLL_LOG_REGISTERS).alias(
                name
            )
            for name in conditions
        ]
    )
    grouping_levels = F.lit(["warehouse_month", "warehouse", "month", "all"])
    estimates_df = sketches_df.cube("warehouse", "month").agg(
        F.get(grouping_levels, F.grouping_id().cast("int")).alias("level"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in conditions
        ],
    )
    return estimates_df.select(
        "level", "warehouse", year_month("month").alias("year_month"), *conditions
    ).fillna("all")
