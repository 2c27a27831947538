"""Aggregate transactional order lines into daily demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandloom.columns import DATE, SERIES_DAY_KEY
from demandloom.functions.arithmetic import as_indicator, sum_or_zero
from demandloom.operators.joins import broadcast_if_small

MAX_SMALL_PART_SIZE = 25
PROMOTION_DISCOUNT = 0.1


def map_parts_to_products(part_df: DataFrame) -> DataFrame:
    """Map each part to a SKU made of its type and size band (small or large)."""
    size_suffix = F.when(F.col("p_size") <= MAX_SMALL_PART_SIZE, "-S").otherwise("-L")
    return part_df.dropna(subset=["p_type", "p_size"]).select(
        F.col("p_partkey").alias("l_partkey"),
        F.concat("p_type", size_suffix).alias("sku_id"),
        F.col("p_type").alias("category"),
    )


def map_suppliers_to_warehouses(
    supplier_df: DataFrame, nation_df: DataFrame, region_df: DataFrame
) -> DataFrame:
    """Map each supplier to the warehouse for its region."""
    return (
        supplier_df.join(nation_df, F.col("s_nationkey") == F.col("n_nationkey"))
        .join(region_df, F.col("n_regionkey") == F.col("r_regionkey"))
        .select(
            F.col("s_suppkey").alias("l_suppkey"), F.col("r_name").alias("warehouse")
        )
    )


def aggregate_daily_demand(
    lineitem_df: DataFrame, products_df: DataFrame, warehouses_df: DataFrame
) -> DataFrame:
    """Aggregate order lines to one row per series and ship date. Duplicate lines are all counted."""
    # Sum as decimal so that the total, and its truncation to bigint, is independent of row order.
    quantity = F.col("l_quantity").cast("decimal(28, 9)")
    return (
        lineitem_df.dropna(subset=["l_shipdate"])
        .withColumn(DATE, F.to_date("l_shipdate"))
        .join(broadcast_if_small(products_df), "l_partkey")
        .join(broadcast_if_small(warehouses_df), "l_suppkey")
        .groupBy(*SERIES_DAY_KEY, "category")
        .agg(
            sum_or_zero(quantity).cast("bigint").alias("demand_units"),
            F.count("*").alias("n_lines"),
            as_indicator(
                F.count_if(F.col("l_discount") >= PROMOTION_DISCOUNT) > 0
            ).alias("promotion"),
        )
    )
