"""Compare planned promotions with actual promotion days."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandloom.columns import DATE, SERIES_DAY_KEY
from demandloom.functions.arithmetic import as_indicator
from demandloom.functions.dates import date_literal
from demandloom.operators.explorer import demand_for_promotion_flag

PRODUCT_DAY_KEY = ["sku_id", DATE]


def build_promotion_calendar(
    periods_df: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Return `n_periods` and the maximum `uplift` per product and planned day in the date range.

    Exploding periods into days makes the join to the panel an equi-join that cannot fan out.
    Including the date in the join key also reduces skew from hot products.
    """
    period_start = F.unix_date("start_date").cast("bigint")
    clipped_bounds = {
        "from_day": F.greatest(period_start, F.unix_date(date_literal(start_date))),
        "to_day": F.least(
            period_start + F.col("n_days") - 1, F.unix_date(date_literal(end_date))
        ),
    }
    return (
        periods_df.filter(F.col("start_date") <= date_literal(end_date))
        .withColumns(clipped_bounds)
        .filter(F.col("from_day") <= F.col("to_day"))
        .distinct()
        .withColumn("day", F.explode(F.sequence("from_day", "to_day")))
        .groupBy("sku_id", F.date_from_unix_date(F.col("day").cast("int")).alias(DATE))
        .agg(F.count("*").alias("n_periods"), F.max("uplift").alias("uplift"))
    )


def deduplicate_days_by_product(panel_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate series days, grouping by the calendar join key so the join reuses the shuffle."""
    warehouse_rows = F.collect_set(F.struct("warehouse", *columns)).alias("warehouses")
    return (
        panel_df.groupBy(PRODUCT_DAY_KEY)
        .agg(warehouse_rows)
        .select(*PRODUCT_DAY_KEY, F.inline("warehouses"))
    )


def flag_planned_days(daily_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Flag planned promotion days and add a `status` comparing the plan with actuals."""
    is_planned = F.isnotnull("n_periods")
    is_promoted = F.col("promotion") == 1
    status = (
        F.when(is_planned & is_promoted, "as_planned")
        .when(is_planned, "not_run")
        .when(is_promoted, "unplanned")
        .otherwise("none")
    )
    return daily_df.join(calendar_df, PRODUCT_DAY_KEY, "left").select(
        *SERIES_DAY_KEY,
        F.coalesce("n_periods", F.lit(0)).alias("n_periods"),
        as_indicator(is_planned).alias("planned"),
        "promotion",
        status.alias("status"),
    )


def apply_planned_uplift(daily_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Compute what-if demand by applying the uplift on days when a planned promotion did not run."""
    uplift = F.when(F.col("promotion") != 1, F.col("uplift"))
    uplifted_demand = F.rint(F.col("demand_units") * uplift).cast("bigint")
    return daily_df.join(calendar_df, PRODUCT_DAY_KEY, "left").select(
        *SERIES_DAY_KEY,
        "demand_units",
        uplift.alias("applied_uplift"),
        F.coalesce(uplifted_demand, F.col("demand_units")).alias("what_if_demand"),
    )


def compute_lift_by_product(daily_df: DataFrame, periods_df: DataFrame) -> DataFrame:
    """Compute each product's mean promotional and normal demand, and measured and planned lift."""
    promo_demand = demand_for_promotion_flag(1)
    normal_demand = demand_for_promotion_flag(0)
    measured_lift_df = daily_df.groupBy("sku_id").agg(
        F.count(promo_demand).alias("promo_days"),
        F.count(normal_demand).alias("normal_days"),
        F.avg(promo_demand).alias("promo_mean"),
        F.avg(normal_demand).alias("normal_mean"),
        F.try_divide(F.avg(promo_demand), F.avg(normal_demand)).alias("measured_lift"),
    )
    plans_df = periods_df.select("promo_id", "sku_id", "uplift").distinct()
    planned_lift_df = plans_df.groupBy("sku_id").agg(
        F.avg("uplift").alias("planned_lift")
    )
    return measured_lift_df.join(planned_lift_df, "sku_id", "left")
