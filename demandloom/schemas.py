"""Explicit schemas for all input tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE_TYPE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "inventory_days": _build_schema(
        demand_date=DATE_TYPE,
        sku_id=STRING,
        product_name=STRING,
        category=STRING,
        warehouse=STRING,
        unit_cost=DOUBLE,
        shelf_life_days=INT,
        lead_time_days=INT,
        reorder_point=INT,
        reorder_qty=INT,
        demand_units=BIGINT,
        inventory_level=BIGINT,
        stockout_units=BIGINT,
        promotion=INT,
    ),
    "stock_reports": _build_schema(
        report_id=BIGINT,
        reported_at=TimestampType(),
        demand_date=DATE_TYPE,
        sku_id=STRING,
        warehouse=STRING,
        demand_units=BIGINT,
        inventory_level=BIGINT,
        stockout_units=BIGINT,
        promotion=INT,
    ),
    "panel_lines": _build_schema(line_id=BIGINT, file_name=STRING, line_text=STRING),
    "holdout_forecasts": _build_schema(
        demand_date=DATE_TYPE,
        sku_id=STRING,
        warehouse=STRING,
        actual=BIGINT,
        gbt_pred=DOUBLE,
        seasonal_pred=DOUBLE,
    ),
    "week_forecasts": _build_schema(
        demand_date=DATE_TYPE,
        sku_id=STRING,
        warehouse=STRING,
        demand_units=BIGINT,
        multi_pred=DOUBLE,
    ),
    "products": _build_schema(
        sku_id=STRING,
        product_name=STRING,
        category=STRING,
        unit_cost=DOUBLE,
        shelf_life_days=INT,
        base_demand=INT,
    ),
    "promo_periods": _build_schema(
        promo_id=BIGINT, sku_id=STRING, start_date=DATE_TYPE, n_days=INT, uplift=DOUBLE
    ),
    "reorder_policies": _build_schema(
        policy_id=BIGINT,
        sku_id=STRING,
        warehouse=STRING,
        reorder_point=BIGINT,
        reorder_qty=BIGINT,
        lead_time_days=BIGINT,
    ),
    "warehouses": _build_schema(warehouse=STRING, demand_scale=DOUBLE),
    "model_features": _build_schema(
        feature=STRING, feature_no=BIGINT, is_categorical=BOOLEAN
    ),
    "tree_nodes": _build_schema(
        node_key=STRING,
        tree_no=BIGINT,
        node_depth=INT,
        is_leaf=BOOLEAN,
        feature=STRING,
        threshold=DOUBLE,
        left_values=ArrayType(STRING),
        null_goes_left=BOOLEAN,
        left_key=STRING,
        right_key=STRING,
        leaf_value=DOUBLE,
        cover=BIGINT,
    ),
    "category_codes": _build_schema(feature=STRING, value=STRING, code=DOUBLE),
    # The order tables declare only the columns needed to build a panel.
    "lineitem": _build_schema(
        l_partkey=BIGINT,
        l_suppkey=BIGINT,
        l_quantity=DOUBLE,
        l_discount=DOUBLE,
        l_shipdate=TimestampNTZType(),
    ),
    "part": _build_schema(p_partkey=BIGINT, p_type=STRING, p_size=INT),
    "supplier": _build_schema(s_suppkey=BIGINT, s_nationkey=INT),
    "nation": _build_schema(n_nationkey=INT, n_regionkey=INT),
    "region": _build_schema(r_regionkey=INT, r_name=STRING),
}

PANEL_SCHEMA = SCHEMAS["inventory_days"]
PANEL_COLUMNS = PANEL_SCHEMA.fieldNames()
