"""Builders for small test input tables. Unspecified columns get default values."""

import uuid
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from demandloom.operators.features import FEATURE_COLUMNS
from demandloom.schemas import SCHEMAS

LAST_DAY = date(2024, 12, 31)
CATEGORICAL_FEATURES = ["sku_id", "category", "warehouse"]
_NON_INPUT_COLUMNS = [
    "demand_date",
    "product_name",
    "shelf_life_days",
    "demand_units",
    "inventory_level",
    "stockout_units",
    "days_of_stock",
    "stockout_flag",
]
MODEL_INPUTS = [name for name in FEATURE_COLUMNS if name not in _NON_INPUT_COLUMNS]


def day(age):
    return LAST_DAY - timedelta(age)


def series(demands, sku_id="A", warehouse="North", age=0, **overrides):
    """Build panel rows for consecutive days, ending `age` days before LAST_DAY.

    A list supplies one value per day; any other value is repeated for every day.
    """
    values = {
        "sku_id": sku_id,
        "product_name": f"Product {sku_id}",
        "category": "Health",
        "warehouse": warehouse,
        "unit_cost": 2.5,
        "shelf_life_days": None,
        "lead_time_days": 3,
        "reorder_point": 50,
        "reorder_qty": 200,
        "demand_units": list(demands),
        "inventory_level": 100,
        "stockout_units": 0,
        "promotion": 0,
        **overrides,
    }
    n_days = len(values["demand_units"])
    values["demand_date"] = [day(age + offset) for offset in reversed(range(n_days))]
    daily_values = [
        value if isinstance(value, list) else [value] * n_days
        for value in values.values()
    ]
    return [dict(zip(values, row)) for row in zip(*daily_values)]


def report(report_id, hour, age=0, sku_id="A", warehouse="North", **overrides):
    return {
        "report_id": report_id,
        "reported_at": datetime(2025, 1, 1, tzinfo=UTC) + timedelta(hours=hour),
        "demand_date": None if age is None else day(age),
        "sku_id": sku_id,
        "warehouse": warehouse,
        "demand_units": 10,
        "inventory_level": 100,
        "stockout_units": 0,
        "promotion": 0,
        **overrides,
    }


def model_features(names=MODEL_INPUTS):
    return [
        {
            "feature": name,
            "feature_no": index,
            "is_categorical": name in CATEGORICAL_FEATURES,
        }
        for index, name in enumerate(names)
    ]


def tree_nodes(*trees):
    """Flatten trees of nested tuples into one row per node.

    A leaf is (value, cover); a split is (feature, condition, null_goes_left, left, right).
    The condition is a threshold, or the list of categories that go left.
    """
    rows = []

    def add_node(node, tree_no, key, depth):
        row = dict.fromkeys(["feature", "left_key", "right_key"], "")
        row |= {
            "threshold": 0.0,
            "left_values": [],
            "null_goes_left": False,
            "leaf_value": 0.0,
        }
        row |= {
            "node_key": key,
            "tree_no": tree_no,
            "node_depth": depth,
            "is_leaf": len(node) == 2,
        }
        if row["is_leaf"]:
            row["leaf_value"], row["cover"] = node
        else:
            row["feature"], condition, row["null_goes_left"], left, right = node
            row["left_values" if isinstance(condition, list) else "threshold"] = (
                condition
            )
            row["left_key"], row["right_key"] = f"{key}l", f"{key}r"
            row["cover"] = add_node(left, tree_no, f"{key}l", depth + 1)
            row["cover"] += add_node(right, tree_no, f"{key}r", depth + 1)
        rows.append(row)
        return row["cover"]

    for tree_no, tree in enumerate(trees):
        add_node(tree, tree_no, f"t{tree_no}", 0)
    return rows


def _to_arrow_table(table, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table]))


def create_df(spark, table, rows):
    return spark.createDataFrame(_to_arrow_table(table, rows), SCHEMAS[table])


def append_to_tables(data_dir, **tables):
    """Append one Parquet file to each named table under `data_dir` and return `data_dir`."""
    for table, rows in tables.items():
        table_dir = Path(data_dir) / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file, then rename it, so a running stream never reads a partial file.
        pq.write_table(_to_arrow_table(table, rows), table_dir / "_landing")
        (table_dir / "_landing").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)
