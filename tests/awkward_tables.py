"""Small synthetic versions of all input tables, covering as many edge cases as possible."""

import random
from datetime import datetime

from tests.rows import day, append_to_tables, model_features, report, series, tree_nodes

VALID_CSV_LINE = "2025-01-01,A,Plain,Health,North,2.5,180.0,3,50,200,7,90,0,1"


def csv_line_with_field(index, value):
    fields = VALID_CSV_LINE.split(",")
    fields[index] = value
    return ",".join(fields)


# Synthetic CSV lines, most of them deliberately malformed, each with its expected outcome.
CSV_LINES = [
    (None, "skipped"),
    ("", "skipped"),
    ("demand_date,sku_id", "skipped"),
    ('"demand_date","broken', "skipped"),
    (VALID_CSV_LINE, "accepted"),
    (VALID_CSV_LINE, "accepted"),
    (csv_line_with_field(1, '"A"'), "accepted"),
    (csv_line_with_field(1, " a "), "accepted"),
    (csv_line_with_field(2, '"12"" pan, ""red"""'), "accepted"),
    (csv_line_with_field(2, '"' + 'long, ""é"" ' * 3000 + '"'), "accepted"),
    (csv_line_with_field(5, '""'), "accepted"),
    (csv_line_with_field(5, "007"), "accepted"),
    (csv_line_with_field(10, ""), "accepted"),
    (csv_line_with_field(11, "9223372036854775807"), "accepted"),
    (csv_line_with_field(13, "01.0"), "accepted"),
    (csv_line_with_field(0, "2024-02-29"), "accepted"),
    (" ", "wrong number of fields"),
    (VALID_CSV_LINE + ",", "wrong number of fields"),
    (VALID_CSV_LINE[:30], "wrong number of fields"),
    (csv_line_with_field(2, '12" pan'), "broken quoting"),
    (csv_line_with_field(2, '"open'), "broken quoting"),
    (csv_line_with_field(2, '"closed"early'), "broken quoting"),
    (csv_line_with_field(1, '""'), "missing sku_id"),
    (csv_line_with_field(12, ""), "missing stockout_units"),
    (csv_line_with_field(0, "2025-02-29"), "invalid demand_date"),
    (csv_line_with_field(0, "2025-1-1"), "invalid demand_date"),
    (csv_line_with_field(0, "0000-01-01"), "invalid demand_date"),
    (csv_line_with_field(0, "Demand_date"), "invalid demand_date"),
    (csv_line_with_field(5, '"4,50"'), "invalid unit_cost"),
    (csv_line_with_field(5, "1e3"), "invalid unit_cost"),
    (csv_line_with_field(5, "9" * 400), "invalid unit_cost"),
    (csv_line_with_field(7, "2147483648"), "invalid lead_time_days"),
    (csv_line_with_field(10, "-7"), "invalid demand_units"),
    (csv_line_with_field(10, "7.5"), "invalid demand_units"),
    (csv_line_with_field(10, " 7"), "invalid demand_units"),
    (csv_line_with_field(10, "٧"), "invalid demand_units"),
    (csv_line_with_field(11, "9223372036854775808"), "invalid inventory_level"),
    (csv_line_with_field(13, "1\n"), "invalid promotion"),
    (csv_line_with_field(13, "2"), "invalid promotion"),
]

_REPEATED_FEATURE_SPLIT = ("demand_roll_mean_7d", 7.0, False, (6.2, 9), (15.3, 21))
_WAREHOUSE_SPLIT = ("warehouse", ["South"], False, (1.9, 3), (0.13, 30))
TREES = [
    (
        "demand_roll_mean_7d",
        20.0,
        False,
        ("demand_momentum", 1.0, True, (-3.1, 40), _REPEATED_FEATURE_SPLIT),
        ("promotion", 0.5, False, (31.7, 25), (47.9, 5)),
    ),
    (
        "sku_id",
        ["A", "é"],
        False,
        ("is_weekend", 0.5, False, (0.7, 30), (4.3, 12)),
        (-1.1, 58),
    ),
    (0.25, 100),
    (
        "stock_cover_7d",
        3.0,
        False,
        (
            "category",
            ["Sports"],
            True,
            (2.3, 7),
            ("unit_cost", 3.0, True, (-0.6, 20), (0.9, 13)),
        ),
        ("day_of_week", 2.0, False, (-0.37, 27), _WAREHOUSE_SPLIT),
    ),
]


def make_edge_case_panel():
    rng = random.Random(7)

    def make_random_series(n_days, mean_demand, sku_id, warehouse, **overrides):
        readings = {
            "inventory_level": [
                rng.choice([None, *range(0, 150, 3)]) for _ in range(n_days)
            ],
            "stockout_units": [rng.choice([0] * 9 + [4]) for _ in range(n_days)],
            "promotion": [int(i % 23 < 3) for i in range(n_days)],
        }
        demands = [rng.randint(0, 2 * mean_demand) for _ in range(n_days)]
        return series(demands, sku_id, warehouse, **readings | overrides)

    names = ["Old", ' Pan, 12" ', "two\nlines\r\n", "", "back\\slash"]
    with_nulls = make_random_series(
        200, 5, "B", "North", category="Sports", unit_cost=None
    )
    for i in (60, 150, 197):
        with_nulls[i]["demand_units"] = None
    with_outliers = make_random_series(
        130, 12, "é", "North", category="Electronics", shelf_life_days=30
    )
    with_outliers[50]["demand_units"] = -4
    with_outliers[70]["demand_units"] = 4_000_000_000
    rows = [
        *make_random_series(
            400, 25, "A", "North", product_name=[names[i // 80] for i in range(400)]
        ),
        *[
            row
            for i, row in enumerate(make_random_series(150, 9, "A", "South"))
            if i not in (40, 90, 91)
        ],
        *with_nulls,
        *with_outliers,
        # This series has a gap of many months between its warm-up rows and its recent rows.
        *make_random_series(40, 30, "B", "South", age=300, category="Sports"),
        *make_random_series(25, 30, "B", "South", category="sports", reorder_point=120),
        *series([0] * 125, "zero", "North"),
        *series([7] * 119 + [1_000_000], "all", "all", category="all"),
        *series([None] * 40, "", "North", inventory_level=None),
        *make_random_series(60, 3, "😀", "South", age=200),
        *make_random_series(29, 3, "￮", "South"),
        *series([5], "a", "Unlisted", age=3, promotion=1),
    ]
    rows += rng.sample(rows, 60) + rows[390:391] * 500
    rng.shuffle(rows)
    return rows


def make_edge_case_reports():
    rng = random.Random(11)
    reports = [
        report(
            report_id,
            hour=rng.randint(0, 5),
            age=rng.randint(-4, 28),
            sku_id=rng.choice(["A", "B", "new"]),
            demand_units=rng.randint(0, 40),
            inventory_level=rng.choice([None, 0, 50, 51, 120]),
            stockout_units=rng.choice([0, 0, 3]),
        )
        for report_id in range(500)
    ]
    reports += [
        report(600, 9, age=3, sku_id="B", demand_units=None),
        report(601, 9, age=250, demand_units=None),
        report(602, 9, age=109, warehouse="South", inventory_level=50),
        report(603, 9, age=139, sku_id="B"),
        report(604, 9, sku_id="zero", demand_units=0),
        report(605, 9, age=None),
        report(606, 9, sku_id=None),
        report(607, 9, sku_id="", demand_units=None, inventory_level=None),
    ]
    reports += rng.sample(reports, 40)
    rng.shuffle(reports)
    return reports


def _make_forecast_tables(panel):
    rng = random.Random(3)
    rows_by_key = {
        (row["demand_date"], row["sku_id"], row["warehouse"]): row for row in panel
    }
    holdout, week = [], []

    def randomly_replace(value, replacement):
        return rng.choice([replacement] + [value] * 9)

    for (demand_date, sku_id, _), row in sorted(rows_by_key.items()):
        actual = row["demand_units"]
        noisy_preds = [
            randomly_replace(abs(actual or 0) * rng.uniform(0.6, 1.5), None)
            for _ in range(3)
        ]
        gbt, seasonal, multi = [float(actual)] * 3 if sku_id == "all" else noisy_preds
        if demand_date > day(90):
            holdout.append(
                row | {"actual": actual, "gbt_pred": gbt, "seasonal_pred": seasonal}
            )
        if day(7) < demand_date != day(2) or (
            sku_id == "😀" and demand_date > day(207)
        ):
            week.append(
                row | {"multi_pred": multi, "demand_units": randomly_replace(actual, 1)}
            )
    return {
        "holdout_forecasts": holdout + holdout[::9],
        "week_forecasts": week + week[::4],
    }


def _make_records(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def _make_planning_tables():
    return {
        "products": _make_records(
            "sku_id product_name category base_demand",
            ("A", "Pan", "Health", 30),
            ("B", "Pan", "Sports", 1),
            ("é", "Radio", "Electronics", 100),
            ("all", "Everything", "all", 7),
        ),
        "warehouses": _make_records(
            "warehouse demand_scale",
            ("South", 0.55),
            ("North", 0.29),
            ("Ωmega", 1.0),
            ("all", 2.0),
        ),
        "promo_periods": _make_records(
            "promo_id sku_id start_date n_days uplift",
            *[(1, "A", day(20), 5, 1.5)] * 2,
            (2, "A", day(18), 7, 1.7),
            (3, "A", day(2), 60, None),
            (4, "A", None, 5, 1.3),
            (5, "B", day(50), 0, 1.4),
            (6, "B", day(5000), 2_147_483_647, 1.5),
            (7, "é", day(-3), 2, 1.6),
            (8, "é", day(9), -2, 1.6),
            (9, "unknown", day(9), 3, 1.3),
        ),
        "reorder_policies": _make_records(
            "policy_id sku_id warehouse reorder_point reorder_qty lead_time_days",
            (1, "A", "North", 100, 300, 4),
            (2, "A", "North", 100, 300, 4),
            (3, "A", "North", 1000, 10, 1),
            (4, "A", "South", 50, 0, 3),
            (5, "A", "South", 50, 100, 0),
            (6, "B", "South", 0, 90, 13),
            (7, "B", "North", -1, 90, 2),
            (8, "é", "North", 60, 200, 9_223_372_036_854_775_807),
            (9, "a", "Unlisted", 5, 5, 1),
            (10, "unknown", "North", 5, 5, 1),
        ),
    }


def _make_order_tables():
    late_feb = datetime(2024, 2, 27, 23, 59)
    early_march = datetime(2024, 3, 2)
    return {
        "lineitem": _make_records(
            "l_partkey l_suppkey l_quantity l_discount l_shipdate",
            *[(1, 1, 2.75, 0.1, late_feb)] * 2,
            (1, 1, None, None, early_march),
            (2, 1, 4.0, 0.09, early_march),
            (2, 2, 4.0, 0.2, None),
            (3, 1, 1.0, 0.0, datetime(2020, 1, 1)),
            (None, 1, 1.0, 0.0, early_march),
            (2, 3, 1.0, 0.0, early_march),
        ),
        "part": _make_records(
            "p_partkey p_type p_size", (1, "TIN ", 25), (2, "TIN ", 26), (3, "X", None)
        ),
        "supplier": _make_records("s_suppkey s_nationkey", (1, 1), (2, 2), (3, None)),
        "nation": _make_records("n_nationkey n_regionkey", (1, 1), (2, 2)),
        "region": _make_records("r_regionkey r_name", (1, "EAST"), (2, "WEST")),
    }


def make_edge_case_lines():
    return [
        {
            "line_id": line_id,
            "file_name": f"drop_{line_id // 12}.csv",
            "line_text": text,
        }
        for line_id, (text, _) in enumerate(CSV_LINES)
    ]


def write_edge_case_tables(folder):
    panel = make_edge_case_panel()
    append_to_tables(
        folder,
        inventory_days=panel,
        stock_reports=make_edge_case_reports(),
        panel_lines=make_edge_case_lines(),
        model_features=model_features(),
        tree_nodes=tree_nodes(*TREES),
        **_make_forecast_tables(panel),
        **_make_planning_tables(),
        **_make_order_tables(),
    )
