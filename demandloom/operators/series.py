"""Group daily rows by series and align series to the calendar.

Work is partitioned by series to limit skew. A warehouse, a product or the duplicates of one row can
make up any share of a table, but a series has at most one distinct row per calendar day.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from demandloom.columns import DATE, SERIES_KEY, SERIES_DAY_KEY
from demandloom.functions.arithmetic import single_bit_mask
from demandloom.functions.dates import date_literal, days_since

_DAYS_PER_WORD = 64


def ordered_series_window() -> WindowSpec:
    return Window.partitionBy(SERIES_KEY).orderBy(DATE)


def full_series_window() -> WindowSpec:
    return Window.partitionBy(SERIES_KEY)


def get_date_range(df: DataFrame) -> tuple[date | None, date | None]:
    """Collect the min and max date, so that filters can use literals and be pushed down to the scan."""
    return tuple(df.agg(F.min(DATE), F.max(DATE)).first())


def get_latest_date(df: DataFrame) -> date | None:
    return get_date_range(df)[1]


def build_series_histories(panel: DataFrame, *columns: str) -> DataFrame:
    """Return one row per series, with a sorted `days` array of distinct (date, `columns`) structs."""
    # Build the struct before aggregating so it is collected as raw bytes, not one object per field.
    day_structs = panel.select(*SERIES_KEY, F.struct(DATE, *columns).alias("day"))
    return day_structs.groupBy(SERIES_KEY).agg(
        F.sort_array(F.collect_set("day")).alias("days")
    )


def explode_histories(histories: DataFrame) -> DataFrame:
    """Explode each history into one row per day, keeping its other columns."""
    return histories.select(*histories.drop("days").columns, F.inline("days"))


def deduplicate_series_days(panel: DataFrame, *columns: str) -> DataFrame:
    """Return one row per series and date with the given columns. Duplicates must be identical rows.

    Like `distinct`, this removes duplicates before the shuffle. Unlike `distinct`, it partitions by
    series, so downstream windows and per-series aggregations don't need another shuffle.
    """
    return explode_histories(build_series_histories(panel, *columns)).select(
        *SERIES_DAY_KEY, *columns
    )


def compute_day_runs(panel: DataFrame, *columns: str) -> DataFrame:
    """Return each series' runs of consecutive days with equal `columns`, as `first_date` to `last_date`.

    Days are encoded as bits in 64-bit words, so days and duplicates are aggregated before the
    shuffle and no sort is needed. Runs are split at word boundaries, so two runs may be adjacent.
    """
    epoch_day = F.unix_date(DATE)
    bit_position = F.pmod(epoch_day, F.lit(_DAYS_PER_WORD))
    bitmaps = panel.groupBy(
        *SERIES_KEY, *columns, (epoch_day - bit_position).alias("word_start")
    ).agg(F.bit_or(single_bit_mask(bit_position)).alias("word"))

    def run_boundary_dates(neighbour_mask: Column) -> Column:
        boundary_mask = F.col("word").bitwiseAND(F.bitwise_not(neighbour_mask))
        bit_positions = F.sequence(F.lit(0), F.lit(_DAYS_PER_WORD - 1))
        set_bits = F.filter(
            bit_positions, lambda bit: F.bit_get(boundary_mask, bit) == 1
        )
        return F.transform(
            set_bits, lambda bit: F.date_from_unix_date(F.col("word_start") + bit)
        )

    runs = F.arrays_zip(
        run_boundary_dates(F.shiftleft("word", 1)),
        run_boundary_dates(F.shiftrightunsigned("word", 1)),
    )
    return bitmaps.select(
        *SERIES_KEY, *columns, F.inline(runs).alias("first_date", "last_date")
    )


def densify(
    daily_df: DataFrame,
    start_date: date | None,
    end_date: date | None,
    zero_fill_columns: Sequence[str],
) -> DataFrame:
    """Fill in each series' missing days from `start_date` to `end_date`, adding `time_idx` and `day_kind`.

    To avoid a calendar join, each recorded row generates the missing days after it, and the first
    row of a series also generates those before it. Missing days get 0 in `zero_fill_columns`.
    """
    window = ordered_series_window()
    recorded_date = F.col("_recorded")
    next_date = F.col("_following")
    date_sequence = F.sequence(
        F.when(F.col("_place") == 1, date_literal(start_date)).otherwise(recorded_date),
        F.coalesce(F.date_sub(next_date, 1), date_literal(end_date)),
    )
    is_recorded = F.col(DATE) == recorded_date
    is_gap = (F.col(DATE) > recorded_date) & next_date.isNotNull()
    day_kind = F.when(is_recorded, "recorded").when(is_gap, "gap").otherwise("outside")
    helper_columns = {
        "_recorded": F.col(DATE),
        "_following": F.lead(DATE).over(window),
        "_place": F.row_number().over(window),
    }
    return (
        daily_df.withColumns(helper_columns)
        .withColumn(DATE, F.explode(date_sequence))
        .withColumns(
            {
                name: F.when(is_recorded, F.col(name)).otherwise(0)
                for name in zero_fill_columns
            }
        )
        .select(
            *daily_df.columns,
            days_since(start_date).alias("time_idx"),
            day_kind.alias("day_kind"),
        )
    )


def get_first_rows(
    daily_df: DataFrame, n_rows: int, first_series: Row | None = None
) -> DataFrame:
    """Return the first `n_rows` rows, ordered by series and date.

    Their keys are looked up first to avoid reading the remaining rows. If the table's `first_series`
    is given, the keys of other series are scanned only when it has too few rows.
    """

    def take_first_keys(df: DataFrame) -> list[Row]:
        return df.select(SERIES_KEY).orderBy(SERIES_KEY).take(n_rows)

    keys = (
        take_first_keys(_filter_to_keys(daily_df, [first_series]))
        if first_series
        else []
    )
    if len(keys) < n_rows:
        keys = take_first_keys(daily_df)
    return _filter_to_keys(daily_df, keys).orderBy(*SERIES_KEY, DATE).limit(n_rows)


def _filter_to_keys(df: DataFrame, keys: Sequence[Row]) -> DataFrame:
    for name in SERIES_KEY:
        df = df.filter(F.col(name).isin({key[name] for key in keys}))
    return df


def compute_calendar_coverage(panel: DataFrame) -> DataFrame:
    """Return each series' date range and the number of recorded and missing days within it."""
    n_days = F.sum(F.datediff("last_date", "first_date") + 1).cast("int")
    first_date = F.min("first_date")
    last_date = F.max("last_date")
    runs = compute_day_runs(panel)
    return runs.groupBy(SERIES_KEY).agg(
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        n_days.alias("n_days"),
        (F.datediff(last_date, first_date) + 1 - n_days).alias("missing_days"),
    )


def find_date_gaps(panel: DataFrame) -> DataFrame:
    """Return every range of missing days between two rows of a series, ignoring duplicate rows."""
    return (
        compute_day_runs(panel)
        .withColumn(
            "previous",
            F.lag("last_date").over(full_series_window().orderBy("first_date")),
        )
        .select(
            *SERIES_KEY,
            F.date_add("previous", 1).alias("gap_start"),
            F.date_sub("first_date", 1).alias("gap_end"),
            (F.datediff("first_date", "previous") - 1).alias("missing_days"),
        )
        .filter(F.col("missing_days") > 0)
    )
