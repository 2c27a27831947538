"""Joins and aggregations that tolerate key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from demandloom.columns import DATE
from demandloom.functions.arithmetic import single_bit_mask

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
MAX_PUSHDOWN_KEYS = 500
_ROW_OVERHEAD_BYTES = 32
_SALT_BUCKET = "_lane"
_MAY_MATCH = "_may_match"
_SCREEN_WORDS = 2**19
_DATE_BUCKET_BITS = 4
DATE_BUCKET_DAYS = 2**_DATE_BUCKET_BITS


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Estimate the size of a join input and add a broadcast hint if it fits in `max_bytes`.

    Without the hint, Spark shuffles the large side before discovering that the other is small.
    Larger inputs are returned unchanged and use a shuffle join.
    """
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES
    total_bytes = df.agg(F.sum(row_bytes)).first()[0]
    if total_bytes is None:
        return df.limit(0)
    return F.broadcast(df) if total_bytes <= max_bytes else df


def semi_join_keys(df: DataFrame, keys_df: DataFrame, exact: bool = True) -> DataFrame:
    """Return the rows that match a key in `keys_df`, which should be materialized.

    Small key sets are also pushed down as IN predicates so the scan can skip row groups. With
    `exact=False`, `df` is never shuffled, but all rows of some false-positive keys may be included.
    """
    collected_keys = keys_df.limit(MAX_PUSHDOWN_KEYS + 1).collect()
    if len(collected_keys) > MAX_PUSHDOWN_KEYS:
        candidates_df, _ = split_by_keys(df, keys_df)
        if not exact:
            return candidates_df
        return candidates_df.join(
            broadcast_if_small(keys_df), keys_df.columns, "left_semi"
        )
    for name in keys_df.columns:
        df = df.filter(F.col(name).isin({key[name] for key in collected_keys}))
    return df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")


def anti_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows with no match in the materialized `keys_df`, shuffling only possible matches."""
    candidates_df, unmatched_df = split_by_keys(df, keys_df)
    return unmatched_df.unionByName(
        candidates_df.join(keys_df, keys_df.columns, "left_anti")
    )


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that may and cannot match materialized keys."""
    flagged_df = _with_bloom_filter_flag(df, keys_df)
    may_match = F.col(_MAY_MATCH)
    return flagged_df.filter(may_match).drop(_MAY_MATCH), flagged_df.filter(
        ~may_match
    ).drop(_MAY_MATCH)


def date_bucket() -> Column:
    """Return the index of a date's `DATE_BUCKET_DAYS`-day bucket, as hashed by `split_by_keys`."""
    return F.shiftright(F.unix_date(DATE), _DATE_BUCKET_BITS)


def _with_bloom_filter_flag(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Flag rows that may match a key using a Bloom filter, without shuffling `df`.

    Each key sets two bits in a table of at most 2^19 words, so the filter can always be broadcast.
    More keys only raise the false-positive rate. Dates are hashed in 16-day buckets because
    changed dates tend to be consecutive.
    """
    bucketed_key = [date_bucket() if name == DATE else name for name in keys_df.columns]
    key_hash = F.xxhash64(*bucketed_key)

    def extract_hash_bits(shift: int, size: int) -> Column:
        return F.shiftrightunsigned(key_hash, shift).bitwiseAND(size - 1)

    word_index = extract_hash_bits(12, _SCREEN_WORDS)
    bit_mask = single_bit_mask(extract_hash_bits(0, 64)).bitwiseOR(
        single_bit_mask(extract_hash_bits(6, 64))
    )
    bloom_filter_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    may_match = F.bitwise_not("_bits").bitwiseAND(bit_mask).eqNullSafe(0)
    joined_df = df.join(
        F.broadcast(bloom_filter_df), word_index == F.col("_word"), "left"
    )
    return joined_df.select(*df.columns, may_match.alias(_MAY_MATCH))


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising `ValueError` rather than truncating past `max_rows`."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows:,} {description}, but found more")
    return rows


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that empty input still yields groups. Aggregates ignore the nulls."""
    return df.unionByName(
        df.sparkSession.sql("SELECT 1").select(), allowMissingColumns=True
    )


def get_latest_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` per key, using map-side partial aggregation."""
    value_columns = [name for name in df.columns if name not in key_columns]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("latest")
    return (
        df.groupBy(*key_columns)
        .agg(latest)
        .select(*key_columns, "latest.*")
        .select(df.columns)
    )


def salted_join(
    skewed_df: DataFrame, lookup_df: DataFrame, join_keys: list[str], salt: str
) -> DataFrame:
    """Inner-join narrow rows to one wide lookup row per key, salting to spread keys across tasks.

    Rows of `skewed_df` are bucketed by a hash of the `salt` column. Each lookup row is replicated
    only to the buckets its key occupies, so a hot key adds no replication for other keys.
    """
    n_buckets = int(skewed_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = skewed_df.withColumn(
        _SALT_BUCKET, F.pmod(F.xxhash64(salt), F.lit(n_buckets))
    )
    key_buckets_df = salted_df.groupBy(join_keys).agg(
        F.collect_set(_SALT_BUCKET).alias(_SALT_BUCKET)
    )
    replicated_df = lookup_df.join(key_buckets_df, join_keys).withColumn(
        _SALT_BUCKET, F.explode(_SALT_BUCKET)
    )
    return (
        salted_df.hint("merge")
        .join(replicated_df, [*join_keys, _SALT_BUCKET])
        .drop(_SALT_BUCKET)
    )
