"""Skew-resistant group aggregates and joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    log2,
    pmod,
    sequence,
    when,
    xxhash64,
)

from jobatlas.session import get_shuffle_partitions
from jobatlas.sources.storage import materialize

# A salted key gets this many buckets or one per shuffle partition, whichever is greater.
MIN_SALTS = 256

# Maximum number of narrow rows to broadcast, roughly tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

# Salt buckets are hash-partitioned, so several small buckets per partition balance better than one large one.
_SALTS_PER_PARTITION = 4

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def with_group_aggregates(
    df: DataFrame, key: str, spread_by: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add one column per aggregate, given as (`F.min`, `F.max` or `F.sum`, value). Null keys get null.

    A window would put an entire group in one task. So would joining back a plain aggregate, because
    Spark does not split a skewed join whose other side is an aggregate. Instead, rows are joined to
    the aggregates on key and salt. The salt comes from `spread_by`, which should vary within a group.
    """
    salted = _with_salt(df, spread_by)
    partial_aggs = salted.groupBy(key, "_salt").agg(
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items()]
    )
    final_aggs = {
        name: agg_fn(name).over(Window.partitionBy(key))
        for name, (agg_fn, _) in aggregates.items()
    }
    return salted.join(
        partial_aggs.withColumns(final_aggs), [key, "_salt"], "left"
    ).select(*df.columns, *aggregates)


def join_salted(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join `df` to a lookup table of any size that has one row per key.

    Each lookup row is replicated only to the salt buckets in which its key occurs.
    """
    salted = _with_salt(df, spread_by)
    replicated_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(replicated_lookup, [key, "_salt"], "left").drop("_salt")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str | Sequence[str],
    most_rows: int | None = None,
    spread_by: str | None = None,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Join a wide DataFrame to a narrow, static lookup table, broadcasting a small lookup to avoid a shuffle.

    The lookup is counted first, unless `most_rows` gives an upper bound. A large lookup uses a shuffle join.
    If keys may be skewed, set `spread_by` to a column that varies within a key: each hot key, including null,
    is then salted in proportion to its row count, and only the lookup rows for hot keys are replicated.
    """
    keys = [key] if isinstance(key, str) else list(key)
    how = "left" if keep_unmatched else "inner"
    if (lookup.count() if most_rows is None else most_rows) <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup), keys, how)
    if spread_by is None:
        return df.join(lookup, keys, how)
    if df.isStreaming:
        # A stream's keys cannot be counted in advance, so salt every key.
        num_salts = lit(MIN_SALTS)
        lookup = lookup.hint("merge")
    else:
        num_salts = _salt_count_by_key_size(df, lookup, keys)
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        _with_salt(df, spread_by, num_salts)
        .join(replicated_lookup, [*keys, "_salt"], how)
        .drop("_salt")
    )


def _with_salt(
    df: DataFrame, spread_by: str, num_salts: Column | None = None
) -> DataFrame:
    """Add `_salt`, a bucket number derived deterministically from the row, so task retries assign the same salt."""
    if num_salts is None:
        num_salts = lit(max(MIN_SALTS, get_shuffle_partitions(df.sparkSession)))
    return df.withColumn("_salt", pmod(xxhash64(spread_by), num_salts))


def _salt_count_by_key_size(
    df: DataFrame, lookup: DataFrame, keys: list[str]
) -> Column:
    """Return each key's salt count, valid on either table: a power of two that keeps buckets within a target size.

    Only hashes of keys above that size are collected, so there are fewer of them than the target bucket count.
    """
    key_schema = df.select(*keys).union(lookup.select(*keys)).schema
    key_hash = xxhash64(*[col(field.name).cast(field.dataType) for field in key_schema])
    key_counts = materialize(df.groupBy(key_hash.alias("digest")).count())
    total_rows = key_counts.agg(F.sum("count")).first()[0] or 0
    rows_per_bucket = (
        total_rows // (_SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession))
        + 1
    )
    hot_keys_by_tier = key_counts.filter(col("count") > rows_per_bucket).groupBy(
        ceil(log2(col("count") / rows_per_bucket))
    )
    tiers = hot_keys_by_tier.agg(collect_list("digest")).collect()
    return coalesce(
        *[when(key_hash.isin(hashes), 2**exponent) for exponent, hashes in tiers],
        lit(1),
    )
