"""Time-ordered operations per key that stay parallel under key skew.

A window partitioned only by key would sort all of a key's rows in one task. Instead, rows are
grouped into time buckets and compared within each bucket. Each bucket is reduced to one summary row,
and only those summaries, whose count is bounded by the time range, are sorted per key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from jobatlas.functions.times import period_number

BUCKET_SECONDS = 600


def _time_bucket(time: str) -> Column:
    # A non-nullable column stops joins from adding null filters that would prevent shuffle reuse.
    return coalesce(period_number(time, BUCKET_SECONDS), lit(0))


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_neighbour_value(
    df: DataFrame,
    key: str,
    time: str,
    value: str,
    name: str,
    tie_break: Sequence[str] = (),
    following: bool = False,
) -> DataFrame:
    """Add column `name` with the key's previous non-null `value`, or the next one if `following` is set.

    Rows are ordered by `time`, then by the `tie_break` columns. Key and time must not be null.
    """
    direction, nearest_by = (desc, min_by) if following else (asc, max_by)
    bucketed_df = df.withColumn("_slice", _time_bucket(time))
    bucket_window = Window.partitionBy(key, "_slice").orderBy(
        *map(direction, (time, *tie_break))
    )
    key_window = Window.partitionBy(key).orderBy(direction("_slice"))

    sort_key = when(col(value).isNotNull(), struct(time, *tie_break))
    boundaries_df = bucketed_df.groupBy(key, "_slice").agg(
        nearest_by(value, sort_key).alias("_edge")
    )
    cross_bucket_df = boundaries_df.select(
        key,
        "_slice",
        last("_edge", ignorenulls=True).over(_before(key_window)).alias("_carried"),
    )
    within_bucket_df = bucketed_df.withColumn(
        "_nearby", last(value, ignorenulls=True).over(_before(bucket_window))
    )
    joined_df = within_bucket_df.join(cross_bucket_df, [key, "_slice"])
    return joined_df.select(*df.columns, coalesce("_nearby", "_carried").alias(name))


def build_scd2_history(
    observations: DataFrame, key: str, time: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history: one row per run of a key's consecutive observations with equal tracked values.

    Returns the key, a 1-based `version`, `valid_from`, `valid_to` (null for the current version), the
    `observations` count and the tracked columns. A key must have at most one observation per timestamp.
    """
    bucket_window = Window.partitionBy(key, "_slice").orderBy(time)
    key_window = Window.partitionBy(key).orderBy(time)

    bucketed_df = observations.select(
        key,
        time,
        _time_bucket(time).alias("_slice"),
        struct(*tracked_cols).alias("_values"),
    )
    changes_df = bucketed_df.withColumns(
        {
            "_differs": col("_values") != lag("_values").over(bucket_window),
            "_until": lead(time).over(bucket_window),
        }
    ).withColumn(
        "_changes", count_if("_differs").over(_cumulative_window(bucket_window))
    )

    # Only the first and last observations of each bucket are compared across buckets.
    is_first = col("_differs").isNull()
    is_last = col("_until").isNull()
    is_new_version = ~col("_values").eqNullSafe(lag("_values").over(key_window))
    boundaries_df = changes_df.filter(is_first | is_last).withColumns(
        {
            "_started": when(is_first, is_new_version.cast("long")).otherwise(
                col("_changes")
            ),
            "_next_start": lead(time).over(key_window),
        }
    )
    first_version = F.sum("_started").over(_cumulative_window(key_window)) - col(
        "_changes"
    )
    offsets_df = boundaries_df.withColumn("_first_version", first_version).filter(
        is_last
    )
    offsets_df = offsets_df.select(key, "_slice", "_first_version", "_next_start")

    version = (col("_first_version") + col("_changes")).cast("int").alias("version")
    return (
        changes_df.join(offsets_df, [key, "_slice"])
        .groupBy(key, version, "_values")
        .agg(
            F.min(time).alias("valid_from"),
            max_by(coalesce("_until", "_next_start"), time).alias("valid_to"),
            count("*").alias("observations"),
        )
        .select(key, "version", "valid_from", "valid_to", "observations", "_values.*")
    )
