"""Top-N-per-key operators that never send all rows of a hot key to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct

from jobatlas.sources.storage import materialize

# The largest rank limit that Spark pushes down before the shuffle.
MAX_GROUP_LIMIT = 1000

SortOrder = Sequence[Column | str]


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Return the first row per key according to `order_by`. Null keys are treated as equal."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first `limit` rows per key, with a 1-based row number in `rank_col`.

    With a small limit, each task keeps only its local top rows before the shuffle; the plan shows a
    partial WindowGroupLimit. With a larger limit, each key's rows are numbered across multiple tasks.
    """
    if limit <= MAX_GROUP_LIMIT:
        ranked_df = df.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        ranked_df = with_range_partitioned_row_number(df, keys, order_by, rank_col)
    return ranked_df.filter(col(rank_col) <= limit).withColumn(
        rank_col, col(rank_col).cast("int")
    )


def with_range_partitioned_row_number(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, rank_col: str
) -> DataFrame:
    """Add a 1-based row number per key, using range partitioning and cumulative partition offsets."""
    key_partition = struct(
        struct(*keys).alias("key"), spark_partition_id().alias("range")
    )
    # Range boundaries are sampled, so materialize the partitions to keep them stable before counting.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn("_part", key_partition)
    )
    offset = F.sum("count").over(
        Window.partitionBy("_part.key").orderBy("_part.range")
    ) - col("count")
    offsets_df = (
        partitioned_df.groupBy("_part").count().select("_part", offset.alias("_before"))
    )
    row_number = col("_before") + F.row_number().over(
        Window.partitionBy("_part").orderBy(*order_by)
    )
    return partitioned_df.join(offsets_df, "_part").select(
        *df.columns, row_number.alias(rank_col)
    )
