"""Skew-tolerant ranking within groups of any size.

A plain window function sends a whole group to one task. That is fine for small groups, such as the
days of one database. These two operators handle large groups, such as the databases of one account
or the rows of one table. Grouping columns must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbook.sinks.scratch import materialize

# Shuffle partitions per salt bucket ("lane") in the intermediate top-N merge.
PARTITIONS_PER_LANE = 16


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group under a total order, numbered in ``position``.

    Each input task keeps only its local top N before the shuffle. On a large cluster even those
    rows are too many for one task, so they are merged within salt buckets first and then across
    buckets. If ``n`` exceeds Spark's window group limit threshold, this optimization does not
    apply and the function falls back to ranking all rows with ``ranked``.
    """
    conf = df.sparkSession.conf
    if n > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        top_rows = ranked(df, group_cols, order_by).filter(F.col("position") <= n)
        return top_rows.withColumn("position", F.col("position").cast("int"))

    def filter_top_n(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        position = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn("position", position).filter(F.col("position") <= n)

    num_salt_buckets = (
        int(conf.get("spark.sql.shuffle.partitions")) // PARTITIONS_PER_LANE
    )
    if num_salt_buckets > 1:
        salted_df = df.withColumn("_lane", F.spark_partition_id() % num_salt_buckets)
        df = filter_top_n(salted_df, [*group_cols, "_lane"]).drop("_lane", "position")
    return filter_top_n(df, group_cols)


def ranked(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    amount: str | None = None,
) -> DataFrame:
    """Add a 1-based row number, ``position``, within each group under a total order.

    If ``amount`` is given, also add its cumulative sum (``running_total``) and its sum over the
    group (``group_total``). If ``group_cols`` is empty, the whole table is ranked as one group.

    The rows are range-partitioned evenly and materialized to fix the partition boundaries. Each
    partition is ranked independently and offset by the totals of the preceding partitions, so the
    only window that spans a whole group processes one row per partition.
    """
    if not group_cols:
        return ranked(df.withColumn("_all", F.lit(0)), ["_all"], order_by, amount).drop(
            "_all"
        )
    partitioned_df = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    materialized_df = materialize(partitioned_df, "ranges")
    range_key = ["_range", *group_cols]
    amount_expr = F.col(amount) if amount else F.lit(0)

    group_window = Window.partitionBy(*group_cols).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        materialized_df.groupBy(*range_key)
        .agg(F.count("*").alias("_rows"), F.sum(amount_expr).alias("_amount"))
        .select(
            *range_key,
            F.sum("_rows").over(preceding_window).alias("_rows_before"),
            F.sum("_amount").over(preceding_window).alias("_amount_before"),
            F.sum("_amount").over(unbounded_window).alias("group_total"),
        )
    )

    running_window = (
        Window.partitionBy(*range_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rank_cols = [
        (F.zeroifnull("_rows_before") + F.row_number().over(running_window)).alias(
            "position"
        )
    ]
    if amount:
        running_total = F.zeroifnull("_amount_before") + F.sum(amount).over(
            running_window
        )
        rank_cols += [running_total.alias("running_total"), F.col("group_total")]
    return materialized_df.join(offsets, range_key).select(*df.columns, *rank_cols)
