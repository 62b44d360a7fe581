"""Distributed ordinal positions without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.session import shared_dir


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based place of each row in a total order.

    A window without a partition would pull every row into one task. Instead
    the rows are range-partitioned and sorted, numbered inside their partition
    (``monotonically_increasing_id`` counts rows in produced order), and each
    partition is offset by the sizes of the partitions before it; that offset
    table has one row per partition. The sorted frame is checkpointed to the
    shared folder first, so both passes see the same partitions even after a
    lost executor.
    """
    spark = df.sparkSession
    shared_dir(spark)
    sorted_df = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    local = sorted_df.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local") + F.lit(1))
            .drop("_pid", "_mid", "_local", "_off"))


def with_running_max_before(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add the maximum of ``value`` over all rows strictly before each row in a total order.

    Same layout as :func:`with_position`: each range partition computes its own
    running maximum, and the maxima of earlier partitions (one row per
    partition) are combined through a small broadcast table.
    """
    spark = df.sparkSession
    shared_dir(spark)
    sorted_df = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    inside = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    local = sorted_df.withColumn("_local", F.max(value).over(inside))
    tops = local.groupBy("_pid").agg(F.max(value).alias("_top"))
    before = tops.select(
        "_pid", F.max("_top").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_prev"))
    return (local.join(F.broadcast(before), "_pid")
            .withColumn(name, F.greatest("_local", "_prev"))
            .drop("_pid", "_mid", "_local", "_prev"))
