"""Exact global ordinal numbering without funnelling the data through one task.

Window.orderBy without partitionBy moves every row to a single partition.
Instead the rows are range-partitioned on the order key, the partition id is
materialised by a reliable checkpoint (so counting and numbering see the same
partitions), and each row's number is its rank inside its range plus the
number of rows in the ranges before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closekit.plans.workspace import reliable_checkpoint


def number_in_order(df: DataFrame, order_col: str, out_col: str = "ordinal", partitions: int | None = None) -> DataFrame:
    """df with out_col = 1, 2, ... in ascending order of order_col (ties broken arbitrarily)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = reliable_checkpoint(df.repartitionByRange(n, order_col).withColumn("_range", F.spark_partition_id()))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition: bounded by the partition count, so a single task is fine here.
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(order_col)
    return (ranged.join(F.broadcast(offsets), "_range")
            .withColumn(out_col, (F.row_number().over(within) + F.col("_offset")).cast("bigint"))
            .drop("_range", "_offset"))
