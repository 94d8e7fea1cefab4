"""Dense 1-based positions in a global sort order, computed in parallel.

``row_number()`` over an unpartitioned window moves every row to one task.
Instead the rows are range-partitioned and sorted by Spark, written to the
checkpoint folder so partition contents are fixed even if executors are
lost, and numbered as (rows in earlier partitions) + (position within the
partition). Only one count per partition reaches the driver, and the
offsets go back out as a broadcast table of one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def with_sequence(df: DataFrame, order: list[Column], out_col: str = "seq") -> DataFrame:
    spark = df.sparkSession
    shared_dir(spark)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets = spark.createDataFrame([(r["_pid"], r["_n"]) for r in counts], "_pid int, _n long")
    offsets = offsets.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_n")).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(out_col, F.col("_offset") + F.col("_local") + F.lit(1))
        .drop("_pid", "_local", "_offset")
    )
