"""File sinks. Small reports are written as one ordered file; large tables
stay spread over many files, partitioned by date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_single_parquet(report: DataFrame, out_dir: str, order: list[Column] | None = None) -> None:
    """Overwrite ``out_dir`` with one Parquet file holding ``report`` in order.

    Only for small reports (a few thousand rows at most): all rows pass
    through one task so that the file keeps the order.
    """
    one = report.repartition(1)
    if order:
        one = one.sortWithinPartitions(*order)
    one.write.mode("overwrite").parquet(out_dir)


def write_text_lines(lines: DataFrame, out_dir: str, single_file: bool = False,
                     order: list[Column] | None = None) -> None:
    """Overwrite ``out_dir`` with the single string column of ``lines`` as text.

    ``single_file`` keeps a small ordered report in one file; large exports
    are written in parallel, one file per partition.
    """
    if single_file:
        lines = lines.repartition(1)
        if order:
            lines = lines.sortWithinPartitions(*order)
        lines = lines.select(lines.columns[-1])
    lines.write.mode("overwrite").text(out_dir)


def write_partitioned(df: DataFrame, out_dir: str, partition_col: str,
                      max_records_per_file: int = 5_000_000) -> None:
    """Overwrite a table partitioned by ``partition_col`` (for example a date).

    Rows are clustered by the partition value, so each task writes few files.
    Adaptive execution merges small values into one task and splits a large
    one over as many as its size needs.
    """
    (df.hint("rebalance", F.col(partition_col))
       .write.mode("overwrite")
       .option("maxRecordsPerFile", max_records_per_file)
       .partitionBy(partition_col)
       .parquet(out_dir))


def write_bucketed(df: DataFrame, table: str, path: str, key: str, buckets: int) -> DataFrame:
    """Store a table dealt into buckets by ``key``; returns it as the session's table of that name.

    Tables with equally many buckets join and group on the key without a
    shuffle. The number of buckets fixes the tasks of such a join.
    """
    (df.repartition(buckets, key).write.mode("overwrite").option("path", path)
       .bucketBy(buckets, key).sortBy(key).saveAsTable(table))
    return df.sparkSession.table(table)


def preview(df: DataFrame, rows: int = 20) -> None:
    """Print a bounded preview; only ``rows`` rows reach the driver."""
    df.show(rows, truncate=False)
