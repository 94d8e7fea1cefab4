"""Exact copies by sorting: equal texts end up next to each other and are compared there."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.storage import stored
from ridelake.sources.tables import read_table

#: Characters of a text that take part in choosing the ranges.
HEAD = 32


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal neighbours of a sorted partition.

    Each row gets its run, which is named by partition and position, and
    whether the run touches an edge of the partition. Batches are compared
    with the last text before them, so no run is held in memory.
    """
    part, run, last = TaskContext.get().partitionId() << 40, 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column("text").cast(pa.large_binary())
        new = np.ones(len(text), bool)
        new[1:] = pc.not_equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
        new[0] = last is None or text[0].as_py() != last
        number = run + np.cumsum(new)
        run, last = int(number[-1]), text[-1].as_py()
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("digest"), pa.array(part + number)], ["doc_id", "digest", "run"])


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "min") -> DataFrame:
    """Find documents with equal texts and name the one of each group that stays.

    ``keep`` is ``min`` or ``max``: the smallest or largest id of a group
    stays. Returns for every row ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``.

    The rows are range-partitioned by the start of the text, its digest and
    the id, with splitters from a sample, and sorted; then each text is
    compared with its neighbour in full. As the id takes part, a group of any
    size spreads over as many partitions as it needs; the pieces of runs that
    touch the edges, two for each partition, are put together afterwards.

    A null text counts as empty. Of rows with equal id and text one stays,
    and all of them are marked as kept. A row without an id can stay only if
    no row of its group has one; its ``keep_id`` is null then.
    """
    pick = {"min": F.min, "max": F.max}[keep]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text")) \
        .withColumn("digest", F.unhex(F.sha2("text", 256))).withColumn("head", F.substring("text", 1, HEAD))
    order = ["head", "digest", "doc_id"]
    runs = stored(rows.repartitionByRange(*order).sortWithinPartitions("head", "digest", "text", "doc_id")
                  .select("doc_id", "digest", "text").mapInArrow(_runs, "doc_id long, digest binary, run long"), "sorted-runs")
    groups = runs.groupBy("run").agg(F.first("digest").alias("digest"), pick("doc_id").alias("id"), F.count("*").alias("n"))
    part = F.shiftright("run", 40)
    edges = groups.groupBy(part.alias("part")).agg(F.min("run").alias("low"), F.max("run").alias("high"))
    edges = edges.select(F.explode(F.array_distinct(F.array("low", "high"))).alias("run"))
    joined = groups.join(edges, "run").groupBy("digest").agg(
        F.collect_list("run").alias("runs"), pick("id").alias("keep_id"), F.sum("n").alias("group_size")) \
        .where(F.size("runs") > 1).select(F.explode("runs").alias("run"), "keep_id", "group_size")
    whole = groups.join(joined, "run", "left").select(
        "run", F.coalesce("keep_id", "id").alias("keep_id"), F.coalesce("group_size", "n").alias("group_size"))
    return runs.join(whole, "run").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents with identical texts; the largest id of a group stays."""
    return exact_copies(read_table(spark, sf_dir, "documents"), keep="max")


#: Groups of identical texts, by the text itself.
EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW w AS (PARTITION BY coalesce(text, ''))
"""
