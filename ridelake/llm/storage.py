"""Written intermediate tables, and selection of documents without moving all texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.session import fresh_dir

#: Hash values that stand for document ids; a broadcast table never has more rows, whatever the input.
ID_MARKS = 1 << 19


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table once to the shared folder and read it from there.

    This cuts lineage, and the data survives lost executors. The folder is
    the one ``spark.checkpoint.dir`` names; each call takes a new one below
    it. The tables are scratch data and may go once the results that read
    them are written.
    """
    folder = fresh_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _mark() -> Column:
    return F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(ID_MARKS))


def _split(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Rows of which the hash of the id is, or is not, that of one of the ids."""
    marks = F.broadcast(ids.select(_mark().alias("_mark")).distinct())
    return docs.withColumn("_mark", _mark()).join(marks, "_mark", how).drop("_mark")


def rows_with(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` is in ``ids``; only they and a few others are shuffled."""
    return _split(docs, ids, "left_semi").join(ids.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def rows_without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` is null or not in ``ids``; most of them stay where they are."""
    rest = _split(docs, ids, "left_semi").join(ids.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    return _split(docs, ids, "left_anti").select(docs.columns).union(rest)
