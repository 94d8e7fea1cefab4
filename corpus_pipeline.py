"""From raw documents to token files: clean, deduplicate, decontaminate, mix and encode.

Each stage takes the session, the documents that the stage before it kept and
the folder of the stored tables. Its result is written as Parquet and read
again, so that a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import decontamination, mixing, ngram_join, quality, token_files
from ridelake.llm.storage import rows_without, stored
from ridelake.session import fresh_dir
from ridelake.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality model accepts."""
    return quality.good_documents(docs, quality.fit_quality(docs, read_table(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies."""
    groups = ngram_join.near_copies(docs, width=5, percent=80)
    return rows_without(docs, stored(groups.where("doc_id != component_id").select("doc_id"), "near-copies"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a test item."""
    leaks = decontamination.contaminated(docs, read_table(spark, sf_dir, "benchmark"))
    return rows_without(docs, stored(leaks.select("doc_id").distinct(), "leaks"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of the rarer languages until their shares are met; none is dropped."""
    labelled = mixing.language_labels(docs, read_table(spark, sf_dir, "labels"))
    rates = mixing.mixing_rates(docs, labelled, keep_all=True).select("doc_id", "rate").dropDuplicates(["doc_id"])
    # The name must not be that of a column of the documents.
    times = "times" + "_" * max(map(len, docs.columns))
    more = rates.select("doc_id", mixing.copies(F.col("rate"), F.col("doc_id")).alias(times)).where(F.col(times) > 1)
    repeats = F.array_repeat(F.lit(0), F.coalesce(times, F.lit(1)))
    return docs.join(more, "doc_id", "left").withColumn(times, F.explode(repeats)).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents into token files; returns where each one lies in them."""
    folder = fresh_dir(spark, "token-files")
    token_files.write_token_files(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return token_files.documents_in(token_files.read_token_files(spark, folder))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing to target weights", mix_languages),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
