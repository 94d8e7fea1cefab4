"""Text quality by a factorisation machine that learns from labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.features import N_FEATURES, RUN_BYTES, bin_edges, describe, vectors
from ridelake.llm.text import pieces
from ridelake.llm.training import Examples, free_gathered, training_examples
from ridelake.sources.tables import read_table

#: Most labelled documents that a model learns from; they are chosen by a hash of their id.
TRAINING_ROWS = 12_000
FACTORS = 8


@dataclass
class FactorisationMachine:
    """Bias, weights and factors; features interact by the products of their factors."""

    edges: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, row: np.ndarray, feature: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Log-odds of rows, each of which has a feature.

        The sum over all pairs of features is half the square of the sum less
        the sum of the squares, for each factor: linear time.
        """
        first = np.flatnonzero(np.diff(row, prepend=-1))
        part = self.factors[feature] * value[:, None]
        pairs = np.add.reduceat(part, first) ** 2 - np.add.reduceat(part * part, first)
        return self.bias + np.add.reduceat(self.weights[feature] * value, first) + pairs.sum(1) / 2


def train(examples: Examples, epochs: int = 12, rate: float = 0.1, decay: float = 2e-5) -> FactorisationMachine:
    """Fit a model to examples with labels 0 and 1 by stochastic gradients with adaptive steps.

    Without any example, or with one label only, the model gives every text
    the smoothed share of label 1.
    """
    labels = examples.labels
    share = (labels.sum() + 1) / (len(labels) + 2)
    random = np.random.default_rng(7)
    edges = bin_edges(examples.statistics)
    model = FactorisationMachine(edges, float(np.log(share / (1 - share))),
                                 np.zeros(N_FEATURES), random.normal(0, 0.02, (N_FEATURES, FACTORS)))
    if len(np.unique(labels)) < 2:
        model.factors[:] = 0
        return model
    row, feature, value = examples.vectors(edges)
    done = len(labels)
    starts = np.searchsorted(row, np.arange(done + 1))
    steps_w, steps_v = np.full(N_FEATURES, 1e-2), np.full((N_FEATURES, FACTORS), 1e-2)
    for _ in range(epochs):
        order = random.permutation(done)
        for k in range(0, done, 64):
            batch = order[k:k + 64]
            size = starts[batch + 1] - starts[batch]
            at = np.repeat(starts[batch] - (np.cumsum(size) - size), size) + np.arange(size.sum())
            of, f, x = np.repeat(np.arange(len(batch)), size), feature[at], value[at]
            error = 1 / (1 + np.exp(-np.clip(model.scores(of, f, x), -30, 30))) - labels[batch]
            own = model.factors[f]
            total = np.add.reduceat(own * x[:, None], np.cumsum(size) - size)
            slope = error[of] * x
            features, place = np.unique(f, return_inverse=True)
            g_w = np.bincount(place, slope) + decay * model.weights[features]
            g_v = np.column_stack([np.bincount(place, slope * (total[of, j] - own[:, j] * x)) for j in range(FACTORS)])
            g_v += decay * model.factors[features]
            steps_w[features] += g_w**2
            steps_v[features] += g_v**2
            model.weights[features] -= rate * g_w / np.sqrt(steps_w[features])
            model.factors[features] -= rate * g_v / np.sqrt(steps_v[features])
            model.bias -= rate * 0.1 * error.mean()
    return model


def held_out(doc_id: F.Column) -> F.Column:
    """A fifth of all ids, from which no model learns."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Learn from the texts of at most ``rows`` labelled documents, none of them held out.

    ``labels`` has ``doc_id`` and 0 or 1 in ``label_col``. Labels that are
    null, or without a document, are left out; without any labels, all scores
    are one half.
    """
    model = train(training_examples(docs, labels.where(~held_out(F.col("doc_id"))), label_col, rows))
    free_gathered()
    return model


def _scores(model: FactorisationMachine, texts: pa.Array) -> np.ndarray:
    odds = [model.scores(*vectors(describe(data, offsets), model.edges)) for _, data, offsets in pieces(texts, RUN_BYTES)]
    return 1 / (1 + np.exp(-np.clip(np.concatenate(odds), -30, 30))) if odds else np.zeros(0)


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Score every text from 0 to 1: how likely its label is 1.

    The model sees only the text: its words, its size and its structure.
    Returns ``doc_id``, ``held_out`` and ``score`` for every row. A null or
    empty text gets the score that its size and structure give.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(shared.value, batch.column(1)))], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score")


def good_documents(docs: DataFrame, model: FactorisationMachine, least: float = 0.3) -> DataFrame:
    """The rows whose text scores at least ``least``, with all their columns and without a shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(shared.value, batch.column("text")) >= least))

    return docs.mapInArrow(keep, docs.schema)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of all documents; those with a score of 0.3 or more count as good."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
