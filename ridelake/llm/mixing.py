"""Weigh documents so that the domains of a corpus reach target shares of its tokens."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.features import N_FEATURES, RUN_BYTES, bin_edges, describe, vectors
from ridelake.llm.storage import stored
from ridelake.llm.text import pieces
from ridelake.llm.training import Examples, free_gathered, training_examples
from ridelake.sources.tables import read_table

#: Most labelled documents that the domain classifier learns from.
TRAINING_ROWS = 4_000
#: Labelled documents of one step of its training.
BATCH_ROWS = 1_000


def _train(examples: Examples, domain: np.ndarray, n_domains: int, epochs: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Bin edges and weights of a softmax classifier over words and structure of a text."""
    edges = bin_edges(examples.statistics)
    row, feature, value = examples.vectors(edges)
    batches = []
    for first in range(0, len(domain), BATCH_ROWS):
        target = np.eye(n_domains)[domain[first:first + BATCH_ROWS]]
        part = slice(*np.searchsorted(row, [first, first + len(target)]))
        batches.append((row[part] - first, feature[part], value[part], target))
    weights, steps = np.zeros((N_FEATURES, n_domains)), np.full((N_FEATURES, n_domains), 1e-2)
    for _ in range(epochs):
        for row, feature, value, target in batches:
            error = (_softmax(_sums(weights, row, feature, value)) - target) / len(target)
            slope = np.column_stack([np.bincount(feature, error[row, k] * value, N_FEATURES) for k in range(n_domains)])
            steps += slope**2
            weights -= slope / np.sqrt(steps)
    return edges, weights


def _sums(weights: np.ndarray, row: np.ndarray, feature: np.ndarray, value: np.ndarray) -> np.ndarray:
    return np.add.reduceat(weights[feature] * value[:, None], np.flatnonzero(np.diff(row, prepend=-1)))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def domain_posteriors(docs: DataFrame, labelled: DataFrame, rows: int = TRAINING_ROWS) -> tuple[DataFrame, list[str]]:
    """How likely each document is of each domain, and how many words it has.

    ``labelled`` has ``doc_id`` and ``domain``. Returns ``doc_id``,
    ``n_tokens`` and the array ``posterior``, and the domains in its order.
    Without any labelled document, all belong to one domain, ``unknown``.
    """
    examples = training_examples(docs, labelled, "domain", rows)
    domains = sorted(set(examples.labels.tolist())) or ["unknown"]
    model = docs.sparkSession.sparkContext.broadcast(
        _train(examples, np.searchsorted(domains, examples.labels), len(domains)))
    del examples
    free_gathered()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges, weights = model.value
        for batch in batches:
            for first, data, offsets in pieces(batch.column("text"), RUN_BYTES):
                described = describe(data, offsets)
                posterior = _softmax(_sums(weights, *vectors(described, edges)))
                n_words = np.rint(np.expm1(described[3][:, 1])).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(posterior)), pa.array(n_words),
                     pa.array(list(posterior), pa.list_(pa.float64()))], ["doc_id", "n_tokens", "posterior"])

    return docs.mapInArrow(judge, "doc_id long, n_tokens long, posterior array<double>"), domains


def fit_rates(judged: DataFrame, targets: np.ndarray, rounds: int = 50, close: float = 1e-6) -> Column:
    """The rate of each document, as a column of ``judged``, so that expected totals meet the targets.

    Projected gradient descent on the squared distance between the targets
    and the domain totals, where a document counts its tokens times its
    rate for each domain by its posterior. The steps are scaled by the second
    moments of the posteriors of documents with a rate above zero. Each round
    sums over all documents; only these sums, as many as domains and their
    pairs, reach the driver. The rates start at 1.
    """
    k = len(targets)
    rate, p = F.lit(1.0), [F.col("posterior")[i] for i in range(k)]
    for _ in range(rounds):
        weighed = judged.withColumn("rate", rate)
        live = F.col("n_tokens") * (F.col("rate") > 0).cast("double")
        sums = weighed.agg(*(F.sum(F.col("rate") * F.col("n_tokens") * p[i]) for i in range(k)),
                           *(F.sum(live * p[i] * p[j]) for i in range(k) for j in range(k))).first()
        totals = np.array([s or 0.0 for s in sums])
        miss = totals[:k] - targets
        if np.abs(miss).max() <= close * max(targets.sum(), 1):
            break
        step = np.linalg.pinv(totals[k:].reshape(k, k), rcond=1e-10) @ miss
        rate = F.greatest(rate - sum((p[i] * float(step[i]) for i in range(k)), F.lit(0.0)), F.lit(0.0))
    return rate


def mixing_rates(docs: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None,
                 keep_all: bool = False, smoothing: float = 0.7) -> DataFrame:
    """How often each document should occur in the training mix.

    ``docs`` has ``doc_id`` and ``text``; ``labelled`` names the ``domain`` of
    some documents. A classifier tells for every document how far it belongs
    to each domain, and rates are fitted so that the expected tokens (words)
    of the domains are in proportion to ``weights``. Without weights, each
    domain gets its present share to the power of ``smoothing``, which lifts
    the small ones. The mix has as many tokens as the corpus or, with
    ``keep_all``, so many that no domain shrinks.

    Returns ``doc_id``, ``n_tokens``, ``domain`` (the likeliest) and
    ``rate``, for every row. A text without words has no tokens and counts
    for nothing; it gets a rate like any other. An empty table has no rates.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, n_tokens long, domain string, rate double"
    if docs.isEmpty():
        return docs.sparkSession.createDataFrame([], schema)
    judged, domains = domain_posteriors(docs, labelled)
    if weights and (unknown := sorted(set(weights) - set(domains))):
        raise ValueError(f"no labelled document belongs to {', '.join(unknown)}")
    judged = stored(judged, "domain-posteriors")
    now = np.array([x or 0.0 for x in judged.agg(
        *(F.sum(F.col("n_tokens") * F.col("posterior")[i]) for i in range(len(domains)))).first()])
    wish = np.array([weights.get(d, 0.0) for d in domains]) if weights else now**smoothing
    wish = wish / max(wish.sum(), 1e-300)
    total = max((a / b for a, b in zip(now, wish) if b > 0), default=0.0) if keep_all else now.sum()
    likeliest = F.array_position("posterior", F.array_max("posterior"))
    return judged.select("doc_id", "n_tokens", F.element_at(F.array(*map(F.lit, domains)), likeliest.cast("int")).alias("domain"),
                         fit_rates(judged, wish * total).alias("rate"))


def copies(rate: Column, doc_id: Column) -> Column:
    """Whole number of copies whose mean over many ids is the rate; the same in every run."""
    part = F.pmod(F.xxhash64(doc_id, F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return F.floor(rate + F.coalesce(part, F.lit(0.0))).cast("int")


def language_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents with their language as the domain."""
    known = docs.select("doc_id", F.col("lang").alias("domain"))
    return labels.select("doc_id").join(known, "doc_id").where("domain is not null")


def language_mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rates for all documents that lift the rarer languages, learnt from the labelled ones."""
    docs = read_table(spark, sf_dir, "documents")
    return mixing_rates(docs, language_labels(docs, read_table(spark, sf_dir, "labels")))
