"""Labelled documents as numbers: described where the texts are, and small enough for one machine."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.features import STATISTICS, RUN_BYTES, describe, statistic_features
from ridelake.llm.storage import stored
from ridelake.llm.text import pieces

#: Most distinct words of all training texts together; each takes eight bytes.
TRAINING_WORDS = 5_000_000


@dataclass
class Examples:
    """Hashed words and statistics of labelled texts; ``sizes`` has the number of distinct words of each."""

    labels: np.ndarray
    sizes: np.ndarray
    index: np.ndarray
    weight: np.ndarray
    statistics: np.ndarray

    def vectors(self, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sparse rows for a model: text, feature and value.

        They are filled in place and in 32 bits, as all of them are in the driver's memory at once.
        """
        n, m = self.statistics.shape
        size = self.sizes + m
        row = np.repeat(np.arange(n, dtype=np.int32), size)
        tail = (np.cumsum(size)[:, None] + np.arange(-m, 0)).ravel()
        word = np.ones(len(row), bool)
        word[tail] = False
        feature, value = np.empty(len(row), np.int32), np.empty(len(row), np.float32)
        feature[word], value[word] = self.index, self.weight
        feature[tail], value[tail] = statistic_features(self.statistics, edges), m**-0.5
        return row, feature, value


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in pieces(batch.column("text"), RUN_BYTES):
            text, index, weight, statistics = describe(data, offsets)
            n = len(statistics)
            at = pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, n), batch.column("label").slice(first, n),
                 pa.ListArray.from_arrays(at, pa.array(index, pa.int32())), pa.ListArray.from_arrays(at, pa.array(weight, pa.float32())),
                 pa.array(list(statistics.astype(np.float32)), pa.list_(pa.float32()))], ["doc_id", "label", "index", "weight", "statistics"])


def free_gathered() -> None:
    """Give the memory of gathered rows that are no longer used back to the system; Arrow would keep it."""
    pa.default_memory_pool().release_unused()


def training_examples(docs: DataFrame, labels: DataFrame, label: str, rows: int, words: int = TRAINING_WORDS) -> Examples:
    """At most ``rows`` labelled documents, the first by a hash of their id.

    The texts are described by the tasks that read them, and only these
    numbers are gathered. They end early when the texts have more than
    ``words`` distinct words together, so that neither very long texts nor
    repeated ids fill the memory. Of several labels of one id, the least counts.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min(label).alias("label"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.orderBy(*order).limit(rows)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    kind = known.schema["label"].dataType.simpleString()
    described = stored(texts.mapInArrow(_described, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, label {kind}, "
                                        "index array<int>, weight array<float>, statistics array<float>"), "training-texts")
    order.append(F.xxhash64("index", "statistics"))
    total = F.sum(F.size("index")).over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    table = described.orderBy(*order).limit(rows).withColumn("total", total).where(F.col("total") <= words) \
        .select("label", "index", "weight", "statistics").toArrow().combine_chunks()
    free_gathered()
    index, weight = (table.column(c).combine_chunks() for c in ("index", "weight"))
    statistics = table.column("statistics").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
    return Examples(np.array(table.column("label").to_pylist()), np.diff(index.offsets.to_numpy()),
                    index.flatten().to_numpy(zero_copy_only=False), weight.flatten().to_numpy(zero_copy_only=False), statistics)
