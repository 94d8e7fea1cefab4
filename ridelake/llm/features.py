"""Numbers that describe a text to a classifier: hashed words and structure statistics."""

from __future__ import annotations

import numpy as np

from ridelake.llm.text import LOWER, Hasher, words

#: Texts are described in runs of about this many bytes; the numbers in between take fifty times the memory.
RUN_BYTES = 1 << 18
#: Hashed words take the first indexes, bins of the statistics those after them.
WORD_BITS = 16
BINS = 12
STATISTICS = ["bytes", "words", "lines", "word bytes", "upper case", "digits", "marks", "exclamations",
              "bars", "other bytes", "distinct words", "repeated words", "most frequent word", "line bytes"]
N_FEATURES = (1 << WORD_BITS) + len(STATISTICS) * BINS


def describe(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words and statistics of whole texts.

    Returns the text, index and weight of each distinct hashed word, and a
    matrix of the statistics. The weights of a text have a square sum of 1; a
    text without words has none, and its statistics are all finite.
    """
    n = len(offsets) - 1
    starts, ends, before = words(data, offsets)
    hashes = Hasher(LOWER[data]).spans(starts, ends)
    count = np.diff(before)
    of = np.repeat(np.arange(n), count)
    key, times = np.unique(of << WORD_BITS | (hashes & np.uint64((1 << WORD_BITS) - 1)).astype(np.int64), return_counts=True)
    text, index = key >> WORD_BITS, key & (1 << WORD_BITS) - 1
    weight = np.sqrt(times)
    weight /= np.sqrt(np.bincount(text, weight * weight, n))[text]

    def total(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[offsets[1:]] - sums[offsets[:-1]]

    size, safe = np.diff(offsets), np.maximum(count, 1)
    again = np.zeros(len(of))
    again[1:] = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
    top = np.zeros(n)
    np.maximum.at(top, text, times)
    upper, digit, other = (data >= 65) & (data <= 90), (data >= 48) & (data <= 57), data > 127
    mark = (data > 32) & ~upper & ~digit & ~other & ~((data >= 97) & (data <= 122))
    letters, lines = np.maximum(size, 1), total(data == 10) + 1
    shares = [total(x) / letters for x in (upper, digit, mark, data == 33, data == 124, other)]
    return text, index, weight, np.column_stack([
        np.log1p(size), np.log1p(count), np.log1p(lines), np.bincount(of, ends - starts, n) / safe, *shares,
        np.bincount(text, minlength=n) / safe, np.bincount(of, again, n) / safe, top / safe, np.log1p(size / lines)])


def bin_edges(statistics: np.ndarray) -> np.ndarray:
    """Quantiles of each statistic, which bound its bins; zeros if there are none."""
    if not len(statistics):
        return np.zeros((len(STATISTICS), BINS - 1))
    return np.quantile(statistics, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T


def statistic_features(statistics: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The features that stand for the bins of the statistics, text by text."""
    return np.column_stack([np.searchsorted(edges[k], statistics[:, k]) + k * BINS for k in range(len(edges))]).ravel() + (1 << WORD_BITS)


def vectors(described: tuple, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows for a model, in order of the texts: text, feature and value."""
    text, index, weight, statistics = described
    n, m = statistics.shape
    row = np.concatenate([text, np.repeat(np.arange(n), m)])
    order = np.argsort(row, kind="stable")
    return (row[order], np.concatenate([index, statistic_features(statistics, edges)])[order],
            np.concatenate([weight, np.full(n * m, m**-0.5)])[order])
