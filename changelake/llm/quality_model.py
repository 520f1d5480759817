"""Quality of texts: a regularised quadratic discriminant over document statistics.

Each text becomes a short vector of transformed statistics (length, word lengths,
shares of letters, digits and marks, repetition).  Each class is a normal
distribution of such vectors whose covariance is shrunk towards the one that all
classes share.  A text's score compares the two log densities, which need only the
Mahalanobis distances that the cached Cholesky factors give.

Training adds up moments on the executors, so it learns from every labelled text
and sends only sums to the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.text import map_batches
from changelake.sources.tables import write_fresh

SHORT = 3  # bytes in a short word at most
PRIOR_TEXTS = 50  # labelled texts that the shared covariance counts for in each class
RIDGE = 0.02  # share of the pooled variance added on the diagonal
COMPRESSED = 1_000_000  # bytes compressed at once when repetition is measured

# Byte classes whose shares of a text are measured.
LETTERS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"#*$%&|<>=_~^@/\\{}[]+",
    b".?",
    b"!",
    b",;:",
    b"\n",
)


def _flags(letters: bytes) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(letters)] = 1
    return table


CLASSES = [_flags(letters) for letters in LETTERS]
WIDTH = len(CLASSES) + 5  # statistics of a text
FILLED = 1 - _flags(b" \t\n\v\f\r")


def statistics(texts: list[bytes]) -> np.ndarray:
    """One row of transformed statistics for each text; those of an empty text are defined too."""
    if not texts:
        return np.zeros((0, WIDTH))
    codes = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    starts = np.cumsum([0, *[len(t) + 1 for t in texts[:-1]]])
    total = lambda flags: np.add.reduceat(flags, starts, dtype=np.int64)
    filled = FILLED[codes]
    edges = np.diff(filled.astype(np.int8), prepend=0, append=0)
    first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    short = np.zeros(len(codes), np.uint8)
    short[first[last - first <= SHORT]] = 1
    words, size = total(edges[:-1] == 1), total(filled)
    squares = np.zeros(len(codes))
    squares[first] = (last - first).astype(float) ** 2
    mean = size / np.maximum(1, words)
    spread = np.sqrt(np.maximum(0, np.add.reduceat(squares, starts) / np.maximum(1, words) - mean**2))
    # The arcsine of the root makes the variance of a share nearly the same everywhere.
    share = lambda part, whole: np.arcsin(np.sqrt(np.minimum(1, part / np.maximum(1, whole))))
    packed = [sum(len(zlib.compress(t[i : i + COMPRESSED], 1)) for i in range(0, len(t), COMPRESSED)) for t in texts]
    columns = [np.log1p(words), np.log1p(mean), np.log1p(spread), share(total(short), words)]
    columns += [share(total(table[codes]), size) for table in CLASSES]
    columns.append(np.log((np.array(packed) + 20) / (size + 20)))
    return np.stack(columns, axis=1)


def text_statistics(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row ``doc_id`` and the array ``statistics`` of its whole text; a null text counts as empty."""

    def run(batches: Iterator[dict]):
        for batch in batches:
            rows = statistics([(t or "").encode("utf-8", "replace") for t in batch["text"]])
            yield {"doc_id": batch["id"], "statistics": list(rows)}

    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return map_batches(rows, run, "doc_id long, statistics array<double>")


@dataclass
class Discriminant:
    """Per class its log prior with the log determinant, its mean, and the inverse Cholesky factor of its covariance."""

    offsets: np.ndarray
    means: np.ndarray
    factors: np.ndarray

    @classmethod
    def from_moments(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray) -> Discriminant:
        """``counts`` (class), ``sums`` (class, statistic) and ``products`` (class, statistic, statistic) of the training rows."""
        width = sums.shape[1]
        means = sums / np.maximum(1, counts)[:, None]
        scatter = products - counts[:, None, None] * means[:, :, None] * means[:, None, :]
        pooled = scatter.sum(0) / max(1, counts.sum())
        pooled += np.diag(RIDGE * np.diag(pooled) + 1e-6)
        shrunk = (scatter + PRIOR_TEXTS * pooled) / (counts + PRIOR_TEXTS)[:, None, None]
        lower = np.linalg.cholesky(shrunk + np.diag(RIDGE * np.diag(pooled)))
        priors = np.log((counts + 1) / (counts.sum() + 2))
        determinants = np.log(np.diagonal(lower, axis1=1, axis2=2)).sum(1)
        factors = np.linalg.solve(lower, np.broadcast_to(np.eye(width), lower.shape))
        if not counts.all():  # nothing to tell a class without texts by: all texts score its prior
            means, factors, determinants = np.zeros_like(means), np.zeros_like(factors), np.zeros(len(counts))
        return cls(priors - determinants, means, factors)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        far = [(((rows - m) @ f.T) ** 2).sum(1) for m, f in zip(self.means, self.factors, strict=True)]
        difference = (self.offsets[1] - far[1] / 2) - (self.offsets[0] - far[0] / 2)
        return 1 / (1 + np.exp(-np.clip(difference, -500, 500)))


def fit(found: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id") -> Discriminant:
    """Learn from the rows of ``text_statistics`` that ``labels`` marks 0 or 1; other marks are passed over.

    A repeated id or mark counts as often as it occurs.  Without texts of both
    classes every text gets the share of marks 1, one of each added.
    """
    marks = labels.filter(F.col(label).isin(0, 1)).select(F.col(key).cast("long").alias("doc_id"), F.col(label).cast("int").alias("mark"))

    def run(batches: Iterator[dict]):
        moments = np.zeros((2, WIDTH + 1, WIDTH + 1))
        for batch in batches:
            rows = np.array(batch["statistics"]).reshape(-1, WIDTH)
            rows = np.concatenate([np.ones((len(rows), 1)), rows], axis=1)
            for mark in (0, 1):
                part = rows[np.array(batch["mark"]) == mark]
                moments[mark] += part.T @ part
        yield {"place": np.arange(moments.size), "value": moments.ravel()}

    parts = map_batches(found.join(marks, "doc_id").select("statistics", "mark"), run, "place int, value double")
    moments = np.zeros(2 * (WIDTH + 1) ** 2)
    for row in parts.groupBy("place").agg(F.sum("value").alias("value")).collect():
        moments[row.place] = row.value
    moments = moments.reshape(2, WIDTH + 1, WIDTH + 1)
    return Discriminant.from_moments(moments[:, 0, 0], moments[:, 0, 1:], moments[:, 1:, 1:])


def score_statistics(found: DataFrame, model: Discriminant) -> DataFrame:
    """Per row of ``text_statistics`` its ``doc_id`` and ``score``, from 0 to 1."""

    def run(batches: Iterator[dict]):
        for batch in batches:
            rows = np.array(batch["statistics"]).reshape(-1, WIDTH)
            yield {"doc_id": batch["doc_id"], "score": model.scores(rows)}

    return map_batches(found, run, "doc_id long, score double")


def measured(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``text_statistics`` written to the shared work folder, so that training and scoring read the texts once."""
    return write_fresh(text_statistics(documents, text, key), "text_statistics")
