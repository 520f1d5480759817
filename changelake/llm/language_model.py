"""A log-bilinear neural language model, trained by noise-contrastive estimation.

The model predicts a word's symbol from the symbol before it.  The most
frequent words are symbols of their own; other words share a symbol by their
last letters and are told apart by their counts.  As a symbol's context is one
of a fixed number, matrix products give every normalised log-probability
once, and scoring a text is a lookup for each word.

Training uses the counts of neighbouring symbols over the whole corpus, which
Spark adds up; their table has a fixed size however large the corpus is.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.text import encoded, map_batches
from changelake.sources.tables import write_fresh

FREQUENT = 131_072  # words whose counts every task holds
WORDS = 1_024  # of those, words with a symbol of their own
ENDINGS = 256  # symbols shared by the other words
END = b""  # the token after a text's last word
SIZE = WORDS + ENDINGS
FLUSH = 1_000_000  # distinct words that a task counts before it passes them on


def _ending(word: bytes) -> int:
    return WORDS + zlib.crc32(word[-3:]) % ENDINGS


def count_words(texts: DataFrame) -> DataFrame:
    """Count of each token of the texts, its ending's symbol included: ``word``, ``ending``, ``n``."""

    def rows(counts: Counter) -> dict:
        return {"word": list(counts), "ending": [_ending(w) for w in counts], "n": list(counts.values())}

    def run(batches):
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(encoded(text).split())
                counts[END] += 1
                if len(counts) > FLUSH:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return map_batches(texts.select("text"), run, "word binary, ending int, n long").groupBy("word", "ending").agg(F.sum("n").alias("n"))


class Lexicon:
    """Places of frequent words, and every word's symbol; a word without its own has its ending's."""

    def __init__(self, counts: dict[bytes, int]):
        self.places = {w: i for i, w in enumerate(counts)}
        self.logs = np.log10(np.array([*counts.values(), 0], float) + 0.5)
        own = [w for w in counts if w != END][: WORDS - 1]
        self.symbols = np.array([*[_ending(w) for w in counts], 0])
        self.symbols[[self.places[w] for w in own]] = np.arange(1, len(own) + 1)
        self.symbols[self.places.get(END, -1)] = 0

    def read(self, text: str | None) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """A text's tokens, their places (-1: rare) and their symbols."""
        words = encoded(text).split()
        words.append(END)
        find = self.places.get
        places = np.array([find(w, -1) for w in words])
        symbols = self.symbols[places]
        for i in np.flatnonzero(places[:-1] < 0):
            symbols[i] = _ending(words[i])
        return words, places, symbols


def count_neighbours(texts: DataFrame, frequent: dict[bytes, int]) -> DataFrame:
    """How often a symbol follows another: ``pair`` (first * SIZE + second) and ``n``.  The end comes before a first word."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def run(batches):
        lexicon = Lexicon(shared.value)
        total = np.zeros(SIZE * SIZE, np.int64)
        for batch in batches:
            held = [lexicon.read(text)[2] for text in batch["text"]]
            if held:
                now = np.concatenate(held)  # each text ends with the end token, which is the next one's start
                total += np.bincount(np.concatenate(([0], now[:-1])) * SIZE + now, minlength=len(total))
        pairs = np.flatnonzero(total)
        yield {"pair": pairs, "n": total[pairs]}

    return map_batches(texts.select("text"), run, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def train(pairs: np.ndarray, noise: float = 10.0, width: int = 32, steps: int = 180, rate: float = 0.03, seed: int = 7) -> np.ndarray:
    """Fit symbol vectors to neighbour counts; returns log10 P(second | first) as a SIZE x SIZE table.

    ``pairs`` are the counts.  The objective tells observed neighbours from ``noise`` times as many
    drawn by frequency.  The expectation over the noise is exact, so no samples are drawn.
    """
    counts = pairs.astype(np.float32)
    total = max(1.0, float(counts.sum()))
    frequency = (counts.sum(0) + 0.5) / (counts.sum() + 0.5 * len(counts))
    random = np.random.default_rng(seed)
    bias = np.log(frequency).astype(np.float32)
    offset = np.log(noise * frequency).astype(np.float32)
    parameters = [random.normal(0, 0.1, (len(counts), width)).astype(np.float32) for _ in "ct"] + [bias]
    first, second = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    weight = noise * counts.sum(1, keepdims=True) * frequency.astype(np.float32)
    for step in range(1, steps + 1):
        context, target, bias = parameters
        real = 1 / (1 + np.exp(-np.clip(context @ target.T + bias - offset, -60, 60)))
        slope = (counts - (counts + weight) * real) / total
        slopes = [slope @ target, slope.T @ context, slope.sum(0)]
        for p, g, m, v in zip(parameters, slopes, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-9)
    context, target, bias = parameters
    scores = (context @ target.T + bias).astype(np.float64)
    top = scores.max(1, keepdims=True)
    return (scores - top - np.log(np.exp(scores - top).sum(1, keepdims=True))) / np.log(10)


@dataclass
class LanguageModel:
    """What scoring needs; everything but ``counts`` has a fixed size."""

    counts: DataFrame  # word, ending, n
    total: int  # tokens
    distinct: int  # distinct tokens
    frequent: dict[bytes, int]  # counts of the most frequent tokens
    table: np.ndarray  # log10 P(symbol | symbol before)
    shares: np.ndarray  # log10 of the smoothed count of all words behind a symbol; 0 where it is one word


def fit(documents: DataFrame, text: str = "text") -> LanguageModel:
    """Learn from every text; null texts count as empty.  Without any text all words are unseen."""
    texts = documents.select(F.col(text).alias("text"))
    counts = write_fresh(count_words(texts), "language_model")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).select("word", "n").toArrow()
    frequent = dict(zip(top["word"].to_pylist(), top["n"].to_pylist(), strict=True))
    pairs = np.zeros(SIZE * SIZE, np.int64)
    found = count_neighbours(texts, frequent).toArrow()
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    lexicon, own = Lexicon(frequent), np.zeros(SIZE)
    for word, n, symbol in zip(frequent, frequent.values(), lexicon.symbols.tolist()):
        own[_ending(word)] += (n + 0.5) * (symbol < WORDS)
    shares = np.full(SIZE, 0.5)  # each ending keeps room for one unseen word
    for row in counts.groupBy("ending").agg((F.sum("n") + 0.5 * F.count("*")).alias("share")).collect():
        shares[row.ending] += row.share
    shares = np.where(np.arange(SIZE) < WORDS, 0.0, np.log10(np.maximum(shares - own, 0.5)))
    return LanguageModel(counts, total, distinct, frequent, train(pairs.reshape(SIZE, SIZE)), shares)


def score_texts(documents: DataFrame, model: LanguageModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Log10-probability of each text under the model and under word counts alone.

    Returns per id ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``base_score`` (smoothed word counts) and ``score`` (the model).  A null text is
    empty.  Rows under one id, or without id, are added up.  Counts of rare words come
    from a join, so no task holds the whole vocabulary.
    """
    parts = (model.frequent, model.table.astype(np.float32), model.shares)
    shared = documents.sparkSession.sparkContext.broadcast(parts)

    def run(batches):
        frequent, table, shares = shared.value
        lexicon = Lexicon(frequent)
        names = ("doc_id", "word", "times", "n_tokens", "n_known", "counted", "modelled")
        for batch in batches:
            rows = []
            for i, text in zip(batch["id"], batch["text"], strict=True):
                words, places, symbols = lexicon.read(text)
                before = np.concatenate(([0], symbols[:-1]))
                known = places >= 0
                logs = lexicon.logs[places] * known
                modelled = table[before, symbols].sum(dtype=np.float64) - shares[symbols].sum() + logs[symbols >= WORDS].sum()
                rare = Counter([words[k] for k in np.flatnonzero(~known)])
                # No word holds a space, so this row meets no count in the join.
                rows.append((i, b" %d" % (i or 0), 0, len(words), int(known.sum()), float(logs.sum()), float(modelled)))
                rows += [(i, w, n, 0, 0, 0.0, 0.0) for w, n in rare.items()]
            yield dict(zip(names, zip(*rows), strict=True)) if rows else {n: [] for n in names}

    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    schema = "doc_id long, word binary, times long, n_tokens long, n_known long, counted double, modelled double"
    found = map_batches(rows, run, schema).join(model.counts.select("word", "n"), "word", "left")
    rare = F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)
    sums = found.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("n_known"),
        F.sum("counted").alias("counted"), F.sum("modelled").alias("modelled"), F.sum(rare).alias("rare"),
    )
    scale = float(np.log10(model.total + 0.5 * (model.distinct + 1)))
    return sums.select(
        "doc_id", "n_tokens", "n_known",
        (F.col("counted") + F.col("rare") - F.col("n_tokens") * scale).alias("base_score"),
        (F.col("modelled") + F.col("rare")).alias("score"),
    )
