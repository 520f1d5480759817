"""Toxicity of texts: a bidirectional gated recurrent network over word windows.

Each word enters with how strongly it, and its letter groups, went with toxic
texts in training.  The network reads windows of words in both directions,
pools them by attention, and scores every overlapping window; a text's score
combines its most toxic window with the mean of all.  Training is plain numpy.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.text import encoded, map_batches

TRAINING_TEXTS = 3_000  # labelled texts that training reads at most, chosen by a hash of their ids
LENGTH = 16  # words in a window; one starts at every word
TRAINING_STEP = 12  # words between the windows that training chooses from
GROUP = 5  # letters in a group
HIDDEN = 8
MARKS = ".,;:!?\"'()"  # left out around words
INPUTS = 4
CACHED_WORDS = 300_000  # words whose inputs a task remembers before it starts afresh


def _sigmoid(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-x))


def _opened(x: np.ndarray) -> None:
    """1 / (1 + exp(x)) in place."""
    with np.errstate(over="ignore"):
        np.exp(x, out=x)
    x += 1
    np.reciprocal(x, out=x)


def _groups(word: str) -> list[str]:
    marked = f"<{word}>"
    return [marked[i : i + GROUP] for i in range(max(1, len(marked) - GROUP + 1))]


class Evidence:
    """In how many toxic and other training texts words and letter groups occur."""

    def __init__(self, odds: dict[int | None, dict[str, float]]):
        self.odds = odds

    @classmethod
    def count(cls, texts: list[list[str]], labels: list[int]) -> Evidence:
        totals, counts = [labels.count(0), labels.count(1)], [Counter(), Counter()]
        for words, label in zip(texts, labels, strict=True):
            kinds = {w.strip(MARKS) for w in words}
            counts[label].update(kinds)
            counts[label].update({g for w in kinds for g in _groups(w)} - kinds)

        def odds(key: str, left_out: int | None) -> float:
            """Log odds of toxic texts, one text of the kind ``left_out`` not counted."""
            known, most = [counts[0][key], counts[1][key]], list(totals)
            if left_out is not None and known[left_out]:
                known[left_out] -= 1
                most[left_out] -= 1
            other, toxic = (n / max(1, total) for n, total in zip(known, most, strict=True))
            rest = 2 / max(1, most[1])
            return math.log((toxic + rest) / (other + rest))

        kept = {k for c in counts for k, n in c.items() if n > 2}
        return cls({label: {k: odds(k, label) for k in kept} for label in (None, 0, 1)})

    def inputs(self, word: str, label: int | None = None) -> tuple[float, float, float, float]:
        """Log odds of the word and of its letter groups, for a new text or for a training text of ``label``."""
        odds, word = self.odds[label], word.strip(MARKS)
        groups = [odds.get(g, 0.0) for g in _groups(word)]
        return odds.get(word, 0.0), max(groups), sum(groups) / len(groups), 1.0


@dataclass
class Network:
    """Weights: input, recurrent and bias for each direction, attention, output, and the text-level fit."""

    weights: list[np.ndarray]

    @classmethod
    def new(cls, seed: int = 3) -> Network:
        r = np.random.default_rng(seed)
        one = lambda: [r.normal(0, 0.4, (INPUTS, 3 * HIDDEN)), r.normal(0, 0.3, (HIDDEN, 3 * HIDDEN))]
        weights = [*one(), *one(), r.normal(0, 0.3, 2 * HIDDEN), r.normal(0, 0.3, 2 * HIDDEN), np.zeros(1), np.array([1.0, 0.0, 0.0])]
        return cls([w.astype(np.float32) for w in weights])

    def _read(self, entries: np.ndarray, recurrent: np.ndarray, keep: bool):
        """States (step, window, unit) from projected inputs (step, window, 3 x unit)."""
        h = np.zeros((entries.shape[1], HIDDEN), np.float32)
        states, memory = np.empty((*entries.shape[:2], HIDDEN), np.float32), []
        for t, x in enumerate(entries):
            past = h @ recurrent
            gates = _sigmoid(x[:, : 2 * HIDDEN] + past[:, : 2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN :] + reset * past[:, 2 * HIDDEN :])
            if keep:
                memory.append((h, past[:, 2 * HIDDEN :], update, reset, new))
            h = h + update * (new - h)
            states[t] = h
        return states, memory

    @staticmethod
    def _unread(slopes: np.ndarray, memory: list, recurrent: np.ndarray):
        """Slopes of projected inputs and recurrent weights, from those of the states."""
        out, weights = np.empty((*slopes.shape[:2], 3 * HIDDEN), np.float32), np.zeros_like(recurrent)
        carry = np.zeros_like(slopes[0])
        for t in range(len(memory) - 1, -1, -1):
            h, past, update, reset, new = memory[t]
            d = slopes[t] + carry
            d_new = d * update * (1 - new * new)
            d_past = np.concatenate(
                [d * (new - h) * update * (1 - update), d_new * past * reset * (1 - reset), d_new * reset], axis=1
            )
            out[t] = d_past
            out[t][:, 2 * HIDDEN :] = d_new
            weights += h.T @ d_past
            carry = d * (1 - update) + d_past @ recurrent.T
        return out, weights

    def scores(self, inputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """A logit for each window, a row of places in ``inputs`` (0: none).

        The same states as ``_read`` gives, in arrays that are used again for every step.
        """
        wf, uf, wb, ub, attend, output, bias, _ = self.weights
        # 1 / (1 + exp(-x)) for the gates and 2 / (1 + exp(-2x)) - 1 for the new state: signs and factors go into the weights.
        scale = np.repeat(np.array([-1, -1, -2], np.float32), HIDDEN)
        readers = [
            ((inputs @ w) * scale, (u * scale).T.copy(), steps, np.stack([output[part], attend[part]]))
            for w, u, steps, part in ((wf, uf, range(LENGTH), slice(HIDDEN)), (wb, ub, range(LENGTH)[::-1], slice(HIDDEN, None)))
        ]
        found = np.empty(len(windows), np.float32)
        for i in range(0, len(windows), 4096):
            places = windows[i : i + 4096].T.copy()
            size = places.shape[1]
            h, gates, entry = (np.empty(s, np.float32) for s in ((HIDDEN, size), (3 * HIDDEN, size), (size, 3 * HIDDEN)))
            sums = np.zeros((LENGTH, 2, size), np.float32)
            open_gates, new = gates[: 2 * HIDDEN], gates[2 * HIDDEN :]
            for entries, recurrent, steps, read_out in readers:
                h[:] = 0
                for t in steps:
                    entries.take(places[t], 0, out=entry, mode="clip")
                    np.matmul(recurrent, h, out=gates)
                    open_gates += entry.T[: 2 * HIDDEN]
                    _opened(open_gates)
                    new *= open_gates[HIDDEN:]
                    new += entry.T[2 * HIDDEN :]
                    _opened(new)
                    new *= 2
                    new -= 1
                    new -= h
                    new *= open_gates[:HIDDEN]
                    h += new
                    sums[t] += read_out @ h
            values, focus = sums[:, 0], np.where(places > 0, np.exp(np.clip(sums[:, 1], -30, 30)), np.float32(1e-9))
            found[i : i + size] = (focus * values).sum(0) / focus.sum(0) + bias
        return found

    def slopes(self, inputs: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Slopes of the mean log loss for windows of inputs (step, window, input)."""
        wf, uf, wb, ub, attend, output, bias, text = self.weights
        ahead, kept_f = self._read(inputs @ wf, uf, True)
        back, kept_b = self._read(inputs[::-1] @ wb, ub, True)
        states = np.concatenate([ahead, back[::-1]], axis=2)
        used = inputs[:, :, -1] > 0
        focus = np.where(used, np.exp(np.clip(states @ attend, -30, 30)), 1e-9)
        focus /= focus.sum(0)
        values = states @ output
        pooled = (focus * values).sum(0)
        error = (_sigmoid(pooled + bias) - labels) / len(labels)
        d_values = focus * error
        d_focus = focus * (values - pooled) * error * used
        d_states = (d_values[:, :, None] * output + d_focus[:, :, None] * attend).astype(np.float32)
        entries_f, d_uf = self._unread(d_states[:, :, :HIDDEN], kept_f, uf)
        entries_b, d_ub = self._unread(d_states[::-1, :, HIDDEN:], kept_b, ub)
        project = lambda x, d: x.reshape(-1, INPUTS).T @ d.reshape(-1, 3 * HIDDEN)
        return [
            project(inputs, entries_f), d_uf, project(inputs[::-1], entries_b), d_ub,
            np.einsum("tb,tbh->h", d_focus, states), np.einsum("tb,tbh->h", d_values, states), error.sum(keepdims=True), np.zeros_like(text),
        ]


def text_windows(places: np.ndarray) -> np.ndarray:
    """All overlapping windows of a text's words; that of a shorter text is filled up with zeros."""
    filled = np.zeros(max(LENGTH, len(places)), np.int64)
    filled[: len(places)] = places
    return np.lib.stride_tricks.sliding_window_view(filled, LENGTH)


def _summary(logits: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Largest and mean window logit of each text, and 1."""
    return np.stack([np.maximum.reduceat(logits, starts), np.add.reduceat(logits, starts) / counts, np.ones(len(starts))], axis=1)


def _words(text: str | None) -> list[str]:
    return encoded(text).decode().split()


def train(texts: list[str], labels: list[int], epochs: int = 6, seed: int = 5) -> tuple[Evidence, Network]:
    """Fit to labelled texts.  In a toxic text the windows with most evidence count as toxic."""
    words = [_words(t) for t in texts]
    evidence, network, random = Evidence.count(words, labels), Network.new(), np.random.default_rng(seed)
    if len(set(labels)) < 2:
        network.weights[-1] = np.array([0.0, 0.0, 4.0 if 1 in labels else -4.0], np.float32)
        return evidence, network
    rows, targets, matrices = [], [], []
    for content, label in zip(words, labels, strict=True):
        kinds = {w: i for i, w in enumerate(dict.fromkeys(content), 1)}
        matrix = np.array([[0.0] * INPUTS, *[evidence.inputs(w, label) for w in kinds]], np.float32)
        windows = text_windows(np.array([kinds[w] for w in content], np.int64))
        some = windows[::TRAINING_STEP]
        weight = matrix[some][:, :, :2].max(1).sum(1)
        best = np.argsort(-weight)[: 2 if label == 0 else 1 + len(some) // 8]
        chosen = best if label else np.unique(np.concatenate([best, random.integers(0, len(some), 2)]))
        rows.append(matrix[some[chosen]])
        targets += [label] * len(chosen)
        matrices.append((matrix, windows))
    inputs, targets = np.concatenate(rows).transpose(1, 0, 2), np.array(targets, np.float32)
    first = [np.zeros_like(w) for w in network.weights]
    second = [np.zeros_like(w) for w in network.weights]
    step, size = 0, 128
    for _ in range(max(epochs, 1000 * size // len(targets))):
        order = random.permutation(len(targets))
        for i in range(0, len(order), size):
            step += 1
            part = order[i : i + size]
            for w, g, m, v in zip(network.weights, network.slopes(inputs[:, part], targets[part]), first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    found = [network.scores(matrix, windows) for matrix, windows in matrices]
    summary = np.stack([[x.max(), x.mean(), 1.0] for x in found])
    network.weights[-1] = _logistic(summary, np.array(labels, float)).astype(np.float32)
    return evidence, network


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression with a small penalty, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = _sigmoid(x @ w)
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(len(w))
        w -= np.linalg.solve(bend, x.T @ (p - y) + 0.5 * w)
    return w


def fit(documents: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", most: int = TRAINING_TEXTS) -> tuple[Evidence, Network]:
    """Train on texts with a label ``toxic`` of 0 or 1; beyond ``most``, those with the smallest hash of their id.

    They are chosen by their ids alone, so that no other text leaves its partition.
    """
    known = labels.filter("toxic IN (0, 1)").select(F.col(key).alias("_key"), "toxic").distinct()
    first = [F.xxhash64("_key"), "_key", "toxic"]
    chosen = documents.select(key).join(known, F.col(key) == F.col("_key")).select("_key", "toxic").orderBy(*first).limit(most)
    chosen = documents.sparkSession.createDataFrame(chosen.collect(), known.schema).distinct()
    rows = documents.select(F.col(key).alias("_id"), F.col(text).alias("text")).join(F.broadcast(chosen), F.col("_id") == F.col("_key"))
    rows = rows.orderBy(*first).limit(most).select("text", "toxic").collect()
    return train([r.text for r in rows], [r.toxic for r in rows])


def score_texts(documents: DataFrame, model: tuple[Evidence, Network], text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row ``doc_id`` and ``score``, from 0 to 1.  Null and empty texts are scored as a text without words."""
    evidence, network = model
    shared = documents.sparkSession.sparkContext.broadcast(({None: evidence.odds[None]}, network.weights))

    def run(batches: Iterator[dict]):
        odds, weights = shared.value
        evidence, network = Evidence(odds), Network(weights)
        known: dict[str, int] = {}
        inputs = np.zeros((1, INPUTS), np.float32)
        for batch in batches:
            texts = [_words(t) for t in batch["text"]]
            if len(known) > CACHED_WORDS:
                known, inputs = {}, inputs[:1]
            new = list({w for words in texts for w in words if w not in known})
            known |= {w: i for i, w in enumerate(new, len(inputs))}
            if new:
                inputs = np.concatenate([inputs, np.array([evidence.inputs(w) for w in new], np.float32)])
            windows = [text_windows(np.array([known[w] for w in words], np.int64)) for words in texts]
            counts = np.array([len(w) for w in windows])
            scores = np.empty(0)
            if windows:
                logits = network.scores(inputs, np.concatenate(windows))
                scores = _sigmoid(_summary(logits, np.cumsum(counts) - counts, counts) @ network.weights[-1])
            yield {"doc_id": batch["id"], "score": scores.astype(np.float64)}

    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return map_batches(rows, run, "doc_id long, score double")
