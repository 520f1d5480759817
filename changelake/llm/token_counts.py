"""Token counts of texts under a unigram piece model, without encoding them.

The distinct words of a batch are put in order, which walks the trie of their
letters: words with a common beginning share the best scores of that
beginning.  Only the number of pieces at each word's end is kept.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.piece_model import BPE, NORMAL, USER_DEFINED, PieceModel
from changelake.llm.text import map_batches

CACHED_WORDS = 300_000  # counted words that a task remembers before it starts afresh


def piece_scores(model: PieceModel) -> dict[str, float]:
    """Log-probability of each piece.  Merge ranks, which are no probabilities, count as Zipf ranks."""
    usable = [(p, s) for p, s, kind in model.pieces if kind in (NORMAL, USER_DEFINED)]
    if model.kind != BPE:
        return dict(usable)
    ranks = {p: r for r, (p, _) in enumerate(sorted(usable, key=lambda x: -x[1]), 1)}
    total = math.log(sum(1 / r for r in ranks.values()))
    return {p: -math.log(r) - total for p, r in ranks.items()}


def count_pieces(words: list[str], scores: dict[str, float], byte_fallback: bool) -> dict[str, int]:
    """Number of pieces in the best segmentation of each word; of equal scores, fewer pieces win.

    A character that no piece covers counts as its UTF-8 bytes, or as one unknown piece.
    """
    longest = max(map(len, scores), default=1)
    unknown = min(scores.values(), default=0.0) - 10
    best, pieces = [0.0], [0]
    counts, before = {}, ""
    for word in sorted(words):
        shared = 0
        for a, b in zip(word, before):
            if a != b:
                break
            shared += 1
        del best[shared + 1 :], pieces[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            width = len(word[end - 1].encode("utf-8", "replace")) if byte_fallback else 1
            top, least = best[end - 1] + unknown * width, pieces[end - 1] + width
            for start in range(max(0, end - longest), end):
                score = scores.get(word[start:end])
                if score is not None:
                    score += best[start]
                    if score > top or score == top and pieces[start] + 1 < least:
                        top, least = score, pieces[start] + 1
            best.append(top)
            pieces.append(least)
        counts[word] = pieces[-1]
        before = word
    return counts


def count_tokens(documents: DataFrame, model: bytes, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row ``doc_id``, ``n_words`` (pre-tokens) and ``n_tokens``.  Null and empty texts have none."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        parsed = PieceModel.parse(shared.value)
        scores, fallback = piece_scores(parsed), parsed.byte_fallback
        known: dict[str, int] = {}
        for batch in batches:
            texts = [parsed.units(parsed.normalise(t or "")) for t in batch["text"]]
            if len(known) > CACHED_WORDS:
                known.clear()
            new = {w for words in texts for w in words if w not in known}
            known |= count_pieces(list(new), scores, fallback)
            yield {
                "doc_id": batch["id"],
                "n_words": [len(words) for words in texts],
                "n_tokens": np.array([sum([known[w] for w in words]) for words in texts], np.int64),
            }

    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return map_batches(rows, run, "doc_id long, n_words long, n_tokens long")
