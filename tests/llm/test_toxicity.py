"""A passage counts wherever it stands in a text."""

from __future__ import annotations

import random

from changelake.llm.toxicity import score_texts, text_windows, train


def test_moving_a_passage_keeps_the_prediction(spark):
    """Texts are made up of neutral stand-in words; ten marked ones in a row make a text toxic."""
    draw = random.Random(2)
    plain, marked = [f"plain{i}" for i in range(60)], [f"marked{i}" for i in range(10)]
    fill = lambda n: [draw.choice(plain) for _ in range(n)]
    texts, labels = [], []
    for i in range(200):
        at = draw.randrange(60)
        few = draw.sample(marked, 5)
        texts.append(" ".join(fill(at) + (marked if i % 2 else few) + fill(60 - at)))
        labels.append(i % 2)
    model = train(texts, labels)
    rest = fill(60)
    moved = [(i, " ".join(rest[:i] + marked + rest[i:])) for i in range(61)]
    found = score_texts(spark.createDataFrame(moved, "doc_id long, text string"), model).collect()
    assert len({r.score >= 0.3 for r in found}) == 1
    assert min(r.score for r in found) >= 0.3


def test_a_window_starts_at_every_word():
    assert [w[0] for w in text_windows(range(1, 41))] == list(range(1, 26))
