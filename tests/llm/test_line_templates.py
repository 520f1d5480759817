"""Recurring lines: equal ones, however short or full of numbers, and those of common templates."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from changelake.llm.line_templates import drop_recurring_lines


def test_equal_lines_recur_whatever_their_words(spark):
    dated = "On 2024-05-01 at 10:30 call 555-0100 or 555-0101 for version 2.1 today"
    texts = [f"{dated}\nShare this page\n\nfirst", f"second\n{dated}\nShare this page\nRead on", "Share this page\n\nthird\nRead on"]
    # Extra columns keep their values, whatever their names.
    rows = [(i, t, "a", "b", "c", "d") for i, t in enumerate(texts)]
    found = drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string, id string, _id string, gone string, left string"))
    assert {r.doc_id: (r.n_dropped, r.text) for r in found.collect()} == {
        0: (0, texts[0]), 1: (2, "second\nRead on"), 2: (1, "\nthird\nRead on"),
    }
    assert {(r.id, r._id, r.gone, r.left) for r in found.collect()} == {("a", "b", "c", "d")}


def without_recurring(texts: dict[int, str]) -> dict[int, str]:
    """The same rules with plain dictionaries, at the default limits."""
    lines = [(i, x) for i, t in texts.items() for x in dict.fromkeys(t.split("\n")) if x.split()]
    masked = {x: ["<*>" if re.search("[0-9]", w) else w for w in x.split()] for _, x in lines}
    leaf = {x: (len(m), *m[:4]) for x, m in masked.items()}
    support = Counter((leaf[x], k, w) for _, x in lines for k, w in enumerate(masked[x]) if w != "<*>")
    owners = defaultdict(set)
    kinds = {}
    for i, x in lines:
        kinds[x] = [x]
        fixed = [(k, w) for k, w in enumerate(masked[x]) if support[leaf[x], k, w] >= 2]
        if len(masked[x]) >= 8 and len(fixed) >= 0.8 * len(masked[x]):
            kinds[x].append((leaf[x], *fixed))
        for kind in kinds[x]:
            owners[kind].add(i)

    def later(i: int, x: str) -> bool:
        least = lambda kind: 3 if kind == x and len(masked[x]) < 8 else 2
        return any(len(owners[kind]) >= least(kind) and i > min(owners[kind]) for kind in kinds.get(x, []))

    return {i: "\n".join(x for x in t.split("\n") if not later(i, x)) for i, t in texts.items()}


def test_templates_match_plain_dictionaries(spark):
    rng = random.Random(5)
    words = ["job", "host", "ended", "with", "error", "on", "node", "at", "the"]

    def line():
        start = rng.choice([["the", "job", "of", "host"], ["user", "on", "node", "at"], []])
        return " ".join(start + [str(rng.randrange(99)) if rng.random() < 0.1 else rng.choice(words[: rng.choice([2, 9])]) for _ in range(6)])

    pool = [line() for _ in range(60)]
    texts = {i: "\n".join(rng.choice(pool) if rng.random() < 0.2 else line() for _ in range(8)) for i in range(60)}
    found = drop_recurring_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    expected = without_recurring(texts)
    assert {r.doc_id: r.text for r in found.collect()} == expected
    assert 20 < sum(expected[i] != t for i, t in texts.items())
