"""Keys without a known format are found, ordinary names are not.  All keys here are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from changelake.llm.secret_scan import DIGITS, LOWER, UPPER, secret_spans

ALPHABETS = {
    "small": DIGITS + LOWER,
    "base32": UPPER + "234567",
    "capital hex": DIGITS + UPPER[:6],
    "mixed": DIGITS + LOWER + UPPER,
}
WORDS = "order report customer invoice backup summer north payment image server release data update holiday train market".split()
KEYS = 200


def random_finds(spark, texts):
    """How many texts of each kind have a random token."""
    rows = [(i, kind, text) for i, (kind, text) in enumerate(texts)]
    found = secret_spans(spark.createDataFrame(rows, "doc_id long, kind string, text string"))
    return Counter(r.kind for r in found.collect() if any(s.kind == "random" for s in r.secrets))


@pytest.mark.parametrize("length, least", [(24, 0.75), (32, 0.9), (40, 0.95), (64, 0.95)])
def test_made_up_keys_are_found(spark, length, least):
    rng = random.Random(length)
    keys = [(kind, "see " + "".join(rng.choices(letters, k=length)) + " there") for kind, letters in ALPHABETS.items() for _ in range(KEYS)]
    found = random_finds(spark, keys)
    assert {kind: found[kind] / KEYS for kind in ALPHABETS if found[kind] < least * KEYS} == {}


def test_ordinary_names_are_left_alone(spark):
    rng = random.Random(5)
    name = lambda mark, case: mark.join(case(w) for w in rng.sample(WORDS, 4)) + mark + str(rng.randrange(10000))
    styles = {"plain": ("", str), "snake": ("_", str), "path": ("/", str), "camel": ("", str.capitalize), "capitals": ("_", str.upper)}
    texts = [(kind, name(*style)) for kind, style in styles.items() for _ in range(KEYS)]
    assert sum(random_finds(spark, texts).values()) <= 0.005 * len(texts)
