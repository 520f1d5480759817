"""Secrets in texts: known key formats, and other tokens that look random.

Known formats are found by patterns.  Any other long token is measured against
its inferred alphabet: how evenly it uses the symbols (chi-squared), how often
it changes between letter cases, digits and signs and between the alphabet's
halves (runs), and whether neighbours are related (serial correlation).
Everything is built-in Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.llm.quality_rules import bind

#: kind, pattern, group that must be long enough, its least length.  Kinds sort in this order.
FORMATS = (
    (
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)

CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: pattern of an encoding, its alphabet in order, the chance that two letters of ordinary words in it are equal, and
#: the chance that neighbours in ordinary names are of two kinds (digit, small letter, capital, sign)
ENCODINGS = (
    (r"^[0-9a-f]+$", DIGITS + LOWER[:6], 0.20, 0.10),
    (r"^[0-9A-F]+$", DIGITS + UPPER[:6], 0.20, 0.10),
    (r"^[A-Z2-7]+$", UPPER + "234567", 0.065, 0.05),
    (r"^[0-9a-z]+$", DIGITS + LOWER, 0.065, 0.10),
    (r"^[0-9A-Z]+$", DIGITS + UPPER, 0.065, 0.10),
    (r".", UPPER + LOWER + DIGITS + "+/-_", 0.06, 0.25),
)
#: the places in a token where the kind of character changes
CHANGE = r"(?<=[0-9])(?=[^0-9])|(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[^0-9A-Za-z])(?=[0-9A-Za-z])"


def pattern_spans(text: Column, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Leftmost non-overlapping matches as ``start``, ``end`` (code points, end exclusive) and ``match``.

    Matches whose ``group`` is shorter than ``least`` are dropped afterwards, so
    they still cover their text.  Starts add up the lengths of matches and gaps.
    """

    def placed(found: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,match:string>>").alias("spans"))

        def step(gaps: Column):
            def add(state: Column, i: Column) -> Column:
                here = state["at"] + F.length(F.get(gaps, i))
                end = here + F.length(F.get(found, i))
                span = F.struct(here.alias("start"), end.alias("end"), F.get(found, i).alias("match"))
                return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

            return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), start, add, lambda s: s["spans"])

        empty = F.array().cast("array<struct<start:int,end:int,match:string>>")
        return F.when(F.size(found) > 0, bind(F.split(text, pattern, -1), step)).otherwise(empty)

    spans = bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)
    if group:
        return F.filter(spans, lambda s: F.length(F.regexp_extract(s["match"], pattern, group)) >= least)
    return spans


def _below(z: Column) -> Column:
    """Probability that a standard normal value is below ``z`` (logistic approximation)."""
    z = F.greatest(F.least(z, F.lit(8.0)), F.lit(-8.0))
    return 1 / (1 + F.exp(-1.5976 * z - 0.07056 * z * z * z))


def randomness(token: Column) -> Column:
    """``random`` and ``p`` of a token.

    ``random``: neither runs nor serial correlation speak against independent
    symbols (two-sided, 1 in 1000 each).  ``p``: the chance that an ordinary name of
    this length uses the alphabet as evenly and changes its kind of character as often,
    both taken together with equal weight; longer tokens reach smaller values.
    """
    kinds = F.size(F.regexp_extract_all(token, F.lit(CHANGE), F.lit(0)))

    def battery(alphabet: str, coincidence: float, change: float) -> Column:
        size = len(alphabet)

        def tests(values: Column) -> Column:
            n = F.size(values).cast("double")
            square = F.aggregate(
                F.sequence(F.lit(1), F.lit(size)), F.lit(0.0),
                lambda a, k: a + F.pow(F.size(F.filter(values, lambda v: v == k)).cast("double"), F.lit(2.0)),
            )
            chi = square * size / n - n
            free, excess = size - 1, n * (size * coincidence - 1)
            even = (chi - (free + excess)) / F.sqrt(2 * (free + 2 * excess))
            mixed = (kinds - (n - 1) * change) / F.sqrt((n - 1) * change * (1 - change))
            steps = F.sequence(F.lit(0), F.size(values) - 2)
            high = lambda i: F.get(values, i) > size // 2
            total = lambda f: F.aggregate(steps, F.lit(0.0), lambda a, i: a + f(i))
            changes = total(lambda i: F.when(high(i) != high(i + 1), 1.0).otherwise(0.0))
            runs = (changes - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
            middle, spread = (size + 1) / 2, (size * size - 1) / 12
            related = total(lambda i: (F.get(values, i) - middle) * (F.get(values, i + 1) - middle)) / (spread * F.sqrt(n - 1))
            return F.struct((F.greatest(F.abs(runs), F.abs(related)) < 3.29).alias("random"), _below((even - mixed) / math.sqrt(2)).alias("p"))

        return bind(F.transform(F.split(token, "(?!^)"), lambda c: F.instr(F.lit(alphabet), c)), tests)

    found = None
    for pattern, alphabet, coincidence, change in reversed(ENCODINGS):
        tests = battery(alphabet, coincidence, change)
        found = tests if found is None else F.when(F.regexp_like(token, F.lit(pattern)), tests).otherwise(found)
    return found


def random_spans(text: Column, rate: float) -> Column:
    """Tokens that look random, with false discoveries held to ``rate`` among a text's tokens.

    The smallest p values are accepted up to the last one below its rank's share of ``rate``.
    """
    mixed = lambda s: F.regexp_like(s["match"], F.lit("[0-9]")) & F.regexp_like(s["match"], F.lit("[A-Za-z]"))

    def discoveries(spans: Column) -> Column:
        values = F.array_sort(F.transform(spans, lambda s: s["t"]["p"]))
        share = lambda p, i: p <= rate * (i + 1) / F.size(spans)
        cut = bind(values, lambda v: F.array_max(F.filter(v, share)))
        return bind(cut, lambda c: F.filter(spans, lambda s: s["t"]["random"] & (s["t"]["p"] <= c)))

    def tested(spans: Column) -> Column:
        scored = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), randomness(s["match"]).alias("t")))
        return F.when(F.size(spans) > 0, F.transform(bind(scored, discoveries), lambda s: F.struct(s["start"], s["end"])))

    none = F.array().cast("array<struct<start:int,end:int>>")
    return F.coalesce(bind(F.filter(pattern_spans(text, CANDIDATE), mixed), tested), none)


def secret_spans(documents: DataFrame, text: str = "text", rate: float = 0.001) -> DataFrame:
    """Add ``secrets`` to each row: an array of ``start``, ``rank``, ``end`` and ``kind``, in order.

    Kinds are those of ``FORMATS`` and ``random``; a random token that overlaps a known
    format is not repeated.  Positions are code points, the end exclusive.  A null
    text has none.  An input column named ``secrets`` is replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))

    def labelled(spans: Column, rank: int, kind: str) -> Column:
        return F.transform(
            spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"))
        )

    known = F.concat(*[labelled(pattern_spans(content, p, g, n), i, kind) for i, (kind, p, g, n) in enumerate(FORMATS)])

    def joined(base: Column) -> Column:
        apart = lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
        return F.array_sort(F.concat(base, F.filter(labelled(random_spans(content, rate), len(FORMATS), "random"), apart)))

    return documents.withColumn("secrets", bind(known, joined))
