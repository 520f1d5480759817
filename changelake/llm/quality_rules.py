"""Quality rules for texts: one table of thresholds compiled into one projection.

Every measure is a built-in expression over the text's own words and lines, so
the rules need no shuffle and no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Common words of the supported languages (English, German, French, Spanish).
STOP_WORDS = (
    "the of and to in a is that it for on was with as be by at are this from "
    "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an "
    "le la les de des et en un une du que est pour qui dans par sur au il ne se pas "
    "el los las y del por con para una su al lo como más o pero sus"
).split()

SPACE = r"[ \t-\r]"
SYMBOLS = "[#*$%&|<>]"

#: measure, least and greatest allowed value (None: no bound).  A text without the measure (null) passes.
RULES = (
    ("n_words", 50, None),
    ("repeat_word_ratio", None, 0.5),
    ("mean_word_length", 2.5, 12.0),
    ("symbol_ratio", None, 0.15),
    ("capital_ratio", None, 0.5),
    ("dup_line_ratio", None, 0.5),
    ("stop_words", 2, None),
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column, width: int = 3) -> Column:
    """Number of words inside ``width``-word windows that occur twice or more.

    Windows are compared by their 64-bit hashes.  Only a text with a repeated
    window is sorted; the sorted list shows which windows repeat and where.
    """
    last = F.size(words) - width

    def covered(hashes: Column) -> Column:
        entries = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(e: Column) -> Column:
            same = lambda x, k: F.get(e, k)["h"] == x["h"]
            again = F.filter(e, lambda x, i: F.coalesce(((i > 0) & same(x, i - 1)) | same(x, i + 1), F.lit(False)))
            return F.sort_array(F.transform(again, lambda x: x["i"]))

        step = lambda p: F.transform(p, lambda x, i: F.least(F.lit(width), F.coalesce(F.get(p, i + 1) - x, F.lit(width))))
        return bind(bind(entries, places), lambda p: F.aggregate(step(p), F.lit(0), lambda a, b: a + b))

    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)]))
    check = lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)
    return F.when(last >= 1, bind(hashes, check)).otherwise(0)


def measures(text: Column) -> Column:
    """All measures of a text as one struct."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, f"{SPACE}+"), lambda w: w != "")
    lines = F.transform(F.filter(F.split(text, "\n"), lambda x: F.regexp_like(x, F.lit(r"[^ \t-\r]"))), lambda x: F.xxhash64(x))
    common = F.array(*[F.lit(w) for w in dict.fromkeys(STOP_WORDS)])
    first_lines = lambda x: F.size(x) - F.size(F.array_distinct(x))

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.array_intersect(F.transform(w, F.lower), common)).alias("stop_words"),
        )

    return F.struct(
        bind(words, of_words).alias("w"),
        bind(lines, lambda x: F.struct(F.size(x).alias("n_lines"), first_lines(x).cast("long").alias("n_dup_lines"))).alias("l"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("[A-ZÀ-ÖØ-Þ]")).alias("n_capitals"),
    )


def quality_rules(documents: DataFrame, text: str = "text", rules: tuple = RULES) -> DataFrame:
    """Add the measures, ``failed_rules`` and ``kept`` to each row.

    A text is kept when every rule's measure lies within its bounds.  A null
    or blank text has no words and fails the rule on length.  Input columns
    named like an added one are replaced.
    """
    found = documents.withColumn("_quality", bind(measures(F.col(text)), lambda m: verdict(m, rules)))
    names = found.schema["_quality"].dataType.names
    return found.withColumns({n: F.col("_quality")[n] for n in names}).drop("_quality")


def verdict(m: Column, rules: tuple) -> Column:
    """Measures, ratios, failed rules and ``kept`` as one struct, so that a filter on it costs one evaluation."""
    known = {k: m["w"][k] for k in ("n_words", "word_chars", "n_repeat_words", "stop_words")}
    known |= {"n_symbols": m["n_symbols"], "n_dup_lines": m["l"]["n_dup_lines"]}
    known |= {
        "repeat_word_ratio": F.try_divide(known["n_repeat_words"], known["n_words"]),
        "mean_word_length": F.try_divide(known["word_chars"], known["n_words"]),
        "symbol_ratio": F.try_divide(known["n_symbols"], known["n_words"]),
        "capital_ratio": F.try_divide(m["n_capitals"], known["word_chars"]),
        "dup_line_ratio": F.try_divide(known["n_dup_lines"], m["l"]["n_lines"]),
    }
    checks = []
    for name, least, most in rules:
        outside = F.lit(False)
        if least is not None:
            outside |= known[name] < least
        if most is not None:
            outside |= known[name] > most
        checks.append(F.when(outside, F.lit(name)))
    failed = F.array_compact(F.array(*checks))
    return F.struct(*[c.alias(n) for n, c in known.items()], failed.alias("failed_rules"), (F.size(failed) == 0).alias("kept"))
