"""Lines that recur across documents, recognised by their templates.

Lines are parsed as log messages are: words that hold digits are variable
fields, and a line descends a tree of fixed depth by its number of words and its
leading words.  Within a leaf, a word that several lines share at its place is
part of their template and any other is a variable field.  A template that
recurs in several documents is kept where it comes first and dropped elsewhere.
A line that recurs exactly is a template of its own, whatever fields it holds.
"""

from __future__ import annotations

import re
import zlib
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from changelake.llm.text import map_batches
from changelake.sources.tables import write_fresh

FIELD = "<*>"
_DIGIT = re.compile("[0-9]")


def parse_lines(documents: DataFrame, text: str, key: str, depth: int, least_words: int) -> DataFrame:
    """One row for each distinct line of a document that has words: a hash of it, its leaf and its masked words.

    Lines of fewer than ``least_words`` words have no leaf and no masked words.
    """

    def run(batches):
        for batch in batches:
            out = {"doc_id": [], "leaf": [], "line": [], "masked": [], "exact": []}
            for i, content in zip(batch["id"], batch["text"], strict=True):
                places: dict[str, int] = {}
                for place, raw in enumerate((content or "").split("\n")):
                    places.setdefault(raw, place)
                for raw, place in places.items():
                    words = raw.split()
                    if not words:
                        continue
                    out["doc_id"].append(i)
                    out["line"].append(place)
                    out["exact"].append(int.from_bytes(blake2b(raw.encode(), digest_size=8).digest(), "big", signed=True))
                    if len(words) < least_words:
                        out["leaf"].append(None)
                        out["masked"].append(None)
                        continue
                    if _DIGIT.search(raw):
                        words = [FIELD if _DIGIT.search(w) else w for w in words]
                    out["leaf"].append(len(words) << 32 | zlib.crc32(" ".join(words[:depth]).encode()))
                    out["masked"].append(" ".join(words))
            yield out

    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return map_batches(rows, run, "doc_id long, leaf long, line int, masked string, exact long")


def equal_lines(lines: DataFrame, least_documents: int, least_short: int) -> DataFrame:
    """The lines that recur exactly: ``doc_id``, ``line``, ``template`` and ``first``, as for ``recurring_lines``."""
    places = lines.groupBy("exact", "doc_id").agg(F.max(F.col("leaf").isNull()).alias("short"))
    recurring = places.groupBy("exact").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"), F.max("short").alias("short"))
    recurring = recurring.filter(F.col("n") >= F.when(F.col("short"), least_short).otherwise(least_documents))
    return lines.join(recurring.select("exact", "first"), "exact").select("doc_id", "line", F.col("exact").alias("template"), "first")


def recurring_lines(lines: DataFrame, least_documents: int, fixed_share: float) -> DataFrame:
    """The lines of recurring templates: ``doc_id``, ``line``, ``template`` and ``first``, the smallest id that has it.

    Lines, words at their places and templates are told apart by 64-bit hashes; a
    template's hash combines those of its fixed words.
    """
    shared = lines.filter("leaf IS NOT NULL").groupBy("leaf").agg(F.min("doc_id").alias("x"), F.max("doc_id").alias("y")).filter("x < y").select("leaf")
    seen = lines.join(shared, "leaf").select("doc_id", "line", "leaf", "masked")
    seen = write_fresh(seen, "line_templates")
    kinds = seen.groupBy("leaf", "masked").agg(F.count("*").alias("n"))
    place = F.posexplode(F.split("masked", " ")).alias("place", "word")
    words = kinds.select("leaf", F.xxhash64("masked").alias("kind"), "n", place)
    words = words.select("leaf", "kind", "n", (F.col("word") == FIELD).alias("field"), F.xxhash64("leaf", "place", "word").alias("entry"))
    support = words.filter("NOT field").groupBy("entry").agg(F.sum("n").alias("support")).filter(F.col("support") >= least_documents)
    marked = words.select("leaf", "kind", "entry").join(support, "entry", "left")
    fixed = F.col("support").isNotNull()
    parsed = marked.groupBy("leaf", "kind").agg(
        F.bit_xor(F.when(fixed, F.col("entry"))).alias("template"), F.avg(fixed.cast("double")).alias("fixed")
    )
    parsed = parsed.filter(F.col("fixed") >= fixed_share).select("leaf", "kind", "template")
    seen = seen.select("doc_id", "line", "leaf", F.xxhash64("masked").alias("kind"))
    matched = write_fresh(seen.join(parsed, ["leaf", "kind"]).drop("kind"), "line_templates")
    places = matched.groupBy("leaf", "template", "doc_id").agg(F.lit(1).alias("one"))
    recurring = places.groupBy("leaf", "template").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    recurring = recurring.filter(F.col("n") >= least_documents).drop("n")
    return matched.join(recurring, ["leaf", "template"]).select("doc_id", "line", "template", "first")


def drop_recurring_lines(
    documents: DataFrame, text: str = "text", key: str = "doc_id",
    depth: int = 4, least_words: int = 8, least_documents: int = 2, fixed_share: float = 0.8,
    least_short: int = 3,
) -> DataFrame:
    """Remove lines whose template came first in a document with a smaller id.

    Returns every row of ``documents`` with ``text`` changed, and ``n_dropped``, the number of
    lines removed from it.  A template needs ``least_documents`` documents and at
    least ``fixed_share`` of its words fixed, unless the line recurs exactly.  Lines of fewer
    than ``least_words`` words must recur exactly, in ``least_short`` documents.  Lines without
    words, null and empty texts and rows without an id stay.  Rows under
    one id count as one document.  An input column named ``n_dropped`` is replaced.
    """
    lines = write_fresh(parse_lines(documents.filter(F.col(key).isNotNull()), text, key, depth, least_words), "line_templates")
    found = recurring_lines(lines, least_documents, fixed_share).union(equal_lines(lines, least_documents, least_short))
    later = found.filter("doc_id > first")
    own, gone, left = (unused(name, documents.columns) for name in ("id", "gone", "left"))
    places = later.groupBy(F.col("doc_id").alias(own)).agg(F.collect_set("line").alias(gone))
    found = documents.drop("n_dropped").join(places, F.col(key).cast("long") == F.col(own), "left")
    count = lambda c: F.length(c) - F.length(F.replace(c, F.lit("\n"), F.lit("")))
    dropped = F.when(F.col(gone).isNull(), 0).when(F.col(left) == "", count(F.col(text)) + 1)
    found = found.withColumn(left, F.when(F.col(gone).isNull(), F.col(text)).otherwise(without_lines(text, gone)))
    found = found.withColumn("n_dropped", dropped.otherwise(count(F.col(text)) - count(F.col(left))))
    return found.withColumn(text, F.col(left)).drop(own, gone, left)


def unused(name: str, columns: list[str]) -> str:
    """``name``, with as many underscores before it as it takes to differ from all ``columns``."""
    taken = {c.lower() for c in columns}
    while name in taken:
        name = f"_{name}"
    return name


@F.pandas_udf(StringType())
def without_lines(texts: pd.Series, gone: pd.Series) -> pd.Series:
    """Drop the lines at the given places, and all equal ones, from each text."""
    out = []
    for text, places in zip(texts, gone, strict=True):
        if text is not None and places is not None:
            lines = text.split("\n")
            drop = {lines[i] for i in places}
            text = "\n".join(x for x in lines if x not in drop)
        out.append(text)
    return pd.Series(out, dtype=object)
