"""How the sources of a language differ in their words: an audit of term frequencies.

For every language the terms of enough documents are kept.  A term's count in a
source is its level there.  Indicator columns, one for each source and level, make a
0/1 matrix with a row for every term; the matrix times its transpose gives, for every
two sources, how many terms stand at each pair of levels.  These joint tables are all
that the divergence of two sources needs: each cell is priced once, however many
terms it holds.  The matrix is multiplied in blocks of terms and sources, and all
arithmetic is in whole numbers.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelake.llm.text import encoded, map_batches
from changelake.sources.tables import write_fresh

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000  # frequencies are in parts of this
TERM = re.compile(rb"[a-z\x80-\xff]+")  # letters and all beyond ASCII, in lower-cased UTF-8
HELD_TERMS = 200_000  # different terms that a task counts before it passes them on
TERM_BLOCK = 64  # rows of a matrix product
SOURCE_BLOCK = 32  # sources whose columns are multiplied at once


def count_terms(documents: DataFrame) -> DataFrame:
    """Columns ``lang``, ``source``, ``term``, ``n`` (occurrences) and ``docs`` (documents with the term).

    Null texts, languages and sources count as empty.  Each source also has a row
    with the empty term, so that one without terms is known.
    """

    def run(batches: Iterator[dict]):
        held: dict[tuple, tuple[Counter, Counter]] = {}

        def passed_on():
            for (lang, source), (n, docs) in held.items():
                yield {"lang": [lang] * len(n), "source": [source] * len(n), "term": [t.decode() for t in n],
                       "n": list(n.values()), "docs": [docs[t] for t in n]}
            held.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"], strict=True):
                n, docs = held.setdefault((lang, source), (Counter({b"": 0}), Counter()))
                terms = TERM.findall(encoded(text))
                n.update(terms)
                docs.update(set(terms))
            if sum(len(n) for n, _ in held.values()) > HELD_TERMS:
                yield from passed_on()
        yield from passed_on()

    rows = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    parts = map_batches(rows, run, "lang string, source string, term string, n long, docs long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def frequencies(counts: np.ndarray, wholes: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * (count + 2) / whole), exact in 64 bits for wholes up to 9e13."""
    high, rest = np.divmod((counts + 2) * 100_000, wholes)
    return 1 + high * 10_000 + rest * 10_000 // wholes


def _frequency(count: str, whole: str) -> Column:
    """``frequencies`` of two columns."""
    scaled = f"({count} + 2) * 100000"
    return F.expr(f"1 + {scaled} div {whole} * 10000 + {scaled} % {whole} * 10000 div {whole}")


def _coded(counts: np.ndarray, wholes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Indicator matrix of the counts of terms (rows) in sources, and each column's source and frequency."""
    sources = np.broadcast_to(np.arange(counts.shape[1]), counts.shape)
    order = np.lexsort((counts.ravel(), sources.ravel()))
    pairs = np.stack([sources.ravel()[order], counts.ravel()[order]])
    new = np.concatenate([[True], (pairs[:, 1:] != pairs[:, :-1]).any(0)])
    columns = np.empty(len(order), np.int64)
    columns[order] = np.cumsum(new) - 1
    coded = np.zeros((len(counts), new.sum()), np.float32)
    coded[np.repeat(np.arange(len(counts)), counts.shape[1]), columns] = 1
    source, count = pairs[:, new]
    return coded, source, frequencies(count, wholes[source])


def divergences(counts: np.ndarray, wholes: np.ndarray) -> np.ndarray:
    """Sum over terms of floor((p - q)^2 / (p + q)) for every two sources.

    ``counts`` has a row for every term and a column for every source.
    """
    size = counts.shape[1]
    found = np.zeros((size, size), np.int64)
    counts = counts[np.argsort(counts.sum(1), kind="stable")]  # terms alike in frequency share levels
    for i in range(0, len(counts), TERM_BLOCK):
        parts = [(k, _coded(counts[i : i + TERM_BLOCK, k : k + SOURCE_BLOCK], wholes[k : k + SOURCE_BLOCK]))
                 for k in range(0, size, SOURCE_BLOCK)]
        for row, (left, a, p) in parts:
            for column, (right, b, q) in parts:
                joint = left.T @ right
                x, y = np.nonzero(joint)
                price = (p[x] - q[y]) ** 2 // (p[x] + q[y]) * joint[x, y].astype(np.int64)
                # Sums stay far below 2^53, so that they are exact as floating-point weights too.
                sums = np.bincount((row + a[x]) * size + column + b[y], price, size * size)
                found += sums.astype(np.int64).reshape(size, size)
    return found


def source_divergence(documents: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How far each source of a language is from the others, and by which terms.

    Columns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  Part
    ``pair`` has a row for each other source of the language with their divergence over
    all kept terms (0 if none is kept); part ``term`` has the ``top`` terms that are more
    frequent in the source than in its language.  Terms in fewer than ``least``
    documents of a language are not kept.  A table without rows gives none.

    The sources' sizes travel to every task: they are few next to the report, which
    has a row for every two sources.
    """
    sums = write_fresh(count_terms(documents), "source_terms")
    terms = sums.filter("term <> ''").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    terms = terms.filter(F.col("docs") >= least).drop("docs")
    kept = write_fresh(sums.drop("docs").join(terms, ["lang", "term"]), "source_terms_kept")

    languages = kept.groupBy("lang").agg(F.count_distinct("term").alias("n_terms"), F.sum("n").alias("lang_size"))
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = sums.filter("term = ''").select("lang", "source").join(sizes, ["lang", "source"], "left").join(languages, "lang", "left")
    groups = groups.select(
        "lang", "source", place.alias("place"), F.expr("coalesce(size, 0) + 2 * n_terms").alias("whole"),
        F.expr("lang_size + 2 * n_terms").alias("lang_whole"),
    )
    groups = write_fresh(groups, "source_sizes")

    return _pairs(kept, groups).unionByName(_terms(kept, groups).filter(F.col("rank") <= top))


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def _pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    wholes: dict[str, list] = {}
    for row in groups.filter("whole IS NOT NULL").orderBy("lang", "place").collect():
        wholes.setdefault(row.lang, []).append(row.whole)
    shared = kept.sparkSession.sparkContext.broadcast({k: np.array(v, np.int64) for k, v in wholes.items()})

    def run(batches: Iterator[dict]):
        for batch in batches:
            langs = np.array(batch["lang"], object)
            for lang in set(batch["lang"]):
                rows, sizes = np.flatnonzero(langs == lang), shared.value[lang]
                counts = np.zeros((len(rows), len(sizes)), np.int64)
                for i, row in enumerate(rows):
                    counts[i, batch["places"][row]] = batch["counts"][row]
                found = divergences(counts, sizes)
                a, b = np.nonzero(found)
                yield {"lang": [lang] * len(a), "a": a, "b": b, "value": found[a, b]}

    placed = kept.join(groups.select("lang", "source", "place"), ["lang", "source"])
    rows = placed.groupBy("lang", "term").agg(F.collect_list(F.struct("place", "n")).alias("found"))
    rows = rows.select("lang", F.col("found.place").alias("places"), F.col("found.n").alias("counts"))
    values = map_batches(rows, run, "lang string, a int, b int, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    one, other = groups.select("lang", "source", F.col("place").alias("a")), groups.select("lang", F.col("source").alias("item"), F.col("place").alias("b"))
    pairs = one.join(other, "lang").filter("a <> b").join(values, ["lang", "a", "b"], "left")
    return _ranked(pairs.withColumn("value", F.coalesce("value", F.lit(0))), "pair")


def _terms(kept: DataFrame, groups: DataFrame) -> DataFrame:
    rows = kept.filter("n > 0").join(groups, ["lang", "source"])
    rows = rows.select("lang", "source", F.col("term").alias("item"), _frequency("n", "whole").alias("p"), _frequency("lang_n", "lang_whole").alias("q"))
    return _ranked(rows.filter("p > q").withColumn("value", F.expr("(p - q) * (p - q) div (p + q)")), "term")
