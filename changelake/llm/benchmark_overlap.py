"""Benchmark passages inside texts, found by one Aho-Corasick automaton.

Test items and texts are normalised alike: words of ASCII letters, digits and
other scripts, in lower case, with single spaces between.  Each text is scanned
once for all windows of all items; hits are mapped back to places in the text
as it was written.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.text import encoded, map_batches
from changelake.sources.tables import write_fresh

WINDOW = 10
BLOCK_BYTES = 300_000  # item text that one automaton holds; its windows take about 400 times as much memory

_SPACED = bytes(b if 48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def _words(text: str | None) -> list[bytes]:
    return encoded(text).translate(_SPACED).split()


def item_windows(items: list[tuple[str, str]], width: int) -> dict[str, set[str]]:
    """Each window of ``width`` consecutive words (a shorter item is one window) with its items' ids."""
    windows: dict[str, set[str]] = {}
    for item, text in items:
        words = _words(text)
        for i in range(max(1, len(words) - width + 1) if words else 0):
            windows.setdefault((b" " + b" ".join(words[i : i + width]) + b" ").decode("latin-1"), set()).add(item)
    return windows


def _covered(hits: list[tuple[int, int]]) -> list[list[int]]:
    """Merge word ranges that touch or overlap."""
    merged: list[list[int]] = []
    for start, end in sorted(hits):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _places(text: str, ranges: list[list[int]]) -> list[tuple[int, int]]:
    """Code point ranges in the text for ranges of its words."""
    data = text.encode("utf-8", "replace")
    codes = np.frombuffer(data, np.uint8)
    solid = np.frombuffer(data.translate(_SPACED), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate(([False], solid, [False])).astype(np.int8)))
    points = np.concatenate(([0], np.cumsum((codes & 0xC0) != 0x80)))  # continuation bytes start no code point
    return [(int(points[edges[2 * a]]), int(points[edges[2 * b - 1]])) for a, b in ranges]


def _automaton(items: list[tuple[str, str]], width: int) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for window, owners in item_windows(items, width).items():
        automaton.add_word(window, (len(window), window.count(" ") - 1, owners))
    automaton.make_automaton()
    return automaton


def _search(automaton: ahocorasick.Automaton, texts: list[str | None]) -> dict[str, list]:
    """Number of words of each text, its hit word and code point ranges, and the items found."""
    out = {"n_words": [], "ranges": [], "spans": [], "items": []}
    for text in texts:
        words = _words(text)
        line = (b" " + b" ".join(words) + b" ").decode("latin-1")
        hits, found = [], set()
        if len(automaton):
            for end, (size, count, owners) in automaton.iter(line):
                hits.append((end + 1 - size, count))
                found |= owners
        if hits:  # a word's number is the count of spaces before it
            spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
            first = np.searchsorted(spaces, [start for start, _ in hits]).tolist()
            hits = _covered([(k, k + count) for k, (_, count) in zip(first, hits, strict=True)])
        out["n_words"].append(len(words))
        out["ranges"].append([{"start": a, "end": b} for a, b in hits])
        out["spans"].append([{"start": a, "end": b} for a, b in _places(text, hits)] if hits else [])
        out["items"].append(sorted(found))
    return out


SPAN = "array<struct<start:long,end:long>>"
FOUND = f"n_words long, ranges {SPAN}, spans {SPAN}, items array<string>"


def _scan(documents: DataFrame, items: list[tuple[str, str]], width: int) -> DataFrame:
    """Search all items in each text, with one automaton a task."""
    shared = documents.sparkSession.sparkContext.broadcast(items)

    def run(batches):
        automaton = _automaton(shared.value, width)
        for batch in batches:
            yield {"doc_id": batch["id"]} | _search(automaton, batch["text"])

    return map_batches(documents, run, f"doc_id long, {FOUND}")


def _scan_blocks(documents: DataFrame, items: DataFrame, blocks: int, width: int) -> DataFrame:
    """Search each block of items in each text; a task reads a block's items before its share of the texts.

    Rows are numbered in a written table, and the hits of all blocks are merged by that number.
    """
    rows = write_fresh(documents.withColumn("row", F.monotonically_increasing_id()), "benchmark_overlap")
    shares = rows.rdd.getNumPartitions()
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks)).cast("int").alias("block")
    items = items.select(block, every(shares).alias("share"), F.lit(None).cast("long").alias("row"), "item", "text")
    share = F.pmod(F.col("row"), F.lit(shares)).cast("int").alias("share")
    texts = rows.select(every(blocks).alias("block"), share, "row", F.lit(None).cast("string").alias("item"), "text")
    dealt = items.union(texts).repartition(blocks * shares, "block", "share").sortWithinPartitions("block", "share", F.col("row").asc_nulls_first())

    def run(batches):
        place, held, automaton = None, [], None
        for batch in batches:
            found = {"row": [], "text": []}
            out = {"row": []} | {k: [] for k in ("n_words", "ranges", "spans", "items")}

            def search():
                for k, values in _search(automaton, found["text"]).items():
                    out[k] += values
                out["row"] += found["row"]
                found["row"], found["text"] = [], []

            for *here, row, item, text in zip(*[batch[k] for k in ("block", "share", "row", "item", "text")], strict=True):
                if here != place:
                    if found["row"]:
                        search()
                    place, held, automaton = here, [], None
                if item is not None:
                    held.append((item, text))
                    continue
                if automaton is None:
                    automaton = _automaton(held, width)
                found["row"].append(row)
                found["text"].append(text)
            if found["row"]:
                search()
            yield out

    found = map_batches(dealt, run, f"row long, {FOUND}").groupBy("row").agg(
        F.max("n_words").alias("n_words"),
        F.flatten(F.collect_list("ranges")).alias("ranges"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )

    def place(batches):
        for batch in batches:
            ranges = [_covered([(r["start"], r["end"]) for r in found]) for found in batch["ranges"]]
            spans = [_places(t, r) if r else [] for t, r in zip(batch["text"], ranges, strict=True)]
            pairs = lambda column: [[{"start": a, "end": b} for a, b in x] for x in column]
            yield {"doc_id": batch["id"], "n_words": batch["n_words"], "ranges": pairs(ranges), "spans": pairs(spans), "items": batch["items"]}

    return map_batches(rows.join(found, "row").select("id", "text", "n_words", "ranges", "items"), place, f"doc_id long, {FOUND}")


def benchmark_overlap(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id", width: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find windows of ``width`` consecutive benchmark words in texts.

    Returns a row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words inside
    any found window), ``items`` (sorted ids of items with found windows) and
    ``spans`` (the hit passages as code point ranges of the text).  Null or
    empty texts and items have no words.  An item without an id counts as ''.
    A benchmark of more than ``block_bytes`` is dealt into blocks of about that
    size, each searched in every text.
    """
    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size <= block_bytes:
        found = _scan(rows, [tuple(r) for r in items.collect()], width)
    else:
        found = _scan_blocks(rows, items, -(-size // block_bytes), width)
    hit = F.aggregate("ranges", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), "items", "spans")
