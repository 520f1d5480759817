"""Near-duplicate texts from bottom-k sketches of their word shingles.

One hash function orders all shingles; a text's sketch is its smallest values.
Texts that retain a common value meet in that value's inverted list.  Lists are
kept in the order of the values that follow, which puts similar texts side by
side, so a text is first compared with its neighbours, and a very long list is
spread over many tasks.  Neighbours whose sampled bits differ too much are passed
over at once; pairs that meet repeatedly are filtered by the similarity estimated
from the union of their sketches, and the rest is confirmed on the full shingle sets.

Lists longer than a neighbourhood are then compared in full, block against block,
but only across the groups found so far, and not in the lists that are the longest
of a text: similar texts share so many values that they also meet in shorter ones.  Groups with texts
that may be alike are gathered, and every two of their texts from different groups are
compared on their full sets.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelake.llm.components import connected_components
from changelake.llm.text import encoded, map_batches, shingles, word_hashes
from changelake.sources.tables import write_fresh

SKETCH = 64  # retained values a text
LISTS = 32  # inverted lists that a text enters: those of its smallest values
NEIGHBOURS = 16  # texts on either side that it is first compared with in a list
NEAREST = 4  # of them in longer lists, whose other texts are compared across groups
BLOCK = 1024  # texts of a long list that meet another such block in one task
MARGIN = 0.2  # about four standard errors of the estimate at the threshold
BITS = 128  # sampled from the whole set of a text


def sampled_bits(found: np.ndarray) -> np.ndarray:
    """One bit of the smallest value in each of ``BITS`` bins, as two integers.

    Two sets agree in a bit with a chance of at least (1 + similarity) / 2.
    """
    bits = np.zeros(BITS, np.uint8)
    falling = found[::-1]  # so that a bin's smallest value is written last
    bits[(falling % np.uint64(BITS)).astype(np.intp)] = (falling >> np.uint64(8)) & np.uint64(1)
    return np.packbits(bits).view(np.int64)


def most_differing(both: np.ndarray, percent: int) -> np.ndarray:
    """Sampled bits that differ between sets of this similarity: the mean and four standard errors.

    ``both`` is the sum of the two sizes, which tells how many bins have a value.
    """
    filled = BITS * -np.expm1(-both / (1 + percent / 100) / BITS)
    mean = filled * (1 - percent / 100) / 2
    return mean + 4 * mean**0.5


def sketch_texts(documents: DataFrame, text: str = "text", key: str = "doc_id", width: int = 5) -> DataFrame:
    """Per row ``doc_id``, ``n_shingles``, a digest of the shingle set, its smallest values and its sampled bits."""

    def run(batches):
        for batch in batches:
            out = {"doc_id": batch["id"], "n_shingles": [], "digest": [], "sketch": [], "bits": []}
            for _, words in word_hashes([encoded(t) for t in batch["text"]]):
                found = shingles(words, width)
                out["n_shingles"].append(len(found))
                out["digest"].append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                out["sketch"].append(found[:SKETCH].view(np.int64))
                out["bits"].append(sampled_bits(found))
            yield out

    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return map_batches(rows, run, "doc_id long, n_shingles long, digest binary, sketch array<long>, bits array<long>")


def list_neighbours(sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of different texts that are neighbours in two inverted lists or more; ``place`` is null.

    Pairs are left out whose sizes or sampled bits speak against ``percent`` similarity.
    Other rows name a list in ``place`` and a text of it in ``a`` and ``b``, for all texts of
    each list that was not compared in full: longer ones, and those that two tasks may share.
    """
    half = np.uint64(32)

    def enter(batches):
        for batch in batches:
            rows, lengths = [], []
            for sketch in batch["sketch"]:
                values = np.array([*sketch[: LISTS + 2], 0, 0], np.int64)
                lengths.append(min(LISTS, len(sketch)))
                rows.append(np.lib.stride_tricks.sliding_window_view(values, 3)[: lengths[-1]])
            if rows:
                v, second, third = np.concatenate(rows).T
                after = (second.view(np.uint64) >> half << half) | (third.view(np.uint64) >> half)
                whole = [batch["doc_id"], batch["n_shingles"], *np.array(batch["bits"], np.int64).T]
                yield {"v": v, "after": after.view(np.int64)} | {i: np.repeat(x, lengths) for i, x in enumerate(whole)}

    def meet(batches):
        last, edge = np.empty((5, 0), np.int64), None
        for batch in batches:
            old = last.shape[1]
            here = np.concatenate([last, np.array([batch[k] for k in ("v", "id", "n", "p", "q")], np.int64)], axis=1)
            if not here.shape[1]:
                continue
            edge = here[0, 0] if edge is None else edge
            sizes = np.diff(np.flatnonzero(np.concatenate(([True], here[0, 1:] != here[0, :-1], [True]))))
            partly = (np.repeat(sizes, sizes) > NEIGHBOURS + 1) | (here[0] == edge)
            yield {"a": here[1, partly], "b": here[1, partly], "place": here[0, partly]}
            pairs = []
            for step in range(1, min(NEIGHBOURS, here.shape[1] - 1) + 1):
                skip = max(0, old - step)  # pairs within the rows held back were made before
                one, two = here[:, skip:-step], here[:, skip + step :]
                (a, m), (b, n) = one[1:3], two[1:3]
                near = (one[0] == two[0]) & (100 * np.minimum(m, n) >= percent * np.maximum(m, n)) & (a != b)
                if step > NEAREST:
                    near &= ~partly[skip:-step]
                one, two = one[:, near], two[:, near]
                like = np.bitwise_count((one[3:] ^ two[3:]).view(np.uint64)).sum(axis=0) <= most_differing(one[2] + two[2], percent)
                pairs.append(np.sort([one[1, like], two[1, like]], axis=0))
            last = here[:, -NEIGHBOURS - 1 :]
            if pairs:
                found = np.concatenate(pairs, axis=1)
                yield {"a": found[0], "b": found[1], "place": pa.nulls(found.shape[1], pa.int64())}
        rest = last[:, last[0] == last[0, -1:]]
        yield {"a": rest[1], "b": rest[1], "place": rest[0]}

    entries = map_batches(sketches, enter, "v long, after long, id long, n long, p long, q long")
    order = ["v", "after", "id"]
    entries = entries.repartitionByRange(*order).sortWithinPartitions(*order).select("v", "id", "n", "p", "q")
    met = map_batches(entries, meet, "a long, b long, place long").groupBy("a", "b", "place").agg(F.count("*").alias("times"))
    return met.filter("times > 1 OR place IS NOT NULL").drop("times")


def estimates(first: list[list[int]], second: list[list[int]]) -> np.ndarray:
    """Similarity of each two sets, from the smallest values of their sketches' union."""
    filler = np.iinfo(np.uint64).max
    both = np.full((len(first), 2 * SKETCH), filler)
    for row, a, b in zip(both, first, second, strict=True):
        row[: len(a)] = np.asarray(a, np.int64).view(np.uint64)
        row[SKETCH : SKETCH + len(b)] = np.asarray(b, np.int64).view(np.uint64)
    both.sort(axis=1)
    again = np.zeros(both.shape, bool)
    again[:, 1:] = both[:, 1:] == both[:, :-1]
    real = both != filler
    full = np.array([max(len(a), len(b)) >= SKETCH for a, b in zip(first, second, strict=True)], bool)
    used = real & ((np.cumsum(~again, axis=1) <= SKETCH) | ~full[:, None])
    return (again & used).sum(1) / np.maximum(1, (~again & used).sum(1))


def texts_of(documents: DataFrame, ids: DataFrame, text: str, key: str) -> DataFrame:
    """``doc_id`` and ``text`` of the rows whose id is among ``ids`` (``doc_id``), and of a few others.

    Hashed ids are marked in bitmaps, about 16 bits an id, so that most other texts need not be shuffled.
    """
    page = 32768  # bits of one bitmap
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(page * (1 + 16 * ids.count() // page))).alias("spot")
    number = F.expr(f"spot div {page}").alias("page")
    marks = ids.select(spot).groupBy(number).agg(F.bitmap_construct_agg(F.expr(f"spot % {page}")).alias("marks"))
    texts = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).filter("text IS NOT NULL")
    texts = texts.select("*", spot).select("*", number).join(F.broadcast(marks), "page")
    byte = f"CAST(conv(hex(substring(marks, CAST(spot % {page} div 8 AS INT) + 1, 1)), 16, 10) AS INT)"
    return texts.filter(f"getbit({byte}, CAST(spot % 8 AS INT)) = 1").select("doc_id", "text")


def link_texts(
    documents: DataFrame, sketches: DataFrame, pairs: DataFrame, text: str, key: str, width: int, percent: int
) -> DataFrame:
    """Those ``pairs`` ``a``-``b`` that are confirmed links; one row of ``sketches`` a shingle set."""

    def likely(batches):
        for batch in batches:
            keep = estimates(batch["p"], batch["q"]) >= percent / 100 - MARGIN
            yield {k: [x for x, good in zip(batch[k], keep, strict=True) if good] for k in ("a", "b")}

    def confirm(batches):
        for batch in batches:
            sets = [[shingles(w, width) for _, w in word_hashes([encoded(t) for t in batch[k]])] for k in ("s", "t")]
            both = [len(np.intersect1d(p, q, assume_unique=True)) for p, q in zip(*sets, strict=True)]
            keep = [100 * n >= percent * (len(p) + len(q) - n) for n, p, q in zip(both, *sets, strict=True)]
            yield {k: [x for x, good in zip(batch[k], keep, strict=True) if good] for k in ("a", "b")}

    def side(frame, name, column, value):
        return frame.select(F.col("doc_id").alias(name), F.col(column).alias(value))

    pairs = pairs.join(side(sketches, "a", "sketch", "p"), "a").join(side(sketches, "b", "sketch", "q"), "b")
    pairs = write_fresh(map_batches(pairs.select("a", "b", "p", "q"), likely, "a long, b long"), "near_duplicates")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    texts = write_fresh(texts_of(documents, ids, text, key), "near_duplicates")
    pairs = pairs.join(side(texts, "a", "text", "s"), "a").join(side(texts, "b", "text", "t"), "b")
    return map_batches(pairs.select("a", "b", "s", "t"), confirm, "a long, b long")


def block_pairs(rows: DataFrame) -> DataFrame:
    """Rows of ``place``, ``id`` and ``component``, once for each two blocks ``low`` and ``high`` that their block is in.

    Only blocks of one place meet.  A component larger than a block has blocks of its own,
    which do not meet each other, and a place with a single component has none.
    """
    kinds = rows.groupBy("place", "component").agg(F.count("*").alias("size"))
    large = F.col("size") > BLOCK
    places = kinds.groupBy("place").agg(F.sum(F.when(~large, F.col("size"))).alias("rest"), F.count("*").alias("kinds"))
    parts = F.ceil(F.when(large, F.col("size")).otherwise(F.col("rest")) / BLOCK).alias("parts")
    kinds = kinds.join(places.filter("kinds > 1"), "place")
    kinds = kinds.select("place", "component", F.when(large, F.col("component")).alias("home"), parts)
    block = lambda part: F.xxhash64("home", part).alias("block")
    part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    blocks = kinds.select("place", "home", "parts").distinct().select("place", "home", part).select("place", "home", block("part"))
    others = blocks.select("place", F.col("home").alias("other_home"), F.col("block").alias("other"))
    pairs = blocks.join(others, "place").filter("home IS NULL OR other_home IS NULL OR home <> other_home")
    pairs = pairs.select("place", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    dealt = rows.join(kinds, ["place", "component"]).withColumn("block", block(F.expr("pmod(xxhash64(id), parts)")))
    return dealt.drop("home", "parts").join(pairs, ["place", "block"]).drop("block")


def joining_links(ids: np.ndarray, components: np.ndarray, alike) -> pd.DataFrame:
    """Links ``a``-``b`` that join all components with texts alike; ``alike(i, others)`` tells which others are like ``i``."""
    components, links = components.copy(), []
    for i in range(len(ids) - 1):
        others = i + 1 + np.flatnonzero(components[i + 1 :] != components[i])
        if len(others):
            others = others[alike(i, others)]
            joined, first = np.unique(components[others], return_index=True)
            links += [(ids[i], ids[k]) for k in others[first]]
            if len(joined):
                components[np.isin(components, joined)] = components[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)


def likeness(n: np.ndarray, bits: np.ndarray, percent: int):
    """Whether sizes and sampled bits allow two texts to be ``percent`` similar."""

    def alike(i: int, others: np.ndarray) -> np.ndarray:
        sized = 100 * np.minimum(n[i], n[others]) >= percent * np.maximum(n[i], n[others])
        return sized & (np.bitwise_count((bits[i] ^ bits[others]).view(np.uint64)).sum(axis=1) <= most_differing(n[i] + n[others], percent))

    return alike


def link_groups(
    documents: DataFrame, sketches: DataFrame, lists: DataFrame, groups: DataFrame, text: str, key: str, width: int, percent: int
) -> DataFrame | None:
    """Confirmed links between texts of different ``groups`` that share one of ``lists`` (``place``, ``id``).

    A text leaves out its longest lists, a quarter of all that it is in.  Two texts that share ten of 32
    lists still share two that both keep, and similar ones share about 24.  None if no texts can be alike.
    """

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        possible = likeness(rows["n"].to_numpy(), rows[["p", "q"]].to_numpy(), percent)
        components = rows["component"].to_numpy()
        return joining_links(components, components, possible)

    def confirm(rows: pd.DataFrame) -> pd.DataFrame:
        sets = {i: shingles(words, width) for i, words in word_hashes([encoded(t) for t in rows["text"]])}
        order = sorted(sets, key=lambda i: len(sets[i]))  # a text that others contain comes early and joins them
        rows, sets = rows.iloc[order], [sets[i] for i in order]
        sizes = np.array([len(x) for x in sets])
        possible = likeness(sizes, np.array([sampled_bits(x) for x in sets]), percent)
        starts = np.cumsum(sizes) - sizes
        values, codes = np.unique(np.concatenate(sets), return_inverse=True)
        here = np.zeros(len(values), bool)

        def alike(i: int, others: np.ndarray) -> np.ndarray:
            good = possible(i, others)
            own = codes[starts[i] : starts[i] + sizes[i]]
            here[own] = True
            both = np.array([np.count_nonzero(here[codes[starts[k] : starts[k] + sizes[k]]]) for k in others[good]], np.int64)
            here[own] = False
            good[good] = 100 * both >= percent * (sizes[i] + sizes[others[good]] - both)
            return good

        return joining_links(rows["id"].to_numpy(), rows["component"].to_numpy(), alike)

    component = F.coalesce("component", "id").alias("component")
    grouped = sketches.withColumnRenamed("doc_id", "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
    whole = [F.col("n_shingles").alias("n"), F.col("bits")[0].alias("p"), F.col("bits")[1].alias("q")]
    sizes = lists.groupBy("place").agg(F.count("*").alias("length"))
    longest = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("length"), "place"))
    rows = lists.join(sizes, "place").join(grouped.select("id", *whole, component), "id").withColumn("longest", longest)
    rows = rows.filter(f"length <= {NEIGHBOURS + 1} OR longest > least(n, {LISTS}) div 4").drop("length", "longest")
    rows = write_fresh(rows, "near_duplicates")
    near = block_pairs(rows).groupBy("place", "low", "high").applyInPandas(meet, "a long, b long")
    near = write_fresh(near.distinct(), "near_duplicates")
    if near.isEmpty():
        return None
    gathered = connected_components(near).select(F.col("node").alias("component"), F.col("component").alias("place"))
    gathered = gathered.union(gathered.select("place", "place")).distinct()  # a smallest node is not among the nodes
    rows = write_fresh(grouped.select("id", component).distinct().join(gathered, "component"), "near_duplicates")
    texts = texts_of(documents, rows.select(F.col("id").alias("doc_id")), text, key).withColumnRenamed("doc_id", "id")
    pairs = block_pairs(rows).join(texts, "id")
    return pairs.groupBy("place", "low", "high").applyInPandas(confirm, "a long, b long")


def near_duplicates(
    documents: DataFrame, text: str = "text", key: str = "doc_id", width: int = 5, percent: int = 75
) -> DataFrame:
    """Group texts whose sets of ``width``-word shingles overlap by ``percent`` of their union.

    Returns a row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id reachable over links, itself included) and ``kept`` (that
    id is its own).  Texts with equal sets are one node and need no pairs.
    Null or blank texts have no shingles and no links.  Rows under one id are
    one node.  A row without an id belongs to no group (null) and is kept.
    """
    sketches = write_fresh(sketch_texts(documents, text, key, width), "near_duplicates")
    filled = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    owners = write_fresh(filled.groupBy("digest").agg(F.min("doc_id").alias("owner")), "near_duplicates")
    distinct = filled.join(owners, (filled.digest == owners.digest) & (filled.doc_id == owners.owner), "left_semi")
    distinct = write_fresh(distinct, "near_duplicates")
    met = write_fresh(list_neighbours(distinct, percent), "near_duplicates")
    links = link_texts(documents, distinct, met.filter("place IS NULL").select("a", "b"), text, key, width, percent)
    groups = connected_components(links)
    lists = met.filter("place IS NOT NULL").select("place", F.col("a").alias("id"))
    more = link_groups(documents, distinct, lists, groups, text, key, width, percent)
    if more is not None:
        groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    owners = owners.join(groups, owners.owner == groups.node, "left")
    owners = owners.select("digest", F.coalesce("component", "owner").alias("group"))
    found = sketches.select("doc_id", "n_shingles", "digest").join(owners, "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("group")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )
