"""Helpers shared by the corpus operators: Arrow batch mapping and hashed words.

Words are split and lower-cased on UTF-8 bytes, where only ASCII letters and
ASCII white space change meaning, so every other character stays as written.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 4_000_000  # of a batch that a function gets at once; a longer row comes alone

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def map_batches(
    df: DataFrame, function: Callable[[Iterator[dict]], Iterable[dict]], schema: str, size: int = BATCH_BYTES
) -> DataFrame:
    """Run ``function`` over a partition's batches of about ``size`` bytes, each a dict of columns.

    Integer columns without nulls come as numpy arrays, all others as lists.

    It yields dicts of columns (lists, arrays or Arrow arrays) in the order of ``schema``.
    """
    target = StructType.fromDDL(schema)
    arrow = to_arrow_schema(target)

    def values(column: pa.Array):
        whole = pa.types.is_integer(column.type) and not column.null_count
        return column.to_numpy() if whole else column.to_pylist()

    def parts(batches):
        """Smaller batches, so that the Python objects made of one stay few."""
        for batch in batches:
            step = max(1, batch.num_rows * size // max(1, batch.nbytes))
            yield from (batch.slice(i, step) for i in range(0, batch.num_rows, step))

    def run(batches):
        columns = ({n: values(b.column(i)) for i, n in enumerate(b.schema.names)} for b in parts(batches))
        for out in function(columns):
            yield pa.RecordBatch.from_arrays(
                [v if isinstance(v, pa.Array) else pa.array(v, type=f.type) for v, f in zip(out.values(), arrow, strict=True)],
                schema=arrow,
            )

    return df.mapInArrow(run, target)


def encoded(text: str | None) -> bytes:
    """UTF-8 bytes of a text with A-Z in lower case; none for null."""
    return (text or "").encode("utf-8", "replace").lower()


def fold(column: str, buckets: int) -> F.Column:
    """A stable number from 0 to ``buckets`` - 1 for an id; 0 for null."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % buckets, F.lit(0))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order is random."""
    x = values ^ (values >> np.uint64(30))
    x = x * _MIX[0]
    x ^= x >> np.uint64(27)
    x = x * _MIX[1]
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[bytes], block: int = 2_000_000) -> Iterator[tuple[int, np.ndarray]]:
    """For each text its position in the list and one 64-bit hash a word, in text order.

    Texts are hashed together in blocks of about ``block`` bytes, so that short
    ones cost little; longer ones are cut at white space.
    """
    held, size = [], 0
    for i, text in enumerate(texts):
        if len(text) > block:
            parts = re.findall(rb"(?s).{1,%d}(?:[^\x20\x09-\x0D]*)" % block, text)
            yield i, np.concatenate([_hashed([p])[0] for p in parts])
            continue
        held.append((i, text))
        size += len(text)
        if size > block:
            yield from zip([k for k, _ in held], _hashed([x for _, x in held]), strict=True)
            held, size = [], 0
    if held:
        yield from zip([k for k, _ in held], _hashed([x for _, x in held]), strict=True)


def _hashed(texts: list[bytes]) -> list[np.ndarray]:
    codes = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    places = np.flatnonzero((codes - np.uint8(9) > 4) & (codes != 32))
    if not len(places):
        return [np.empty(0, np.uint64)] * len(texts)
    first = np.flatnonzero(np.concatenate(([True], places[1:] - places[:-1] > 1)))
    ends = np.append(first[1:], len(places))
    lengths = ends - first
    powers = np.full(lengths.max(), _BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    values = powers[np.arange(len(places)) - np.repeat(first, lengths)]
    values *= codes[places] + np.uint64(1)
    words = mixed(np.add.reduceat(values, first) + lengths.astype(np.uint64))
    stops = np.cumsum([len(t) + 1 for t in texts])
    return np.split(words, np.searchsorted(places[first], stops[:-1]))


def shingles(words: np.ndarray, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of ``width`` consecutive words; fewer words make one shingle."""
    if not len(words):
        return words
    width = min(width, len(words))
    total = words[: len(words) - width + 1].copy()
    for i in range(1, width):
        total *= _BASE
        total += words[i : len(words) - width + 1 + i]
    total = mixed(total + np.uint64(width))
    total.sort()
    return total[np.concatenate(([True], total[1:] != total[:-1]))]
