"""Results do not depend on how many blocks a benchmark is dealt into."""

from __future__ import annotations

from changelake.llm.benchmark_overlap import benchmark_overlap


def test_small_blocks_give_the_same_rows(spark):
    items = [(f"i{k}", " ".join(f"w{k}x{j}" for j in range(14))) for k in range(12)] + [(None, "alone é word")]
    passage = lambda k: items[k][1]
    texts = [
        (1, f"é before {passage(0)} {passage(1)} after"), (1, f"same id {passage(2)}"), (1, "no hit"), (None, passage(3)),
        (None, f"{passage(4)}, {passage(0)}"), (None, None), (2, ""), (3, "it is ALONE  é-word here"),
    ]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    rows = lambda **size: sorted(map(repr, benchmark_overlap(documents, benchmark, **size).collect()))
    whole = rows()
    assert len(whole) == len(texts)
    assert rows(block_bytes=200) == whole
