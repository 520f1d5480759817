"""Near duplicates in groups far larger than a neighbourhood of the inverted lists."""

from __future__ import annotations

import random

import pytest

from changelake.llm.near_duplicates import list_neighbours, near_duplicates, sketch_texts, texts_of
from tests.llm import plain


@pytest.mark.parametrize("core_id", [0, 1700])
def test_variants_that_only_their_core_links(spark, core_id):
    """Each made-up variant is 75 % similar to the core and 60 % to the others."""
    draw = random.Random(4)
    word = lambda: f"w{draw.randrange(10**9)}"
    core = [word() for _ in range(124)]  # 120 shingles, and 160 with the tail
    rows = [(i, " ".join(core if i == core_id else core + [word() for _ in range(40)])) for i in range(3000)]
    rows.append((5000, " ".join(word() for _ in range(150))))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 3001
    assert {r.doc_id for r in found if r.kept} == {0, 5000}


def test_texts_with_a_common_passage(spark):
    """Made-up texts share a passage, which fills the longest lists; every seventh is close to the one before."""
    draw = random.Random(5)
    words = lambda n: [f"w{draw.randrange(10**9)}" for _ in range(n)]
    passage, texts = words(30), {}
    for i in range(400):
        own = own[:-6] + words(6) if i % 7 == 1 else words(60)
        texts[i] = " ".join(passage + own)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(rows).collect()} == plain.groups(texts)


def test_a_large_group_gives_few_pairs(spark):
    """Each made-up variant is compared with the nearest ones of a long list, not with a whole neighbourhood."""
    draw = random.Random(6)
    core = [f"w{draw.randrange(10**9)}" for _ in range(200)]
    rows = [(i, " ".join([*core, f"v{i}"])) for i in range(1000)]
    sketches = sketch_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    assert list_neighbours(sketches, 75).filter("place IS NULL").count() < 8 * len(rows)


def test_texts_of_some_ids(spark):
    rows = spark.range(20000).selectExpr("id", "concat('text ', id) AS body")
    found = {r.doc_id: r.text for r in texts_of(rows, spark.range(0, 20000, 40).toDF("doc_id"), "body", "id").collect()}
    assert all(found[i] == f"text {i}" for i in range(0, 20000, 40))
    assert len(found) < 3000
