"""The corpus queries over whole tables, compared with plain Python."""

import os
import zlib

import pytest

from changelake.llm import queries
from tests.llm import plain


@pytest.fixture(params=["sf0.01", "odd"], scope="module")
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def part(key, count):
    return zlib.crc32(str(key).encode()) % count


def test_text_likelihood(spark, folder, texts):
    found = queries.text_likelihood(spark, folder).collect()
    total, scores = plain.base_scores(texts, [t for k, t in texts.items() if part(k, 5) != 1])
    assert len(found) == len(texts)
    for r in found:
        tokens, known, score = scores[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (part(r.doc_id, 5) == 1, tokens, known, total)
        assert r.base_score == pytest.approx(score, rel=1e-9)
    held_out = [r for r in found if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_near_duplicate_texts(spark, folder, texts):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in queries.near_duplicate_texts(spark, folder).collect()}
    assert found == plain.groups(texts)


def test_archived_pages(spark, folder):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    found = queries.archived_pages(spark, folder).collect()
    assert {r.page_id: tuple(r)[1:] for r in found} == {
        k: (n, digest, kind, refers) for k, (n, digest, kind, refers) in plain.archive(pages).items()
    }


def test_benchmark_passages(spark, folder, texts):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    found = {r.doc_id: tuple(r)[1:6] for r in queries.benchmark_passages(spark, folder).collect()}
    assert found == plain.overlap(texts, items)


def test_text_quality(spark, folder, texts):
    found = {r.doc_id: tuple(r)[1:7] for r in queries.text_quality(spark, folder).collect()}
    assert found == {k: plain.quality(t) for k, t in texts.items()}


def test_text_secrets(spark, folder, texts):
    found = {r.doc_id: tuple(r)[1:5] for r in queries.text_secrets(spark, folder).collect()}
    assert found == {k: plain.secrets(t) for k, t in texts.items()}


def test_text_toxicity(spark, folder):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    found = queries.text_toxicity(spark, folder).collect()
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in found)
    held_out = [(r.score, labels[r.doc_id]) for r in found if part(r.doc_id, 4) == 2 and labels.get(r.doc_id) in (0, 1)]
    toxic, clean = ([s for s, label in held_out if label == k] for k in (1, 0))
    better = sum((a > b) + (a == b) / 2 for a in toxic for b in clean)
    assert better >= 0.85 * len(toxic) * len(clean)


def test_encoded_texts(spark, folder, texts):
    found = queries.encoded_texts(spark, folder)
    import sentencepiece

    peer = sentencepiece.SentencePieceProcessor(model_proto=queries.piece_file())
    rows = found.collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert list(r.tokens) == peer.encode(texts[r.doc_id] or ""), r.doc_id
        assert r.parity and r.n_tokens == len(r.tokens)
        assert r.decode_parity and r.restored == (peer.decode(list(r.tokens)) == (texts[r.doc_id] or ""))


def test_text_quality_score(spark, folder):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    found = queries.text_quality_score(spark, folder).collect()
    assert len(found) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) and r.held_out == (part(r.doc_id, 5) == 0) for r in found)
    held_out = [(r.score, labels[r.doc_id]) for r in found if r.held_out and labels.get(r.doc_id) in (0, 1)]
    good, bad = ([s for s, label in held_out if label == k] for k in (1, 0))
    better = sum((a > b) + (a == b) / 2 for a in good for b in bad)
    assert better >= 0.97 * len(good) * len(bad)


def test_source_divergences(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("lang", "source", "text").collect()
    found = queries.source_divergences(spark, folder).collect()
    assert sorted(map(tuple, found)) == sorted(plain.divergence(rows))
