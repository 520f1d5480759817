"""The whole corpus preparation on a small table."""

from __future__ import annotations

import corpus_pipeline
from changelake.llm.piece_model import decode_tokens
from changelake.llm.queries import piece_file


def test_all_stages_run_in_order(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    encoded = corpus_pipeline.run(spark, sf0001)
    ids = [r.doc_id for r in encoded.select("doc_id").collect()]
    assert 0 < len(ids) == len(set(ids)) < documents.count()
    assert encoded.filter("NOT parity").count() == 0
    texts = {r.doc_id: r.text for r in decode_tokens(encoded, piece_file()).collect()}
    whole = {r.doc_id: r.text for r in documents.collect()}
    # Every line that is left comes from the document itself.
    assert all(set(text.split("\n")) <= set(whole[i].split("\n")) for i, text in texts.items())
