"""The corpus operators applied to whole tables: one function of (spark, folder) each.

``folder`` holds one Parquet dataset per table (``<folder>/documents.parquet`` and so on).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm import (
    benchmark_overlap,
    language_model,
    line_templates,
    near_duplicates,
    piece_model,
    quality_model,
    quality_rules,
    secret_scan,
    source_divergence,
    token_counts,
    toxicity,
    web_archive,
)
from changelake.llm.text import fold
from changelake.sources.log import read_table


def piece_file(path: str | None = None) -> bytes:
    """Bytes of a SentencePiece model file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text is under a language model learned from four fifths of the texts."""
    documents = read_table(spark, folder, "documents")
    held_out = fold("doc_id", 5) == 1
    model = language_model.fit(documents.filter(~held_out))
    scores = language_model.score_texts(documents, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score",
    )


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of texts that share three quarters of their five-word shingles; the smallest id of each is kept."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every text, decoded again; both ways are checked against the SentencePiece library."""
    return piece_model.encode_texts(read_table(spark, folder, "documents"), piece_file())


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Web pages written to a content-addressed WARC archive and read back."""
    archive = web_archive.write_archive(read_table(spark, folder, "pages"), "2024-07-01T00:00:00Z")
    return web_archive.read_archive(spark, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def texts_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Texts without the lines whose template came first in another text."""
    found = line_templates.drop_recurring_lines(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_dropped", "text")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each text that lie in passages of the benchmark."""
    found = benchmark_overlap.benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "spans",
    )


def text_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of unigram tokens of every text."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), piece_file())


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every text and the verdict of the rules."""
    found = quality_rules.quality_rules(read_table(spark, folder, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"), "failed_rules",
    )


def text_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every text: counts and places of known formats, and all places."""
    found = secret_scan.secret_spans(read_table(spark, folder, "documents"))
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(joined(known).cast("binary"), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"),
    )


def text_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every text, learned from three quarters of the labels."""
    documents = read_table(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    model = toxicity.fit(documents.filter(~held_out), read_table(spark, folder, "labels"))
    scores = toxicity.score_texts(documents, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def text_quality_score(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text is a good one, learned from four fifths of the labels."""
    held_out = fold("doc_id", 5) == 0
    found = quality_model.measured(read_table(spark, folder, "documents"))
    model = quality_model.fit(found.filter(~held_out), read_table(spark, folder, "labels"))
    scores = quality_model.score_statistics(found, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which terms."""
    return source_divergence.source_divergence(read_table(spark, folder, "documents"))
