"""Prepare a text corpus for training: filter, deduplicate, decontaminate and encode.

Each stage takes (spark, documents, folder) and returns the documents that stay;
``folder`` holds the other tables.  ``run`` writes each stage's result to the
shared work folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm import benchmark_overlap, line_templates, near_duplicates, piece_model, quality_rules
from changelake.llm.queries import piece_file
from changelake.sources.log import read_table
from changelake.sources.tables import write_fresh


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality_rules.quality_rules(docs).filter("kept").select(docs.columns)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier document has; those left without words go."""
    found = line_templates.drop_recurring_lines(docs)
    empty = (F.col("n_dropped") > 0) & ~F.regexp_like("text", F.lit(r"[^ \t-\r]"))
    found = found.filter(~F.coalesce(empty, F.lit(False)))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and all others."""
    return docs.join(near_duplicates.near_duplicates(docs).filter("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    found = benchmark_overlap.benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.filter("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    return piece_model.encode_texts(docs, piece_file())


ROW_GROUP_BYTES = 16_000_000  # of texts that a task holds while it writes them

STAGES = [
    ("quality rules", filter_quality),
    ("line dedup", drop_recurring_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_fresh(stage(spark, docs, sf_dir), f"corpus_pipeline/{name.replace(' ', '_')}", row_group_bytes=ROW_GROUP_BYTES)
    return docs
