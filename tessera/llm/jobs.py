"""The operators applied to whole tables, each a function of (spark, source_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (bpe, decontaminate, language, near_duplicates, personal_data, quality, repeated_passages,
                         token_files, toxicity, url_rules, vector_search)
from tessera.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"


def tokenizer_path(name: str = VOCABULARY) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group all documents that share at least 85 of 100 four-word shingles with another, directly or through others."""
    return near_duplicates.find_near_duplicates(read_table(spark, source_dir, "documents"), shingle=4, percent=85)


def token_files_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as binary token files and read each document's position and checksum back."""
    return token_files.token_file_report(read_table(spark, source_dir, "documents"), tokenizer_path())


def bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode all documents with the pair occurrence index and decode the ids again."""
    return bpe.round_trip_report(read_table(spark, source_dir, "documents"), tokenizer_path())


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    return vector_search.top_products(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find benchmark passages in all documents."""
    return decontaminate.overlap_report(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents with a model of the labelled ones that are not held out."""
    return toxicity.toxicity_report(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find personal data in all documents."""
    return personal_data.personal_data_report(read_table(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the language of all documents from a model of those that are not held out."""
    return language.language_report(read_table(spark, source_dir, "documents"))


def without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the passages that stand earlier in the collection."""
    return repeated_passages.remove_repeats(read_table(spark, source_dir, "documents"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block the URL of every page."""
    return url_rules.url_report(read_table(spark, source_dir, "pages"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents by quality with a model of the labelled ones that are not held out."""
    return quality.quality_report(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
