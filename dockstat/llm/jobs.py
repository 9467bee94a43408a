"""Corpus jobs over a folder of tables: ``documents``, and where needed ``labels`` and ``benchmark``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockstat.llm import (alignment, contamination, copies, licences, lines, mixing, near_copies, phrases, quality, repeats,
                          secrets, tokens, toxicity)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and which one stays."""
    return copies.copy_groups(_table(spark, base_dir, "documents"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return contamination.contaminated(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document."""
    return quality.quality_report(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.toxicity_report(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes of every document."""
    return mixing.mix_report(_table(spark, base_dir, "documents"))


def secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passwords, keys and random strings in every document."""
    return secrets.secret_report(_table(spark, base_dir, "documents"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the long passages that occur elsewhere too."""
    return repeats.repeat_report(_table(spark, base_dir, "documents"))


def near_copy_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near-copies that it belongs to."""
    return near_copies.fingerprint_report(_table(spark, base_dir, "documents"))


def licence_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licences.licence_notices(_table(spark, base_dir, "documents"))


def shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that many documents share."""
    return lines.line_report(_table(spark, base_dir, "documents"))


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many tokens every document has."""
    return tokens.token_counts(_table(spark, base_dir, "documents"))


def collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, base_dir, "documents"))


def token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return alignment.token_alignment(_table(spark, base_dir, "documents"))
