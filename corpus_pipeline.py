"""From raw documents to a training mix: filter, deduplicate, decontaminate, mix.

Each stage takes the documents that its predecessor kept and returns them with the same
columns; the last adds how often the mix uses each document. Results are written between
stages, so a lost executor costs at most the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.llm import decontamination, mixing, near_dedup, repetition, suffix_dedup
from riskframe.llm.jobs import rank_weights, read
from riskframe.plans.common import persist_result


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the repetition rules reject."""
    return repetition.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_dedup.keep_first(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out of the texts that occurred earlier in the corpus."""
    return suffix_dedup.without_repeats(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.without_benchmark(docs, read(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Use each source's documents as often as its target size asks for."""
    return mixing.mix_documents(docs, rank_weights)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark passages", benchmark_passages),
    ("source mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = persist_result(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
