"""Jobs over the text tables: each reads its whole table and returns one row per item.

Every job takes the session and the folder that holds the tables as parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import (chat_format, decontamination, divergence, html_extraction, licenses, mixing,
                           near_dedup, personal_data, quality_model, repetition, suffix_dedup, toxicity)
from riskframe.llm.labelled import crc_remainder
from riskframe.plans.common import persist_result


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return (html_extraction.extract_main_text(read(spark, data_dir, "pages"))
            .select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; one in five identifiers is held out of the fit."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = crc_remainder("doc_id", 5) == 0
    model = toxicity.fit_on(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         toxicity.toxicity(spark, model, "text").alias("_t"))
    return scored.select("doc_id", "held_out", "_t.score",
                         (F.col("_t.score") >= 0.5).cast("int").alias("predicted"),
                         F.col("_t.sentences").alias("toxic_sentences"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; one in three identifiers is held out of the fit."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = crc_remainder("doc_id", 3) == 1
    model = quality_model.fit_on(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         quality_model.quality(spark, model, "text")["score"].alias("score"))
    return scored.select("*", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items found."""
    found = decontamination.find_benchmark(read(spark, data_dir, "documents"),
                                           read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures and the keep-or-drop verdict of every document."""
    return repetition.repetition_report(read(spark, data_dir, "documents"))


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and license-like passages of every document."""
    return licenses.scan_licenses(read(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by form, and all places found."""
    found = personal_data.find_personal_data(read(spark, data_dir, "documents"))
    formed = F.filter("spans", lambda s: s["kind"] < len(personal_data.FORMS))
    counts = [F.size(F.filter("spans", lambda s, i=i: s["kind"] == i)).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts[:-1], F.sha2(personal_data.span_list(formed), 256).alias("base_sha256"),
                        personal_data.span_list(F.col("spans")).alias("spans"), counts[-1])


def source_term_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and by which terms."""
    return divergence.source_divergence(read(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    found = near_dedup.near_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", "class_id", "class_size", "first")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that repeat an earlier passage, and a digest of the rest."""
    cut = suffix_dedup.remove_repeats(read(spark, data_dir, "documents"))
    return cut.select("row.doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept_sha256")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and digest what can be read back from the output."""
    chats = chat_format.format_chats(turns).select(
        "*", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.loss_text(F.col("segments")).alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"],
                                                                F.lit("\n"))), "")
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                        F.sha2(said, 256).alias("turns_sha256"),
                        F.length("loss").cast("long").alias("loss_chars"),
                        F.sha2("loss", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"), "valid")


def rank_weights(sources: list[str | None], pattern: tuple[float, ...] = (5, 2, 1)
                 ) -> dict[str | None, float]:
    """Weights that repeat ``pattern`` over the sources in code-point order, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: pattern[i % len(pattern)] for i, s in enumerate(ordered)}


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document when its source is mixed to a target size."""
    docs = read(spark, data_dir, "documents")
    sized = docs.select("doc_id", "source", mixing.word_total(F.col("text")).alias("size"))
    rows = persist_result(spark, mixing.with_place(sized, F.array("source"), seed=1), "mix-sizes")
    mixed = mixing.apply_mix(rows, mixing.plan_mix(rows, rank_weights))
    return mixed.select("doc_id", "size", F.element_at("source_sizes", 1).alias("source_size"),
                        F.element_at("targets", 1).alias("target"),
                        (F.col("size") * F.col("uses")).alias("taken"))
