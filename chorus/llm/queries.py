"""The corpus operators applied to a folder of tables, each ``(spark, folder) -> DataFrame``.

These functions only pick tables, columns and parameters; the work is in the operators'
modules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.llm import credentials, decontamination, exact_dedup, licenses, main_text, mixing, near_dedup, quality, toxicity, url_filter
from chorus.sources.tables import read_table

# Weights of the sources, in turn by name.
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
# Addresses with a fixed verdict: host (with its subdomains) and start of the path.
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words repeat benchmark passages, and of which items."""
    found = decontamination.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words a mix of one and a half corpus sizes takes."""
    plan = mixing.plan_mix(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, which document of equal text stays."""
    found = exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def grade_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its expected severity grade and whether it is toxic."""
    documents = read_table(spark, folder, "documents")
    return toxicity.grade_texts(documents, toxicity.fit_severity(documents, read_table(spark, folder, "labels")))


def find_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its class of near-duplicate texts and whether it is the one kept."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its credentials: plain ones counted by kind, and all with their places."""
    found = credentials.find_credentials(read_table(spark, folder, "documents"))
    plain = credentials.KINDS[:3]
    kinds = F.col("parts.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{k}") for i, k in enumerate(plain)]
    return found.select("doc_id", *counts, F.sha2(credentials.spans_text("parts", plain), 256).alias("base_sha256"), credentials.spans_text("parts").alias("spans"))


def label_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the licences it names or quotes."""
    return licenses.license_summary(licenses.scan_licenses(read_table(spark, folder, "documents")))


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per web page, its main text."""
    return main_text.main_texts(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def score_text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the chance of good quality; a third of the documents never serves for training."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    network = quality.fit_quality(documents, read_table(spark, folder, "labels").where(~held_out))
    return quality.score_quality(documents, network).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Per web page, whether its address is allowed or blocked, and by which rule."""
    model = url_filter.fit_url_model(url_filter.labelled_urls(spark))
    judged = url_filter.judge_urls(read_table(spark, folder, "pages"), model, URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "block_score")
