"""Queries that run each corpus operator on a full table in `data_dir` with default settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.llm.chat import rotate_perspectives
from sluicebox.llm.decontamination import flag_contaminated, split_items
from sluicebox.llm.mixing import assign_cyclic_weights, mix_sources
from sluicebox.llm.near_dedup import find_near_duplicate_groups
from sluicebox.llm.quality import QUALITY_METRICS, apply_quality_rules
from sluicebox.llm.secret_scan import BASE_RULES, find_secrets
from sluicebox.llm.substring_dedup import remove_repeated_passages
from sluicebox.llm.suffix_dedup import remove_repeated_bytes
from sluicebox.llm.text import coalesce_empty, words
from sluicebox.llm.toxicity import score_toxicity, train_toxicity

SOURCE_WEIGHTS = (1, 2, 3)
FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the base rule matches."""
    scanned = find_secrets(read_table(spark, data_dir, "documents"))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_secrets(secrets: Column | str) -> Column:
        formatted = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_secrets(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_secrets("secrets").alias("spans"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and return per-document counts and a digest."""
    docs = read_table(spark, data_dir, "documents")
    with_size = docs.withColumn(
        "n_bytes", F.octet_length(coalesce_empty("text")).cast("long")
    )
    return remove_repeated_bytes(with_size).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 1, 2, 3 and return the word count taken per document."""
    docs = read_table(spark, data_dir, "documents")
    mix = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with a mask marking their own words."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics, with rule results before and after removing source boilerplate."""
    evaluated = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id", *QUALITY_METRICS, "base_failed", "kept", "n_boilerplate_lines"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum overlap."""
    items = split_items(read_table(spark, data_dir, "benchmark"))
    return flag_contaminated(read_table(spark, data_dir, "documents"), items).select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        F.coalesce(F.array_max("leaks.question_overlap"), F.lit(0.0)).alias(
            "question_overlap"
        ),
        F.array_max("leaks.answer_overlap").alias("answer_overlap"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity classifier on four of five label folds and score every document."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    scored = score_toxicity(docs, train_toxicity(docs, labels.filter(~held_out)))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document and return word counts and a digest."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.withColumn("kept", words("text")).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )
