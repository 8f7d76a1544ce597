"""Queries that run each operator on a data directory's full ``documents`` table and return one row per document."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from footfall.llm.corpus import read_benchmark, read_documents, read_labels, words
from footfall.llm.decontamination import flag_contaminated
from footfall.llm.jaccard import cluster_similar_documents
from footfall.llm.lines import remove_repeated_lines
from footfall.llm.mixing import mix_sources, cyclic_weights, count_sampled_tokens
from footfall.llm.pii import detect_pii, fit_detector
from footfall.llm.pii_examples import generate_synthetic_examples
from footfall.llm.quality_model import fit_quality_model
from footfall.llm.quality_rules import MINIMAL_POLICY, apply_policy, build_rule_results
from footfall.llm.sharding import assign_shards, record_size
from footfall.llm.substrings import remove_repeated_substrings
from footfall.llm.toxicity import fit_toxicity_model

TOXIC_FROM, GOOD_FROM = 0.5, 0.7
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
SHARDS = 24


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, holding out 20% of ids from training."""
    return _fit_and_predict(
        spark,
        data_dir,
        fit_toxicity_model,
        "toxic",
        _id_checksum() % 5 == 0,
        TOXIC_FROM,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus, with its source's size and target."""
    docs = read_documents(spark, data_dir)
    return count_sampled_tokens(
        mix_sources(docs, cyclic_weights(*SOURCE_WEIGHTS), MIX_VOLUME, MAX_EPOCHS)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts by kind and a digest of the spans marked ``certain``."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    docs = read_documents(spark, data_dir)
    certain_spans = F.filter("spans", lambda span: span.certain)
    return detect_pii(docs, fit_detector(generate_synthetic_examples(docs))).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 25% of ids from training."""
    return _fit_and_predict(
        spark,
        data_dir,
        fit_quality_model,
        "quality",
        _id_checksum() % 4 == 2,
        GOOD_FROM,
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text metrics and its results under the minimal and standard policies."""
    return apply_policy(build_rule_results(read_documents(spark, data_dir))).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~MINIMAL_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failures",
        "policy_version",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows found in earlier documents, and return word counts and a digest of the remaining words."""
    deduplicated = remove_repeated_substrings(
        read_documents(spark, data_dir), window=50
    )
    digest = sha2(array_join(words(), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line sequences that occur earlier in the corpus from each document."""
    return remove_repeated_lines(read_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain items from the ``benchmark`` table, and report the matching items."""
    return flag_contaminated(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and edge count, at Jaccard threshold 0.9 on three-word shingles."""
    clusters = cluster_similar_documents(
        read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 24 byte-balanced shards, with its size and text checksum."""
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    docs = read_documents(spark, data_dir).withColumns(
        {"size": record_size(), "text_crc32": checksum}
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(docs, shards=SHARDS).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def _id_checksum() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary"))


def _fit_and_predict(
    spark: SparkSession,
    data_dir: str,
    fit: Callable,
    label: str,
    held_out: Column,
    threshold: float,
) -> DataFrame:
    docs = read_documents(spark, data_dir)
    model = fit(docs, read_labels(spark, data_dir, label).filter(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
