"""Reports that run each corpus operator on the ``documents`` table and return one row per document.

Texts and token lists are reported as digests, so that runs can be compared without storing the corpus again.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm.decontamination import find_contamination
from playlake.llm.documents import limit_batch_bytes, or_empty, extract_words
from playlake.llm.jaccard_join import jaccard_components
from playlake.llm.language_model import score_documents
from playlake.llm.licenses import scan_licenses
from playlake.llm.line_dedup import dedup_lines
from playlake.llm.quality_classifier import fit_quality_classifier
from playlake.llm.quality_rules import filter_by_rules
from playlake.llm.sharding import assign_shards, equal_weights, rendezvous_shard
from playlake.llm.substring_dedup import dedup_substrings
from playlake.llm.tokenization import decode_tokens, encode_texts, load_vocabulary
from playlake.session import materialize, spread
from playlake.sources.tables import get_table_path

# Framing bytes per record in a shard file: the length field and two checksums.
_RECORD_OVERHEAD = 16


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the licenses detected in each document and the templates that matched."""
    return scan_licenses(_read_documents(spark, tables_dir)).select(
        "doc_id", "licenses", "license_matches"
    )


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with ``benchmark`` items and a digest of the matching item ids."""
    return find_contamination(
        _read_texts(spark, tables_dir), _table(spark, tables_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, and report counts and a digest of the remaining text."""
    return dedup_lines(_read_documents(spark, tables_dir)).select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def substring_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove 50-word passages found in earlier documents, and report counts and a digest of the remaining words."""
    kept_words = F.array_join(extract_words(F.col("kept_text")), " ")
    deduplicated_df = dedup_substrings(_read_texts(spark, tables_dir))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2(kept_words, 256).alias("kept_sha256")
    )


def shard_manifest(
    spark: SparkSession, tables_dir: str, n_shards: int = 40
) -> DataFrame:
    """Report each document's shard, slot, size and checksum, and its shard assignment if one shard were added."""
    content = or_empty(F.col("text")).cast("binary")
    size = F.length(content).cast("long") + _RECORD_OVERHEAD
    records_df = _read_documents(spark, tables_dir).select(
        "doc_id", size.alias("size"), F.crc32(content).alias("text_crc32")
    )
    shard_after_resize = rendezvous_shard(F.col("doc_id"), equal_weights(n_shards + 1))
    return assign_shards(materialize(records_df), equal_weights(n_shards)).select(
        *records_df.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_after_resize.alias("grown_shard")
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's leave-one-out trigram score and perplexity."""
    return score_documents(_read_texts(spark, tables_dir))


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's text metrics and filter result, using per-language cutoffs calibrated on ``labels``."""
    results_df = filter_by_rules(
        _read_documents(spark, tables_dir), _table(spark, tables_dir, "labels")
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "failed_rules"
    )


def quality_classifier_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's quality score and prediction from a classifier trained on the unlabelled corpus."""
    docs = _read_texts(spark, tables_dir)
    return fit_quality_classifier(docs).classify(docs).drop("text")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's cluster of exact and near duplicates, and its number of similarity links."""
    return jaccard_components(_read_texts(spark, tables_dir))


def tokenization_report(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    vocabulary = load_vocabulary(folder=tokenizer_dir)
    return decode_tokens(
        encode_texts(_read_texts(spark, tables_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        "n_tokens",
        _ids_digest(F.col("token_ids")).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(tables_dir, name))


def _read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "documents")


def _read_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read ids and texts for Python workers in small batches, partitioned to use all cores even for a single file."""
    limit_batch_bytes(spark)
    return spread(_read_documents(spark, tables_dir).select("doc_id", "text"))


def _ids_digest(token_ids: Column) -> Column:
    """Return the SHA-256 digest of the token ids encoded as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("string")
    def digest(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(row.values.to_numpy().astype("<u4")).hexdigest()
                for row in batch
            ],
            pa.string(),
        )

    return digest(token_ids)
