"""Corpus pipeline: quality filtering, line and near-duplicate deduplication, decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output and the directory of the lake tables. All stages but
the last preserve their input columns, regardless of name. Any column may be null, texts are never truncated, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm.decontamination import find_contamination
from playlake.llm.documents import limit_batch_bytes
from playlake.llm.jaccard_join import drop_near_duplicates
from playlake.llm.line_dedup import dedup_lines
from playlake.llm.quality_classifier import fit_quality_classifier
from playlake.llm.tokenization import encode_texts, load_vocabulary
from playlake.session import scratch_folder, scratch_scope
from playlake.sources.tables import get_table_path


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the same documents.

    Texts with no words are dropped. Duplicate rows get the same classification.
    """
    limit_batch_bytes(spark)
    return (
        fit_quality_classifier(docs)
        .classify(_with_document_struct(docs))
        .filter("kept")
        .select("document.*")
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents from all but the last of them, and update ``n_chars``.

    Documents with no remaining lines are dropped. Rows with a null text or id pass through unchanged.
    """
    # Null out the nested copy of the text so that it passes through the join only once.
    wrapped_df = _with_document_struct(docs).withColumn(
        "document", F.col("document").withField("text", F.lit(None).cast("string"))
    )
    n_dropped = F.size("dropped_lines")
    document = F.col("document").withField(
        "text", F.when(F.col("text").isNotNull(), F.col("kept_text"))
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(n_dropped > 0, F.length("kept_text")).otherwise(
            F.col("document.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    deduped_df = dedup_lines(wrapped_df).filter(n_dropped < F.col("n_lines"))
    return deduped_df.select(document.alias("document")).select("document.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Rows with a null id or no words are not deduplicated.
    """
    limit_batch_bytes(spark)
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have a ten-word overlap with a ``benchmark`` item. Texts with no words are kept."""
    limit_batch_bytes(spark)
    benchmark_df = spark.read.parquet(get_table_path(sf_dir, "benchmark"))
    return (
        find_contamination(_with_document_struct(docs), benchmark_df)
        .filter(~F.col("contaminated"))
        .select("document.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count and round-trip decoding check. Null texts have no tokens."""
    limit_batch_bytes(spark)
    return encode_texts(
        docs.select("doc_id", "text"), load_vocabulary(), verify=True
    ).drop("text")


STAGES = [
    ("quality_classifier", drop_junk),
    ("line_dedup", drop_shared_lines),
    ("jaccard_join", keep_one_of_similar),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each to ``<output_dir>/<name>`` (a scratch directory by default)."""
    output_dir = output_dir or scratch_folder(spark)
    docs = spark.read.parquet(get_table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        with scratch_scope():
            stage_df = stage(spark, docs, sf_dir)
            stage_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{output_dir}/{name}")
    return docs


def _with_document_struct(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, and nest the full row in ``document`` so operator output cannot overwrite it."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))
