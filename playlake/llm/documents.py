"""Text column expressions and helpers for adding result columns to documents."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.arrays import bind
from playlake.operators.rows import make_unique_column_name
from playlake.session import apply_default_settings

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

# The join key includes the text hash so that positional results are never mixed up between rows with the same ID.
ROW_KEY = ["doc_id", "text_hash"]


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python workers to 8 MB, unless the session already sets a limit."""
    apply_default_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"})


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    # For pure ASCII, the built-in function is equivalent and several times faster.
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def or_empty(text: Column) -> Column:
    """Replace null ``text`` with an empty string."""
    return F.coalesce(text, F.lit(""))


def extract_words(text: Column, pattern: str = WORD) -> Column:
    """Return all matches of ``pattern``, in order."""
    return F.regexp_extract_all(or_empty(text), F.lit(pattern), 0)


def split_lines(text: Column) -> Column:
    """Split ``text`` on line feeds, always returning at least one element."""
    return F.split(or_empty(text), "\n")


def word_ngrams(words: Column, width: int) -> Column:
    """Return space-joined n-grams of ``width`` words. A shorter, non-empty input yields a single n-gram."""

    def build_ngrams(tokens: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(tokens) - width + 1, F.lit(1)))
        ngrams = F.transform(
            starts, lambda start: F.array_join(F.slice(tokens, start, width), " ")
        )
        return F.when(F.size(tokens) > 0, ngrams).otherwise(tokens)

    return bind(words, build_ngrams)


def ngram_hashes(words: Column, width: int) -> Column:
    """Compute a 64-bit hash for each n-gram of ``width`` words by recursively combining the hashes of its halves."""
    if width == 1:
        return F.transform(words, lambda word: F.xxhash64(word))
    shift = width // 2

    def combine_hashes(half_hashes: Column) -> Column:
        count = F.greatest(F.size(half_hashes) - shift, F.lit(0))
        left_hashes = F.slice(half_hashes, 1, count)
        right_hashes = F.slice(half_hashes, shift + 1, count)
        return F.zip_with(
            left_hashes, right_hashes, lambda left, right: F.xxhash64(left, right)
        )

    return bind(ngram_hashes(words, width - shift), combine_hashes)


def count_span_words(spans: Column) -> Column:
    """Count the words in disjoint spans, each from ``first_word`` (inclusive) to ``end_word`` (exclusive)."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end_word"] - span["first_word"],
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a column for each struct field, evaluating the struct only once regardless of how the columns are used."""
    temp_name = make_unique_column_name(df, "result")
    # The optimizer inlines plain expressions into downstream filters and projections, but never inlines a generator.
    with_struct = df.select("*", F.explode(F.array(struct_col)).alias(temp_name))
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``ROW_KEY`` columns and the text of each row."""
    text = or_empty(F.col("text"))
    return docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )


def join_on_row_key(
    docs: DataFrame, results: DataFrame, result_column: str, distinct: bool = False
) -> DataFrame:
    """Left join ``result_column`` from ``results`` onto ``docs``, leaving it null for unmatched rows.

    ``results`` must have at most one row per ``ROW_KEY``. If ``distinct`` is set, deduplicate ``docs`` by ID and text.
    """
    docs = docs.drop(result_column)
    hash_column = make_unique_column_name(docs, "text_hash")
    join_keys = ["doc_id", hash_column]
    keyed_docs = docs.withColumn(hash_column, F.xxhash64(or_empty(F.col("text"))))
    keyed_docs = (
        keyed_docs.dropDuplicates(join_keys) if distinct else keyed_docs
    ).alias("docs")
    # Results grow with the corpus, so they are not broadcast. A shuffle hash join avoids sorting the texts.
    keyed_results = (
        results.select(*ROW_KEY, result_column)
        .toDF(*join_keys, result_column)
        .hint("shuffle_hash")
        .alias("facts")
    )
    join_condition = [
        F.col(f"docs.{key}") == F.col(f"facts.{key}") for key in join_keys
    ]
    return (
        keyed_docs.join(keyed_results, join_condition, "left")
        .select("docs.*", f"facts.{result_column}")
        .drop(hash_column)
    )
