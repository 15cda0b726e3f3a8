"""Remove boilerplate by deduplicating lines across documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.arrays import bind
from playlake.llm.documents import (
    ROW_KEY,
    WHITE_SPACE,
    ascii_lower,
    join_on_row_key,
    select_keyed_texts,
    split_lines,
    with_struct_fields,
)
from playlake.operators.lookup import Lookup
from playlake.session import materialize_and_clean_up, materialize

_LINE_HASH_COLUMNS = ["hash_high", "hash_low"]


def dedup_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Drop lines found in at least ``min_documents`` documents, except from the document with the largest id.

    Lines are compared by a 128-bit hash after trimming whitespace and lowercasing A-Z. Trimmed lines shorter than
    ``min_length`` code points are always kept. Counting shuffles only hashes and positions, and very frequent lines
    are salted to avoid skew.

    Returns every row with ``n_lines`` (before deduplication), ``dropped_lines`` (zero-based positions) and
    ``kept_text``. A null or empty text counts as one empty line, and long texts are not truncated. Rows with the same
    id count as one document, but each keeps its own text. Rows with a null id are not counted and keep all lines.
    """
    dropped_df = materialize_and_clean_up(
        docs.sparkSession, lambda: _find_lines_to_drop(docs, min_documents, min_length)
    )
    dropped_positions = F.coalesce("dropped_lines", F.array().cast("array<int>"))

    def rebuild_text(lines: Column) -> Column:
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
        )
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            dropped_positions.alias("dropped_lines"),
            F.array_join(
                F.transform(kept_positions, lambda position: lines[position]), "\n"
            ).alias("kept_text"),
        )

    return with_struct_fields(
        join_on_row_key(docs, dropped_df, "dropped_lines"),
        bind(split_lines(F.col("text")), rebuild_text),
    )


def _find_lines_to_drop(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    occurrences_df = materialize(
        select_keyed_texts(docs)
        .filter(F.col("doc_id").isNotNull())
        .select(
            *ROW_KEY, F.posexplode(split_lines(F.col("text"))).alias("position", "line")
        )
        .withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
        .filter(F.length("line") >= min_length)
        .withColumn("line", ascii_lower(F.col("line")))
        .withColumns(
            {name: F.xxhash64(F.lit(name), "line") for name in _LINE_HASH_COLUMNS}
        )
        .drop("line")
    )
    counts_df = occurrences_df.groupBy(*_LINE_HASH_COLUMNS).agg(
        F.count_distinct("doc_id").alias("n_documents"),
        F.count("*").alias("n_rows"),
        F.max("doc_id").alias("keeper"),
    )
    boilerplate_lookup = Lookup(
        counts_df.filter(F.col("n_documents") >= min_documents),
        _LINE_HASH_COLUMNS,
        weight="n_rows",
    )
    duplicates_df = boilerplate_lookup.join(occurrences_df).filter(
        F.col("doc_id") != F.col("keeper")
    )
    return duplicates_df.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set("position")).alias("dropped_lines")
    )
