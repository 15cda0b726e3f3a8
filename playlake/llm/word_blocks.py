"""Store a corpus as a table of blocks, each holding the word hashes of a few megabytes of complete texts.

Operators that scan every word position work on blocks, because one Spark row per position would take several times
the space of the text itself.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from playlake.llm.documents import select_keyed_texts
from playlake.llm.words import WordBatch, hash_strings
from playlake.session import materialize_and_clean_up

BLOCK_BYTES = 4 << 20

# Source of each text in a block: the row key and the offset of the text's first word within that row.
ORIGIN_TYPE = pa.struct(
    [("doc_id", pa.int64()), ("text_hash", pa.int64()), ("first_word", pa.int64())]
)
_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "origins": pa.list_(ORIGIN_TYPE),
        "lengths": pa.list_(pa.int64()),
        "vocabulary": pa.binary(),
        "codes": pa.binary(),
    }
)
BLOCK_SCHEMA = from_arrow_schema(_BLOCK_ARROW_SCHEMA)


def pair_hash(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Compute 64-bit hashes of ordered pairs using the SplitMix64 finalizer."""
    value = left * np.uint64(0x9E3779B97F4A7C15) + np.asarray(right, np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        value ^= value >> np.uint64(shift)
        value *= np.uint64(factor)
    return value ^ (value >> np.uint64(31))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any column differs from its previous value."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


@dataclass(frozen=True)
class WordBlock:
    """Concatenated texts stored as 64-bit word hashes, with each text's origin and word count."""

    origins: pa.StructArray
    lengths: np.ndarray
    words: np.ndarray

    @classmethod
    def of_texts(cls, batch: pa.RecordBatch, lower_case: bool) -> Self:
        """Build a block by splitting keyed texts on ASCII whitespace and hashing the words."""
        words = WordBatch.of(
            pc.ascii_lower(batch["text"]) if lower_case else batch["text"]
        )
        origins = [batch["doc_id"], batch["text_hash"], pa.repeat(0, len(batch))]
        hashes = hash_strings(words.spellings)[words.codes]
        return cls(
            pa.StructArray.from_arrays(origins, fields=ORIGIN_TYPE),
            words.lengths,
            hashes,
        )

    @classmethod
    def of_row(cls, batch: pa.RecordBatch | pa.Table, index: int) -> Self:
        """Deserialize the block at row ``index``; the inverse of :meth:`as_row`."""
        lengths = batch["lengths"][index].values.to_numpy()
        codes = pa.decompress(
            batch["codes"][index].as_buffer(), 4 * lengths.sum(), "zstd"
        )
        vocabulary = np.frombuffer(batch["vocabulary"][index].as_py(), np.uint64)
        return cls(
            batch["origins"][index].values,
            lengths,
            vocabulary[np.frombuffer(codes, np.int32)],
        )

    def as_row(self) -> pa.RecordBatch:
        """Serialize to one ``BLOCK_SCHEMA`` row, dictionary-encoding the word hashes and compressing the indices."""
        encoded = pa.array(self.words).dictionary_encode()
        lists = [
            pa.ListArray.from_arrays([0, len(self.lengths)], values)
            for values in (self.origins, self.lengths)
        ]
        codes = pa.compress(encoded.indices.to_numpy(), "zstd", asbytes=True)
        return pa.record_batch(
            [*lists, [encoded.dictionary.to_numpy().tobytes()], [codes]],
            schema=_BLOCK_ARROW_SCHEMA,
        )

    @property
    def offsets(self) -> np.ndarray:
        """Start offset of each text in ``words``."""
        return np.cumsum(self.lengths) - self.lengths

    def first_positions(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text indices and ``words`` offsets of the first ``counts`` words of each text."""
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.offsets, counts
        )


def build_word_blocks(
    docs: DataFrame, lower_case: bool, block_bytes: int = BLOCK_BYTES
) -> tuple[DataFrame, int]:
    """Pack all texts into materialized blocks and return them with the total word count.

    Texts are never split, so a long text produces a block larger than ``block_bytes``.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            end_offsets = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + 1, dtype=np.int64
            )
            n_blocks = max(1, round(end_offsets[-1] / block_bytes))
            block_starts = np.flatnonzero(
                run_starts((end_offsets - 1) * n_blocks // end_offsets[-1])
            )
            for start, length in zip(
                block_starts, np.diff(block_starts, append=len(batch)), strict=True
            ):
                yield WordBlock.of_texts(
                    batch.slice(start, length), lower_case
                ).as_row()

    return store_blocks(
        docs.sparkSession,
        lambda: select_keyed_texts(docs).mapInArrow(pack_blocks, BLOCK_SCHEMA),
    )


def store_blocks(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> tuple[DataFrame, int]:
    """Assign each block a ``block_id`` and return the materialized blocks with the total word count.

    Materializing keeps the IDs stable across passes and task retries.
    """
    n_words = F.aggregate(
        "lengths", F.lit(0).cast("long"), lambda total, length: total + length
    )
    blocks = materialize_and_clean_up(
        spark, lambda: build().withColumn("block_id", F.monotonically_increasing_id())
    )
    return blocks, blocks.agg(F.sum(n_words)).first()[0] or 0


def map_blocks(
    blocks: DataFrame,
    func: Callable[[int, WordBlock], pa.RecordBatch],
    schema: StructType,
) -> DataFrame:
    """Apply ``func(block_id, block)`` to each block and return the resulting rows."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, block_id in enumerate(batch["block_id"].to_pylist()):
                yield func(block_id, WordBlock.of_row(batch, index))

    return blocks.mapInArrow(process_batches, schema)
