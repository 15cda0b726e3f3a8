"""Hash-partitioned, corpus-wide aggregation of integers by hashed key, with joins back to word blocks.

Each block emits its sorted distinct keys, with one row per hash bucket. A hot key therefore costs at most one entry per
block, and buckets stay balanced regardless of skew. Lookup results contain only the values, in key order.

When even one entry per block would overload a task, blocks are salted into stripes for two-stage aggregation. Each
stripe pre-aggregates its entries, is treated as a single block, and propagates the results back to its blocks.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from playlake.llm.word_blocks import WordBlock, map_blocks, run_starts
from playlake.session import get_shuffle_partitions

KEYS_PER_BUCKET = 1 << 19
KEYS_PER_STRIPE = 1 << 37
KEY_64 = np.dtype(np.uint64)
KEY_128 = np.dtype("S16")

# Most counts are small, so each value takes one byte and values that overflow are stored in a separate array.
_PACKED_INTS_TYPE = pa.struct({"small": pa.binary(), "large": pa.binary()})
_OVERFLOW_SENTINEL = 255

_ENTRY_SCHEMA = pa.schema(
    {
        "block_id": pa.int64(),
        "bucket": pa.int64(),
        "keys": pa.binary(),
        "values": _PACKED_INTS_TYPE,
    }
)
_LOOKUP_RESULT_SCHEMA = pa.schema(
    {"block_id": pa.int64(), "bucket": pa.int64(), "values": _PACKED_INTS_TYPE}
)


def _leading_bits(keys: np.ndarray) -> np.ndarray:
    return keys if keys.dtype == KEY_64 else keys.view(">u8")[::2].astype(np.uint64)


def sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort hashed keys and return them with their original indices.

    Sorting integers directly is ten times as fast as an argsort, so each key's low bits are replaced with its index.
    A second sort over the nearly sorted result corrects any ordering that depended on those bits.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    tagged_keys = _leading_bits(keys) & ~index_mask | np.arange(
        len(keys), dtype=np.uint64
    )
    tagged_keys.sort()
    order = (tagged_keys & index_mask).view(np.int64)
    sorted_keys = keys[order]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        fixup_order = np.argsort(sorted_keys, kind="stable")
        return sorted_keys[fixup_order], order[fixup_order]
    return sorted_keys, order


def index_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the inverse indices that map each input key to them."""
    sorted_keys, order = sort_keys(keys)
    is_first = run_starts(sorted_keys)
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_keys.compress(is_first), inverse


def combine_by_key(
    keys: np.ndarray, values: np.ndarray, agg_func: np.ufunc
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys, the sum or minimum of each key's values, and the inverse indices."""
    distinct_keys, inverse = index_keys(keys)
    aggregates = np.full(
        len(distinct_keys), 0 if agg_func is np.add else np.iinfo(np.int64).max
    )
    agg_func.at(aggregates, inverse, values)
    return distinct_keys, aggregates, inverse


def pack_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack consecutive slices of an array into a binary column, one row per slice."""
    offsets = np.cumsum([0, *lengths * values.itemsize]).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def unpack_array(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type = np.int64
) -> np.ndarray:
    """Concatenate all rows of a binary column into one array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _pack_ints(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    small = np.minimum(values.view(np.uint64), _OVERFLOW_SENTINEL).astype(np.uint8)
    large_indices = np.flatnonzero(small == _OVERFLOW_SENTINEL)
    large_per_row = np.diff(
        np.searchsorted(large_indices, np.cumsum(lengths)), prepend=0
    )
    return pa.StructArray.from_arrays(
        [pack_array(small, lengths), pack_array(values[large_indices], large_per_row)],
        fields=_PACKED_INTS_TYPE,
    )


def _unpack_ints(table: pa.Table) -> np.ndarray:
    small, large = table["values"].flatten()
    values = unpack_array(small, np.uint8).astype(np.int64)
    values[values == _OVERFLOW_SENTINEL] = unpack_array(large)
    return values


@dataclass(frozen=True)
class KeySpace:
    """Uniformly distributed keys of one dtype, bucketed into equal ranges. Results do not depend on ``stripes``."""

    dtype: np.dtype
    buckets: int
    stripes: int = 1

    def bucket_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the bucket index of each key."""
        return (
            (_leading_bits(keys) >> np.uint64(32)).view(np.int64) * self.buckets
        ) >> 32

    def share(self, keys: np.ndarray, partition: int, n_partitions: int) -> np.ndarray:
        """Split the buckets into ``n_partitions`` equal ranges and return the keys that fall in ``partition``."""
        start, end = (
            -(-(self.buckets * i // n_partitions << 32) // self.buckets) << 32
            for i in (partition, partition + 1)
        )
        prefixes = _leading_bits(keys)
        return keys.compress((prefixes >= start) & (prefixes < end))

    def entries(
        self,
        blocks_df: DataFrame,
        extract_entries: Callable[[WordBlock], tuple[np.ndarray, np.ndarray]],
    ) -> DataFrame:
        """Explode blocks into entries. ``extract_entries`` returns a block's sorted distinct keys and their values."""

        def bucket_entries(block_id: int, block: WordBlock) -> pa.RecordBatch:
            keys, values = extract_entries(block)
            buckets, sizes = np.unique(self.bucket_of(keys), return_counts=True)
            packed = pack_array(keys, sizes), _pack_ints(values, sizes)
            return pa.record_batch(
                [np.full(len(buckets), block_id), buckets, *packed],
                schema=_ENTRY_SCHEMA,
            )

        return map_blocks(blocks_df, bucket_entries, from_arrow_schema(_ENTRY_SCHEMA))

    def totals(self, entries_df: DataFrame) -> DataFrame:
        """Sum the values by key, returning one row per bucket."""
        if self.stripes > 1:
            entries_df = self._merged(entries_df, np.add)
        return self._unstriped._merged(entries_df, np.add).drop("block_id")

    def join(self, entries_df: DataFrame, totals_df: DataFrame) -> DataFrame:
        """Look up each entry's key in ``totals_df``, defaulting to 0 for missing keys."""
        if self.stripes > 1:
            return self._handed_down(
                entries_df,
                self._unstriped.join(self._merged(entries_df, np.add), totals_df),
            )

        def join_bucket(entries: pa.Table, totals: pa.Table) -> pa.Table:
            probe_keys = unpack_array(entries["keys"], self.dtype)
            keys = unpack_array(totals["keys"], self.dtype)
            if not len(keys):
                return _answers(entries, np.zeros(len(probe_keys), np.int64))
            indices = np.minimum(np.searchsorted(keys, probe_keys), len(keys) - 1)
            return _answers(
                entries,
                np.where(keys[indices] == probe_keys, _unpack_ints(totals)[indices], 0),
            )

        cogrouped = entries_df.groupBy("bucket").cogroup(totals_df.groupBy("bucket"))
        return cogrouped.applyInArrow(
            join_bucket, from_arrow_schema(_LOOKUP_RESULT_SCHEMA)
        )

    def combined(self, entries_df: DataFrame, agg_func: np.ufunc) -> DataFrame:
        """Return the global sum or minimum for each entry's key. With one stripe, this needs a single shuffle."""
        if self.stripes > 1:
            return self._handed_down(
                entries_df,
                self._unstriped.combined(self._merged(entries_df, agg_func), agg_func),
            )

        def aggregate_bucket(bucket: pa.Table) -> pa.Table:
            _, aggregates, inverse = combine_by_key(
                unpack_array(bucket["keys"], self.dtype), _unpack_ints(bucket), agg_func
            )
            return _answers(bucket, aggregates[inverse])

        return entries_df.groupBy("bucket").applyInArrow(
            aggregate_bucket, from_arrow_schema(_LOOKUP_RESULT_SCHEMA)
        )

    @property
    def _unstriped(self) -> Self:
        return replace(self, stripes=1)

    def _by_stripe(self, entries_df: DataFrame) -> GroupedData:
        return entries_df.withColumn(
            "stripe", F.pmod(F.xxhash64("block_id"), self.stripes)
        ).groupBy("stripe", "bucket")

    def _merged(self, entries_df: DataFrame, agg_func: np.ufunc) -> DataFrame:
        """Pre-aggregate the entries of each stripe, using the stripe number as the block id."""

        def merge_entries(entries: pa.Table) -> pa.Table:
            keys, aggregates, _ = combine_by_key(
                unpack_array(entries["keys"], self.dtype),
                _unpack_ints(entries),
                agg_func,
            )
            size = np.array([len(keys)])
            packed = pack_array(keys, size), _pack_ints(aggregates, size)
            stripe = entries["stripe"][:1] if self.stripes > 1 else [0]
            return pa.table(
                [stripe, entries["bucket"][:1], *packed], schema=_ENTRY_SCHEMA
            )

        # With a single stripe, group as in ``join`` so the aggregation and the join reuse the same shuffle.
        grouped = (
            self._by_stripe(entries_df)
            if self.stripes > 1
            else entries_df.groupBy("bucket")
        )
        return grouped.applyInArrow(merge_entries, from_arrow_schema(_ENTRY_SCHEMA))

    def _handed_down(
        self, entries_df: DataFrame, stripe_results_df: DataFrame
    ) -> DataFrame:
        """Propagate each stripe's lookup results back to its original entries."""

        def propagate_results(entries: pa.Table, stripe_results: pa.Table) -> pa.Table:
            _, inverse = index_keys(unpack_array(entries["keys"], self.dtype))
            return _answers(entries, _unpack_ints(stripe_results)[inverse])

        cogrouped = self._by_stripe(entries_df).cogroup(
            stripe_results_df.groupBy("block_id", "bucket")
        )
        return cogrouped.applyInArrow(
            propagate_results, from_arrow_schema(_LOOKUP_RESULT_SCHEMA)
        )


def plan_key_space(
    spark: SparkSession, n_keys: int, dtype: np.dtype = KEY_64
) -> KeySpace:
    """Size a key space with small buckets, at least one per shuffle partition, and enough stripes for hot keys."""
    n_buckets = max(get_shuffle_partitions(spark), math.ceil(n_keys / KEYS_PER_BUCKET))
    return KeySpace(dtype, n_buckets, max(1, math.ceil(n_keys / KEYS_PER_STRIPE)))


def _answers(entries: pa.Table, values: np.ndarray) -> pa.Table:
    sizes = pc.binary_length(pc.struct_field(entries["values"], "small")).to_numpy()
    return pa.table(
        [entries["block_id"], entries["bucket"], _pack_ints(values, sizes)],
        schema=_LOOKUP_RESULT_SCHEMA,
    )


def map_blocks_with_lookups(
    blocks_df: DataFrame,
    lookups_df: DataFrame,
    func: Callable[[WordBlock, np.ndarray], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each block and the lookup results for its distinct keys, passed in key order."""

    def process_block(block: pa.Table, lookups: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [func(WordBlock.of_row(block, 0), _unpack_ints(lookups.sort_by("bucket")))]
        )

    return (
        blocks_df.groupBy("block_id")
        .cogroup(lookups_df.groupBy("block_id"))
        .applyInArrow(process_block, schema)
    )
