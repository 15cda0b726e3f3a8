"""Test key tables: sorting, aggregation and handling of hot-key skew."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playlake.llm.tallies import (
    KEY_64,
    KEY_128,
    KEYS_PER_STRIPE,
    KeySpace,
    combine_by_key,
    plan_key_space,
    map_blocks_with_lookups,
    sort_keys,
)
from playlake.llm.word_blocks import build_word_blocks
from tests.llm.corpus import table
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows

# Many of these keys differ only in their low-order bits, which the sort's fast path ignores.
KEYS = st.lists(
    st.integers(0, 9) | st.integers(2**64 - 9, 2**64 - 1) | st.integers(0, 2**64 - 1),
    max_size=60,
)


@settings(deadline=None, database=None)
@given(KEYS, st.sampled_from([KEY_64, KEY_128]))
def test_key_sort_is_stable(values, dtype):
    keys = np.array(values + values[::-1], np.uint64).view(dtype)
    sorted_keys, indices = sort_keys(keys)
    assert (
        indices.tolist() == np.argsort(keys, kind="stable").tolist()
        and (sorted_keys == keys[indices]).all()
    )


@settings(deadline=None, database=None)
@given(KEYS, st.integers(1, 10**6), st.integers(1, 5))
def test_partitions_cover_each_key_once_without_splitting_buckets(
    values, n_buckets, n_partitions
):
    space = KeySpace(KEY_64, n_buckets)
    keys = np.sort(np.array(values, np.uint64))
    partitions = [
        space.share(keys, index, n_partitions) for index in range(n_partitions)
    ]
    assert np.concatenate(partitions).tolist() == keys.tolist()
    assert sum(len(set(space.bucket_of(partition))) for partition in partitions) == len(
        set(space.bucket_of(keys))
    )


@pytest.mark.parametrize(
    ("combine", "expected"), [(np.add, 30 * sum(range(-5, 595))), (np.minimum, -5)]
)
def test_hot_key_does_not_skew_bucket_sizes(spark, combine, expected):
    rows = [
        (doc_id, "hot " * 30 + " ".join(f"w{doc_id}.{n}" for n in range(30)))
        for doc_id in range(-5, 595)
    ]
    blocks, n_words = build_word_blocks(
        table(spark, rows), lower_case=False, block_bytes=20_000
    )
    space = KeySpace(KEY_64, 16)

    def aggregate_by_word(block):
        return combine_by_key(
            block.words,
            np.repeat(block.origins.field("doc_id").to_numpy(), block.lengths),
            combine,
        )

    def get_first_word_total(block, lookup_values):
        return pa.record_batch(
            {"total": lookup_values[aggregate_by_word(block)[2][:1]]}
        )

    entries = space.entries(blocks, lambda block: aggregate_by_word(block)[:2])
    bucket_sizes = dict(
        entries.groupBy("bucket").agg(F.sum(F.length("keys"))).collect()
    ).values()
    assert n_words == 36_000 and max(bucket_sizes) < 1.25 * min(bucket_sizes)
    totals = map_blocks_with_lookups(
        blocks, space.combined(entries, combine), get_first_word_total, "total long"
    )
    assert {total for (total,) in totals.collect()} == {expected}


def test_striping_does_not_change_results(spark):
    rows = [(doc_id, "hot " * 30 + f"w{doc_id} v{doc_id % 7}") for doc_id in range(200)]
    blocks, _ = build_word_blocks(
        table(spark, rows), lower_case=False, block_bytes=1000
    )
    unstriped = KeySpace(KEY_64, 4)
    striped = KeySpace(KEY_64, 4, stripes=5)
    entries = unstriped.entries(
        blocks, lambda block: np.unique(block.words, return_counts=True)
    )
    subset = entries.filter("block_id % 2 = 0")
    assert_same_rows(
        striped.join(entries, striped.totals(subset)),
        collect_rows(unstriped.join(entries, unstriped.totals(subset))),
    )
    for combine in (np.add, np.minimum):
        assert_same_rows(
            striped.combined(entries, combine),
            collect_rows(unstriped.combined(entries, combine)),
        )


def test_stripe_count_scales_with_key_count(spark):
    assert [
        plan_key_space(spark, n_keys).stripes
        for n_keys in (0, KEYS_PER_STRIPE, 100 * KEYS_PER_STRIPE)
    ] == [1, 1, 100]


def test_aggregation_and_join_reuse_shuffle_exchange(spark):
    blocks, _ = build_word_blocks(
        table(spark, [(doc_id, f"hot w{doc_id}") for doc_id in range(20)]),
        lower_case=False,
    )
    space = KeySpace(KEY_64, 4)
    entries = space.entries(
        blocks, lambda block: np.unique(block.words, return_counts=True)
    )
    joined = space.join(entries, space.totals(entries))
    assert joined.collect() and "ReusedExchange" in get_physical_plan(joined)
