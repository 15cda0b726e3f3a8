"""Exact Jaccard similarity self-join on document word n-grams, using a token-group matrix.

1. Count shingles across the corpus. Shingles unique to one row cannot contribute to an overlap, so only their count
   is kept, and rows with too many of them are pruned. Rows with identical shingle sets are collapsed into one.
2. Group sets by signature, a MinHash value that similar sets tend to share. Split oversized groups.
3. Build a matrix of which groups contain which tokens, and use its rare tokens to find candidate group pairs.
4. Bound each set's overlap using the candidate group's token union, and compare only the qualifying sets with that
   group's members.

When link counts are not needed, large clusters of near-duplicates ("families") are connected first, at a cost linear
in their size. Groups in the same family are then never compared, since links between them cannot change a component.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.components import find_connected_components
from playlake.llm.documents import join_on_row_key
from playlake.llm.tallies import (
    index_keys,
    plan_key_space,
    map_blocks_with_lookups,
    pack_array,
)
from playlake.llm.token_groups import (
    GROUPS_SCHEMA,
    LINKS_SCHEMA,
    MEMBER_FIELDS,
    build_groups,
    open_groups,
    min_required_overlap,
)
from playlake.llm.word_blocks import (
    BLOCK_BYTES,
    WordBlock,
    pair_hash,
    run_starts,
    build_word_blocks,
)
from playlake.operators.lookup import Lookup
from playlake.operators.rows import make_unique_column_name
from playlake.session import materialize_and_clean_up, materialize

_PROFILE_SCHEMA = """
    doc_id long, text_hash long, n_shingles long, n_shared long, signature long, second_signature long, tokens binary
"""
# Group size also accounts for token count: a set counts as one member per this many tokens, rounded up.
_TOKENS_PER_MEMBER = 512


def jaccard_components(
    docs: DataFrame,
    ngram: int = 5,
    threshold: float = 0.75,
    group_size: int = 512,
    block_bytes: int = BLOCK_BYTES,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by linking those whose word n-gram sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than ``ngram`` words forms one shingle.
    The result is exact, with no links dropped or capped. Groups hold at most about ``group_size`` sets, so a family of
    m distinct near-duplicates costs (m / group_size)^2 small distributed matrix products; exact duplicates add no
    cost. With ``count_links=False``, the cost is a small multiple of m / group_size, the components are the same, and
    ``n_links`` is omitted.

    Returns one row per input row, with only these columns: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ID in the connected component) and ``n_links`` (the number of other rows linked to it). Null and empty texts have
    no links, and long texts are not truncated. Rows with the same ID belong to the same component. Rows with a null
    ID have no links and no component.
    """
    build = partial(
        _find_linked_rows, docs, ngram, threshold, group_size, block_bytes, count_links
    )
    return materialize_and_clean_up(docs.sparkSession, build).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame, ngram: int = 5, threshold: float = 0.75, group_size: int = 512
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest ID in each component found by :func:`jaccard_components`.

    All input columns are preserved. Rows with the same ID and text are reduced to one. Rows with a null ID or no
    words belong to no component and are kept.
    """

    def find_duplicates() -> DataFrame:
        linked_rows = _find_linked_rows(
            docs, ngram, threshold, group_size, BLOCK_BYTES, count_links=False
        )
        return linked_rows.filter(F.col("component_id") < F.col("doc_id")).distinct()

    canonical_id_column = make_unique_column_name(docs, "keeper")
    duplicates = materialize_and_clean_up(
        docs.sparkSession, find_duplicates
    ).withColumnRenamed("component_id", canonical_id_column)
    return (
        join_on_row_key(docs, duplicates, canonical_id_column, distinct=True)
        .filter(F.col(canonical_id_column).isNull())
        .drop(canonical_id_column)
    )


def _find_linked_rows(
    docs: DataFrame,
    ngram: int,
    similarity: float,
    group_size: int,
    block_bytes: int,
    count_links: bool,
) -> DataFrame:
    if ngram < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "ngram must be positive, and the threshold must be above 0 and at most 1"
        )
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    profiles = materialize_and_clean_up(
        docs.sparkSession, partial(_build_profiles, docs, ngram, threshold, block_bytes)
    )
    first_value_aggs = [
        F.first(name).alias(name)
        for name in profiles.drop("doc_id", "text_hash", "set_hash").columns
    ]
    sets = materialize(
        profiles.filter(F.col("set_hash").isNotNull())
        .groupBy("set_hash")
        .agg(
            F.min("doc_id").alias("leader"),
            F.count("*").alias("copies"),
            *first_value_aggs,
        )
    )
    sets = (
        _with_null_family(sets)
        if count_links
        else _assign_families(sets, threshold, group_size)
    )
    links = _links(
        _build_pairs_to_verify(_build_groups(sets, threshold, group_size)), threshold
    )

    link_counts = links.groupBy("set_hash").agg(F.sum("n_links").alias("n_links"))
    set_stats = sets.select("set_hash", "leader", "copies").join(
        link_counts, "set_hash", "left"
    )
    doc_stats = profiles.select("doc_id", "text_hash", "n_shingles", "set_hash")
    doc_stats = materialize(
        Lookup(set_stats, ["set_hash"], weight="copies")
        .join(doc_stats, "left")
        .drop("set_hash")
    )
    membership_links = doc_stats.select("doc_id", "leader").union(
        sets.select("leader", "family")
    )
    roots = find_connected_components(
        links.select("leader", "root").union(membership_links)
    )
    linked_rows = doc_stats.join(
        roots, F.col("doc_id") == F.col("node"), "left"
    ).select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("n_links")).alias("n_links"),
    )
    return linked_rows if count_links else linked_rows.drop("n_links")


def _build_profiles(
    docs: DataFrame, ngram: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Compute each row's shingle count, plus the shared tokens and set hash for rows that could meet the threshold."""
    blocks, n_words = build_word_blocks(docs, True, block_bytes)
    key_space = plan_key_space(docs.sparkSession, n_words)
    frequencies = materialize(
        key_space.combined(
            key_space.entries(blocks, partial(_count_shingles, ngram=ngram)), np.add
        )
    )
    profiles = map_blocks_with_lookups(
        blocks,
        frequencies,
        partial(_profile_block, ngram=ngram, threshold=threshold),
        _PROFILE_SCHEMA,
    )
    # A set with a unique token cannot equal any other set. Unique tokens are not stored, so hash the row key instead.
    row_key_salt = F.when(
        F.col("n_shared") < F.col("n_shingles"), F.concat_ws(" ", "doc_id", "text_hash")
    )
    set_hash = F.unhex(F.md5(F.concat_ws(" ", F.sha2("tokens", 256), row_key_salt)))
    return profiles.withColumn(
        "set_hash",
        F.when((F.col("n_shared") > 0) & F.col("doc_id").isNotNull(), set_hash),
    )


def _build_shingle_sets(
    block: WordBlock, ngram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct shingles and its distinct (text, shingle) pairs as two index arrays."""
    text_idx, starts = block.first_positions(
        np.maximum(block.lengths - ngram + 1, block.lengths > 0)
    )
    lengths = block.lengths[text_idx]
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(ngram):
        hashes = np.where(
            offset < lengths,
            pair_hash(hashes, block.words.take(starts + offset, mode="clip")),
            hashes,
        )
    shingles, shingle_idx = index_keys(hashes)
    pairs = np.sort(text_idx << 32 | shingle_idx)
    pairs = pairs[run_starts(pairs)]
    return shingles, pairs >> 32, pairs & 0xFFFFFFFF


def _count_shingles(block: WordBlock, ngram: int) -> tuple[np.ndarray, np.ndarray]:
    shingles, _, shingle_idx = _build_shingle_sets(block, ngram)
    return shingles, np.bincount(shingle_idx)


def _profile_block(
    block: WordBlock, frequencies: np.ndarray, ngram: int, threshold: Fraction
) -> pa.RecordBatch:
    shingles, text_idx, shingle_idx = _build_shingle_sets(block, ngram)
    count_per_text = partial(np.bincount, minlength=len(block.lengths))
    set_sizes = count_per_text(text_idx)
    is_shared = frequencies[shingle_idx] > 1
    is_candidate = (
        count_per_text(text_idx[is_shared]) * threshold.denominator
        >= set_sizes * threshold.numerator
    )
    keep_mask = is_shared & is_candidate[text_idx]
    text_idx = text_idx[keep_mask]
    shingle_idx = shingle_idx[keep_mask]
    # The sort is stable, so tokens of equal frequency stay in hash order, which is consistent across blocks.
    shingle_idx = shingle_idx[np.lexsort((frequencies[shingle_idx], text_idx))]
    tokens = shingles[shingle_idx].view(np.int64)
    n_shared = count_per_text(text_idx)
    last_rare_idx = (np.cumsum(n_shared) - min_required_overlap(set_sizes, threshold))[
        text_idx
    ]
    # Shingles about as frequent as a set's last rare token characterize its family. Much more frequent ones are
    # boilerplate and would group unrelated documents; much rarer ones are edits and would fragment a large family.
    is_typical = (
        np.abs(
            np.log2(frequencies[shingle_idx] / frequencies[shingle_idx[last_rare_idx]])
        )
        <= 1
    )
    signatures, second_signatures = np.full((2, len(set_sizes)), np.iinfo(np.int64).max)
    np.minimum.at(signatures, text_idx[is_typical], tokens[is_typical])
    np.minimum.at(
        second_signatures,
        text_idx[is_typical],
        pair_hash(shingles[shingle_idx[is_typical]], 1).view(np.int64),
    )
    return pa.record_batch(
        {
            "doc_id": block.origins.field("doc_id"),
            "text_hash": block.origins.field("text_hash"),
            "n_shingles": set_sizes,
            "n_shared": n_shared,
            "signature": signatures,
            "second_signature": second_signatures,
            "tokens": pack_array(tokens, n_shared),
        }
    )


def _with_null_family(sets: DataFrame) -> DataFrame:
    return sets.withColumn("family", F.lit(None).cast("long"))


def _assign_families(
    sets: DataFrame, threshold: Fraction, group_size: int
) -> DataFrame:
    """Add a ``family`` column: the root ID of a verified cluster too large for one group, or null otherwise.

    Sets with skewed signatures are grouped by two independent signatures and compared only within each group.
    The two groupings overlap, which connects a family across groups.
    """
    skewed_signatures = _find_skewed_keys(sets, "signature", group_size)
    if skewed_signatures.table.isEmpty():
        return _with_null_family(sets)

    def find_families() -> DataFrame:
        exploded_signature = F.explode(F.array("signature", "second_signature"))
        exploded_sets = skewed_signatures.join(
            _with_null_family(sets), "left_semi"
        ).withColumn("signature", exploded_signature)
        links = _links(
            _build_self_comparisons(
                _build_groups(exploded_sets, threshold, group_size)
            ),
            threshold,
        )
        roots = find_connected_components(links.select("leader", "root")).toDF(
            "leader", "family"
        )
        return _find_skewed_keys(sets.join(roots, "leader"), "family", group_size).join(
            roots, "left_semi"
        )

    return sets.join(
        materialize_and_clean_up(sets.sparkSession, find_families), "leader", "left"
    )


def _find_skewed_keys(sets: DataFrame, key: str, group_size: int) -> Lookup:
    """Return a lookup of the ``key`` values whose ``load`` exceeds ``group_size``, with that load."""
    loads = sets.groupBy(key).agg(
        F.sum(F.ceil(F.col("n_shared") / _TOKENS_PER_MEMBER)).alias("load")
    )
    return Lookup(loads.filter(F.col("load") > group_size), [key], weight="load")


def _build_groups(sets: DataFrame, threshold: Fraction, group_size: int) -> DataFrame:
    """Group sets by ``family``, or by signature if it is null, salting skewed keys to split oversized groups."""
    family = F.col("family")
    sets = sets.withColumn(
        "signature",
        F.when(family.isNull(), F.col("signature")).otherwise(F.xxhash64(family)),
    )
    salt = F.pmod(
        F.xxhash64("signature", "set_hash"), F.ceil(F.col("load") / group_size)
    )
    members = F.collect_list(F.struct(*MEMBER_FIELDS, "tokens")).alias("members")
    sets_with_load = _find_skewed_keys(sets, "signature", group_size).join(sets, "left")
    grouped_sets = sets_with_load.groupBy("signature", family, salt).agg(members)
    groups = grouped_sets.select(family, "members").mapInArrow(
        partial(build_groups, threshold=threshold), GROUPS_SCHEMA
    )
    return materialize(groups.withColumn("group_id", F.monotonically_increasing_id()))


def _find_candidate_group_pairs(groups: DataFrame) -> DataFrame:
    """Return distinct (``group_id``, ``other_id``) pairs that share a rare token and are not in the same family."""
    token_groups = groups.select(
        F.explode("rare_tokens").alias("token"), "group_id", "family"
    )
    other_groups = token_groups.toDF("token", "other_id", "other_family")
    is_canonical_order = F.col("other_family").isNotNull() | (
        F.col("group_id") < F.col("other_id")
    )
    no_family_pairs = (
        token_groups.filter(F.col("family").isNull())
        .join(other_groups, "token")
        .filter(is_canonical_order)
    )
    # Join to each token's families before expanding to their groups, so same-family group pairs are never generated.
    token_families = other_groups.select("token", "other_family").dropna().distinct()
    candidate_families = token_groups.join(token_families, "token").filter(
        F.col("family") < F.col("other_family")
    )
    cross_family_pairs = candidate_families.join(
        other_groups, ["token", "other_family"]
    )
    return (
        no_family_pairs.unionByName(cross_family_pairs)
        .select("group_id", "other_id")
        .distinct()
    )


def _build_self_comparisons(groups: DataFrame) -> DataFrame:
    unverified_groups = groups.filter(
        F.col("family").isNull() & (F.size("group.members") > 1)
    )
    return unverified_groups.select(
        "group", F.lit(None).cast(groups.schema["group"].dataType).alias("other")
    )


def _build_pairs_to_verify(groups: DataFrame) -> DataFrame:
    """Return candidate (``group``, ``other``) pairs, plus self-comparisons for multi-member groups with no family."""
    group_data = groups.select("group_id", "group")
    candidate_pairs = (
        _find_candidate_group_pairs(groups)
        .join(group_data.toDF("other_id", "other"), "other_id")
        .join(group_data, "group_id")
    )
    return candidate_pairs.select("group", "other").union(
        _build_self_comparisons(groups)
    )


def _links(pairs: DataFrame, threshold: Fraction) -> DataFrame:
    return materialize(
        pairs.mapInArrow(partial(open_groups, threshold=threshold), LINKS_SCHEMA)
    )
