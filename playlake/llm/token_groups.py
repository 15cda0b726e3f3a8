"""Groups of similar token sets, compared by exact Jaccard similarity after pruning with their token unions."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema

from playlake.llm.tallies import unpack_array
from playlake.llm.word_blocks import concat_ranges

# Fields of a distinct token set: hash, minimum document id, row count, set size and number of stored tokens.
MEMBER_FIELDS = ("set_hash", "leader", "copies", "n_shingles", "n_shared")
_MEMBER_TYPE = pa.struct(
    [
        (name, pa.binary() if name == "set_hash" else pa.int64())
        for name in MEMBER_FIELDS
    ]
)
_GROUP_TYPE = pa.struct(
    [
        ("members", pa.list_(_MEMBER_TYPE)),
        ("union", pa.binary()),
        ("cells", pa.binary()),
    ]
)
_GROUP_SCHEMA = pa.schema(
    {"group": _GROUP_TYPE, "rare_tokens": pa.list_(pa.int64()), "family": pa.int64()}
)
_LINK_SCHEMA = pa.schema(
    {
        "set_hash": pa.binary(),
        "leader": pa.int64(),
        "root": pa.int64(),
        "n_links": pa.int64(),
    }
)
GROUPS_SCHEMA = from_arrow_schema(_GROUP_SCHEMA)
LINKS_SCHEMA = from_arrow_schema(_LINK_SCHEMA)

_COLUMNS_PER_PRODUCT = 4096


def min_required_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum number of shared tokens that a set of each size needs to reach ``threshold``."""
    return -(-sizes * threshold.numerator // threshold.denominator)


@dataclass(frozen=True)
class TokenGroup:
    """Token sets stored as a sparse matrix, with one row per member and one column per token in sorted ``union``."""

    members: pa.StructArray
    union: np.ndarray
    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, serialized: pa.StructScalar) -> Self:
        """Deserialize a group produced by :func:`build_groups`."""
        members = serialized["members"].values
        rows = np.repeat(np.arange(len(members)), members.field("n_shared").to_numpy())
        union = np.frombuffer(serialized["union"].as_py(), np.int64)
        return cls(
            members, union, rows, np.frombuffer(serialized["cells"].as_py(), np.int32)
        )

    def field(self, name: str) -> np.ndarray:
        """Return the value of a numeric field for each member."""
        return self.members.field(name).to_numpy()

    def qualifying(self, tokens: np.ndarray, threshold: Fraction) -> Self:
        """Restrict the group to ``tokens``, a subset of its union, and drop members that cannot reach ``threshold``.

        A link requires an overlap of ``threshold`` times the member's size. The overlap with all of ``tokens`` is an
        upper bound on the overlap with any subset of them.
        """
        token_mask = np.isin(self.union, tokens, assume_unique=True)
        max_overlap = np.bincount(
            self.rows[token_mask[self.columns]], minlength=len(self.members)
        )
        member_mask = max_overlap >= min_required_overlap(
            self.field("n_shingles"), threshold
        )
        cell_mask = token_mask[self.columns] & member_mask[self.rows]
        rows = (np.cumsum(member_mask) - 1)[self.rows[cell_mask]]
        columns = (np.cumsum(token_mask) - 1)[self.columns[cell_mask]]
        return TokenGroup(self.members.filter(member_mask), tokens, rows, columns)

    def dense_slices(self) -> Iterator[np.ndarray]:
        """Yield the binary matrix as dense slices with a bounded number of columns."""
        for start in range(0, len(self.union), _COLUMNS_PER_PRODUCT):
            width = min(_COLUMNS_PER_PRODUCT, len(self.union) - start)
            cell_mask = (self.columns >= start) & (self.columns < start + width)
            matrix = np.zeros((len(self.members), width), np.float32)
            matrix[self.rows[cell_mask], self.columns[cell_mask] - start] = 1
            yield matrix


def build_groups(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Convert lists of ``members``, each with ``tokens`` sorted by ascending frequency, to ``GROUPS_SCHEMA`` rows.

    ``rare_tokens`` holds the tokens used for prefix filtering: two linked sets must share a token before the last
    ``required overlap - 1`` tokens of either. Each list's ``family`` is passed through unchanged.
    """
    for batch in batches:
        groups, rare_tokens = [], []
        for member_list in batch["members"]:
            members = pa.RecordBatch.from_struct_array(member_list.values)
            tokens = unpack_array(members["tokens"])
            n_shared = members["n_shared"].to_numpy()
            union, columns = np.unique(tokens, return_inverse=True)
            min_overlap = min_required_overlap(
                members["n_shingles"].to_numpy(), threshold
            )
            rare_tokens.append(
                np.unique(
                    tokens[
                        concat_ranges(
                            np.cumsum(n_shared) - n_shared, n_shared - min_overlap + 1
                        )
                    ]
                )
            )
            groups.append(
                (
                    members.select(MEMBER_FIELDS).to_pylist(),
                    union.tobytes(),
                    np.int32(columns).tobytes(),
                )
            )
        yield pa.record_batch(
            [groups, rare_tokens, batch["family"]], schema=_GROUP_SCHEMA
        )


def open_groups(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Compare the members of each ``group`` with those of its ``other`` group, or with each other if that is null.

    Individual pairs are not emitted. Each linked member yields one ``LINKS_SCHEMA`` row with the number of rows it is
    linked to and the minimum leader in its connected component, both local to this comparison.
    """
    for batch in batches:
        link_batches = []
        for group, other in zip(batch["group"], batch["other"], strict=True):
            if other.is_valid:
                link_batches += _find_links_between_groups(
                    TokenGroup.of(group), TokenGroup.of(other), threshold
                )
            else:
                link_batches += _find_links_within_group(
                    TokenGroup.of(group), threshold
                )
        yield from pa.Table.from_batches(
            link_batches, _LINK_SCHEMA
        ).combine_chunks().to_batches()


def _find_links_within_group(
    group: TokenGroup, threshold: Fraction
) -> list[pa.RecordBatch]:
    group = group.qualifying(group.union[np.bincount(group.columns) > 1], threshold)
    adjacency = _build_link_matrix(group, group, threshold)
    np.fill_diagonal(adjacency, True)
    roots, _ = _find_component_roots(
        adjacency, group.field("leader"), group.field("leader")
    )
    return [
        _build_link_batch(
            group, roots, adjacency @ group.field("copies") - group.field("copies")
        )
    ]


def _find_links_between_groups(
    left: TokenGroup, right: TokenGroup, threshold: Fraction
) -> list[pa.RecordBatch]:
    shared_tokens = np.intersect1d(left.union, right.union, assume_unique=True)
    left = left.qualifying(shared_tokens, threshold)
    if not len(left.members):
        return []
    right = right.qualifying(shared_tokens, threshold)
    adjacency = _build_link_matrix(left, right, threshold)
    left_roots, right_roots = _find_component_roots(
        adjacency, left.field("leader"), right.field("leader")
    )
    return [
        _build_link_batch(left, left_roots, adjacency @ right.field("copies")),
        _build_link_batch(right, right_roots, left.field("copies") @ adjacency),
    ]


def _build_link_matrix(
    left: TokenGroup, right: TokenGroup, threshold: Fraction
) -> np.ndarray:
    overlap = np.zeros((len(left.members), len(right.members)), np.int64)
    for left_slice, right_slice in zip(
        left.dense_slices(), right.dense_slices(), strict=True
    ):
        overlap += (left_slice @ right_slice.T).astype(np.int64)
    union_sizes = (
        left.field("n_shingles")[:, None] + right.field("n_shingles") - overlap
    )
    return overlap * threshold.denominator >= union_sizes * threshold.numerator


def _find_component_roots(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate labels to find the minimum reachable from each row and column of an adjacency matrix."""
    sentinel = np.iinfo(np.int64).max
    while True:
        right = np.minimum(
            right,
            np.where(adjacency, left[:, None], sentinel).min(axis=0, initial=sentinel),
        )
        next_left = np.minimum(
            left, np.where(adjacency, right, sentinel).min(axis=1, initial=sentinel)
        )
        if np.array_equal(next_left, left):
            return left, right
        left = next_left


def _build_link_batch(
    group: TokenGroup, roots: np.ndarray, n_links: np.ndarray
) -> pa.RecordBatch:
    columns = [
        group.members.field("set_hash"),
        group.members.field("leader"),
        roots,
        n_links,
    ]
    return pa.record_batch(columns, schema=_LINK_SCHEMA).filter(n_links > 0)
