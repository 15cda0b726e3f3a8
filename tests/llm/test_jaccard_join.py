"""Test the Jaccard join against an all-pairs comparison, and connected components against a flood fill."""

import random
from collections import defaultdict

import pytest

from playlake.llm import jaccard_join, queries
from playlake.llm.components import find_connected_components
from playlake.llm.jaccard_join import drop_near_duplicates, jaccard_components
from playlake.session import create_local_table
from tests.llm.corpus import EDGE_CASE_ROWS, ascii_lower, generate_words, split, table
from tests.support.compare import assert_same_rows


def flood_fill(edges):
    neighbours, roots = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots


def brute_force(rows, ngram=5, threshold_pct=75):
    def build_shingles(text):
        words = split(ascii_lower(text or ""))
        return {
            " ".join(words[i : i + ngram])
            for i in range(max(len(words) - ngram + 1, bool(words)))
        }

    shingle_sets = [build_shingles(text) for _, text in rows]
    candidates = [
        index
        for index, (doc_id, _) in enumerate(rows)
        if shingle_sets[index] and doc_id is not None
    ]

    def meets_threshold(left, right):
        min_size, max_size = sorted((len(left), len(right)))
        return 100 * min_size >= threshold_pct * max_size and 100 * (
            overlap := len(left & right)
        ) >= threshold_pct * (min_size + max_size - overlap)

    pairs = [
        (a, b)
        for a in candidates
        for b in candidates
        if a < b and meets_threshold(shingle_sets[a], shingle_sets[b])
    ]
    roots = flood_fill((rows[a][0], rows[b][0]) for a, b in pairs)
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[index]),
            "component_id": roots.get(doc_id, doc_id),
            "n_links": sum(index in pair for pair in pairs),
        }
        for index, (doc_id, _) in enumerate(rows)
    ]


def drop_link_counts(rows):
    return [
        {name: value for name, value in row.items() if name != "n_links"}
        for row in rows
    ]


def test_near_duplicate_clusters_match_brute_force(spark, without_broadcasts):
    rng = random.Random(4)
    base = generate_words(rng, 120)
    long_text = generate_words(rng, 30_000)
    chain = generate_words(rng, 400)

    def perturb(words, n_edits):
        positions = set(rng.sample(range(len(words)), n_edits))
        return " ".join(
            rng.choice("xyz") if index in positions else word
            for index, word in enumerate(words)
        )

    texts = [perturb(base, rng.randint(0, 5)) for _ in range(80)] + [
        perturb(long_text, 50),
        perturb(long_text, 3000),
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)] + [
        " ".join(long_text).upper()
    ]
    # A Jaccard similarity of 3/4 is exactly at the threshold, and 2/3 is below it.
    texts += [
        "a b c d e f g h",
        "a b c d e f g",
        "k l m n o p q",
        "k l m n o p",
        "a b c d",
        "A B C D",
        "a b c",
    ]
    rows = [
        *zip(rng.sample(range(1000), len(texts)), texts, strict=True),
        (None, " ".join(base)),
        *EDGE_CASE_ROWS,
    ]
    rows += [(2000, "a b c"), (2000, "k l m n o p"), (2001, " ".join(long_text))]
    docs = table(spark, rows, ["n_shingles", "text_hash", "leader", "tokens"])
    assert_same_rows(
        jaccard_components(docs, group_size=8, block_bytes=20_000), brute_force(rows)
    )
    assert_same_rows(
        jaccard_components(docs, group_size=8, count_links=False),
        drop_link_counts(brute_force(rows)),
    )


def test_custom_ngram_and_threshold_on_overlapping_sets(spark):
    rng = random.Random(5)
    rows = [
        (doc_id, " ".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, 9))))
        for doc_id in range(150)
    ]
    assert_same_rows(
        jaccard_components(table(spark, rows), 1, 0.6, group_size=4),
        brute_force(rows, 1, 60),
    )
    without_counts = jaccard_components(
        table(spark, rows), 1, 0.6, group_size=4, count_links=False
    )
    assert_same_rows(without_counts, drop_link_counts(brute_force(rows, 1, 60)))


def test_single_edge_merges_two_large_clusters(spark):
    def build_text(start, *extra_words):
        return " ".join([*(f"w{i}" for i in range(start, start + 100)), *extra_words])

    # Texts match at an offset of ten words but not twenty, so only rows 1 and 2 connect the first two clusters.
    rows = [
        (100 * start + n + 10, build_text(start, f"own{start}.{n}"))
        for start in (0, 30, 50)
        for n in range(40)
    ]
    rows += [(1, build_text(10)), (2, build_text(20))]
    expected = drop_link_counts(brute_force(rows, ngram=1))
    assert {row["component_id"] for row in expected} == {1, 5010}
    assert_same_rows(
        jaccard_components(table(spark, rows), 1, group_size=8, count_links=False),
        expected,
    )


def test_deduplicates_large_cluster_without_comparing_all_group_pairs(
    spark, monkeypatch
):
    pair_counts = []
    original_links = jaccard_join._links

    def spy_links(pairs, threshold):
        pair_counts.append(pairs.count())
        return original_links(pairs, threshold)

    monkeypatch.setattr(jaccard_join, "_links", spy_links)
    base = " ".join(generate_words(random.Random(19), 60))
    docs = table(spark, [(doc_id, f"{base} {doc_id}") for doc_id in range(1600)])
    assert [
        row.doc_id for row in drop_near_duplicates(docs, group_size=16).collect()
    ] == [0]
    # Comparing all pairs of the 100 groups would take 5,050 comparisons.
    assert sum(pair_counts) < 400


def test_counts_all_links_among_many_exact_and_near_duplicates(spark):
    rng = random.Random(18)
    base = " ".join(generate_words(rng, 60))
    texts = [base] * 1500 + [f"{base} {i}" for i in range(1500)]
    texts += [" ".join(generate_words(rng, 30)) for _ in range(1500)]
    result = (
        jaccard_components(table(spark, list(enumerate(texts))))
        .drop("n_shingles")
        .collect()
    )
    assert sorted(map(tuple, result)) == [
        (i, 0, 2999) if i < 3000 else (i, i, 0) for i in range(4500)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "nothing in common")]])
def test_tables_without_near_duplicates(spark, rows):
    assert_same_rows(jaccard_components(table(spark, rows)), brute_force(rows))


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    deduplicated = drop_near_duplicates(
        table(
            spark,
            [*EDGE_CASE_ROWS, *[(1, "only itself, twice")] * 2],
            ["keeper", "text_hash"],
        )
    )
    expected = [
        row for row in [*EDGE_CASE_ROWS, (1, "only itself, twice")] if row[0] != 9005
    ]
    assert_same_rows(
        deduplicated,
        [
            {"doc_id": i, "text": t, "keeper": "extra", "text_hash": "extra"}
            for i, t in expected
        ],
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(6)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(400, 600)),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    result = find_connected_components(
        create_local_table(spark, [*edges, (7, None)], "a long, b long")
    )
    assert dict(result.collect()) == {
        node: root for node, root in flood_fill(edges).items() if node != root
    }


def test_report_matches_brute_force(spark, sample_lake):
    rows = [(row["doc_id"], row["text"]) for row in sample_lake.rows("documents")]
    assert_same_rows(
        queries.near_duplicate_groups(spark, sample_lake.path), brute_force(rows)
    )
