"""Test license detection against brute-force shingle containment for every template and document."""

import random

import pytest
import regex
from pyspark.sql import functions as F

from playlake.llm import queries
from playlake.llm.license_templates import TEMPLATES
from playlake.llm.licenses import LshBanding, scan_licenses
from tests.llm.corpus import EDGE_CASE_ROWS, generate_prose, table
from tests.support.compare import assert_same_rows, get_physical_plan


def shingles(text):
    words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:], strict=False))


def brute_force(rows):
    templates = sorted(
        (name, index, shingles(template_text))
        for index, (name, template_text) in enumerate(TEMPLATES)
    )
    for doc_id, text in rows:
        doc_shingles = shingles(text)
        scores = [
            (
                name,
                index,
                len(template_shingles & doc_shingles) / len(template_shingles),
            )
            for name, index, template_shingles in templates
        ]
        matches = [
            {"license": name, "template": index, "containment": score}
            for name, index, score in scores
            if score >= 0.8
        ]
        yield {
            "doc_id": doc_id,
            "licenses": sorted({m["license"] for m in matches}),
            "license_matches": matches,
        }


def test_detects_notices_at_every_alignment_and_after_edits(spark):
    rng = random.Random(8)
    texts = [
        f"{generate_prose(rng, 30_000)} ALL rights\nreserved! Under the MIT license.",
        "all rights",
        "rights reserved all",
    ]
    for _, template_text in TEMPLATES:
        texts += [
            template_text,
            *(
                f"{generate_prose(rng, offset)} {template_text.upper()} {generate_prose(rng, 12)}"
                for offset in range(5)
            ),
        ]
        for n_edits in (1, 2, 3):
            words = template_text.split()
            for _ in range(n_edits):
                words.insert(rng.randrange(len(words)), "edited")
            texts.append(
                f"{generate_prose(rng, 9)} {' '.join(words)} {generate_prose(rng, 9)}"
            )
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result = scan_licenses(table(spark, rows, ["licenses", "license_matches", "keys"]))
    assert_same_rows(result.drop("text", "keys"), list(brute_force(rows)))


@pytest.mark.parametrize("similarity", [0.05, 1 / 8, 0.5, 0.9])
def test_lsh_banding_meets_target_recall(similarity):
    assert (
        LshBanding.reaching(0.9999, similarity).collision_probability(similarity)
        >= 0.9999
    )


def test_lsh_collision_rate_matches_theoretical_probability(spark):
    banding = LshBanding(bands=6, rows=2)

    def build_band_keys(start):
        return banding.keys(
            F.array(
                F.array(
                    *(F.xxhash64("id", F.lit(start + offset)) for offset in range(8))
                )
            )
        )

    collisions = (
        spark.range(4000)
        .filter(F.arrays_overlap(build_band_keys(0), build_band_keys(4)))
        .count()
    )
    assert collisions / 4000 == pytest.approx(
        banding.collision_probability(4 / 12), abs=0.03
    )


def test_empty_input_and_invalid_templates(spark):
    assert scan_licenses(table(spark, [])).count() == 0
    for templates in ([], [("Short", "two words")], [("Long", "word " * 100_000)]):
        with pytest.raises(ValueError, match="template"):
            scan_licenses(table(spark, []), templates)


def test_report_matches_brute_force_without_python_udfs_or_shuffles(spark, sample_lake):
    report = queries.license_report(spark, sample_lake.path)
    assert not regex.search("Python|Exchange", get_physical_plan(report))
    assert_same_rows(
        report,
        list(
            brute_force(
                (row["doc_id"], row["text"]) for row in sample_lake.rows("documents")
            )
        ),
    )
