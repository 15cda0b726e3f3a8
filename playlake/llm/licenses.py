"""Detect license notices with MinHash LSH and exact containment, using only built-in DataFrame functions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.arrays import bind
from playlake.llm.documents import (
    ngram_hashes,
    with_struct_fields,
    word_ngrams,
    extract_words,
)
from playlake.llm.license_templates import TEMPLATES
from playlake.session import create_local_table

# The shortest notices have three words.
SHINGLE_WORDS = 3
# Window size in shingles. Consecutive windows overlap by half.
WINDOW = 8
_STRIDE = WINDOW // 2


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters that split a MinHash signature into ``bands`` bands of ``rows`` hashes each."""

    bands: int
    rows: int

    @classmethod
    def reaching(cls, recall: float, similarity: float, max_hashes: int = 128) -> Self:
        """Return the most selective banding with a collision probability of at least ``recall`` at the given Jaccard
        similarity. Falls back to one row per band if no banding fits within ``max_hashes``.
        """
        best = None
        for rows in range(1, max_hashes + 1):
            bands = math.ceil(math.log1p(-recall) / math.log1p(-(similarity**rows)))
            if best and bands * rows > max_hashes:
                break
            best = cls(bands, rows)
        return best

    def collision_probability(self, similarity: float) -> float:
        """Return the probability that two windows with the given Jaccard similarity share a band key."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, windows: Column) -> Column:
        """Return the distinct band keys for an array of windows, each an array of shingle hashes."""

        def hash_band(window: Column, band: Column) -> Column:
            def min_hash(row: int) -> Column:
                return F.array_min(
                    F.transform(
                        window,
                        lambda shingle: F.xxhash64(band * self.rows + row, shingle),
                    )
                )

            return F.xxhash64(*map(min_hash, range(self.rows)))

        bands = F.sequence(F.lit(0), F.lit(self.bands - 1))
        window_keys = F.transform(
            windows,
            lambda window: F.transform(bands, lambda band: hash_band(window, band)),
        )
        return F.array_distinct(F.flatten(window_keys))


def lowest_window_similarity(n_shingles: int, min_containment: float) -> float:
    """Return a lower bound on the best Jaccard similarity between windows of a text and of a template it contains.

    Missing shingles split the matching ones into runs. The longest run, capped according to the window overlap, fits
    within one text window and one template window.
    """
    min_matches = next(
        count
        for count in range(1, n_shingles + 1)
        if count / n_shingles >= min_containment
    )
    run_length = min(
        math.ceil(min_matches / (n_shingles - min_matches + 1)), WINDOW - _STRIDE + 1
    )
    return run_length / (WINDOW + min(n_shingles, WINDOW) - run_length)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_containment: float = 0.8,
    recall: float = 0.9999,
    max_template_bytes: int = 200_000,
) -> DataFrame:
    """Match documents to (license, text) templates whose shingle containment is at least ``min_containment``.

    Case and punctuation are ignored. Templates that share a MinHash band with a sliding window of the text become
    candidates, which are then verified by exact containment in the full text. The banding is tuned to retrieve an
    edited copy of any template with probability at least ``recall``. No shuffle is needed: the template index is
    embedded in the query plan, so the total template size must not exceed ``max_template_bytes``.

    Returns every row with ``license_matches`` (``license``, ``template`` as an index into ``templates``,
    ``containment``) and the distinct ``licenses``, both sorted. All matches are listed, so there is no tie-breaking.
    Results depend only on the text, so null and duplicate ids have no effect. Null and empty texts have no matches,
    and long texts are not truncated.
    """
    if not (0 < min_containment <= 1 and 0 < recall < 1):
        raise ValueError(
            "containment must be above 0 and at most 1, and recall must lie between 0 and 1"
        )
    if not 0 < sum(len(text.encode()) for _, text in templates) <= max_template_bytes:
        raise ValueError(
            f"the templates must have between 1 and {max_template_bytes} bytes; scan for more in turns"
        )
    index, banding, template_hashes = _build_template_index(
        docs.sparkSession, templates, min_containment, recall
    )

    def compute_band_keys(hashes: Column) -> Column:
        # Each MinHash value comes from one of the window's shingles, so a window that shares no shingle with any
        # template cannot collide. Skip computing its signature.
        def can_collide(shingles: Column) -> Column:
            return F.exists(shingles, lambda shingle: shingle.isin(template_hashes))

        return F.when(
            can_collide(hashes),
            banding.keys(F.filter(_sliding_windows(hashes), can_collide)),
        )

    def find_matches(words: Column) -> Column:
        band_keys = bind(ngram_hashes(words, SHINGLE_WORDS), compute_band_keys)
        candidates = bind(
            band_keys,
            lambda keys: F.filter(
                index, lambda template: F.arrays_overlap(template["keys"], keys)
            ),
        )
        scored = F.transform(candidates, lambda template: _containment(template, words))
        return F.sort_array(
            F.filter(scored, lambda match: match["containment"] >= min_containment)
        )

    matches_df = with_struct_fields(
        docs,
        F.struct(bind(_words(F.col("text")), find_matches).alias("license_matches")),
    )
    return matches_df.withColumn(
        "licenses", F.array_distinct("license_matches.license")
    )


def _words(text: Column) -> Column:
    return extract_words(F.lower(text), r"[\p{L}\p{N}]+")


def _sliding_windows(hashes: Column) -> Column:
    starts = F.sequence(
        F.lit(1),
        F.greatest(F.size(hashes) - WINDOW + _STRIDE, F.lit(1)),
        F.lit(_STRIDE),
    )
    return F.transform(starts, lambda start: F.slice(hashes, start, WINDOW))


def _containment(template: Column, words: Column) -> Column:
    matched_shingles = F.array_intersect(
        word_ngrams(words, SHINGLE_WORDS), template["shingles"]
    )
    ratio = F.size(matched_shingles) / F.size(template["shingles"])
    return F.struct(
        *(template[name].alias(name) for name in ("license", "template")),
        ratio.alias("containment"),
    )


def _build_template_index(
    spark: SparkSession,
    templates: Sequence[tuple[str, str]],
    min_containment: float,
    recall: float,
) -> tuple[Column, LshBanding, list[int]]:
    """Return the template index (shingles and band keys) as a constant column, the banding, and all shingle hashes."""
    rows = [
        (name, template_id, text) for template_id, (name, text) in enumerate(templates)
    ]
    words = _words(F.col("wording"))
    shingles_df = (
        create_local_table(spark, rows, "license string, template int, wording string")
        .withColumn("shingles", F.array_distinct(word_ngrams(words, SHINGLE_WORDS)))
        .withColumn("hashes", ngram_hashes(words, SHINGLE_WORDS))
    )
    hash_sets = [set(row.hashes) for row in shingles_df.select("hashes").collect()]
    if not all(hash_sets):
        raise ValueError(f"every template needs {SHINGLE_WORDS} words at least")
    banding = LshBanding.reaching(
        recall,
        min(
            lowest_window_similarity(len(hashes), min_containment)
            for hashes in hash_sets
        ),
    )
    entry = F.struct(
        "license",
        "template",
        "shingles",
        banding.keys(_sliding_windows(F.col("hashes"))).alias("keys"),
    )
    index_df = shingles_df.agg(F.collect_list(entry).alias("index"))
    index_json = index_df.select(F.to_json("index")).first()[0]
    return (
        F.from_json(F.lit(index_json), index_df.schema["index"].dataType),
        banding,
        sorted(set().union(*hash_sets)),
    )
