"""Rule-based quality filtering with a bounded false rejection rate, using only built-in DataFrame functions.

Calibration follows "Learn then Test" (Angelopoulos et al., 2021). Each candidate set of cutoffs is evaluated with an
exact binomial hypothesis test on labelled documents, and only cutoffs that pass are used.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.arrays import bind, labels_where
from playlake.functions.cells import column
from playlake.llm import signals
from playlake.llm.binomial import binomial_p_value
from playlake.llm.documents import with_struct_fields, extract_words
from playlake.operators.lookup import Lookup
from playlake.session import materialize, materialize_with_metric

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Maps each metric column to its nominal per-word limit.
RULES = {"n_symbols": 0.1, "n_capitals": 0.2, "n_stutters": 0.1, "n_dup_lines": 0.05}
# Each candidate set of cutoffs scales all nominal limits by one of these factors, from 0.25 to 8.
TOLERANCES = tuple(2 ** (step / 4) for step in range(-8, 13))


def filter_by_rules(
    docs: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Mapping[str, float] = RULES,
) -> DataFrame:
    """Compute text metrics, calibrate cutoffs on the labelled documents, and apply them to all documents.

    Texts are read once and never shuffled. Returns one row per input row, including duplicates and null ids, with only
    ``doc_id``, ``stratum`` (the ``strata`` columns as JSON, with null treated as a regular value), and the columns
    added by :func:`compute_text_metrics` and :func:`apply_cutoffs`.
    """
    stratum = F.to_json(F.struct(*map(column, strata)))
    metrics_df = materialize(
        compute_text_metrics(
            docs.select("doc_id", "text", stratum.alias("stratum"))
        ).drop("text")
    )
    return apply_cutoffs(
        metrics_df,
        calibrate_cutoffs(metrics_df, labels, max_false_rejection, confidence, rules),
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Add count metrics, computed over the full text, and a ``base_failed`` flag to ``docs``.

    Text is split on ASCII whitespace. A text fails the base checks if it has fewer than ``MIN_WORDS`` words (including
    null and empty texts), or if more than ``MAX_REPEAT_PERCENT`` percent of its words are in repeated windows.
    """
    text = F.col("text")

    def build_metrics(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            signals.match_count(text, signals.SYMBOL).alias("n_symbols"),
            signals.duplicate_line_count(text).alias("n_dup_lines"),
            signals.repeated_word_count(words, REPEAT_WINDOW).alias("n_repeat_words"),
            signals.match_count(text, signals.CAPITALS).alias("n_capitals"),
            signals.consecutive_repeat_count(words).alias("n_stutters"),
        )

    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    metrics_df = with_struct_fields(docs, bind(extract_words(text), build_metrics))
    return metrics_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate_cutoffs(
    metrics_df: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Mapping[str, float] = RULES,
) -> DataFrame:
    """Return the calibrated rule ``cutoffs`` and their test statistics for each ``stratum``.

    ``labels`` is a random holdout with ``doc_id`` and ``quality`` (1 is good). With the given confidence, jointly over
    all strata, the cutoffs reject at most ``max_false_rejection`` of the good documents that pass the base checks.
    A Bonferroni correction is applied across strata. Candidates within a stratum are nested, so fixed-sequence testing
    from lenient to strict needs no further correction. Passing candidates are ranked by bad minus good documents
    rejected, and ties are broken by taking the median tolerance.

    A stratum is omitted if it has too few labels for a guarantee, or if no candidate rejects more bad documents than
    good ones. Null labels are ignored, conflicting labels resolve to good, and duplicate rows count once.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError(
            "the false rejection rate and the confidence must lie between 0 and 1"
        )
    doc_labels_df = labels.groupBy("doc_id").agg(
        (F.max(F.col("quality").cast("int")) == 1).alias("good")
    )
    severity = F.array_max(
        F.array(*(_per_word_rate(name) / limit for name, limit in rules.items()))
    )
    holdout_df = (
        metrics_df.filter(~F.col("base_failed"))
        .groupBy("doc_id", "stratum")
        .agg(F.max(severity).alias("severity"))
        .join(doc_labels_df.dropna(), "doc_id")
    )
    is_good = F.col("good")
    is_rejected = F.col("severity") > F.col("tolerance")
    counts_df = (
        holdout_df.withColumn("tolerance", F.explode(F.lit(list(TOLERANCES))))
        .groupBy("stratum", "tolerance")
        .agg(
            F.count_if(is_good).alias("n_good"),
            F.count_if(is_good & is_rejected).alias("n_good_rejected"),
            F.count_if(~is_good & is_rejected).alias("n_bad_rejected"),
        )
    )
    counts_df, n_strata = materialize_with_metric(
        counts_df, F.count_if(F.col("tolerance") == TOLERANCES[0])
    )

    p_value = binomial_p_value(
        F.col("n_good_rejected"), F.col("n_good"), max_false_rejection
    )
    tested_df = counts_df.withColumns(
        {"p_value": p_value, "gain": F.col("n_bad_rejected") - F.col("n_good_rejected")}
    )
    eligible_df = tested_df.filter(
        (F.col("p_value") * n_strata <= 1 - confidence) & (F.col("gain") > 0)
    )
    stats = F.struct(
        "tolerance", "n_good", "n_good_rejected", "n_bad_rejected", "p_value", "gain"
    )
    grouped_df = eligible_df.groupBy("stratum").agg(
        F.collect_list(stats).alias("passed"), F.max("gain").alias("best")
    )
    best_candidates = F.sort_array(
        F.filter("passed", lambda candidate: candidate["gain"] == F.col("best"))
    )
    selected_df = grouped_df.select(
        "stratum",
        F.inline(
            F.slice(best_candidates, F.shiftright(F.size(best_candidates), 1) + 1, 1)
        ),
    )
    cutoffs = F.struct(
        *((F.col("tolerance") * limit).alias(name) for name, limit in rules.items())
    )
    return selected_df.withColumn("cutoffs", cutoffs).drop("gain")


def apply_cutoffs(metrics_df: DataFrame, calibration_df: DataFrame) -> DataFrame:
    """Add ``failed_rules`` and ``kept`` to ``metrics_df``. Only the base checks apply in strata without cutoffs."""
    rule_names = calibration_df.schema["cutoffs"].dataType.names
    joined_df = Lookup(calibration_df.select("stratum", "cutoffs"), ["stratum"]).join(
        metrics_df.drop("cutoffs"), "left"
    )
    failed_rules = labels_where(
        {name: _per_word_rate(name) > F.col("cutoffs")[name] for name in rule_names}
    )
    passthrough_cols = map(
        column, metrics_df.drop("cutoffs", "failed_rules", "kept").columns
    )
    is_kept = ~F.col("base_failed") & (F.size(failed_rules) == 0)
    return joined_df.select(
        *passthrough_cols, is_kept.alias("kept"), failed_rules.alias("failed_rules")
    )


def _per_word_rate(count_col: str) -> Column:
    return F.try_divide(count_col, "n_words")
