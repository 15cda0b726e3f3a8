"""Label model that estimates the accuracy of heuristic labellers from agreement alone (Dawid and Skene, 1979)."""

from dataclasses import dataclass
from typing import Self

import numpy as np

GOOD, BAD, ABSTAIN = 1, -1, 0

_MAX_STEPS = 10_000


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each labeller's per-class accuracy, excluding abstentions.

    Assumes that votes are conditionally independent given the true class and that abstentions are uninformative.
    """

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> Self:
        """Fit the model by expectation-maximisation over distinct vote patterns, weighted by document ``counts``."""
        # Each type of low-quality text triggers only a few labellers, so initialize by trusting every BAD vote.
        posterior = 0.1 ** (patterns == BAD).sum(axis=1)
        for _ in range(_MAX_STEPS):
            good_counts = counts * posterior
            bad_counts = counts * (1 - posterior)
            model = cls(
                _smoothed_ratio(good_counts.sum(), counts.sum()),
                _smoothed_ratio(
                    good_counts @ (patterns == GOOD),
                    good_counts @ (patterns != ABSTAIN),
                ),
                _smoothed_ratio(
                    bad_counts @ (patterns == BAD), bad_counts @ (patterns != ABSTAIN)
                ),
            )
            prev_posterior = posterior
            posterior = model.posteriors(patterns)
            if np.allclose(prev_posterior, posterior, rtol=0, atol=1e-9):
                break
        return model

    def posteriors(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a document is good for each vote pattern."""
        good_vote_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_vote_weights = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return 1 / (
            1
            + np.exp(
                -prior_log_odds
                - (patterns == GOOD) @ good_vote_weights
                - (patterns == BAD) @ bad_vote_weights
            )
        )


def _smoothed_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Estimate a proportion with the Jeffreys prior, so the result is never exactly 0 or 1."""
    return (count + 0.5) / (total + 1)
