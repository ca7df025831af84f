"""Session threshold estimation from the gaps between events.

On a log scale, within-session and between-session gaps form a bimodal distribution. A two-component
Gaussian mixture is fitted to it, and the threshold is where the second becomes the more likely.

Expectation-maximization needs only sums of smooth functions of the gaps. Spark therefore scans the
events once, regardless of the number of iterations, and aggregates the count, mean and variance of
very narrow bins. Each bin is then represented by two weighted points with the same three moments.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, log10, stddev_pop

from spanwise.operators.islands import event_gaps
from spanwise.sources.tables import create_local_dataframe

# Gaps from a microsecond to 10,000 years span 18 orders of magnitude, giving under 150,000 bins.
_BINS_PER_DECADE = 8192
_MIN_VARIANCE = 1e-4

_SCHEMA = (
    "component int, weight double, mean_log10 double, stddev_log10 double, gap_count bigint, "
    "threshold_minutes bigint"
)


@dataclass(frozen=True)
class Mixture:
    """A two-component Gaussian mixture over log10 of the gap in minutes."""

    weights: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def log_densities(self, x: np.ndarray) -> np.ndarray:
        """Return the log of each component's weighted density, with one row per value."""
        squared_distances = (x[:, None] - self.means) ** 2 / self.variances
        with np.errstate(divide="ignore"):
            return (
                np.log(self.weights)
                - (np.log(2 * np.pi * self.variances) + squared_distances) / 2
            )

    def refit(self, x: np.ndarray, sample_weights: np.ndarray) -> "Mixture":
        """Run one EM iteration. A component with zero weight keeps its mean and variance."""
        log_probs = self.log_densities(x)
        responsibilities = sample_weights[:, None] * np.exp(
            log_probs - np.logaddexp.reduce(log_probs, axis=1, keepdims=True)
        )
        component_sizes = responsibilities.sum(axis=0)

        def weighted_mean(values: np.ndarray, fallback: np.ndarray) -> np.ndarray:
            sums = (responsibilities * values).sum(axis=0)
            return np.divide(
                sums, component_sizes, out=fallback.copy(), where=component_sizes > 0
            )

        means = weighted_mean(x[:, None], self.means)
        variances = weighted_mean((x[:, None] - means) ** 2, self.variances)
        return Mixture(
            component_sizes / sample_weights.sum(),
            means,
            np.maximum(variances, _MIN_VARIANCE),
        )

    def threshold(self) -> int | None:
        """Return the session threshold in minutes, or None if there is none.

        This is the smallest whole number of minutes between the means at which the second
        component is at least as likely as the first.
        """
        low, high = np.sort(self.means)
        # The difference of the two log densities is a quadratic, so it changes sign only at a root.
        precisions = 1 / self.variances
        intercepts = self.log_densities(np.zeros(1))[0]
        coefficients = np.diff(
            [-precisions / 2, self.means * precisions, intercepts]
        ).ravel()
        roots = np.roots(coefficients).real if np.isfinite(coefficients).all() else []
        breakpoints = np.floor(10 ** np.clip([low, *roots], low, high))
        candidate_minutes = np.unique(
            np.maximum(np.add.outer(breakpoints, [0, 1, 2]), 1)
        )
        x = np.log10(candidate_minutes)
        first_log_prob, second_log_prob = self.log_densities(x).T
        valid_minutes = candidate_minutes[
            (low <= x) & (x <= high) & (second_log_prob >= first_log_prob)
        ]
        return int(valid_minutes[0]) if valid_minutes.size else None


def fit_gap_mixture(
    events: DataFrame, keys: Sequence[str], ts_col: str, iterations: int = 20
) -> DataFrame:
    """Fit the mixture and return one row per component, with the gap count and session threshold.

    The component means are initialized to about three minutes and about two days. Returns an empty
    DataFrame if there are no gaps.
    """
    log_gaps, sample_weights = _bin_log_gaps(events, keys, ts_col)
    if not log_gaps.size:
        return create_local_dataframe(events.sparkSession, [], _SCHEMA)
    mixture = Mixture(np.array([0.5, 0.5]), np.array([0.5, 3.5]), np.array([1.0, 1.0]))
    for _ in range(iterations):
        mixture = mixture.refit(log_gaps, sample_weights)
    components = np.column_stack(
        [mixture.weights, mixture.means, np.sqrt(mixture.variances)]
    )
    rows = [
        (component_id, *params, round(sample_weights.sum()), mixture.threshold())
        for component_id, params in enumerate(components.tolist(), start=1)
    ]
    return create_local_dataframe(events.sparkSession, rows, _SCHEMA)


def _bin_log_gaps(
    events: DataFrame, keys: Sequence[str], ts_col: str
) -> tuple[np.ndarray, np.ndarray]:
    """Bin the log gaps into weighted points that preserve each bin's count, mean and variance."""
    bins = (
        event_gaps(events.select(*keys, ts_col), keys, ts_col)
        .where(col("minutes_since_prev") > 0)
        .select(log10("minutes_since_prev").alias("x"))
        .groupBy(floor(col("x") * _BINS_PER_DECADE).alias("bin"))
        .agg(F.count("*"), avg("x"), stddev_pop("x"))
        .toDF("bin", "count", "mean", "spread")
        .toArrow()
        .sort_by("bin")
    )
    count, mean, stddev = (
        bins[name].to_numpy() for name in ("count", "mean", "spread")
    )
    return np.concatenate([mean - stddev, mean + stddev]), np.tile(count / 2, 2)
