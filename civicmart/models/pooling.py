"""Mixed model of county means with state and county random effects.

    county mean = predictors x coefficients + state effect + county effect + sampling noise

This is the two-fold small-area model of Torabi and Rao (2014). Counties with the same state and
sample size have equal weight, so fitting needs only one small cross-product matrix per such group.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from civicmart.runtime.shipping import pickle_module_by_value

pickle_module_by_value(__name__)

# Grid of candidate variances for both random effects, relative to per-respondent noise variance.
_VARIANCE_RATIOS = np.geomspace(1e-5, 10, 49)

# Weak prior that keeps the coefficients identifiable when there are few counties.
_PRIOR_PRECISION = 1.0


@dataclass(frozen=True)
class CountySums:
    """State index, sample size and cross-product sums for each group of counties.

    The cross-products cover the predictors (intercept first), followed by the county mean.
    """

    state_count: int
    states: np.ndarray
    sizes: np.ndarray
    products: np.ndarray


@dataclass(frozen=True)
class PooledModel:
    """A fitted model. The ``state_*`` arrays have one entry for each state."""

    noise: float
    county_variance: float
    coefficients: np.ndarray
    coefficient_covariance: np.ndarray
    state_effects: np.ndarray
    state_uncertainty: np.ndarray
    state_predictors: np.ndarray
    deviance: float

    def predict(
        self,
        states: np.ndarray,
        predictors: np.ndarray,
        sample_sizes: np.ndarray,
        means: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each county's estimate and variance. Means of unsampled counties are ignored."""
        shrinkage = self.noise / (self.noise + sample_sizes * self.county_variance)
        predicted = predictors @ self.coefficients + self.state_effects[states]
        adjusted_predictors = predictors - self.state_predictors[states]
        prediction_variance = self.state_uncertainty[states] + np.einsum(
            "ij,jk,ik->i",
            adjusted_predictors,
            self.coefficient_covariance,
            adjusted_predictors,
        )
        return (
            shrinkage * predicted + (1 - shrinkage) * means,
            shrinkage * self.county_variance + shrinkage**2 * prediction_variance,
        )


def fit_pooled(sums: CountySums, noise_variance: float) -> PooledModel:
    """Fit with both variances at their posterior means, using flat priors on standard deviations.

    On sparse data the maximum likelihood variance is often zero, which makes intervals too narrow.
    """
    grid = noise_variance * _VARIANCE_RATIOS
    deviance = np.array(
        [
            [
                model.deviance
                for model in _solve_gls(sums, noise_variance, county_variance, grid)
            ]
            for county_variance in grid
        ]
    )
    posterior = np.exp((deviance.min() - deviance) / 2) * np.sqrt(np.outer(grid, grid))
    posterior /= posterior.sum()
    return next(
        _solve_gls(
            sums,
            noise_variance,
            posterior.sum(axis=1) @ grid,
            [posterior.sum(axis=0) @ grid],
        )
    )


def _solve_gls(
    sums: CountySums,
    noise_variance: float,
    county_variance: float,
    state_variances: Iterable[float],
) -> Iterator[PooledModel]:
    """Yield a generalised least squares fit for each state variance at a fixed county variance."""
    weights = 1 / (county_variance + noise_variance / sums.sizes)
    weighted_products = np.tensordot(weights, sums.products, 1)
    state_mask = sums.states == np.arange(sums.state_count)[:, None]
    state_sums = (state_mask * weights) @ sums.products[:, 0]
    county_deviance = -sums.products[:, 0, 0] @ np.log(weights)

    for state_variance in state_variances:
        posterior_variance = state_variance / (1 + state_variance * state_sums[:, 0])
        shrunk_means = state_sums * posterior_variance[:, None]
        products = weighted_products - shrunk_means.T @ state_sums
        precision = products[:-1, :-1] + _PRIOR_PRECISION * np.eye(len(products) - 1)
        covariance = np.linalg.inv(precision)
        coefficients = covariance @ products[:-1, -1]
        penalised_rss = products[-1, -1] - coefficients @ products[:-1, -1]
        state_deviance = np.log1p(state_variance * state_sums[:, 0]).sum()
        yield PooledModel(
            noise=noise_variance,
            county_variance=county_variance,
            coefficients=coefficients,
            coefficient_covariance=covariance,
            state_effects=shrunk_means[:, -1] - shrunk_means[:, :-1] @ coefficients,
            state_uncertainty=posterior_variance,
            state_predictors=shrunk_means[:, :-1],
            deviance=penalised_rss
            + county_deviance
            + state_deviance
            + np.linalg.slogdet(precision)[1],
        )
