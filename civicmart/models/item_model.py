"""Linear models over all survey items, fitted from exact sufficient statistics.

The statistics take one pass, need no caching and are independent of partitioning, so fitting is
deterministic. Only a fixed number of aggregates is collected to the driver.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.codebook import ITEMS, SCALES
from civicmart.operators.items import centred_weighted_sum, compute_pair_moments

# Ridge penalty as a fraction of each item's variance. Keeps the fit stable with collinear items.
_RIDGE_PENALTY = 0.01


class ItemScatterMatrix(NamedTuple):
    """Means and centred cross-product sums of the non-constant items, sorted by item name."""

    items: list[str]
    means: np.ndarray
    products: np.ndarray


class ItemModel(NamedTuple):
    """Linear model with an intercept (``level``) and a slope for each mean-centred item.

    ``r_squared`` is the fraction of the target's variance explained on the training data.
    """

    level: float
    items: list[str]
    means: list[float]
    slopes: list[float]
    r_squared: float

    def prediction(self) -> Column:
        """Return the prediction expression for a survey row. It never evaluates to null."""
        return self.level + centred_weighted_sum(self.items, self.means, self.slopes)

    def rescaled(self, offset: float, factor: float) -> "ItemModel":
        """Return a model that predicts ``offset + factor * prediction``."""
        slopes = [factor * slope for slope in self.slopes]
        return self._replace(level=offset + factor * self.level, slopes=slopes)


def fit_item_model(train_df: DataFrame, target: str) -> ItemModel:
    """Fit a ridge regression of ``target`` on the other items. Every row needs a valid target."""
    items, means, products = compute_item_scatter(train_df, ITEMS)
    if target not in items:
        (constant_value,) = train_df.agg(F.min(target)).first()
        return ItemModel(
            float(constant_value or np.mean(SCALES[target])), [], [], [], 0.0
        )

    target_idx = items.index(target)
    feature_mask = np.arange(len(items)) != target_idx
    gram = products[np.ix_(feature_mask, feature_mask)]
    slopes = np.linalg.solve(
        gram + _RIDGE_PENALTY * np.diag(gram.diagonal()),
        products[feature_mask, target_idx],
    )
    return ItemModel(
        level=float(means[target_idx]),
        items=[item for item in items if item != target],
        means=means[feature_mask].tolist(),
        slopes=slopes.tolist(),
        r_squared=float(
            slopes
            @ products[feature_mask, target_idx]
            / products[target_idx, target_idx]
        ),
    )


def compute_item_scatter(
    survey_df: DataFrame, items: Sequence[str]
) -> ItemScatterMatrix:
    """Compute the item scatter matrix with missing values mean-imputed.

    Imputed values are zero after centring, so sums over pairwise-complete rows are sufficient.
    """
    names = sorted(items)
    moments = compute_pair_moments(survey_df, names).toArrow().to_pydict()
    idx_a, idx_b = (
        np.searchsorted(names, moments[item_col]) for item_col in ("item_a", "item_b")
    )

    def build_exact_matrix(upper_col: str, lower_col: str) -> np.ndarray:
        matrix = np.zeros((len(names), len(names)), dtype=object)
        matrix[idx_a, idx_b], matrix[idx_b, idx_a] = (
            moments[upper_col],
            moments[lower_col],
        )
        return matrix

    counts = build_exact_matrix("respondents", "respondents")
    sums = build_exact_matrix("sum_a", "sum_b")
    products = build_exact_matrix("products", "products")
    non_constant_idx = np.flatnonzero((counts * products - sums**2).diagonal() > 0)
    counts, sums, products = (
        matrix[np.ix_(non_constant_idx, non_constant_idx)].astype(float)
        for matrix in (counts, sums, products)
    )
    means = sums.diagonal() / counts.diagonal()
    scatter = (
        products - sums * means - (sums * means).T + counts * np.outer(means, means)
    )
    return ItemScatterMatrix([names[i] for i in non_constant_idx], means, scatter)
