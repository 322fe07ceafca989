"""Random-slopes regression of one daily revenue series on the spend of many campaigns.

A campaign's return (slope) is the series mean plus a random effect. Estimates shrink toward the
mean unless the campaign's spend pattern supports a difference, and standard errors include the
between-campaign variance; see Robinson, "That BLUP is a Good Thing" (1991). The fit uses only the
summed cross-products of daily costs, so its size depends only on the number of days.
"""

import io
from typing import NamedTuple

import numpy as np

# Candidate random-effect variances, scaled so that the largest eigenvalue is 1.
_VARIANCE_GRID = np.logspace(-4, 9, 261)


class Fit(NamedTuple):
    """A fitted model for one series, in a basis where the daily observations are independent.

    Attributes:
        rotation: Matrix that maps daily costs to adstock in that basis.
        weights: The precision of each coordinate, relative to the noise precision.
        total: The combined adstock of all campaigns.
        residual: The revenue not explained by the mean return.
        mean: The mean return.
        spread: The between-campaign variance of returns, relative to the noise variance.
        noise: The noise variance; infinite if the model could not be estimated.
        revenue: The total revenue of the series.
    """

    rotation: np.ndarray
    weights: np.ndarray
    total: np.ndarray
    residual: np.ndarray
    mean: float
    spread: float
    noise: float
    revenue: float

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **self._asdict())
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "Fit":
        return cls(**np.load(io.BytesIO(data)))

    def returns(self, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return revenue per unit of adstock and its standard error for each row of daily costs."""
        if np.isinf(self.noise):
            return np.zeros(len(costs)), np.full(len(costs), np.inf)
        adstock = costs @ self.rotation
        blup_weights = self.spread * adstock * self.weights
        effect_variance = self.spread * (1 - (blup_weights * adstock).sum(axis=1))
        mean_variance = (1 - blup_weights @ self.total) ** 2 / (
            self.weights @ self.total**2
        )
        std_errors = np.sqrt(
            self.noise * np.maximum(effect_variance + mean_variance, 0)
        )
        return self.mean + blup_weights @ self.residual, std_errors


def fit_series(
    gram_matrix: np.ndarray,
    costs: np.ndarray,
    carryover: np.ndarray,
    revenue: np.ndarray,
    controls: np.ndarray,
) -> Fit:
    """Fit the model to daily ``revenue``, controlling for the columns of ``controls``.

    ``costs`` is the sum of the campaigns' daily costs and ``gram_matrix`` the sum of their outer
    products. ``carryover`` maps a unit of cost on one day to adstock on each day of ``revenue``.
    """
    u, singular_values, _ = np.linalg.svd(
        controls / np.maximum(np.abs(controls).max(axis=0), 1)
    )
    contrasts = u[:, np.count_nonzero(singular_values > 1e-9) :]
    eigvals, eigvecs = np.linalg.eigh(
        (carryover @ contrasts).T @ gram_matrix @ (carryover @ contrasts)
    )
    rotation = carryover @ contrasts @ eigvecs
    rotated_revenue = revenue @ contrasts @ eigvecs
    rotated_adstock = costs @ rotation
    adstock = costs @ carryover
    dof = len(rotated_revenue) - 1
    if dof < 1 or rotated_adstock @ rotated_adstock <= 1e-12 * (adstock @ adstock):
        return Fit(*[np.zeros(0)] * 4, 0.0, 0.0, np.inf, revenue.sum())

    var_ratios = _VARIANCE_GRID / eigvals.max()
    weights = 1 / (1 + np.outer(var_ratios, eigvals.clip(min=0)))
    information = weights @ rotated_adstock**2
    means = weights @ (rotated_adstock * rotated_revenue) / information
    residuals = rotated_revenue - np.outer(means, rotated_adstock)
    noise_vars = np.maximum((weights * residuals**2).sum(axis=1) / dof, 1e-30)
    log_lik = (
        np.log(weights).sum(axis=1) - np.log(information) - dof * np.log(noise_vars)
    ) / 2

    # The maximum-likelihood variance is often 0, implying identical campaigns. Use the posterior
    # median, with a uniform prior on the std deviation up to the return that explains all revenue.
    stddevs = np.minimum(
        np.sqrt(var_ratios * noise_vars), max(revenue.sum(), 0) / adstock.sum()
    )
    prior = np.maximum(np.diff(stddevs, prepend=0), 1e-30)
    cumulative_posterior = np.cumsum(prior * np.exp(log_lik - log_lik.max()))
    median_idx = np.searchsorted(cumulative_posterior, cumulative_posterior[-1] / 2)
    estimates = (
        means[median_idx],
        var_ratios[median_idx],
        noise_vars[median_idx],
        revenue.sum(),
    )
    return Fit(
        rotation,
        weights[median_idx],
        rotated_adstock,
        residuals[median_idx],
        *estimates,
    )
