"""Newton's method for concave log-likelihoods, where each evaluation may trigger a Spark job."""

from __future__ import annotations

import warnings
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from cohortline.errors import ConvergenceWarning

MAX_EVALUATIONS = 80

# Tolerances on the Newton decrement, which is the squared distance to the maximum in standard errors.
_CONVERGENCE_TOLERANCE = 1e-16
_STALLED_CONVERGENCE_TOLERANCE = 1e-12
_FLATNESS_TOLERANCE = 1e-7


class Evaluation(NamedTuple):
    """A log-likelihood with its score (gradient) and observed information (negative Hessian)."""

    log_likelihood: float
    score: np.ndarray
    information: np.ndarray


@dataclass(frozen=True)
class Fit:
    """Maximum likelihood estimates.

    A term that is constant or collinear with earlier terms is dropped: its coefficient is 0 and it is
    not `estimated`. A term whose coefficient diverges, e.g. for a group without events, is not `estimated`
    either; in that case `converged` is False and the other coefficients are at their limiting values.
    """

    terms: tuple[str, ...]
    coefficients: np.ndarray
    covariance: np.ndarray
    estimated: np.ndarray
    log_likelihood: float
    converged: bool

    def estimate(self, term: str) -> dict[str, float | None]:
        """Return the term's `beta` and `std_error`, both None if it was not estimated."""
        index = self.terms.index(term)
        if not self.estimated[index]:
            return {"beta": None, "std_error": None}
        return {
            "beta": float(self.coefficients[index]),
            "std_error": float(self.covariance[index, index] ** 0.5),
        }

    def report_if_unconverged(self, model: str) -> None:
        """Issue a `ConvergenceWarning` that names the model and the terms without an estimate."""
        if not self.converged:
            missing = ", ".join(
                term
                for term, is_estimated in zip(self.terms, self.estimated)
                if not is_estimated
            )
            warnings.warn(
                f"{model} did not converge; no estimate for {missing}",
                ConvergenceWarning,
                2,
            )


def _find_independent_terms(information: np.ndarray) -> list[int]:
    """Return the indices of the terms that are linearly independent of the preceding terms."""
    independent: list[int] = []
    for term, diagonal in enumerate(np.diag(information)):
        cross_terms = information[independent, term]
        explained = cross_terms @ np.linalg.solve(
            information[np.ix_(independent, independent)], cross_terms
        )
        if diagonal > 0 and diagonal - explained > 1e-11 * diagonal:
            independent.append(term)
    return independent


class _NewtonSearch:
    """Optimiser state for one model. `trial` is the next point to evaluate until `fit` is set."""

    def __init__(self, terms: Sequence[str]) -> None:
        self.terms = tuple(terms)
        self.trial = self.best = np.zeros(len(terms))
        self.fit: Fit | None = None
        self.kept: list[int] | None = None
        self.log_likelihood = -np.inf
        self.score = np.zeros(len(terms))
        self.decrement = np.inf
        self.covariance = np.zeros((len(terms), len(terms)))

    def advance(self, evaluation: Evaluation) -> None:
        if self.kept is None:
            self.kept = _find_independent_terms(evaluation.information)
        covariance = self._covariance_if_better(evaluation)
        if covariance is None:
            self._backtrack(evaluation.log_likelihood)
            return
        step = covariance @ evaluation.score
        decrement = float(evaluation.score @ step)
        # Once the likelihood is flat, only the variance of a diverging coefficient keeps growing.
        flat = max(decrement, self.decrement) < _FLATNESS_TOLERANCE
        unbounded = flat & (np.diag(covariance) > 1.5 * np.diag(self.covariance))
        stalled = self.decrement / 2 < decrement < _STALLED_CONVERGENCE_TOLERANCE
        self.best, self.trial, self.score = (
            self.trial,
            self.trial + step,
            evaluation.score,
        )
        self.log_likelihood, self.decrement, self.covariance = (
            evaluation.log_likelihood,
            decrement,
            covariance,
        )
        if unbounded.any() or stalled or decrement < _CONVERGENCE_TOLERANCE:
            estimated = (np.diag(covariance) > 0) & ~unbounded
            self.finish(
                self.trial, estimated, converged=bool(self.kept) and not unbounded.any()
            )

    def finish(
        self, coefficients: np.ndarray, estimated: np.ndarray, converged: bool
    ) -> None:
        self.fit = Fit(
            self.terms,
            coefficients,
            self.covariance,
            estimated,
            float(self.log_likelihood),
            converged,
        )

    def _backtrack(self, trial_log_likelihood: float) -> None:
        """Shrink the step by quadratic interpolation, clipping the scale factor to [0.1, 0.5]."""
        step = self.trial - self.best
        predicted_gain = self.score @ step
        shortfall = predicted_gain + self.log_likelihood - trial_log_likelihood
        self.trial = self.best + step * (
            np.clip(predicted_gain / shortfall / 2, 0.1, 0.5) if shortfall > 0 else 0.1
        )

    def _covariance_if_better(self, evaluation: Evaluation) -> np.ndarray | None:
        """Return the inverse information matrix, or None if the step overshot and needs backtracking."""
        tolerance = 1e-11 * (1 + abs(evaluation.log_likelihood))
        if not all(np.isfinite(value).all() for value in evaluation):
            return None
        if evaluation.log_likelihood < self.log_likelihood - tolerance:
            return None
        submatrix_index = np.ix_(self.kept, self.kept)
        try:
            inverse_cholesky = np.linalg.inv(
                np.linalg.cholesky(evaluation.information[submatrix_index])
            )
        except np.linalg.LinAlgError:
            return None
        covariance = np.zeros_like(self.covariance)
        covariance[submatrix_index] = inverse_cholesky.T @ inverse_cholesky
        return covariance


def maximise_batch(
    evaluate: Callable[[Mapping[int, np.ndarray]], Mapping[int, Evaluation]],
    terms: Sequence[str],
    n_models: int,
) -> list[Fit]:
    """Fit several models as a batch, so that each pass over the data advances all of them by one step.

    `evaluate` receives the trial coefficients of the unfinished models, keyed by zero-based model index.
    """
    searches = [_NewtonSearch(terms) for _ in range(n_models)]
    for _ in range(MAX_EVALUATIONS):
        trials = {
            model: search.trial
            for model, search in enumerate(searches)
            if search.fit is None
        }
        if not trials:
            break
        for model, evaluation in evaluate(trials).items():
            searches[model].advance(evaluation)
    for search in searches:
        if search.fit is None:
            search.finish(search.best, np.zeros(len(terms), bool), converged=False)
    return [search.fit for search in searches]


def maximise(evaluate: Callable[[np.ndarray], Evaluation], terms: Sequence[str]) -> Fit:
    """Fit one model, starting with all coefficients at zero."""
    return maximise_batch(lambda trials: {0: evaluate(trials[0])}, terms, 1)[0]
