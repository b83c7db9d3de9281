"""Fit ARMA to one differenced, regularly spaced series by conditional least squares in a task.

The model is ``d[t] = ar . (d[t-1] .. d[t-5]) + ma . (e[t-1], e[t-2]) + e[t]``, starting at the
sixth difference with earlier errors set to 0. The MA roots are constrained to lie on or inside the
unit circle; outside it, the error recursion diverges and the sum of squares has no minimum.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from siloscope.settings import TRAIN_SHARE

AR_TERMS = 5
MA_TERMS = 2

_MAX_ITERATIONS = 100
_STEP_LENGTHS = 0.25 ** np.arange(7)
_TOLERANCE = 1e-7

# Axes and diagonals, which cover the direction of every edge of the feasible triangle.
_SEARCH_DIRECTIONS = np.array(
    [(x, y) for x in (-1, 0, 1) for y in (-1, 0, 1) if x or y]
)
_PROBE_DISTANCES = (1e-4, 2e-5)


class ArmaFit(NamedTuple):
    ar: np.ndarray
    ma: np.ndarray
    errors: np.ndarray

    @property
    def sse(self) -> float:
        return float(self.errors @ self.errors)


def _lag_matrix(differences: np.ndarray) -> np.ndarray:
    """Return one row per predicted difference: the target, then its lags from newest to oldest."""
    return sliding_window_view(differences, AR_TERMS + 1)[:, ::-1]


def _invert_ma(values: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Solve ``e[t] + ma[0] e[t-1] + ma[1] e[t-2] = values[t]`` along the first axis.

    Multiplying both sides by the polynomial with its odd term negated doubles the recursion's
    stride (cyclic reduction), so this takes O(log n) array operations.
    """
    (theta1, theta2), stride = (ma if len(ma) else (0.0, 0.0)), 1
    while stride < len(values) and abs(theta1) + abs(theta2) > 1e-18:
        reduced = values.copy()
        reduced[stride:] -= theta1 * values[:-stride]
        reduced[2 * stride :] += theta2 * values[: -2 * stride]
        values = reduced
        theta1 = 2 * theta2 - theta1**2
        theta2 = theta2**2
        stride = 2 * stride
    return values


def _fit_ar_given_ma(lagged: np.ndarray, ma: np.ndarray) -> ArmaFit:
    """Fit the AR coefficients by linear regression, holding the MA coefficients fixed."""
    filtered = _invert_ma(lagged, ma)
    ar = np.linalg.lstsq(filtered[:, 1:], filtered[:, 0])[0]
    return ArmaFit(ar, ma, filtered[:, 0] - filtered[:, 1:] @ ar)


def fit_ar(differences: np.ndarray, order: int) -> ArmaFit:
    return _fit_ar_given_ma(_lag_matrix(differences)[:, : order + 1], np.zeros(0))


def fit_arma(differences: np.ndarray) -> ArmaFit:
    """Find a local minimum of the SSE, possibly on the boundary of the feasible region."""
    lagged = _lag_matrix(differences)
    *_, fit = _iter_gauss_newton_fits(lagged)
    return _refine_with_compass_search(lagged, fit)


def _iter_gauss_newton_fits(lagged: np.ndarray) -> Iterator[ArmaFit]:
    """Yield Gauss-Newton iterates with decreasing SSE, starting from the pure AR fit."""
    best = _fit_ar_given_ma(lagged, np.zeros(MA_TERMS))
    yield best
    for _ in range(_MAX_ITERATIONS):
        padded_errors = np.concatenate([np.zeros(MA_TERMS), best.errors])
        jacobian = _invert_ma(
            np.column_stack([padded_errors[1:-1], padded_errors[:-2], lagged[:, 1:]]),
            best.ma,
        )
        newton_step = np.linalg.lstsq(jacobian, best.errors)[0][:MA_TERMS]
        # If the constraint blocks that step, steepest descent can still move along the boundary.
        descent_step = jacobian[:, :MA_TERMS].T @ best.errors
        sse_threshold = best.sse * (1 - _TOLERANCE)
        for step in (newton_step, descent_step / (np.abs(descent_step).max() or 1.0)):
            best = _backtracking_line_search(lagged, best, step)
            if best.sse < sse_threshold:
                break
        else:
            break
        yield best


def _refine_with_compass_search(lagged: np.ndarray, fit: ArmaFit) -> ArmaFit:
    """Refine a stalled Gauss-Newton fit by compass search until no neighbour improves on it."""
    step_size, min_step_size = _PROBE_DISTANCES
    while step_size >= min_step_size:
        neighbours = (
            _fit_ar_given_ma(
                lagged, _constrain_ma_coefficients(fit.ma + step_size * direction)
            )
            for direction in _SEARCH_DIRECTIONS
        )
        best = min(neighbours, key=lambda candidate: candidate.sse)
        if best.sse < fit.sse * (1 - _TOLERANCE):
            fit, step_size = best, max(2 * step_size, _PROBE_DISTANCES[0])
        else:
            step_size /= 2
    return fit


def _backtracking_line_search(
    lagged: np.ndarray, fit: ArmaFit, step: np.ndarray
) -> ArmaFit:
    """Shrink the step until the SSE decreases; return ``fit`` unchanged if it never does."""
    step = step / max(1.0, np.abs(step).max())
    for step_size in _STEP_LENGTHS:
        candidate = _fit_ar_given_ma(
            lagged, _constrain_ma_coefficients(fit.ma + step_size * step)
        )
        if candidate.sse < fit.sse:
            return candidate
    return fit


def _constrain_ma_coefficients(ma: np.ndarray) -> np.ndarray:
    """Clip the MA coefficients to the triangle where no root lies outside the unit circle."""
    theta2 = min(max(ma[1], -1.0), 1.0)
    return np.array([min(max(ma[0], -1 - theta2), 1 + theta2), theta2])


def _fit_with_early_stop(differences: np.ndarray) -> ArmaFit:
    """Select the MA iterate that best predicts the last fifth of the series, then refit the AR.

    The fully converged model often overfits, with MA roots that nearly cancel the AR roots.
    """
    n_train = int(TRAIN_SHARE * len(differences))

    def validation_sse(fit: ArmaFit) -> float:
        return np.square(one_step_errors(differences, fit)[n_train - AR_TERMS :]).sum()

    best = min(
        _iter_gauss_newton_fits(_lag_matrix(differences[:n_train])), key=validation_sse
    )
    return _fit_ar_given_ma(_lag_matrix(differences), best.ma)


def fit_stable(differences: np.ndarray) -> ArmaFit:
    """Fit the full model, falling back to the highest-order stable AR model if it is unstable."""
    fit = _fit_with_early_stop(differences)
    order = AR_TERMS
    while np.any(np.abs(np.roots([1, *-fit.ar])) >= 1):
        fit, order = fit_ar(differences, order), order - 1
    return fit


def one_step_errors(differences: np.ndarray, fit: ArmaFit) -> np.ndarray:
    """Return one-step-ahead errors from the sixth difference onwards, using observed lags."""
    lagged = _lag_matrix(differences)
    return _invert_ma(lagged[:, 0] - lagged[:, 1 : len(fit.ar) + 1] @ fit.ar, fit.ma)


def forecast_differences(
    differences: np.ndarray, fit: ArmaFit, steps: int
) -> np.ndarray:
    """Forecast the next ``steps`` differences, assuming future errors are 0."""
    values = np.concatenate([differences[-AR_TERMS:], np.zeros(steps)])
    errors = np.concatenate([fit.errors[-AR_TERMS:], np.zeros(steps)])
    ar, ma = fit.ar[::-1], fit.ma[::-1]
    for t in range(AR_TERMS, len(values)):
        values[t] = ar @ values[t - len(ar) : t] + ma @ errors[t - len(ma) : t]
    return values[AR_TERMS:]
