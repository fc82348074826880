"""Cumulative-link regression: ``P(grade >= k) = sigmoid(score - threshold[k])`` with one score for all grades.

The likelihood is maximised under an L1 penalty over all hashed weights, using the orthant-wise quasi-Newton method
(OWL-QN; Andrew and Gao, 2007). Most weights stay zero, so the solver runs on a working set, which grows until no
weight outside it violates the optimality conditions. Time and memory scale with the number of non-zero feature
entries, regardless of how many weights are needed.
"""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

from holdfast.llm.text_features import N_FEATURES, SparseFeatures

_INITIAL_WORKING_SET_SIZE = 64
_LBFGS_HISTORY_SIZE = 20
_ARMIJO_CONSTANT = 1e-4
# Columns populated in more than this fraction of rows are faster to multiply in dense form.
_DENSITY_THRESHOLD = 0.2


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit(
    blocks: Sequence[SparseFeatures],
    levels: np.ndarray,
    penalty: np.ndarray | float,
    tolerance: float,
) -> tuple[np.ndarray, ...]:
    """Fit the model and return the columns with non-zero weights, their weights, and the ascending thresholds.

    ``blocks`` together form the feature matrix, and ``levels`` encodes each row's grade as consecutive integers
    from 0. ``penalty`` must be positive and may vary by column. Fitting stops when no component of the penalised
    loss's gradient (over weights and thresholds) exceeds ``tolerance``, or when the loss stops decreasing.
    """
    cum_counts = np.cumsum(np.bincount(levels))[:-1]
    penalties = np.full(N_FEATURES, penalty, float)
    weights = np.zeros(N_FEATURES)
    thresholds = np.log(cum_counts / (len(levels) - cum_counts))
    scores, best_loss = np.zeros(len(levels)), np.inf
    while True:
        nll, score_grad, threshold_grad, score_hess = _loss_and_derivatives(
            scores, thresholds, levels
        )
        grad = np.zeros(N_FEATURES)
        hess_diag = penalties.copy()
        for block in blocks:
            np.add.at(grad, block.columns, score_grad[block.rows] * block.values)
            np.add.at(
                hess_diag, block.columns, score_hess[block.rows] * block.values**2
            )
        violations = abs(_pseudo_gradient(grad, weights, penalties))
        active = np.flatnonzero(weights)
        max_grad = max(violations.max(), abs(threshold_grad).max())
        loss = nll + penalties[active] @ abs(weights[active])
        if max_grad <= tolerance or loss >= best_loss:
            return active, weights[active], thresholds

        candidates = np.flatnonzero((violations > 0) & (weights == 0))
        best_loss = loss
        by_gain = candidates[
            np.argsort(
                -(violations[candidates] ** 2) / hess_diag[candidates], kind="stable"
            )
        ]
        columns = np.unique(
            [
                *active,
                *by_gain[: max(_INITIAL_WORKING_SET_SIZE, len(active))],
                violations.argmax(),
            ]
        )
        matrix = _FeatureMatrix(blocks, columns, score_hess)
        # Solving the subproblem exactly is wasted work while the working set is far from complete.
        inner_tol = max(tolerance / 2, min(penalties.min(), max_grad / 10))
        weights[columns], thresholds = _refit(
            matrix, levels, weights[columns], thresholds, penalties[columns], inner_tol
        )
        scores = matrix.times(weights[columns])


class _FeatureMatrix:
    """A subset of the feature columns, each stored in dense or sparse form.

    The column ``means`` and ``spreads`` (sums of squared deviations) are weighted by ``row_weights``.
    """

    def __init__(
        self,
        blocks: Sequence[SparseFeatures],
        columns: np.ndarray,
        row_weights: np.ndarray,
    ):
        col_map = np.full(N_FEATURES, -1, np.int32)
        col_map[columns] = np.arange(len(columns))
        selected = [
            (block, np.flatnonzero(col_map[block.columns] >= 0)) for block in blocks
        ]
        rows, hashed_cols, values = map(
            np.concatenate,
            zip(*([arr[idx] for arr in block] for block, idx in selected)),
        )
        cols = col_map[hashed_cols]
        self._width = len(columns)
        self.means = (
            np.bincount(cols, row_weights[rows] * values, self._width)
            / row_weights.sum()
        )
        self.spreads = (
            np.bincount(cols, row_weights[rows] * values**2, self._width)
            - self.means**2 * row_weights.sum()
        )

        self._is_dense = np.bincount(
            cols, minlength=self._width
        ) > _DENSITY_THRESHOLD * len(row_weights)
        self._dense, dense = (
            np.zeros((self._is_dense.sum(), len(row_weights))),
            self._is_dense[cols],
        )
        np.add.at(
            self._dense,
            ((np.cumsum(self._is_dense) - 1)[cols[dense]], rows[dense]),
            values[dense],
        )
        self._sparse = SparseFeatures(
            rows[~dense].astype(np.intp), cols[~dense].astype(np.intp), values[~dense]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        rows, cols, values = self._sparse
        dense_product = np.einsum("ij,i->j", self._dense, weights[self._is_dense])
        return dense_product + np.bincount(
            rows, weights[cols] * values, len(dense_product)
        )

    def weighted_sums(self, row_weights: np.ndarray) -> np.ndarray:
        rows, cols, values = self._sparse
        sums = np.bincount(cols, row_weights[rows] * values, self._width).astype(float)
        sums[self._is_dense] = np.einsum("ij,j->i", self._dense, row_weights)
        return sums


def _loss_and_derivatives(
    scores: np.ndarray, thresholds: np.ndarray, levels: np.ndarray
) -> tuple[float, *tuple[np.ndarray, ...]]:
    """Return the negative log-likelihood, its score and threshold gradients, and its Hessian diagonal for the scores.

    A row's probability is the product of the probabilities of being above its lower threshold and below its upper
    one, times ``1 - exp(-gap)`` for the gap between the two. That last factor keeps the thresholds ordered.
    """
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    gaps = np.diff(thresholds)
    counts = np.bincount(levels)
    logits = np.stack([cutpoints[levels] - scores, scores - cutpoints[levels + 1]])
    p_below, p_above = probs = sigmoid(logits)
    nll = (logits.clip(0) - np.log(np.maximum(probs, 1 - probs))).sum()
    threshold_grad = (
        np.bincount(levels, p_below)[1:] - np.bincount(levels, p_above)[:-1]
    )
    threshold_grad += np.diff(
        counts[1:-1] * np.exp(-gaps) / -np.expm1(-gaps), prepend=0, append=0
    )
    score_hess = (probs * (1 - probs)).sum(axis=0)
    return (
        nll - counts[1:-1] @ np.log(-np.expm1(-gaps)),
        p_above - p_below,
        threshold_grad,
        score_hess,
    )


def _pseudo_gradient(
    grad: np.ndarray, params: np.ndarray, penalty: np.ndarray
) -> np.ndarray:
    """Return the gradient including the L1 penalty, using the minimum-norm subgradient for parameters at zero."""
    return np.where(
        params != 0,
        grad + penalty * np.sign(params),
        grad - grad.clip(-penalty, penalty),
    )


def _refit(
    matrix: _FeatureMatrix,
    levels: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
    penalty: np.ndarray,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Optimise the weights and thresholds on the working set.

    During optimisation the thresholds are relative to the mean score, so that they shift with it.
    """
    n_weights = len(weights)

    def smooth_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        if (np.diff(params[n_weights:]) <= 0).any():
            return np.inf, params
        scores = matrix.times(params[:n_weights]) - matrix.means @ params[:n_weights]
        nll, score_grad, threshold_grad, _ = _loss_and_derivatives(
            scores, params[n_weights:], levels
        )
        return nll, np.append(
            matrix.weighted_sums(score_grad) - matrix.means * score_grad.sum(),
            threshold_grad,
        )

    score_hess = _loss_and_derivatives(matrix.times(weights), thresholds, levels)[-1]
    scales = 1 / np.append(
        matrix.spreads + penalty,
        np.full(len(thresholds), 1 + score_hess.sum() / len(thresholds)),
    )
    initial_params = np.append(weights, thresholds - matrix.means @ weights)
    params = _minimize_owlqn(
        smooth_loss,
        initial_params,
        np.pad(penalty, (0, len(thresholds))),
        scales,
        tolerance,
    )
    return params[:n_weights], params[n_weights:] + matrix.means @ params[:n_weights]


def _minimize_owlqn(
    smooth_loss: Callable,
    params: np.ndarray,
    penalties: np.ndarray,
    scales: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimise ``smooth_loss`` plus the L1 penalties with OWL-QN.

    ``smooth_loss`` returns a value and its gradient. Steps are projected so that no weight crosses zero.
    """
    (value, grad), history = smooth_loss(params), deque(maxlen=_LBFGS_HISTORY_SIZE)
    while (
        abs(pseudo_grad := _pseudo_gradient(grad, params, penalties)).max() > tolerance
    ):
        orthant = np.where(params != 0, np.sign(params), -np.sign(pseudo_grad))
        step = -_lbfgs_direction(pseudo_grad, history, scales, orthant != 0)
        loss = value + penalties @ abs(params)
        while True:
            trial = np.where(
                (penalties > 0) & ((params + step) * orthant <= 0), 0, params + step
            )
            value, new_grad = smooth_loss(trial)
            decrease = loss - value - penalties @ abs(trial)
            if decrease > max(0, _ARMIJO_CONSTANT * pseudo_grad @ (params - trial)):
                break
            if np.allclose(trial, params, rtol=1e-12, atol=1e-12):
                return params
            step /= 2
        history.append((trial - params, new_grad - grad))
        params, grad = trial, new_grad
    return params


def _lbfgs_direction(
    grad: np.ndarray, history: Sequence[tuple], scales: np.ndarray, free: np.ndarray
) -> np.ndarray:
    """Multiply ``grad`` by the L-BFGS inverse Hessian estimate for the ``free`` coordinates (two-loop recursion)."""
    pairs = [(step * free, grad_diff * free) for step, grad_diff in history]
    pairs = [
        (step, grad_diff, curvature)
        for step, grad_diff in pairs
        if (curvature := step @ grad_diff) > 0
    ]
    direction, alphas = grad.copy(), []
    for step, grad_diff, curvature in reversed(pairs):
        alphas.append(step @ direction / curvature)
        direction -= alphas[-1] * grad_diff
    direction *= scales * (pairs[-1][2] / (pairs[-1][1] ** 2 @ scales) if pairs else 1)
    for step, grad_diff, curvature in pairs:
        direction += (alphas.pop() - grad_diff @ direction / curvature) * step
    return direction
