"""Multiple-instance logistic regression on sparse features, with labels per text and scores per window.

A text's odds are the power mean of its windows' odds. The highest-scoring window dominates, but needs a higher score
as the number of windows grows. This offsets the greater risk of false positives in long clean texts.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from purchase_cadence.llm.arrays import bounds, row_sums

# Power mean exponent. Lower values let clean text dilute positive passages; higher values cause more false positives.
POOLING_EXPONENT = 4
# The intercept is the weight of a constant feature with this value, so it is only weakly regularised.
INTERCEPT_SCALE = 10.0
LBFGS_HISTORY_SIZE = 8
TOLERANCE = 1e-9
SUFFICIENT_DECREASE = 1e-4


@dataclass(frozen=True)
class WindowFeatures:
    """Sparse features for the windows of a batch of texts.

    Text `i` has `n_windows[i]` windows (at least one). Window `j` has `n_entries[j]` entries in `columns` and `values`.
    """

    n_windows: np.ndarray
    n_entries: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def pooled(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's pooled log-odds and each window's softmax weight within its text."""
        margins = POOLING_EXPONENT * row_sums(
            self.values * weights.take(self.columns), self.n_entries
        )
        log_sums = np.logaddexp.reduceat(margins, bounds(self.n_windows)[:-1])
        return (log_sums - np.log(self.n_windows)) / POOLING_EXPONENT, np.exp(
            margins - np.repeat(log_sums, self.n_windows)
        )


def fit_pooled_logistic(
    features: WindowFeatures, labels: np.ndarray, n_features: int, l2_penalty: float
) -> tuple[np.ndarray, float]:
    """Return the `n_features` weights and the intercept that minimise the L2-regularised log loss over the texts."""
    active_columns, columns = np.unique(features.columns, return_inverse=True)
    features = WindowFeatures(
        features.n_windows, features.n_entries, columns, features.values
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        margins, window_weights = features.pooled(params)
        margins += INTERCEPT_SCALE * params[-1]
        errors = sigmoid(margins) - labels
        entry_gradients = (
            np.repeat(
                np.repeat(errors, features.n_windows) * window_weights,
                features.n_entries,
            )
            * features.values
        )
        gradient = np.append(
            np.bincount(columns, entry_gradients, len(active_columns)),
            INTERCEPT_SCALE * errors.sum(),
        )
        loss = (np.logaddexp(0, margins) - labels * margins).sum()
        return loss + l2_penalty / 2 * params @ params, gradient + l2_penalty * params

    solution = _minimise_lbfgs(objective, np.zeros(len(active_columns) + 1))
    weights = np.zeros(n_features)
    weights[active_columns] = solution[:-1]
    return weights, float(INTERCEPT_SCALE * solution[-1])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. `objective` must return a positive loss and its gradient."""
    (loss, gradient), history = objective(params), deque(maxlen=LBFGS_HISTORY_SIZE)
    while True:
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[
            0
        ] > loss + SUFFICIENT_DECREASE * step @ gradient:
            step /= 2
        params = params + step
        if loss - trial[0] <= TOLERANCE * loss:
            return params
        if step @ (gradient_delta := trial[1] - gradient) > 0:
            history.append((step, gradient_delta))
        loss, gradient = trial


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Apply the approximate inverse Hessian using the two-loop recursion over past steps and gradient differences."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    product, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ product / (step @ gradient_delta))
        product -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    product *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        product += (alpha - gradient_delta @ product / (step @ gradient_delta)) * step
    return product
