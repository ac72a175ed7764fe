"""A linear-chain conditional random field with two tags, 0 and 1 (Lafferty, McCallum and Pereira, 2001).

The score of a tag sequence is the sum of the ``emissions`` of tokens tagged 1, plus ``coupling`` for each adjacent
pair of them. Texts are concatenated into a single chain, with ``has_prev`` false for the first token of each text.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cytoloom.llm.optimize import minimize

_BLOCK_SIZE = 64
_MAX_LOG_ODDS = 100.0
# Number of context tokens kept in the training chain on each side of a token that has features.
_CONTEXT_TOKENS = 2


class Posterior(NamedTuple):
    """Per-token marginal probabilities of tag 1, with the forward odds and transition factors used to compute them."""

    marginals: np.ndarray
    forward: np.ndarray
    factors: np.ndarray

    def log_partition(self) -> float:
        return np.log1p(self.forward).sum()

    def pair_marginals(self) -> np.ndarray:
        """Return, for each pair of adjacent tokens, the probability that both have tag 1."""
        prev_odds = self.factors[1:] * self.forward[:-1]
        return self.marginals[1:] * prev_odds / (1 + prev_odds)


class LinearChainCRF(NamedTuple):
    """Fitted CRF weights. Features are passed as parallel arrays: token ``tokens[i]`` has feature ``features[i]``."""

    bias: float
    coupling: float
    weights: np.ndarray

    def posterior(
        self, tokens: np.ndarray, features: np.ndarray, has_prev: np.ndarray
    ) -> Posterior:
        return forward_backward(
            self.emissions(tokens, features, len(has_prev)), self.coupling, has_prev
        )

    def emissions(
        self, tokens: np.ndarray, features: np.ndarray, n_tokens: int
    ) -> np.ndarray:
        return np.clip(
            self.bias + np.bincount(tokens, self.weights[features], n_tokens),
            -_MAX_LOG_ODDS,
            _MAX_LOG_ODDS,
        )


def fit_crf(
    tokens: np.ndarray,
    features: np.ndarray,
    has_prev: np.ndarray,
    tags: np.ndarray,
    l2_penalty: float = 0.1,
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood of the boolean ``tags``.

    Background tokens (most tokens, far from any feature or tag 1) are identical and weakly coupled, so are only counted.
    """
    is_active = (np.bincount(tokens, minlength=len(tags)) > 0) | tags
    in_context = sliding_window_view(
        np.pad(is_active, (_CONTEXT_TOKENS, _CONTEXT_TOKENS + 1)),
        2 * _CONTEXT_TOKENS + 1,
    )[:-1].any(axis=1)
    n_background, tokens = (
        np.count_nonzero(~in_context),
        np.cumsum(in_context)[tokens] - 1,
    )
    has_prev, tags = (has_prev & np.roll(in_context, 1))[in_context], tags[in_context]
    n_pairs = np.count_nonzero(tags[1:] & tags[:-1] & has_prev[1:])
    n_tagged = np.count_nonzero(tags)
    # Precondition by scaling each weight according to its frequency, so that the curvatures are comparable.
    scale = 1 / np.sqrt(
        np.concatenate([[n_tagged, n_pairs], np.bincount(features, tags[tokens])]) + 1
    )
    initial_params = np.zeros(len(scale))
    initial_params[0] = np.log((n_tagged + 0.01) / (len(tags) + n_background + 1))

    def build_model(point: np.ndarray) -> LinearChainCRF:
        params = initial_params + point * scale
        return LinearChainCRF(
            params[0], np.clip(params[1], -_MAX_LOG_ODDS, _MAX_LOG_ODDS), params[2:]
        )

    def objective(point: np.ndarray) -> tuple[float, np.ndarray]:
        model, delta = build_model(point), point * scale
        emissions = model.emissions(tokens, features, len(tags))
        posterior = forward_backward(emissions, model.coupling, has_prev)
        background_loss = np.logaddexp(0, model.bias)
        loss = (
            posterior.log_partition()
            + n_background * background_loss
            - emissions[tags].sum()
            - model.coupling * n_pairs
        )
        residuals = posterior.marginals - tags
        coupling_grad = posterior.pair_marginals()[has_prev[1:]].sum() - n_pairs
        bias_grad = residuals.sum() + n_background * np.exp(
            model.bias - background_loss
        )
        gradient = np.concatenate(
            [[bias_grad, coupling_grad], np.bincount(features, residuals[tokens])]
        )
        return (
            loss + l2_penalty / 2 * delta @ delta,
            (gradient + l2_penalty * delta) * scale,
        )

    return build_model(minimize(objective, np.zeros(len(scale))))


def forward_backward(
    emissions: np.ndarray, coupling: float, has_prev: np.ndarray
) -> Posterior:
    """Compute the exact posterior of the chain with the forward-backward algorithm."""
    odds = np.exp(emissions)
    factors = np.where(has_prev, np.exp(coupling), 1.0)
    forward = _propagate_odds(odds, factors)
    backward = _propagate_odds(odds[::-1], np.roll(factors, -1)[::-1])[::-1]
    posterior_odds = forward * backward / odds
    return Posterior(posterior_odds / (1 + posterior_odds), forward, factors)


def _propagate_odds(odds: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Evaluate the recurrence ``x[t] = odds[t] * (factors[t] * x[t - 1] + 1) / (x[t - 1] + 1)``, starting from 0.

    The steps compose to ``(a * x + b) / (c * x + 1)``, which allows a blocked prefix scan: compose each block's
    steps, propagate one value across blocks, then fill in each block. The first and last passes are vectorised.
    """
    length = len(odds)
    odds, factors = (
        np.pad(values, (0, -length % _BLOCK_SIZE)).reshape(-1, _BLOCK_SIZE).T.copy()
        for values in (odds, factors)
    )
    a = np.ones(odds.shape[1])
    b = np.zeros(odds.shape[1])
    c = np.zeros(odds.shape[1])
    for step_odds, factor in zip(odds, factors):
        norm = 1 / (b + 1)
        a, b, c = (
            step_odds * norm * (factor * a + c),
            step_odds * norm * (factor * b + 1),
            norm * (a + c),
        )
    block_inputs = [0.0]
    for block_a, block_b, block_c in zip(a.tolist(), b.tolist(), c.tolist()):
        block_inputs.append(
            (block_a * block_inputs[-1] + block_b) / (block_c * block_inputs[-1] + 1)
        )
    x = np.array(block_inputs[:-1])
    for step_odds, factor in zip(odds, factors):
        step_odds *= (factor * x + 1) / (x + 1)
        x = step_odds
    return odds.T.ravel()[:length]
