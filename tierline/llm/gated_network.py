"""A small bidirectional gated recurrent network with attention, in numpy.

Inputs are windows of word vectors; the output is one logit per window.
Only what a text classifier needs is here: forward, gradients, Adam.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def new_weights(inputs: int, hidden: int, seed: int = 5) -> Weights:
    random = np.random.default_rng(seed)

    def draw(rows: int, columns: int) -> np.ndarray:
        return (random.standard_normal((rows, columns)) / np.sqrt(rows)).astype(np.float32)

    weights: Weights = {}
    for side in ("forward", "backward"):
        # Columns: update gate, reset gate, candidate state.
        weights[f"{side}_in"] = draw(inputs, 3 * hidden)
        weights[f"{side}_state"] = draw(hidden, 3 * hidden)
        weights[f"{side}_bias"] = np.zeros(3 * hidden, np.float32)
    weights["attention"] = draw(2 * hidden, 1)[:, 0]
    weights["output"] = draw(2 * hidden, 1)[:, 0]
    weights["output_bias"] = np.zeros(1, np.float32)
    return weights


def _run(w: Weights, side: str, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each position (windows, positions, hidden), and what gradients need."""
    state_in, h_size = w[f"{side}_state"], w[f"{side}_state"].shape[0]
    given = x @ w[f"{side}_in"] + w[f"{side}_bias"]
    states = np.zeros((*x.shape[:2], h_size), x.dtype)
    h, kept = np.zeros((len(x), h_size), x.dtype), []
    order = range(x.shape[1]) if side == "forward" else range(x.shape[1] - 1, -1, -1)
    for t in order:
        from_state = h @ state_in
        gates = _sigmoid(given[:, t, : 2 * h_size] + from_state[:, : 2 * h_size])
        update, reset = gates[:, :h_size], gates[:, h_size:]
        candidate = np.tanh(given[:, t, 2 * h_size :] + reset * from_state[:, 2 * h_size :])
        kept.append((t, h, update, reset, candidate, from_state[:, 2 * h_size :]))
        # Positions beyond a short text leave the state as it is.
        h = np.where(real[:, t, None], candidate + update * (h - candidate), h)
        states[:, t] = h
    return states, kept


def forward(w: Weights, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Logits of windows ``x`` (windows, positions, inputs).

    ``real`` marks positions that hold a word; each window has at least one.
    """
    (ahead, kept_ahead), (back, kept_back) = (_run(w, side, x, real) for side in ("forward", "backward"))
    states = np.concatenate([ahead, back], axis=2)
    focus = np.where(real, states @ w["attention"], -np.inf)
    focus = np.exp(focus - focus.max(1, keepdims=True))
    focus /= focus.sum(1, keepdims=True)
    pooled = np.einsum("bt,bth->bh", focus, states)
    return pooled @ w["output"] + w["output_bias"][0], (states, focus, pooled, kept_ahead, kept_back)


def gradients(w: Weights, x: np.ndarray, real: np.ndarray, kept: tuple, slope: np.ndarray) -> tuple[Weights, np.ndarray]:
    """Gradients of the weights and of ``x``, given the loss's slope by logit."""
    states, focus, pooled, *sides = kept
    out: Weights = {"output": pooled.T @ slope, "output_bias": slope.sum(keepdims=True)}
    d_pooled = slope[:, None] * w["output"]
    d_focus = np.einsum("bh,bth->bt", d_pooled, states)
    d_focus = focus * (d_focus - (focus * d_focus).sum(1, keepdims=True))
    out["attention"] = np.einsum("bt,bth->h", d_focus, states)
    d_states = focus[:, :, None] * d_pooled[:, None] + d_focus[:, :, None] * w["attention"]
    d_x = np.zeros_like(x)
    size = states.shape[2] // 2
    for side, steps, own in zip(("forward", "backward"), sides, (slice(0, size), slice(size, None))):
        state_in = w[f"{side}_state"]
        d_given = np.zeros((*x.shape[:2], 3 * size), x.dtype)
        d_state_in = np.zeros_like(state_in)
        d_next = np.zeros((len(x), size), x.dtype)
        for t, before, update, reset, candidate, from_state in reversed(steps):
            d_h = d_next + d_states[:, t, own]
            live = real[:, t, None]
            d_candidate = np.where(live, d_h * (1 - update), 0) * (1 - candidate**2)
            d_update = np.where(live, d_h * (before - candidate), 0) * update * (1 - update)
            d_reset = d_candidate * from_state * reset * (1 - reset)
            d_given[:, t] = np.concatenate([d_update, d_reset, d_candidate], axis=1)
            d_from = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
            d_state_in += before.T @ d_from
            d_next = np.where(live, d_h * update, d_h) + d_from @ state_in.T
        out[f"{side}_state"] = d_state_in
        out[f"{side}_in"] = np.einsum("bti,btg->ig", x, d_given)
        out[f"{side}_bias"] = d_given.sum((0, 1))
        d_x += d_given @ w[f"{side}_in"].T
    return out, d_x


class Adam:
    """The Adam optimizer over named arrays, which it changes in place."""

    def __init__(self, weights: Weights, rate: float) -> None:
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, slopes: Weights) -> None:
        self.steps += 1
        for k, g in slopes.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            mean = self.mean[k] / (1 - 0.9**self.steps)
            square = self.square[k] / (1 - 0.999**self.steps)
            self.weights[k] -= self.rate * mean / (np.sqrt(square) + 1e-8)
