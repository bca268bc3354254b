"""A character-level tagger in numpy: a bidirectional LSTM with a linear-chain CRF on top.

Labels are 0 outside of spans and, for span kind ``k``, ``2k + 1`` on its first
and ``2k + 2`` on its other characters. Training maximises the likelihood of
whole label sequences with Adam; the gradients are written out below.
"""

from __future__ import annotations

import numpy as np

SYMBOLS = 128  # ASCII; 0 stands for every other character


def char_codes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(codes < SYMBOLS, codes, 0).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_parameters(kinds: int, embed: int = 12, hidden: int = 20, seed: int = 0) -> dict[str, np.ndarray]:
    rng, labels = np.random.default_rng(seed), 2 * kinds + 1
    draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    p = {"embed": draw(SYMBOLS, embed) * 4, "out": draw(2 * hidden, labels), "out_bias": np.zeros(labels, np.float32), "move": np.zeros((labels, labels), np.float32)}
    for side in "fb":
        p |= {f"in_{side}": draw(embed, 4 * hidden), f"own_{side}": draw(hidden, 4 * hidden), f"bias_{side}": np.zeros(4 * hidden, np.float32)}
        p[f"bias_{side}"][hidden : 2 * hidden] = 1  # remember by default
    return p


def _lstm(p: dict, side: str, x: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states of one direction for ``x`` (time, batch, embedding), and what the gradient needs."""
    h = c = np.zeros((x.shape[1], p[f"own_{side}"].shape[0]), np.float32)
    size, ready, states, tape = h.shape[1], x @ p[f"in_{side}"] + p[f"bias_{side}"], np.empty((*x.shape[:2], h.shape[1]), np.float32), []
    for t in range(len(x)) if side == "f" else range(len(x) - 1, -1, -1):
        z = ready[t] + h @ p[f"own_{side}"]
        gates, new = _sigmoid(z[:, : 3 * size]), np.tanh(z[:, 3 * size :])
        i, f, o = gates[:, :size], gates[:, size : 2 * size], gates[:, 2 * size :]
        before, c = (h, c), f * c + i * new
        h = o * np.tanh(c)
        states[t] = h
        tape.append((t, before, i, f, o, new, c))
    return states, tape


def _lstm_gradient(p: dict, side: str, x: np.ndarray, tape: list, d_states: np.ndarray, grads: dict) -> np.ndarray:
    own, dz_all = p[f"own_{side}"], np.empty((*x.shape[:2], p[f"own_{side}"].shape[1]), np.float32)
    dh = dc = np.zeros(d_states.shape[1:], np.float32)
    grads[f"own_{side}"] = np.zeros_like(own)
    for t, (h, c_before), i, f, o, new, c in reversed(tape):
        dh, tanh_c = dh + d_states[t], np.tanh(c)
        dc = dc + dh * o * (1 - tanh_c**2)
        dz = np.concatenate([dc * new * i * (1 - i), dc * c_before * f * (1 - f), dh * tanh_c * o * (1 - o), dc * i * (1 - new**2)], 1)
        grads[f"own_{side}"] += h.T @ dz
        dz_all[t], dh, dc = dz, dz @ own.T, dc * f
    grads[f"in_{side}"] = np.einsum("tbe,tbz->ez", x, dz_all, optimize=True)
    grads[f"bias_{side}"] = dz_all.sum((0, 1))
    return dz_all @ p[f"in_{side}"].T


def emissions(p: dict, codes: np.ndarray) -> np.ndarray:
    """Label scores (batch, time, label) of equally long character windows (batch, time)."""
    x = p["embed"][codes.T]
    both = np.concatenate([_lstm(p, "f", x)[0], _lstm(p, "b", x)[0]], 2)
    return (both @ p["out"] + p["out_bias"]).transpose(1, 0, 2)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def loss_and_gradients(p: dict, codes: np.ndarray, labels: np.ndarray) -> tuple[float, dict]:
    """Negative log likelihood per character of the label sequences, and its gradients."""
    x, y, grads = p["embed"][codes.T], labels.T, {}
    (ahead, tape_f), (back, tape_b) = _lstm(p, "f", x), _lstm(p, "b", x)
    both = np.concatenate([ahead, back], 2)
    scores, move = both @ p["out"] + p["out_bias"], p["move"]
    steps, batch = y.shape
    alpha, beta = np.empty_like(scores), np.zeros_like(scores)
    alpha[0] = scores[0]
    for t in range(1, steps):
        alpha[t] = scores[t] + _log_sum(alpha[t - 1][:, :, None] + move, 1)
    for t in range(steps - 2, -1, -1):
        beta[t] = _log_sum(move + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
    total, rows = _log_sum(alpha[-1], 1), np.arange(batch)
    right = sum(scores[t, rows, y[t]] for t in range(steps)) + sum(move[y[t], y[t + 1]] for t in range(steps - 1))
    d_scores = np.exp(alpha + beta - total[None, :, None])
    pairs = np.exp(alpha[:-1, :, :, None] + move + (scores[1:] + beta[1:])[:, :, None, :] - total[None, :, None, None]).sum((0, 1))
    for t in range(steps):
        d_scores[t, rows, y[t]] -= 1
    np.subtract.at(pairs, (y[:-1].ravel(), y[1:].ravel()), 1)
    weight = 1 / y.size
    d_scores *= weight
    grads |= {"move": pairs * weight, "out": np.einsum("tbh,tbl->hl", both, d_scores, optimize=True), "out_bias": d_scores.sum((0, 1))}
    d_both, size = d_scores @ p["out"].T, ahead.shape[2]
    dx = _lstm_gradient(p, "f", x, tape_f, d_both[:, :, :size], grads) + _lstm_gradient(p, "b", x, tape_b, d_both[:, :, size:], grads)
    grads["embed"] = np.zeros_like(p["embed"])
    np.add.at(grads["embed"], codes.T.ravel(), dx.reshape(-1, dx.shape[2]))
    return float((total - right).sum() * weight), grads


def train(codes: np.ndarray, labels: np.ndarray, kinds: int, steps: int = 400, batch: int = 64, rate: float = 0.01, seed: int = 0) -> dict[str, np.ndarray]:
    """Fit a tagger to labelled windows (both of shape window, character)."""
    p, rng = new_parameters(kinds, seed=seed), np.random.default_rng(seed)
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    for step in range(1, steps + 1 if len(codes) else 1):
        rows = rng.integers(len(codes), size=batch)
        _, grads = loss_and_gradients(p, codes[rows], labels[rows])
        norm = np.sqrt(sum(float((g**2).sum()) for g in grads.values()))
        for k, g in grads.items():
            g = g * min(1, 1 / max(norm, 1e-9))
            mean[k], square[k] = 0.9 * mean[k] + 0.1 * g, 0.99 * square[k] + 0.01 * g**2
            p[k] = (p[k] - rate * (1 - step / (steps + 1)) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return p


def best_labels(scores: np.ndarray, move: np.ndarray) -> np.ndarray:
    """The most likely label sequence (Viterbi) for the scores of one text (time, label)."""
    best, came = scores[0], np.empty(scores.shape, np.int64)
    for t in range(1, len(scores)):
        options = best[:, None] + move
        came[t] = options.argmax(0)
        best = options.max(0) + scores[t]
    path = np.empty(len(scores), np.int64)
    path[-1] = best.argmax()
    for t in range(len(scores) - 1, 0, -1):
        path[t - 1] = came[t, path[t]]
    return path


def labelled_spans(path: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, end and kind of each span in a label sequence."""
    kind, first = np.where(path > 0, (path + 1) // 2, 0), path % 2 == 1
    change = np.flatnonzero((np.diff(kind, prepend=0) != 0) | first)
    ends = np.append(change[1:], len(path)) if len(change) else change
    return [(int(a), int(b), int(kind[a]) - 1) for a, b in zip(change, ends) if kind[a]]
