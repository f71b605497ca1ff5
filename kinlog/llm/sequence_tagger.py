"""A character-level bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

import numpy as np

# Characters by what they say about numbers and addresses: letters, digits, white space, each mark by itself.
_CLASS = np.array([3 if chr(c).isspace() or c < 32 else 1 if chr(c).islower() else 2 if chr(c).isupper() else 4 if chr(c).isdigit() else 5 + c % 64 for c in range(128)] + [0])
_CLASSES = 69


def char_classes(text: str) -> np.ndarray:
    """The class of every code point; 0 beyond ASCII."""
    return _CLASS[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), 128)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + np.squeeze(top, axis)


class Tagger:
    """Tags windows of equal length; ``fit`` learns from windows whose characters carry tags."""

    def __init__(self, tags: int, hidden: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        w = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.weights = {f"{name}{side}": w(*shape) for side in "fb" for name, shape in (("x", (_CLASSES, 4 * hidden)), ("h", (hidden, 4 * hidden)))}
        self.weights |= {"out": w(2 * hidden, tags), "bias": np.zeros(tags, np.float32), "move": np.zeros((tags, tags), np.float32)}

    def _run(self, x: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """States of one direction, and what its gradient needs."""
        n, steps = x.shape
        h = c = np.zeros((n, self.hidden), np.float32)
        states, kept = np.empty((n, steps, self.hidden), np.float32), []
        for t in range(steps) if side == "f" else reversed(range(steps)):
            i, f, o, g = np.split(self.weights["x" + side][x[:, t]] + h @ self.weights["h" + side], 4, axis=1)
            i, f, o, g = _sigmoid(i), _sigmoid(f + 1), _sigmoid(o), np.tanh(g)
            new = f * c + i * g
            squashed = np.tanh(new)
            kept.append((t, h, c, i, f, o, g, squashed))
            c, h = new, o * squashed
            states[:, t] = h
        return states, kept

    def _back(self, x: np.ndarray, side: str, kept: list, d_states: np.ndarray, grads: dict) -> None:
        d_h = d_c = np.zeros((len(x), self.hidden), np.float32)
        d_x, d_w = np.zeros_like(self.weights["x" + side]), np.zeros_like(self.weights["h" + side])
        for t, h, c, i, f, o, g, squashed in reversed(kept):
            d_h = d_h + d_states[:, t]
            d_c = d_c + d_h * o * (1 - squashed**2)
            d_z = np.concatenate([d_c * g * i * (1 - i), d_c * c * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - g**2)], axis=1)
            np.add.at(d_x, x[:, t], d_z)
            d_w += h.T @ d_z
            d_h, d_c = d_z @ self.weights["h" + side].T, d_c * f
        grads["x" + side], grads["h" + side] = d_x, d_w

    def _scores(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        (forth, kept_f), (back, kept_b) = self._run(x, "f"), self._run(x, "b")
        states = np.concatenate([forth, back], axis=2)
        return states @ self.weights["out"] + self.weights["bias"], states, kept_f, kept_b

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log-likelihood of the tag sequences."""
        scores, states, kept_f, kept_b = self._scores(x)
        n, steps, tags = scores.shape
        move = self.weights["move"]
        alpha, beta = np.empty_like(scores), np.zeros_like(scores)
        alpha[:, 0] = scores[:, 0]
        for t in range(1, steps):
            alpha[:, t] = scores[:, t] + _logsum(alpha[:, t - 1, :, None] + move, 1)
            beta[:, -t - 1] = _logsum(move + (scores[:, -t] + beta[:, -t])[:, None], 2)
        total = _logsum(alpha[:, -1], 1)[:, None, None]
        own = np.eye(tags, dtype=np.float32)[y]
        d_scores = (np.exp(alpha + beta - total) - own) / n
        pairs = np.exp(alpha[:, :-1, :, None] + move + (scores + beta)[:, 1:, None] - total[..., None])
        grads = {"move": (pairs.sum(axis=(0, 1)) - np.einsum("nti,ntj->ij", own[:, :-1], own[:, 1:])) / n}
        grads |= {"out": np.einsum("nth,ntk->hk", states, d_scores), "bias": d_scores.sum(axis=(0, 1))}
        d_states = d_scores @ self.weights["out"].T
        self._back(x, "f", kept_f, d_states[..., : self.hidden], grads)
        self._back(x, "b", kept_b, d_states[..., self.hidden :], grads)
        return grads

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 8, batch: int = 32, rate: float = 0.03, seed: int = 0) -> Tagger:
        """Adam over shuffled batches, at a falling rate; ``x`` holds character classes, ``y`` tags, one row for each window."""
        rng, step, steps = np.random.default_rng(seed), 0, epochs * -(-len(x) // batch)
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for at in range(0, len(x), batch):
                rows, step = order[at : at + batch], step + 1
                for k, g in self._gradients(x[rows], y[rows]).items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g**2
                    self.weights[k] -= (rate * (1 - (step - 1) / steps) * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        return self

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The most likely tags of each window."""
        scores = self._scores(x)[0]
        best, came = scores[:, 0], []
        for t in range(1, x.shape[1]):
            paths = best[:, :, None] + self.weights["move"]
            came.append(paths.argmax(axis=1))
            best = scores[:, t] + paths.max(axis=1)
        tags = [best.argmax(axis=1)]
        for step in reversed(came):
            tags.append(step[np.arange(len(x)), tags[-1]])
        return np.stack(tags[::-1], axis=1)
