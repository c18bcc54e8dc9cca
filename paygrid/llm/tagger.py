"""A small character tagger in numpy: bidirectional LSTM with CRF transitions.

Arrays are laid out time first and examples last, so each step works on whole
rows for many windows at once. Gates use straight-line activations (values
clipped to 0..1 and -1..1), which cost a fraction of exponentials.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

HIDDEN = 6
MARKS = "\n@._%+-():/,;'\"=#"
# Character classes: other, lower case, upper case, digit, blank, beyond ASCII, then one per mark.
N_CLASSES = 6 + len(MARKS)
CLASS_OF = np.zeros(129, np.uint8)
CLASS_OF[ord("a"):ord("z") + 1], CLASS_OF[ord("A"):ord("Z") + 1] = 1, 2
CLASS_OF[ord("0"):ord("9") + 1], CLASS_OF[[9, 32]], CLASS_OF[128] = 3, 4, 5
CLASS_OF[[ord(m) for m in MARKS]] = range(6, N_CLASSES)


def classes(text: str) -> np.ndarray:
    """Character class of each code point."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return CLASS_OF[np.minimum(codes, 128)]


def _forward(codes: np.ndarray, wx: np.ndarray, wh: np.ndarray, keep: bool = False):
    """Hidden states (time, hidden, examples); with ``keep`` also gates and cells."""
    steps, n = codes.shape
    h, size = np.zeros((steps, HIDDEN, n), np.float32), HIDDEN
    cells = np.zeros((steps if keep else 1, size, n), np.float32)
    gates = np.zeros((steps if keep else 1, 4 * size, n), np.float32)
    last_h, cell = np.zeros((size, n), np.float32), np.zeros((size, n), np.float32)
    own, new = np.empty((4 * size, n), np.float32), np.empty((size, n), np.float32)
    for t in range(steps):
        g = gates[t if keep else 0]
        np.matmul(wh, last_h, out=g)
        np.take(wx, codes[t], axis=1, out=own, mode="clip")
        g += own
        np.clip(g[:3 * size], 0, 1, out=g[:3 * size])
        np.clip(g[3 * size:], -1, 1, out=g[3 * size:])
        np.multiply(g[:size], g[3 * size:], out=new)
        out = cells[t] if keep else cell
        np.multiply(g[size:2 * size], cell, out=out)
        out += new
        cell = out
        np.clip(cell, -1, 1, out=new)
        last_h = np.multiply(g[2 * size:3 * size], new, out=h[t])
    return (h, gates, cells) if keep else h


def _backward(codes, wh, h, gates, cells, dh):
    """Gradients of the input and recurrent weights."""
    size, steps = HIDDEN, len(codes)
    dwx, dwh = np.zeros((4 * size, N_CLASSES)), np.zeros_like(wh)
    later_h, later_c = np.zeros_like(h[0]), np.zeros_like(h[0])
    for t in range(steps - 1, -1, -1):
        g, cell = gates[t], cells[t]
        i, f, o, new = (g[k * size:(k + 1) * size] for k in range(4))
        before = cells[t - 1] if t else np.zeros_like(cell)
        total = dh[t] + later_h
        dc = later_c + total * o * (np.abs(cell) < 1)
        slope = np.concatenate([dc * new, dc * before, total * np.clip(cell, -1, 1), dc * i])
        slope[:3 * size] *= (g[:3 * size] > 0) & (g[:3 * size] < 1)
        slope[3 * size:] *= np.abs(new) < 1
        later_c = dc * f
        later_h = wh.T @ slope
        dwx += slope @ np.eye(N_CLASSES, dtype=np.float32)[codes[t]]
        if t:
            dwh += slope @ h[t - 1].T
    return dwx, dwh


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def _crf_slopes(scores: np.ndarray, moves: np.ndarray, tags: np.ndarray):
    """Slopes of the negative log-likelihood of ``tags`` by label scores and by transitions."""
    steps, kinds, n = scores.shape
    ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, steps):
        ahead[t] = scores[t] + _logsum(ahead[t - 1][:, None] + moves[:, :, None], 0)
    for t in range(steps - 2, -1, -1):
        behind[t] = _logsum((behind[t + 1] + scores[t + 1])[None] + moves[:, :, None], 1)
    total = _logsum(ahead[-1], 0)
    dscores = np.exp(ahead + behind - total) - (np.arange(kinds)[None, :, None] == tags[:, None])
    dmoves = np.zeros_like(moves)
    for t in range(1, steps):
        both = ahead[t - 1][:, None] + moves[:, :, None] + (scores[t] + behind[t])[None] - total
        dmoves += np.exp(both).sum(axis=2)
    np.subtract.at(dmoves, (tags[:-1].ravel(), tags[1:].ravel()), 1)
    return dscores, dmoves


@dataclass
class Tagger:
    """Weights; label 0 means no span."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fit(cls, codes: np.ndarray, tags: np.ndarray, kinds: int, rounds: int = 250,
            batch: int = 64, rate: float = 0.02, seed: int = 1) -> Tagger:
        """Train on windows ``codes`` with their ``tags``, both (examples, time), by Adam."""
        draw = np.random.default_rng(seed)
        size = HIDDEN
        start = np.repeat([0.5, 0.8, 0.5, 0.0], size)[:, None]
        w = {}
        for side in "fb":
            w[f"x{side}"] = start + draw.normal(0, 0.3, (4 * size, N_CLASSES))
            w[f"h{side}"] = draw.normal(0, 0.2, (4 * size, size))
        w |= {"out": draw.normal(0, 0.3, (kinds, 2 * size)), "bias": np.zeros((kinds, 1)),
              "moves": np.zeros((kinds, kinds))}
        w = {k: v.astype(np.float32) for k, v in w.items()}
        mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
        for turn in range(1, rounds + 1):
            rows = draw.integers(0, len(codes), min(batch, len(codes)))
            x, y = codes[rows].T, tags[rows].T
            ahead, back = _forward(x, w["xf"], w["hf"], True), _forward(x[::-1], w["xb"], w["hb"], True)
            h = np.concatenate([ahead[0], back[0][::-1]], axis=1)
            dscores, dmoves = _crf_slopes(w["out"] @ h + w["bias"], w["moves"], y)
            dh = w["out"].T @ dscores
            slopes = {"moves": dmoves, "bias": dscores.sum(axis=(0, 2))[:, None],
                      "out": np.einsum("tkn,thn->kh", dscores, h)}
            slopes["xf"], slopes["hf"] = _backward(x, w["hf"], *ahead, dh[:, :size])
            slopes["xb"], slopes["hb"] = _backward(x[::-1], w["hb"], *back, dh[::-1, size:])
            now = rate * min(1.0, 2 * (1 - turn / (rounds + 1)))
            for k, slope in slopes.items():
                slope = np.clip(slope / len(rows), -1, 1)
                mean[k] += 0.1 * (slope - mean[k])
                square[k] += 0.01 * (slope ** 2 - square[k])
                w[k] -= (now * (mean[k] / (1 - 0.9 ** turn))
                         / (np.sqrt(square[k] / (1 - 0.99 ** turn)) + 1e-6)).astype(np.float32)
        return cls(w)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Best label sequence of each window; ``codes`` and the result are (time, examples)."""
        w = self.weights
        h, back = _forward(codes, w["xf"], w["hf"]), _forward(codes[::-1], w["xb"], w["hb"])[::-1]
        ahead_w, back_w = np.ascontiguousarray(w["out"][:, :HIDDEN]), np.ascontiguousarray(w["out"][:, HIDDEN:])
        scores = np.matmul(ahead_w, h)
        scores += np.matmul(back_w, back)
        scores += w["bias"]
        open_windows = self._may_hold_span(scores[:, 1:].max(axis=1) - scores[:, 0])
        tags = np.zeros(codes.shape, np.uint8)
        rest = np.flatnonzero(open_windows)
        if len(rest):
            tags[:, rest] = self._viterbi(np.ascontiguousarray(scores[:, :, rest]))
        return tags

    def _may_hold_span(self, lead: np.ndarray) -> np.ndarray:
        """Windows where some run of other labels could beat label 0 throughout.

        ``lead`` is by how much the best other label leads label 0. Every run is
        credited with the best transitions there are, so no window whose best
        path has a span is ruled out.
        """
        moves = self.weights["moves"]
        stay, enter, leave = (x.max() - moves[0, 0] for x in (moves[1:, 1:], moves[0, 1:], moves[1:, 0]))
        run = top = lead[0] + stay + max(0.0, -enter)
        for step in lead[1:]:
            run = np.maximum(run, 0) + step + stay
            top = np.maximum(top, run)
        top = np.maximum(top, run + max(0.0, -leave))
        return top + enter + leave - stay > 0

    def _viterbi(self, scores: np.ndarray) -> np.ndarray:
        steps, kinds, n = scores.shape
        came = np.zeros((steps, kinds, n), np.uint8)
        best = scores[0]
        for t in range(1, steps):
            ways = best[:, None] + self.weights["moves"][:, :, None]
            came[t] = ways.argmax(axis=0)
            best = ways.max(axis=0) + scores[t]
        tags = np.zeros((steps, n), np.uint8)
        tags[-1] = best.argmax(axis=0)
        for t in range(steps - 1, 0, -1):
            tags[t - 1] = came[t, tags[t], np.arange(n)]
        return tags
