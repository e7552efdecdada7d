"""A gapped-subsequence string kernel and a support vector machine on it.

Two words are alike when they share many subsequences of ``ORDER`` characters
that need not be adjacent; every skipped character costs a factor ``DECAY``. A
word with letters inserted, dropped or masked therefore stays close to the
original. The machine is trained on a fixed number of landmark words (the
Nystrom approximation), which makes its decision function one weight per
subsequence: scoring a word is a few table look-ups.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

ORDER = 4
SPAN = 6
DECAY = 0.6
PIECE = 24           # longer words are scored in overlapping pieces of this many characters
TABLE_BITS = 18      # subsequences are told apart by a hash of this many bits

_PATTERNS = [(0, *inner, span - 1) for span in range(ORDER, SPAN + 1)
             for inner in combinations(range(1, span - 1), ORDER - 2)]
_WEIGHTS = np.array([DECAY ** (p[-1] + 1 - ORDER) for p in _PATTERNS], np.float32)


def pieces(word: str) -> list[str]:
    """The word with edge marks, cut into overlapping pieces if it is long."""
    marked = f"^{word}$"
    if len(marked) <= PIECE:
        return [marked]
    return [marked[i:i + PIECE] for i in range(0, len(marked) - PIECE // 2, PIECE // 2)]


def subsequences(marked: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash codes and kernel weights, one row per piece; absent ones weigh 0.

    Rows are scaled to length 1, so the kernel of a piece with itself is 1.
    """
    width = max(map(len, marked))
    chars = np.array(marked, dtype=f"U{width}").view(np.uint32).reshape(len(marked), width)
    starts = max(1, width - ORDER + 1)
    chars = np.pad(chars, ((0, 0), (0, SPAN))) * np.uint32(0x9E3779B1)
    codes = np.empty((len(marked), len(_PATTERNS), starts), np.uint32)
    weights = np.empty(codes.shape, np.float32)
    for k, pattern in enumerate(_PATTERNS):
        code = chars[:, :starts]
        for offset in pattern[1:]:
            code = (code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            code += chars[:, offset:offset + starts]
        codes[:, k] = (code * np.uint32(0xC2B2AE35)) >> np.uint32(32 - TABLE_BITS)
        weights[:, k] = (chars[:, pattern[-1]:pattern[-1] + starts] != 0) * _WEIGHTS[k]
    codes, weights = (a.reshape(len(marked), -1) for a in (codes, weights))
    norm = np.sqrt((weights ** 2).sum(1, keepdims=True))
    return codes, weights / np.maximum(norm, 1e-6)


class KernelMachine:
    """Nystrom support vector machine over words; see the module docstring."""

    def __init__(self, landmarks: list[str]):
        codes, weights = subsequences([pieces(w)[0] for w in landmarks])
        self._known, slot = np.unique(codes[weights > 0], return_inverse=True)
        rows = np.repeat(np.arange(len(landmarks)), (weights > 0).sum(1))
        self._basis = np.zeros((len(self._known) + 1, len(landmarks)), np.float32)
        np.add.at(self._basis, (slot, rows), weights[weights > 0])
        gram = self._basis.T @ self._basis
        values, vectors = np.linalg.eigh(gram.astype(np.float64))
        keep = values > 1e-4 * values.max()
        self._whiten = (vectors[:, keep] / np.sqrt(values[keep])).astype(np.float32)
        self.table = np.zeros(1 << TABLE_BITS, np.float32)
        self.bias = 0.0

    def forget_training(self) -> None:
        """Keep only what scoring needs."""
        del self._basis, self._known, self._whiten

    def features(self, words: list[str]) -> np.ndarray:
        """Nystrom coordinates: inner products of these rows approximate the kernel."""
        out = np.zeros((len(words), self._basis.shape[1]), np.float32)
        by_length = np.argsort([len(w) for w in words], kind="stable")
        for start in range(0, len(words), 2048):
            rows = by_length[start:start + 2048]
            codes, weights = subsequences([pieces(words[i])[0] for i in rows])
            slot = np.searchsorted(self._known, codes)
            hit = self._known[np.minimum(slot, len(self._known) - 1)] == codes
            slot = np.where(hit & (weights > 0), slot, len(self._known))
            part = np.zeros((len(rows), self._basis.shape[1]), np.float32)
            for k in range(slot.shape[1]):
                some = np.flatnonzero(slot[:, k] < len(self._known))
                part[some] += weights[some, k, None] * self._basis[slot[some, k]]
            out[rows] = part
        return out @ self._whiten

    def fit(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> None:
        """Squared-hinge machine in the primal by Newton steps; y is -1 or 1."""
        x = np.hstack([x, np.ones((len(x), 1), np.float32)])
        w = np.zeros(x.shape[1])
        share = weight / weight.sum()
        penalty = np.full(x.shape[1], ridge)
        penalty[-1] = 1e-8
        for _ in range(30):
            active = y * (x @ w) < 1
            rows = x[active]
            scaled = (rows * share[active, None].astype(np.float32)).T
            new = np.linalg.solve((scaled @ rows).astype(np.float64) + np.diag(penalty), scaled @ y[active])
            done = np.abs(new - w).max() < 1e-6
            w = new
            if done:
                break
        self.bias = float(w[-1])
        beta = self._basis[:-1] @ (self._whiten @ w[:-1]).astype(np.float32)
        self.table[:] = 0
        self.table[self._known] = beta

    def score(self, words: list[str]) -> np.ndarray:
        """Decision value per word; the highest of its pieces for a long word."""
        if len(words) > 20_000:
            return np.concatenate([self.score(words[i:i + 20_000]) for i in range(0, len(words), 20_000)])
        if not words:
            return np.zeros(0, np.float32)
        cut = [pieces(w) for w in words]
        flat = [p for ps in cut for p in ps]
        out = np.empty(len(flat), np.float32)
        by_length = np.argsort([len(p) for p in flat], kind="stable")
        for start in range(0, len(flat), 2048):
            rows = by_length[start:start + 2048]
            codes, weights = subsequences([flat[i] for i in rows])
            out[rows] = np.einsum("ij,ij->i", self.table[codes], weights)
        first = np.cumsum([0] + [len(ps) for ps in cut[:-1]])
        return np.maximum.reduceat(out, first) + self.bias
