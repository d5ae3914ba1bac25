"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of a shifted matrix is its matrix sign: +1 on the eigenvectors
above the shift and -1 on those below. It gives the projector onto the upper
ones, whose range and complement are invariant subspaces. Each is split again
until it has one dimension, which is an eigenvector.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(np.float64).eps


def polar_factor(matrix: np.ndarray, steps: int = 12) -> np.ndarray:
    """The orthogonal polar factor, by dynamically weighted Halley steps that use QR factorisations only."""
    size = len(matrix)
    x, low = matrix / np.linalg.norm(matrix), _EPS  # low: a lower bound of the singular values still to be raised to 1
    for _ in range(steps):
        square = low * low
        root = np.sqrt(1 + np.cbrt(4 * (1 - square) / square**2))
        a = root + np.sqrt(8 - 4 * (root * root - 1) + 8 * (2 - square) / (square * root)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        new = b / c * x + (a - b / c) / np.sqrt(c) * (q[:size] @ q[size:].T)
        low = min(low * (a + b * square) / (1 + c * square), 1.0)
        moved, x = np.linalg.norm(new - x), (new + new.T) / 2
        if moved < np.cbrt(_EPS) and 1 - low < 10 * _EPS:
            break
    return x


def _split(matrix: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of two invariant subspaces, the one with the larger eigenvalues first, or None if all eigenvalues are equal."""
    size, mean = len(matrix), np.trace(matrix) / len(matrix)
    spread = np.linalg.norm(matrix - mean * np.eye(size)) / np.sqrt(size)
    if spread <= 4 * size * _EPS * scale:
        return None
    random = np.random.default_rng(size).standard_normal((size, size))
    best = None
    # A shift that meets an eigenvalue gives no clean projector; another one nearby does.
    for shift in (np.median(np.diag(matrix)), mean, mean + spread / 7, mean - spread / 7, mean + spread / 3, mean - spread / 3):
        projector = (polar_factor(matrix - shift * np.eye(size)) + np.eye(size)) / 2
        upper = int(round(np.trace(projector)))
        if not 0 < upper < size:
            continue
        basis, _ = np.linalg.qr(projector @ random[:, :upper])
        basis, _ = np.linalg.qr(projector @ basis, mode="complete")
        left_over = np.linalg.norm(basis[:, upper:].T @ matrix @ basis[:, :upper])
        if best is None or left_over < best[0]:
            best = left_over, basis[:, :upper], basis[:, upper:]
        if left_over <= 8 * size * _EPS * scale:
            break
    return best[1:] if best else None


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors in the columns of a matrix."""
    scale = float(np.linalg.norm(matrix))
    todo, done = [np.eye(len(matrix))], []
    while todo:
        basis = todo.pop()
        inner = basis.T @ matrix @ basis
        halves = _split((inner + inner.T) / 2, scale) if basis.shape[1] > 1 else None
        if halves is None:
            done.append(basis)
        else:
            todo += [basis @ half for half in halves]
    vectors = np.hstack(done) if done else np.empty((0, 0))
    vectors /= np.linalg.norm(vectors, axis=0)
    values = np.einsum("ij,ik,kj->j", vectors, matrix, vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
