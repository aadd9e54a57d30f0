"""Exact linear quantile regression on rows held by one task.

This is the task body used inside ``applyInPandas`` for pilots, shards and the
reduced problem of the global fit; it never sees a whole large table.

Method: a weighted least-squares start, then a simplex walk over vertices of
the check-loss surface (each vertex fits p rows exactly). At a vertex, every
edge releases one fitted row upward or downward; the steepest descending edge
is followed with an exact line search (a weighted median of the breakpoints),
until no edge descends. A tiny, fixed perturbation of y removes ties, so the
walk never stalls; the final coefficients are solved from the unperturbed y of
the optimal vertex, which is then an exact minimiser of the original problem.
"""

from __future__ import annotations

import numpy as np


class SingularDesignError(ValueError):
    """The design has fewer independent columns than terms."""

    def __init__(self, terms):
        self.terms = list(terms)
        super().__init__("singular design; dependent or empty terms: " + ", ".join(map(str, self.terms)))


def inverse(G: np.ndarray) -> np.ndarray:
    """Inverse of a symmetric positive definite matrix, from its eigenvectors.

    ``np.linalg.inv`` waits forever for about 100 terms in a process that has started
    others, as Spark's driver has, when OpenBLAS has not restarted its threads yet.
    """
    size, vectors = np.linalg.eigh(G)
    return vectors / size @ vectors.T


def check_loss(r: np.ndarray, tau: float) -> np.ndarray:
    return r * (tau - (r < 0))


def dependent_columns(X: np.ndarray, names=None, tol: float = 1e-9) -> list:
    """Columns that add nothing to the span of the columns before them."""
    names = list(names) if names is not None else list(range(X.shape[1]))
    scale = np.sqrt((X * X).sum(axis=0))
    basis: list[np.ndarray] = []
    bad = []
    for j in range(X.shape[1]):
        v = X[:, j].astype(float)
        if scale[j] == 0:
            bad.append(names[j])
            continue
        v = v / scale[j]
        for q in basis:
            v = v - q * (q @ v)
        norm = np.sqrt(v @ v)
        if norm < tol * 1e3:
            bad.append(names[j])
        else:
            basis.append(v / norm)
    return bad


def _start(X, y, tau, iterations=25):
    beta = np.linalg.lstsq(X, y, rcond=None)[0]
    for _ in range(iterations):
        r = y - X @ beta
        w = np.where(r >= 0, tau, 1.0 - tau) / np.maximum(np.abs(r), 1e-6)
        Xw = X * w[:, None]
        try:
            beta = np.linalg.solve(X.T @ Xw, Xw.T @ y)
        except np.linalg.LinAlgError:
            break
    return beta


def _initial_basis(X, r, p):
    order = np.argsort(np.abs(r), kind="stable")
    basis: list[int] = []
    q: list[np.ndarray] = []
    for i in order:
        v = X[i].astype(float)
        nv = np.sqrt(v @ v)
        if nv == 0:
            continue
        v = v / nv
        for b in q:
            v = v - b * (b @ v)
        norm = np.sqrt(v @ v)
        if norm > 1e-8:
            q.append(v / norm)
            basis.append(int(i))
            if len(basis) == p:
                break
    return np.array(basis, dtype=np.int64)


def solve_quantile(X: np.ndarray, y: np.ndarray, tau: float, names=None, max_iter: int = 100000):
    """Exact minimiser of sum rho_tau(y - X beta). Returns (beta, residuals)."""
    X = np.ascontiguousarray(X, dtype=float)
    y = np.asarray(y, dtype=float)
    n, p = X.shape
    if not 0.0 < tau < 1.0:
        raise ValueError(f"tau must lie in (0, 1), got {tau}")
    if not (np.isfinite(X).all() and np.isfinite(y).all()):
        raise ValueError("quantile fit input holds a null, NaN or infinite value")
    if n < p:
        raise SingularDesignError(dependent_columns(X, names) or (names or list(range(p))))
    rng = np.random.default_rng(20210601)
    yp = y + (rng.random(n) - 0.5) * 1e-9 * (1.0 + np.abs(y))
    beta = _start(X, yp, tau)
    B = _initial_basis(X, yp - X @ beta, p)
    if len(B) < p:
        raise SingularDesignError(dependent_columns(X, names))
    in_basis = np.zeros(n, dtype=bool)
    # Where the loss is flat between vertices, a fixed slope decides, so that the fit does not hang on the order of rows.
    tilt = 1e-7 * np.sin(np.arange(1.0, p + 1))
    for _ in range(max_iter):
        XBinv = np.linalg.inv(X[B])
        beta = XBinv @ yp[B]
        r = yp - X @ beta
        in_basis[:] = False
        in_basis[B] = True
        r[in_basis] = 0.0
        psi = np.where(r < 0, tau - 1.0, tau)
        psi[in_basis] = 0.0
        gc = (X.T @ psi + tilt) @ XBinv
        up = (1.0 - tau) - gc
        down = tau + gc
        k_up, k_down = int(np.argmin(up)), int(np.argmin(down))
        if up[k_up] <= down[k_down]:
            k, s, d0 = k_up, 1.0, up[k_up]
        else:
            k, s, d0 = k_down, -1.0, down[k_down]
        if d0 >= -1e-10 * (1.0 + np.abs(gc).max()):
            break
        a = X @ (s * XBinv[:, k])
        a[in_basis] = 0.0
        with np.errstate(divide="ignore", invalid="ignore"):
            t = r / a
        cand = np.nonzero((a != 0) & (t > 0))[0]
        if cand.size == 0:
            raise SingularDesignError(dependent_columns(X, names))
        order = cand[np.argsort(t[cand], kind="stable")]
        slope = d0 + np.cumsum(np.abs(a[order]))
        stop = int(np.searchsorted(slope >= 0, True))
        if stop >= order.size:
            stop = order.size - 1
        B[k] = order[stop]
    else:
        raise RuntimeError("quantile solver did not converge")
    XB = X[B]
    beta = np.linalg.solve(XB, y[B])
    return beta, y - X @ beta


def solve_any_rank(X: np.ndarray, y: np.ndarray, tau: float):
    """``solve_quantile`` for designs of any rank: terms that depend on earlier ones get coefficient 0."""
    dependent = set(dependent_columns(X))
    free = [k for k in range(X.shape[1]) if k not in dependent]
    beta = np.zeros(X.shape[1])
    if not free:
        return beta, np.asarray(y, dtype=float)
    beta[free], r = solve_quantile(X[:, free], y, tau)
    return beta, r
