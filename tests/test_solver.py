import itertools

import numpy as np
import pytest

from quantfit.operators.solver import SingularDesignError, check_loss, solve_quantile


def _brute(X, y, tau):
    best = np.inf
    n, p = X.shape
    for rows in itertools.combinations(range(n), p):
        A = X[list(rows)]
        if abs(np.linalg.det(A)) < 1e-12:
            continue
        b = np.linalg.solve(A, y[list(rows)])
        best = min(best, check_loss(y - X @ b, tau).sum())
    return best


@pytest.mark.parametrize("seed", range(8))
@pytest.mark.parametrize("tau", [0.1, 0.5, 0.9])
def test_exact_minimum_against_all_vertices(seed, tau):
    rng = np.random.default_rng(seed)
    n = 18
    x = rng.normal(size=n)
    y = 1 + x + rng.standard_cauchy(n)
    if seed % 2:
        x, y = np.round(x), np.round(y)  # ties and repeated rows
    X = np.column_stack([np.ones(n), x])
    beta, r = solve_quantile(X, y, tau)
    assert check_loss(r, tau).sum() <= _brute(X, y, tau) + 1e-9
    below, at_or_below = (r < -1e-9).sum(), (r <= 1e-9).sum()
    assert below <= n * tau <= at_or_below


def test_three_terms_against_all_vertices():
    rng = np.random.default_rng(3)
    n = 14
    X = np.column_stack([np.ones(n), rng.normal(size=n), rng.integers(0, 2, n)])
    y = X @ [1, 2, -1] + rng.normal(size=n)
    beta, r = solve_quantile(X, y, 0.3)
    assert check_loss(r, 0.3).sum() <= _brute(X, y, 0.3) + 1e-9


def test_shift_moves_only_intercept():
    rng = np.random.default_rng(5)
    X = np.column_stack([np.ones(200), rng.normal(size=(200, 3))])
    y = X @ [1, 1, 1, 1] + rng.standard_cauchy(200)
    b1, _ = solve_quantile(X, y, 0.5)
    b2, _ = solve_quantile(X, y + 3.0, 0.5)
    assert np.allclose(b2 - b1, [3, 0, 0, 0], atol=1e-8)


def test_singular_design_names_terms():
    X = np.column_stack([np.ones(10), np.arange(10), 2 * np.arange(10)])
    with pytest.raises(SingularDesignError) as e:
        solve_quantile(X, np.arange(10.0), 0.5, names=["intercept", "a", "b"])
    assert "b" in str(e.value)
