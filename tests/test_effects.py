import numpy as np
import pytest
from pyspark.sql import functions as F

from quantfit.operators.effects import fit_with_effects
from quantfit.operators.quantiles import counted_quantiles, exact_quantiles
from quantfit.operators.solver import check_loss, solve_any_rank


@pytest.fixture(scope="module")
def sales():
    """Rows with two predictors, a dealer that has half of them, dealers with one, and a city."""
    rng = np.random.default_rng(8)
    n = 900
    x = rng.normal(size=(n, 2))
    dealer = np.where(rng.random(n) < 0.5, 0, rng.integers(1, 60, n))
    dealer[:5] = range(100, 105)
    city = rng.integers(0, 6, n)
    y = x @ [0.5, -0.2] + rng.normal(size=200)[dealer] + 0.3 * city + 0.2 * rng.standard_t(3, n)
    return x, [f"d{i}" for i in dealer], [f"c{i}" for i in city], y


def dummies(labels):
    return np.array([[a == b for b in sorted(set(labels))] for a in labels], float)


@pytest.mark.parametrize(("tau", "columns"), [(0.5, ["dealer"]), (0.9, ["dealer"]), (0.5, ["dealer", "city"])])
def test_loss_equals_that_of_dense_indicators(spark, sales, tau, columns):
    x, dealer, city, y = sales
    rows = [(float(v), row.tolist(), d, c) for v, row, d, c in zip(y, x, dealer, city)]
    df = spark.createDataFrame(rows, "y double, x array<double>, dealer string, city string")
    fit = fit_with_effects(df, 2, tau, columns)
    _, r = solve_any_rank(np.hstack([x, *[dummies({"dealer": dealer, "city": city}[c]) for c in columns]]), y, tau)
    least = check_loss(r, tau).mean()
    assert least - 1e-12 <= fit.loss <= least * 1.001
    assert fit.n == len(y)
    effects = {c: {r["level"]: r for r in fit.effects[c].collect()} for c in columns}
    assert {c: sum(r["n"] for r in e.values()) for c, e in effects.items()} == dict.fromkeys(columns, len(y))
    if columns == ["dealer"]:  # each effect is a quantile of what the other coefficients leave
        left = y - x @ fit.beta
        for level, r in effects["dealer"].items():
            own = np.sort(left[np.array(dealer) == level])
            assert r["effect"] == pytest.approx(own[max(1, int(np.ceil(tau * len(own) - 1e-9))) - 1], abs=1e-9)


def test_perfect_fit_and_no_rows(spark):
    df = spark.createDataFrame([(1.0 + 2 * i + (i % 2), [float(i)], f"d{i % 2}") for i in range(20)], "y double, x array<double>, d string")
    fit = fit_with_effects(df, 1, 0.5, ["d"])
    assert fit.loss == pytest.approx(0, abs=1e-9) and fit.beta[0] == pytest.approx(2)
    with pytest.raises(ValueError, match="no rows"):
        fit_with_effects(df.limit(0), 1, 0.5, ["d"])


def test_counted_quantiles_equal_full_sorts(spark):
    df = spark.range(60_000).select(
        F.when(F.col("id") % 3 > 0, F.lit("hot")).when(F.col("id") % 1000 > 0, (F.col("id") % 50).cast("string")).alias("g"),
        F.when(F.col("id") % 11 > 0, F.pmod(F.xxhash64("id"), F.lit(40_001)) / 7).alias("v"))
    taus = [0.001, 0.25, 0.5, 0.9, 1.0]
    want = exact_quantiles(df.where("v is not null"), "v", ["g"], taus)
    got = counted_quantiles(df, "v", taus, by=["g"], accuracy=100)
    assert sorted(map(str, got.select("g", "tau", "n", "q").collect())) == sorted(map(str, want.select("g", "tau", "n", "q").collect()))
    one = counted_quantiles(df, "v", taus, accuracy=100).orderBy("tau").collect()
    assert [r["q"] for r in one] == [r["q"] for r in exact_quantiles(df.where("v is not null"), "v", [], taus).orderBy("tau").collect()]
    assert counted_quantiles(df.limit(0), "v", taus).count() == 0
