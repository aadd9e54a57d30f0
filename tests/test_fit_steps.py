import numpy as np
import pytest
from pyspark.sql import functions as F

from quantfit.operators import fit as qf
from quantfit.operators import sums as S


def _hand(spark):
    # x = 0..4, y = 1, 2, 2, 5, 4, with an intercept
    rows = [(float(y), [1.0, float(x)]) for x, y in zip(range(5), [1, 2, 2, 5, 4])]
    return spark.createDataFrame(rows, "y double, x array<double>")


def test_hand_sized_one_step(spark):
    d = _hand(spark)
    res = qf.one_step(d, 2, [0.5], {0.5: np.array([1.0, 1.0])}, {0.5: 1.0})[0.5]
    assert np.allclose(res["G"][np.tril_indices(2)], [5, 10, 30])
    assert np.allclose(res["score"], [0.5, -1.0])
    assert res["f0"] == pytest.approx(0.304759, abs=1e-6)
    assert np.allclose(res["beta1"], [2.640639, 0.343744], atol=1e-6)
    assert res["f1"] == pytest.approx(0.215759, abs=1e-6)
    assert np.allclose(np.sqrt(np.diag(res["cov"])), [1.795050, 0.732826], atol=1e-6)
    root_n = qf.covariance(res["G"], res["f1"], 0.5, res["n"], scale="root_n")
    assert np.allclose(np.sqrt(np.diag(root_n)), [4.013854, 1.638649], atol=1e-6)


@pytest.mark.parametrize("path", ["native", "arrow"])
def test_sum_paths_agree(spark, path):
    rng = np.random.default_rng(0)
    rows = [(float(rng.normal()), [1.0] + list(map(float, rng.normal(size=3)))) for _ in range(300)]
    d = spark.createDataFrame(rows, "y double, x array<double>").repartition(5)
    betas = {0.2: [0.1, 0.2, 0.0, -0.1], 0.7: [0.0, 0.0, 0.5, 0.0]}
    got = {(r["quantity"], r["tau"], r["i"], r["j"]): r["value"]
           for r in S.sufficient_sums(d, 4, [0.2, 0.7], betas, 0.4, path=path).collect()}
    X = np.array([r[1] for r in rows])
    y = np.array([r[0] for r in rows])
    assert got[("n", None, None, None)] == 300
    G = X.T @ X
    assert got[("gram", None, 3, 1)] == pytest.approx(G[3, 1])
    r = y - X @ np.array(betas[0.7])
    assert got[("score", 0.7, 2, None)] == pytest.approx((X[:, 2] * (0.7 - (r < 0))).sum())
    phi = np.exp(-0.5 * (r / 0.4) ** 2).sum() / np.sqrt(2 * np.pi)
    assert got[("kernel_sum", 0.7, None, None)] == pytest.approx(phi)


def test_global_fit_matches_single_task_solve(spark):
    from quantfit.operators.solver import check_loss, solve_quantile

    rng = np.random.default_rng(11)
    groups = {"a": 4000, "b": 300, "c": 12}  # one large group, one small, one tiny
    rows, data = [], {}
    for g, n in groups.items():
        X = np.column_stack([np.ones(n), rng.normal(size=(n, 2))])
        y = X @ [1, 2, -1] + rng.standard_cauchy(n)
        data[g] = (X, y)
        rows += [(g, float(yy), list(map(float, xx))) for xx, yy in zip(X, y)]
    d = spark.createDataFrame(rows, "g string, y double, x array<double>").repartition(7)
    out = {(r["g"], r["tau"]): r for r in qf.global_fit(d, 3, [0.25, 0.5], by=["g"], direct_rows=100).collect()}
    assert out[("a", 0.5)]["rounds"] >= 1
    for g, (X, y) in data.items():
        for tau in (0.25, 0.5):
            _, r = solve_quantile(X, y, tau)
            assert out[(g, tau)]["loss_sum"] == pytest.approx(check_loss(r, tau).sum(), rel=1e-9)
            assert out[(g, tau)]["below"] <= len(y) * tau <= out[(g, tau)]["at_or_below"]


def test_exact_fits_per_group_report_singular(spark):
    rows = [("ok", float(i % 7), [1.0, float(i)]) for i in range(30)]
    rows += [("flat", 1.0, [1.0, 2.0]) for _ in range(10)]  # made up: one value of x only
    d = spark.createDataFrame(rows, "g string, y double, x array<double>")
    res = {r["g"]: r for r in qf.exact_fits(d, 2, [0.5], by=["g"], names=["intercept", "x"]).collect()}
    assert res["ok"]["beta"] is not None and res["ok"]["error"] is None
    assert res["flat"]["beta"] is None and "x" in res["flat"]["error"]


def test_t_p_values():
    from quantfit.functions.stats import t_two_sided_p

    assert t_two_sided_p(0.0, 10) == pytest.approx(1.0)
    assert t_two_sided_p(2.228138851986, 10) == pytest.approx(0.05, abs=1e-9)
    assert t_two_sided_p(1.959963984540, 1e7) == pytest.approx(0.05, abs=1e-6)


def test_fit_groups_sends_large_groups_through_the_banded_fit(spark):
    from quantfit.operators.solver import check_loss, solve_quantile

    rng = np.random.default_rng(2)
    rows, data = [], {}
    for g, n in {"big": 3000, "small": 40}.items():
        X = np.column_stack([np.ones(n), rng.normal(size=n)])
        y = X @ [0.5, 1.0] + rng.standard_cauchy(n)
        data[g] = (X, y)
        rows += [(g, float(b), list(map(float, a))) for a, b in zip(X, y)]
    d = spark.createDataFrame(rows, "g string, y double, x array<double>")
    out = {(r["g"], r["tau"]): r for r in qf.fit_groups(d, 2, [0.5], ["g"], task_rows=500).collect()}
    for g, (X, y) in data.items():
        _, r = solve_quantile(X, y, 0.5)
        assert out[(g, 0.5)]["loss"] == pytest.approx(check_loss(r, 0.5).sum(), rel=1e-9)


def test_ml_estimator_fits_and_predicts(spark):
    from quantfit.ml import QuantileRegression

    rng = np.random.default_rng(4)
    n = 4000
    x = rng.normal(size=n)
    y = 2.0 + 3.0 * x + rng.normal(size=n)
    df = spark.createDataFrame([(float(a), [1.0, float(b)]) for a, b in zip(y, x)], "label double, features array<double>")
    model = QuantileRegression(taus=[0.5]).fit(df)
    assert np.allclose(model.coefficients[0.5], [2.0, 3.0], atol=0.15)
    pred = model.transform(df).select("prediction_q0_5").first()[0]
    assert isinstance(pred, float)


def test_hand_case_tie_and_slope_only_options(spark):
    d = _hand(spark)
    below = qf.one_step(d, 2, [0.5], {0.5: np.array([1.0, 1.0])}, {0.5: 1.0}, ties="below")[0.5]
    assert np.allclose(below["score"], [-1.5, -2.0])
    for path in ("native", "arrow"):
        rows = S.sufficient_sums(d, 2, [0.5], {0.5: [1.0, 1.0]}, 1.0, path=path, ties="below").collect()
        assert np.allclose(S.unpack(rows, 2, [0.5])["score"][0.5], [-1.5, -2.0])
    slopes = qf.one_step(d, 2, [0.5], {0.5: np.array([1.0, 1.0])}, {0.5: 1.0}, update_intercept=False)[0.5]
    assert slopes["beta1"][0] == 1.0
    assert slopes["beta1"][1] == pytest.approx(1.0 + (-1.0 / 30.0) / 0.304759, abs=1e-6)


def test_banded_global_fit_without_groups(spark):
    from quantfit.operators.solver import check_loss, solve_quantile

    rng = np.random.default_rng(8)
    n = 6000
    X = np.column_stack([np.ones(n), rng.normal(size=n), rng.integers(0, 3, n).astype(float)])
    y = X @ [1.0, -2.0, 0.5] + rng.standard_t(2, n)
    d = spark.createDataFrame([(float(b), list(map(float, a))) for a, b in zip(X, y)], "y double, x array<double>")
    out = {r["tau"]: r for r in qf.global_fit(d, 3, [0.1, 0.9], direct_rows=0).collect()}
    for tau in (0.1, 0.9):
        _, r = solve_quantile(X, y, tau)
        assert out[tau]["loss_sum"] == pytest.approx(check_loss(r, tau).sum(), rel=1e-9)
        assert out[tau]["rounds"] >= 1


def test_global_fit_solves_oversized_bands_one_level_down(spark):
    from quantfit.operators.solver import check_loss, solve_quantile

    rng = np.random.default_rng(21)
    n = 6000
    X = np.column_stack([np.ones(n), rng.normal(size=n), rng.exponential(size=n)])
    y = X @ [0.5, 1.5, -1.0] + rng.standard_cauchy(n)
    y[:40] = 3.0  # repeated responses, so ties sit inside the band
    d = spark.createDataFrame([(float(b), list(map(float, a))) for a, b in zip(X, y)],
                              "y double, x array<double>").repartition(5)
    # A band budget below the first band (about 2,400 rows) forces nested levels.
    out = {r["tau"]: r for r in qf.global_fit(d, 3, [0.3, 0.8], direct_rows=0, band_budget=1500).collect()}
    for tau in (0.3, 0.8):
        _, r = solve_quantile(X, y, tau)
        assert out[tau]["loss_sum"] == pytest.approx(check_loss(r, tau).sum(), rel=1e-9)
        assert out[tau]["below"] <= n * tau <= out[tau]["at_or_below"]
    with pytest.raises(RuntimeError, match="exceeds"):
        qf.global_fit(d, 3, [0.3], direct_rows=0, band_budget=1500, max_depth=1).collect()


def test_large_pilots_are_solved_in_bands(spark):
    rng = np.random.default_rng(11)
    x = np.column_stack([np.ones(4000), rng.normal(size=4000), rng.integers(0, 2, 4000)])
    y = x @ [1.0, 2.0, -1.0] + rng.standard_t(4, 4000)
    pilot = spark.createDataFrame([(float(v), row.tolist()) for v, row in zip(y, x)], "y double, x array<double>").repartition(4)
    direct, banded = (qf.pilot_fits(pilot, 3, [0.5, 0.9], ["a", "b", "c"], direct_rows=limit) for limit in (5000, 500))
    for one, two in zip(*(sorted(fits, key=lambda r: r["tau"]) for fits in (direct, banded))):
        assert two["loss"] == pytest.approx(one["loss"], rel=1e-9) and two["n"] == 4000
        assert two["hs_h"] == pytest.approx(one["hs_h"]) and two["pilot_var"] == pytest.approx(one["pilot_var"])
    doubled = pilot.select("y", F.concat("x", F.array(F.col("x")[1])).alias("x"))
    for limit in (5000, 500):
        [fit] = qf.pilot_fits(doubled, 4, [0.5], ["a", "b", "c", "again"], direct_rows=limit)
        assert fit["beta"] is None and fit["error"].endswith(": again")


def test_large_singular_groups_are_fitted(spark):
    rng = np.random.default_rng(12)
    rows = []
    for group, size in (("full", 1500), ("flat", 1500), ("twice", 900), ("small", 40)):
        x = np.column_stack([np.ones(size), rng.normal(size=size), rng.normal(size=size), rng.integers(0, 2, size)])
        if group == "flat":
            x[:, 3] = 1
        if group in ("twice", "small"):
            x[:, 2] = 3 * x[:, 1]
        rows += [(group, float(v), row.tolist()) for v, row in zip(x @ [1, 2, 0.5, -1] + rng.normal(size=size), x)]
    df = spark.createDataFrame(rows, "g string, y double, x array<double>")
    whole, split = ({r["g"]: r for r in qf.fit_groups(df, 4, [0.25], ["g"], task_rows=limit, any_rank=True).collect()} for limit in (10_000, 500))
    assert whole.keys() == split.keys()
    for g, r in whole.items():
        assert split[g]["loss"] == pytest.approx(r["loss"]) and split[g]["beta"] == pytest.approx(r["beta"], abs=1e-6)
    assert split["flat"]["beta"][3] == 0 and split["twice"]["beta"][2] == 0


def test_tasks_of_a_large_fit_hold_a_bounded_band(spark, monkeypatch):
    from quantfit.operators.solver import check_loss, solve_quantile

    monkeypatch.setattr(qf, "DIRECT_VALUES", 3200)
    rng = np.random.default_rng(5)
    n = 12_000
    X = np.column_stack([np.ones(n), rng.normal(size=n), rng.exponential(size=n), rng.integers(0, 2, n)])
    y = X @ [0.5, 1.5, -1.0, 0.3] + rng.standard_t(3, n)
    d = spark.createDataFrame([(float(b), a.tolist()) for a, b in zip(X, y)], "y double, x array<double>").repartition(5)
    # A band of 3 (n p)^(2/3) rows would hold 3,962 of them; one level has to do with 800.
    out = {r["tau"]: r for r in qf.global_fit(d, 4, [0.3, 0.8], max_depth=1).collect()}
    for tau in (0.3, 0.8):
        _, r = solve_quantile(X, y, tau)
        assert out[tau]["loss_sum"] == pytest.approx(check_loss(r, tau).sum(), rel=1e-9)


def test_tasks_of_a_wide_pilot_hold_bounded_values(spark, monkeypatch):
    rng = np.random.default_rng(8)
    x = np.column_stack([np.ones(4000), rng.normal(size=4000), rng.normal(size=4000)])
    y = x @ [1.0, 2.0, -1.0] + rng.standard_t(4, 4000)
    pilot = spark.createDataFrame([(float(v), row.tolist()) for v, row in zip(y, x)], "y double, x array<double>").repartition(4)
    [whole] = qf.pilot_fits(pilot, 3, [0.3])
    solved, exact_fits = [], qf.exact_fits
    monkeypatch.setattr(qf, "DIRECT_VALUES", 2400)
    monkeypatch.setattr(qf, "exact_fits", lambda df, *args, **kw: solved.append(df.count()) or exact_fits(df, *args, **kw))
    [fit] = qf.pilot_fits(pilot, 3, [0.3])
    assert max(solved, default=0) < 1000  # about 800 rows of three terms
    assert fit["loss"] == pytest.approx(whole["loss"], rel=1e-9) and fit["hs_h"] == pytest.approx(whole["hs_h"], rel=1e-3)
