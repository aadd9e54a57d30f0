import numpy as np
import pytest
from pyspark.sql import functions as F

from quantfit.operators import fit as qf
from quantfit.operators import sums as S
from quantfit.plans import listing_fits as L
from quantfit.plans.tables import table


@pytest.fixture(scope="module")
def prepared(spark, sf001):
    _, spec, _, _, d = L.prepared_design(spark, table(spark, sf001, "listings"))
    yield spec, d
    d.unpersist()


def test_gram_and_score_laws(prepared):
    spec, d = prepared
    beta = L.given_start(spec.terms)
    taus = [0.1, 0.5, 0.9]
    u = S.unpack(S.sufficient_sums(d.select("y", "x"), spec.p, taus, {t: beta for t in taus}, 0.3).collect(),
                 spec.p, taus)
    n = u["n"]
    assert u["gram"][0, 0] == n
    for t in taus:
        assert u["score"][t][0] == pytest.approx(t * n - u["below"][t], abs=1e-6)


def test_sums_do_not_depend_on_partitioning(prepared):
    spec, d = prepared
    beta = L.given_start(spec.terms)
    a = S.unpack(S.sufficient_sums(d.select("y", "x"), spec.p, [0.5], {0.5: beta}, 0.3).collect(), spec.p, [0.5])
    b = S.unpack(S.sufficient_sums(d.select("y", "x").repartition(13), spec.p, [0.5], {0.5: beta}, 0.3).collect(),
                 spec.p, [0.5])
    assert np.allclose(a["gram"], b["gram"], rtol=1e-10, atol=1e-8)
    assert np.allclose(a["score"][0.5], b["score"][0.5], rtol=1e-10, atol=1e-8)
    assert a["kernel_sum"][0.5] == pytest.approx(b["kernel_sum"][0.5], rel=1e-10)


def test_global_fit_optimality_and_shift(prepared):
    spec, d = prepared
    res = {r["tau"]: r for r in qf.global_fit(d.select("y", "x"), spec.p, [0.1, 0.5], names=spec.terms).collect()}
    for t, r in res.items():
        assert r["below"] <= r["n"] * t <= r["at_or_below"]
    shifted = d.select((F.col("y") + 2.0).alias("y"), "x")
    res2 = {r["tau"]: r for r in qf.global_fit(shifted, spec.p, [0.5], names=spec.terms).collect()}
    assert res2[0.5]["loss_sum"] == pytest.approx(res[0.5]["loss_sum"], rel=1e-9)
    diff = np.array(res2[0.5]["beta"]) - np.array(res[0.5]["beta"])
    assert diff[0] == pytest.approx(2.0, abs=1e-6)


def test_one_step_fit_improves_on_pilot(spark, prepared):
    spec, d = prepared
    fit = L.fit_design(spark, d, spec, [0.5])
    step = fit["step"][0.5]
    pilot = fit["pilot"][0.5]
    assert pilot["below"] <= pilot["n"] * 0.5 <= pilot["at_or_below"]
    assert step["loss_mean"] < step["loss0_mean"]
    assert fit["n_pilot"] == int(np.floor(np.sqrt(fit["n"]) * np.log(fit["n"]) + 0.5))
    assert all(r[4] > 0 and r[5] > 0 for r in fit["rows"])


def test_segment_coverage_rolls_up_to_make_coverage(spark, sf001):
    seg = L.coverage_by_segment(spark, sf001).toPandas()
    by_make = L.quantile_coverage(spark, sf001).toPandas()
    seg["hits"] = seg["n"] * seg["coverage"]
    rolled = seg.groupby(["tau", "make_name"], as_index=False)[["n", "hits"]].sum()
    rolled["coverage"] = rolled["hits"] / rolled["n"]
    made = by_make[by_make["make_name"].notna()].merge(rolled, on=["tau", "make_name"], suffixes=("", "_seg"))
    assert len(made) == by_make["make_name"].notna().sum()
    assert (made["n"] == made["n_seg"]).all()
    assert np.allclose(made["coverage"], made["coverage_seg"])
    se = np.sqrt(seg["tau"] * (1 - seg["tau"]) / seg["n"])
    assert ((seg["gap"] - (seg["coverage"] - seg["tau"])).abs() < 1e-12).all()
    assert (seg["misfit"] == ((seg["coverage"] - seg["tau"]).abs() > 2 * se)).all()
