import numpy as np
import pytest

from quantfit.operators.solver import check_loss, solve_quantile
from quantfit.plans import simulation as S


@pytest.fixture(scope="module")
def compared(spark, sf001):
    return S.compare_estimators_sim(spark, sf001).collect()


def test_global_has_least_loss(compared):
    loss = {}
    for r in compared:
        loss[(r["rep"], r["order_kind"], r["tau"], r["method"])] = r["loss"]
    for (rep, kind, tau, method), v in loss.items():
        assert loss[(rep, kind, tau, "global")] <= v + 1e-12


def test_only_one_shot_depends_on_order(compared):
    by = {(r["rep"], r["order_kind"], r["tau"], r["method"], r["term"]): r["beta"] for r in compared}
    for (rep, kind, tau, method, term), b in by.items():
        if method != "one_shot" and kind == "stored":
            assert by[(rep, "sorted", tau, method, term)] == b


def test_shard_fits_are_exact(spark, sf001):
    import pyarrow.parquet as pq

    draws = pq.read_table(f"{sf001}/regression_draws.parquet").to_pandas()
    blocks = {(r["obs_id"], r["order_kind"]): r["shard"] for r in S.block_shards(spark, sf001).collect()}
    fits = S.shard_fits(spark.read.parquet(f"{sf001}/regression_draws.parquet")).collect()
    for f in fits[:12]:
        ids = [o for (o, k), s in blocks.items() if k == f["order_kind"] and s == f["shard"]]
        part = draws[draws.obs_id.isin(ids) & (draws.rep == f["rep"])]
        X = np.column_stack([np.ones(len(part)), part[list(S.X_COLS)].to_numpy()])
        _, r = solve_quantile(X, part.y.to_numpy(), f["tau"])
        assert f["loss"] == pytest.approx(check_loss(r, f["tau"]).sum(), abs=1e-7)


def test_relative_mse_is_one_for_global(spark, compared):
    df = spark.createDataFrame(compared)
    _, rel = S.relative_mse_table(df)
    for r in rel.collect():
        if r["method"] == "global":
            assert r["rel_mse"] == pytest.approx(1.0)
