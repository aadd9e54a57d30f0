"""Fits where levels are missing, blocks are singular, or nothing is grouped."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quantfit.operators import encode as enc
from quantfit.operators import fit as qf
from quantfit.operators.sampling import smallest_by
from quantfit.operators.solver import SingularDesignError
from quantfit.plans import reports


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_singular_block_counts_with_its_dependent_terms_at_zero(spark):
    rng = np.random.default_rng(0)
    rows = [(b, float(y), [1.0, float(x), 0.0 if b == 0 else float(x * x)]) for b in (0, 1)
            for x, y in zip(rng.normal(size=30), rng.normal(size=30), strict=True)]
    df = spark.createDataFrame(rows, "b int, y double, x array<double>")
    got = {r["b"]: r for r in qf.exact_fits(df, 3, [0.5], by=["b"], names=["one", "x", "xx"], any_rank=True).collect()}
    assert got[0]["beta"][2] == 0.0 and "xx" in got[0]["error"]
    smaller = df.filter("b = 0").select("b", "y", F.slice("x", 1, 2).alias("x"))
    want = qf.exact_fits(smaller, 2, [0.5], by=["b"]).first()
    assert got[0]["loss"] == pytest.approx(want["loss"]) and got[1]["error"] is None
    assert qf.exact_fits(df.filter("b = 0"), 3, [0.5], by=["b"]).first()["beta"] is None


def test_ungrouped_work_plans_no_joins(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = spark.range(5000).select((F.rand(1)).alias("u"), F.randn(2).alias("y"),
                                      F.array(F.lit(1.0), F.randn(3)).alias("x")).persist()
        pilot = smallest_by(df, "u", 50)
        assert "Join" not in plan_of(pilot) and "Cartesian" not in plan_of(pilot)
        assert pilot.count() == 50
        values = spark.createDataFrame([(0, 3, [1.5, 2.0])], "_g int, n long, b array<double>")
        added = qf.attach(df.withColumn("_g", F.lit(0)), values, ["_g"])
        assert "Join" not in plan_of(added) and added.first()["b"] == [1.5, 2.0]
        banded = qf.global_fit(df, 2, [0.5], direct_rows=100).first()
        direct = qf.global_fit(df, 2, [0.5]).first()
        assert banded["loss_sum"] == pytest.approx(direct["loss_sum"], rel=1e-9)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_saved_levels_take_the_last_present_one_as_baseline(spark):
    saved = [("c", "a", True, 0), ("c", "b", True, 1), ("c", "000_OTHERS", True, 2)]
    rows = spark.createDataFrame(saved, "column_name string, level string, kept boolean, position int").collect()
    encoding = enc.encoding_from_rows(rows, ["c"])
    today = spark.createDataFrame([("a",), ("b",)], "c string")
    assert enc.with_present_baselines(encoding, today).names() == ["c_a"]
    assert enc.with_present_baselines(encoding, today.union(today.select(F.lit("new")))).names() == ["c_a", "c_b"]
    with pytest.raises(SingularDesignError, match="c_a"):
        enc.with_present_baselines(encoding, today.filter("c = 'b'"))


def test_latest_run_ties_go_to_the_larger_run(spark):
    rows = [(1, 0.5, "2020-01-01", "t"), (2, 0.5, "2020-01-01", "t"), (3, 0.5, "2019-01-01", "t")]
    runs = spark.createDataFrame(rows, "run_id long, tau double, fitted_at string, term string")
    assert [r["run_id"] for r in reports.latest_runs(runs).collect()] == [2]


def test_cluster_with_one_sample_size_has_no_line(spark, scratch):
    rows = [(1, "one", 10, 2.0), (2, "two", 10, 1.0), (3, "two", 20, 2.0), (3, "two", 20, 2.0), (4, "two", 30, None)]
    spark.createDataFrame(rows, "run_id long, cluster string, sample_size long, seconds double").write.parquet(
        f"{scratch}/transfer_timings.parquet")
    got = {r["cluster"]: r for r in reports.transfer_cost_trend(spark, scratch).collect()}
    assert (got["one"]["n_runs"], got["one"]["slope"], got["one"]["seconds_at_1m"]) == (1, None, None)
    assert got["two"]["n_runs"] == 2 and got["two"]["slope"] == pytest.approx(0.1)
    assert [r["cluster"] for r in reports.transfer_median_trend(spark, scratch).collect()] == ["two"]
