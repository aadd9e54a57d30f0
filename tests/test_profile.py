import pytest

from quantfit.operators import profile as prof


def test_moments_and_stats(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 10]], "v double")
    m = prof.shape_moments(df, {"v": "v"}).first()
    assert m["skewness"] == pytest.approx(1.138420, abs=1e-6)
    assert m["kurtosis"] == pytest.approx(2.788, abs=1e-3)
    s = prof.column_stats(df, ["v"]).first()
    assert s["stddev"] == pytest.approx(3.535534, abs=1e-6)


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 4, 10]], "v double")
    h = prof.histogram(df, "v", bins=5).orderBy("bin").collect()
    assert [r["n"] for r in h] == [3, 2, 0, 0, 1]  # 0 sits in bin 1; 2 closes bin 1 on the right
    assert sum(r["n"] for r in h) == 6
    assert h[0]["lower"] == 0 and h[-1]["upper"] == 10
