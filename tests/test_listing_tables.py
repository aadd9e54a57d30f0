"""Listing table jobs against plain recomputations of their results."""

import datetime as dt
import os

import numpy as np
import pytest

from quantfit.operators.model_rows import MODEL_COLUMNS
from quantfit.plans import inference, listing_tables, listings
from quantfit.schema import RAW_FIELDS


@pytest.fixture(scope="module")
def stored(sf001):
    import pandas as pd

    return pd.read_parquet(os.path.join(sf001, "listings.parquet"))


def test_missing_patterns_count_every_listing(spark, sf001, stored):
    bad = stored[list(MODEL_COLUMNS)].isna()
    bad["price"] |= stored["price"] <= 0
    expected = bad.apply(lambda r: ",".join(r.index[r]), axis=1).value_counts().to_dict()
    got = listing_tables.missing_value_patterns(spark, sf001).collect()
    assert {r["missing"]: r["n"] for r in got} == expected
    assert all(r["n_missing"] == len([c for c in r["missing"].split(",") if c]) for r in got)
    assert sum(r["share"] for r in got) == pytest.approx(1)
    assert expected[""] == listings.log_price(spark, sf001).count()


def test_sparse_places_point_at_the_rows_own_levels(spark, sf001, tmp_path):
    out = str(tmp_path / "places")
    rows = listing_tables.encode_long_columns_sparse(spark, sf001, out).collect()
    places = spark.read.parquet(out).toPandas()
    kept = places.dropna(subset=["place"]).sort_values("place")
    assert kept["place"].tolist() == list(range(rows[0]["size"]))
    order = []
    for c in listing_tables.LONG_COLUMNS:
        mine = places[places["column_name"] == c].sort_values(["n", "level"], ascending=[False, True])
        assert mine["place"].isna().tolist() == [False] * (len(mine) - 1) + [True]
        order += mine["name"].tolist()[:-1]
    assert kept["name"].tolist() == order
    used = np.bincount([i for r in rows for i in r["indices"]], minlength=len(kept))
    assert used.tolist() == kept["n"].tolist()
    assert all(r["indices"] == sorted(r["indices"]) for r in rows)


def test_design_table_keeps_exact_term_names(spark, sf001, tmp_path):
    out = str(tmp_path / "design")
    found = listing_tables.publish_design_table(spark, sf001, out).collect()
    terms = listings.design_terms(spark, sf001)
    assert [r["term"] for r in found] == terms
    assert spark.read.parquet(out).columns == ["listing_id", "y", *terms]
    x = np.array([r["x"] for r in listings.design_matrix(spark, sf001).select("x").collect()])
    assert np.allclose([r["sum_squares"] for r in found], (x * x).sum(axis=0))
    assert {r["n"] for r in found} == {len(x)}


def export_lines(spark, records):
    """Made-up export records: ``(line_id, day, listing_id, city)``."""
    rows = []
    for line_id, day, listing_id, city in records:
        fields = [{"listing_id": listing_id, "city": city}.get(name, "") for name in RAW_FIELDS]
        rows.append((line_id, "a.zip", line_id, dt.datetime(2021, 1, day), ",".join(fields)))
    return spark.createDataFrame(rows, "line_id long, archive string, line_no long, received_at timestamp, line string")


def test_merge_takes_the_newest_record_of_a_listing(spark, sf001):
    schema = spark.read.parquet(os.path.join(sf001, "listings.parquet")).schema

    def stored_row(listing_id, city):
        return tuple({"listing_id": listing_id, "city": city}.get(name) for name in schema.names)

    old = spark.createDataFrame([stored_row("1", "old"), stored_row("1", "older"), stored_row("2", "stays"),
                                 stored_row("2", "stays"), stored_row(None, "nameless")], schema)
    lines = export_lines(spark, [(1, 1, "1", "first"), (2, 3, "1", "tied"), (3, 3, "1", "newest"), (4, 2, "3", "added"),
                                 (5, 1, "", "unnamed"), (6, 1, "", "unnamed too")])
    merged = listing_tables.merge_listings(old, lines)
    cities = sorted((r["listing_id"] or "", r["city"]) for r in merged.collect())
    assert cities == [("", "nameless"), ("", "unnamed"), ("", "unnamed too"), ("1", "newest"), ("2", "stays"), ("3", "added")]
    assert merged.schema.names == schema.names
    again = listing_tables.merge_listings(merged, lines)
    assert again.exceptAll(merged).isEmpty() and merged.exceptAll(again).isEmpty()


def test_clustered_covariance_equals_the_formula(spark):
    rng = np.random.default_rng(3)
    n, h, tau, beta = 400, 0.8, 0.3, np.array([0.5, -1.0])
    x = np.column_stack([np.ones(n), rng.normal(size=n)])
    y = x @ beta + rng.normal(size=n)
    y[:5] = x[:5] @ beta  # on the line
    dealer = [None if i % 10 == 0 else f"d{i % 7}" for i in range(n)]
    rows = spark.createDataFrame([(d, float(b), a.tolist()) for d, b, a in zip(dealer, y, x, strict=True)],
                                 "sp_id string, y double, x array<double>")
    r = y - x @ beta
    bread = (x * (np.exp(-(r / h) ** 2 / 2) / np.sqrt(2 * np.pi) / h)[:, None]).T @ x
    scores = {}
    for i in range(n):
        key = dealer[i] or i
        scores[key] = scores.get(key, 0) + x[i] * (tau - (r[i] < -1e-9))
    meat = sum(np.outer(s, s) for s in scores.values())
    cov, clusters = inference.clustered_covariance(rows, beta, h, tau, ["one", "x"], "sp_id")
    assert clusters == len(scores)
    assert np.allclose(cov, np.linalg.inv(bread) @ meat @ np.linalg.inv(bread))


def test_slope_differences_allow_for_shared_rows():
    (row,) = inference.slope_differences({"a": (1.0, 0.3)}, {"a": (2.0, 0.6)}, 0.1, 0.9, 1000)
    assert row[5] == 1.0
    assert row[6] == pytest.approx((0.09 + 0.36 - 2 * 0.18 / 9) ** 0.5)
    assert 0.1 < row[7] < 0.13


def test_history_grows_by_one_run_a_level(spark, sf001, tmp_path):
    history = str(tmp_path / "runs")
    before = spark.read.parquet(os.path.join(sf001, "model_runs.parquet"))
    changes = inference.track_coefficient_changes(spark, sf001, history).toPandas()
    inference.track_coefficient_changes(spark, sf001, history)
    runs = spark.read.parquet(history)
    assert runs.select("run_id").distinct().count() == before.select("run_id").distinct().count() + 10
    assert runs.join(before.select("run_id").distinct(), "run_id", "left_semi").count() == before.count()
    both = changes[changes["status"] == "both"]
    assert np.allclose(both["z"], (both["beta_now"] - both["beta_saved"]) / np.hypot(both["se_now"], both["se_saved"]))
    assert changes[changes["status"] != "both"]["z"].isna().all()
    assert set(changes["status"]) == {"both", "new", "gone"}
