"""Reports on the price fits, against plain formulas."""

import math
from datetime import datetime, timezone

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quantfit.functions.stats import f_upper_p, t_quantile, t_two_sided_p
from quantfit.operators.model_rows import MODEL_COLUMNS, complete_cases, with_log_response
from quantfit.operators.quantiles import interpolated_quantiles
from quantfit.operators.solver import check_loss, inverse, solve_quantile
from quantfit.plans import inference, rare_levels, seasons
from quantfit.plans.listing_fits import fit_quantiles
from quantfit.plans.tables import table
from quantfit.schema import CATEGORICAL_PREDICTORS


@pytest.fixture(scope="module")
def fit(spark, sf001):
    return fit_quantiles(spark, table(spark, sf001, "listings"), (0.25, 0.5))[1]


def test_distribution_values():
    assert t_quantile(0.05, 10) == pytest.approx(2.228138852)  # from a printed table
    assert f_upper_p(3.708265, 3, 10) == pytest.approx(0.05, abs=1e-6)
    assert f_upper_p(1.7**2, 1, 25) == pytest.approx(t_two_sided_p(1.7, 25))
    assert f_upper_p(0, 2, 9) == 1


def test_inverse_of_many_terms():
    x = np.random.default_rng(1).normal(size=(300, 120))
    assert np.allclose(inverse(x.T @ x) @ (x.T @ x), np.eye(120))


def test_effects_in_percent(fit):
    rows = {(r[0], r[1]): r for r in inference.percent_effects(fit)}
    coefficients = {(r[0], r[1]): (r[2], r[5]) for r in fit["rows"]}
    assert rows.keys() == {k for k in coefficients if k[1] != "intercept"}
    beta, error = coefficients[0.5, "mileage"]
    sd, t = fit["spec"].stats["mileage"]["stddev"], t_quantile(0.05, fit["n"] - fit["p"])
    assert rows[0.5, "mileage"][2:5] == ("mileage", None, None)
    assert rows[0.5, "mileage"][5:] == pytest.approx([100 * (math.exp(b / sd) - 1) for b in (beta, beta - t * error, beta + t * error)])
    column = next(c for c in CATEGORICAL_PREDICTORS if fit["spec"].encoding.indicator_levels(c))
    level, baseline = fit["spec"].encoding.order[column][0], fit["spec"].encoding.order[column][-1]
    got = rows[0.25, f"{column}_{level}"]
    assert got[2:5] == (column, level, baseline)
    assert got[5] == pytest.approx(100 * (math.exp(coefficients[0.25, f"{column}_{level}"][0]) - 1))


def test_predictors_with_one_term_are_tested_as_their_term(fit):
    p_values = {(r[0], r[1]): r[6] for r in fit["rows"]}
    tests = inference.predictor_tests(fit)
    assert len(tests) == 2 * 28
    for tau, predictor, terms, f, p in tests:
        if (tau, predictor) in p_values:
            assert terms == 1 and p == pytest.approx(p_values[tau, predictor], abs=1e-12)
        else:
            assert terms == len(fit["spec"].encoding.indicator_levels(predictor)) and (0 <= p <= 1 if terms else f is None)


def test_run_ids_are_unused_and_ascend():
    now = datetime.now(timezone.utc)
    first, second = (inference.new_run_ids(now, 5) for _ in range(2))
    assert len({*first, *second}) == 10
    assert max(first) < min(inference.new_run_ids(now.replace(year=now.year + 1, day=1), 5)) < 2**63


def test_price_index_does_not_depend_on_the_currency(spark, sf001):
    listings = table(spark, sf001, "listings")
    got = seasons.price_index(listings, (0.5,)).toPandas().set_index("listed_date").sort_index()
    doubled = seasons.price_index(listings.withColumn("price", F.col("price") * 2), (0.5,)).toPandas().set_index("listed_date").sort_index()
    assert got["price_index"].iloc[0] == 100 and (got["price_index"] > 0).all()
    assert np.allclose(got["price_index"], doubled["price_index"]) and np.allclose(got["loss"], doubled["loss"])
    rows = with_log_response(complete_cases(listings, (*MODEL_COLUMNS, "listed_date"))).select("listed_date", "price").toPandas()
    plain = rows.groupby("listed_date")["price"].agg(lambda v: np.sort(v)[math.ceil(len(v) / 2) - 1])
    assert got["asking_price"].to_dict() == plain.to_dict()


def test_pilot_holds_every_rare_level(spark, sf001, tmp_path, monkeypatch):
    seen = []

    def exact(df, p, taus, **kwargs):
        seen.append(df.toPandas())
        return fits(df, p, taus, **kwargs)

    fits = rare_levels.qf.exact_fits
    monkeypatch.setattr(rare_levels.qf, "exact_fits", exact)
    got = rare_levels.fit_rare_levels(table(spark, sf001, "listings"), 0.5, str(tmp_path / "model")).toPandas()
    assert (got["n_pilot"] > 0).all() and (got["std_error"] > 0).all()
    x, y = np.vstack(seen[0]["x"]), seen[0]["y"].to_numpy()
    assert len(y) == got["n_pilot"].max() and x[:, 0].min() == 1  # weights, as the intercept carries them
    _, best = solve_quantile(x, y, 0.5)
    assert check_loss(y - x @ got["beta_pilot"].to_numpy(), 0.5).sum() == pytest.approx(check_loss(best, 0.5).sum())
    levels = spark.read.parquet(str(tmp_path / "model" / "levels"))
    n = levels.where("column_name = 'body_type' and position is not null").agg(F.sum("n")).first()[0]
    assert x[:, 0].sum() == pytest.approx(n, rel=0.1)  # weights stand for all rows


def test_interpolated_quantiles(spark):
    values = pd.Series(np.random.default_rng(2).normal(size=1001))
    df = spark.createDataFrame(values.to_frame("v"))
    assert interpolated_quantiles(df, "v", (0.25, 0.61, 1.0), 1001) == pytest.approx(np.quantile(values, (0.25, 0.61, 1.0)).tolist())
