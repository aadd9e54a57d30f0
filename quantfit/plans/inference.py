"""What the fitted coefficients say and can bear: effects in percent, tests, dealer-robust errors, changes between runs."""

from __future__ import annotations

import math
import secrets
from datetime import datetime, timezone

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfit.functions.stats import f_upper_p, t_quantile
from quantfit.operators import fit as qf
from quantfit.operators import sums as S
from quantfit.operators.design import DesignSpec, design, residuals
from quantfit.operators.model_rows import MODEL_COLUMNS, complete_cases, with_log_response
from quantfit.operators.solver import SingularDesignError, dependent_columns, inverse
from quantfit.plans.listing_fits import fit_quantiles
from quantfit.plans.reports import latest_runs
from quantfit.plans.tables import spread, table
from quantfit.schema import TAUS_SWEEP
from quantfit.session import scratch_path


def slope_differences(low: dict, high: dict, tau_low: float, tau_high: float, df_resid: float) -> list[tuple]:
    """Per term: both coefficients ``(beta, std_error)``, their difference, its error and p-value.

    Fits at two levels of the same rows are correlated by
    ``sqrt(s (1 - t) / (t (1 - s)))`` for levels ``s < t``.
    """
    shared = math.sqrt(tau_low * (1 - tau_high) / (tau_high * (1 - tau_low)))
    out = []
    for term, (b0, s0) in low.items():
        b1, s1 = high[term]
        var = s0 * s0 + s1 * s1 - 2 * shared * s0 * s1
        out.append((term, b0, s0, b1, s1, b1 - b0, math.sqrt(var), qf.p_values([b1 - b0], [var], df_resid)[0]))
    return out


def compare_quantile_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which predictors move cheap and expensive cars differently: the 0.1 against the 0.9 coefficients."""
    _, fit = fit_quantiles(spark, table(spark, data_dir, "listings"), TAUS_SWEEP)
    low, high = ({r[1]: (r[2], r[5]) for r in fit["rows"] if r[0] == tau} for tau in (0.1, 0.9))
    return spark.createDataFrame(
        slope_differences(low, high, 0.1, 0.9, fit["n"] - fit["p"]),
        "term string, beta_low double, se_low double, beta_high double, se_high double, difference double, "
        "std_error double, p_value double")


def term_origins(spec: DesignSpec) -> list[tuple[str, str | None, str | None]]:
    """Each term's predictor, and for indicators their level and the baseline they are compared with."""
    head = [("intercept", None, None)] if spec.intercept else []
    return head + [(c, None, None) for c in spec.numeric] + [
        (c, level, spec.encoding.order[c][-1]) for c in spec.encoding.columns for level in spec.encoding.indicator_levels(c)]


def percent_effects(fit: dict, confidence: float = 0.95) -> list[tuple]:
    """Coefficients as percent of price, with limits: ``tau, term, predictor, level, compared_with, percent, low, high``.

    For numerics it is the effect of one more unit as listed, for indicators that of the level against the baseline.
    """
    spec, t = fit["spec"], t_quantile(1 - confidence, fit["n"] - fit["p"])
    origins = dict(zip(spec.terms, term_origins(spec), strict=True))
    out = []
    for tau, term, beta, *_, error, _, _ in fit["rows"]:
        predictor, level, baseline = origins[term]
        if term != "intercept":
            unit = 1.0 if level is not None else spec.stats[predictor]["stddev"]
            out.append((tau, term, predictor, level, baseline,
                        *[100 * math.expm1((beta + side * t * error) / unit) for side in (0, -1, 1)]))
    return out


def explain_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five price fits in words a buyer knows: percent of price per mile, inch or year, or against the baseline."""
    _, fit = fit_quantiles(spark, table(spark, data_dir, "listings"), TAUS_SWEEP)
    return spark.createDataFrame(percent_effects(fit), "tau double, term string, predictor string, level string, "
                                                       "compared_with string, percent double, low double, high double")


def predictor_tests(fit: dict) -> list[tuple]:
    """Whether all terms of a predictor could be zero together: ``tau, predictor, n_terms, f_value, p_value``.

    A column with a single level has no terms, and nothing to test.
    """
    spec, places = fit["spec"], {}
    for i, (predictor, _, _) in enumerate(term_origins(spec)):
        places.setdefault(predictor, []).append(i)
    out = []
    for tau, step in fit["step"].items():
        for predictor in (*spec.numeric, *spec.encoding.columns):
            at = places.get(predictor, [])
            f = p = None
            if at:
                beta = step["beta1"][at]
                f = float(beta @ np.linalg.solve(step["cov"][np.ix_(at, at)], beta)) / len(at)
                p = f_upper_p(f, len(at), fit["n"] - fit["p"])
            out.append((tau, predictor, len(at), f, p))
    return out


def test_whole_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each predictor, all levels of a category together, matters to the price at each quantile level."""
    _, fit = fit_quantiles(spark, table(spark, data_dir, "listings"), TAUS_SWEEP)
    return spark.createDataFrame(predictor_tests(fit), "tau double, predictor string, n_terms int, f_value double, p_value double")


def gram(rows: DataFrame, p: int) -> np.ndarray:
    """Sum of ``x x'`` over the rows."""
    return S.unpack(S.sufficient_sums(rows.select(F.lit(0.0).alias("y"), "x"), p, [], {}, None).collect(), p, [])["gram"]


def clustered_covariance(d: DataFrame, beta, h: float, tau: float, names, cluster: str) -> tuple[np.ndarray, int]:
    """Covariance of a quantile fit whose errors may agree within a cluster; and the number of clusters.

    ``d`` holds ``cluster, y, x``. A row without a cluster is one of its own. Each
    cluster's scores are summed first (partly before the shuffle, so a large
    cluster costs no more); both matrices are then sums of outer products.
    """
    p = len(names)
    r = residuals(d, beta, keep=(cluster, "x"))
    weight = F.sqrt(F.exp(-F.pow(F.col("residual") / h, 2) / 2) / (h * math.sqrt(2 * math.pi)))
    bread = gram(r.select(F.transform("x", lambda v: v * weight).alias("x")), p)
    dependent = dependent_columns(bread, names)
    if dependent:
        raise SingularDesignError(dependent)
    below = F.col("residual") < -1e-9 * (1 + F.abs("y"))  # nearer ones count as on the line
    scores = r.select(cluster, F.transform("x", lambda v: v * (tau - below.cast("double"))).alias("x"))
    sums = scores.where(F.col(cluster).isNotNull()).groupBy(cluster).agg(*[F.sum(F.col("x")[k]).alias(f"s{k}") for k in range(p)])
    clusters = (sums.select(F.array(*[f"s{k}" for k in range(p)]).alias("x"))
                .union(scores.where(F.col(cluster).isNull()).select("x"))).persist()
    try:
        meat, n = gram(clusters, p), clusters.count()
    finally:
        clusters.unpersist()
    outer = inverse(bread)
    return outer @ meat @ outer, n


def dealer_clustered_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The median price fit with standard errors that allow for one dealer's listings being priced alike."""
    listings = table(spark, data_dir, "listings")
    _, fit = fit_quantiles(spark, listings, [0.5])
    rows = with_log_response(complete_cases(listings, MODEL_COLUMNS, carry=("sp_id",)))
    d = design(spread(rows), fit["spec"], keep=("sp_id",)).persist()
    try:
        cov, n = clustered_covariance(d, [r[2] for r in fit["rows"]], fit["h"][0.5], 0.5, fit["terms"], "sp_id")
    finally:
        d.unpersist()
    errors = np.sqrt(np.diag(cov)).tolist()
    return spark.createDataFrame([(r[1], r[2], r[5], e, n) for r, e in zip(fit["rows"], errors, strict=True)],
                                 "term string, beta double, std_error double, dealer_std_error double, n_dealers bigint")


def coefficient_changes(saved: DataFrame, now: DataFrame) -> DataFrame:
    """Coefficients of two sets of runs side by side, per level and term, with the change in standard errors."""
    old, new = (runs.select("tau", "term", F.col("beta").alias(f"beta_{name}"), F.col("std_error").alias(f"se_{name}"),
                            F.lit(True).alias(f"in_{name}")) for runs, name in ((saved, "saved"), (now, "now")))
    status = F.when(F.col("in_saved") & F.col("in_now"), "both").when(F.col("in_now"), "new").otherwise("gone")
    z = F.try_divide(F.col("beta_now") - F.col("beta_saved"), F.sqrt(F.col("se_now") ** 2 + F.col("se_saved") ** 2))
    return old.join(new, ["tau", "term"], "full_outer").select(
        "tau", "term", status.alias("status"), "beta_saved", "se_saved", "beta_now", "se_now", z.alias("z"))


def new_run_ids(at: datetime, count: int) -> list[int]:
    """Ids for new runs that no other job gives out, also one that starts at the same moment; later runs get larger ones."""
    first = int(at.timestamp()) << 30 | secrets.randbits(30 - 4) << 4
    if not 0 < count <= 16:
        raise ValueError("between 1 and 16 runs can be numbered at once")
    return list(range(first, first + count))


def track_coefficient_changes(spark: SparkSession, data_dir: str, history_dir: str | None = None) -> DataFrame:
    """Add today's fits to the history of saved runs and show what moved, appeared or vanished since the last ones.

    ``history_dir`` starts as a copy of the saved runs; each call adds one run per level, all in one file, so that
    readers see all of them or none. Several jobs may add runs at once.
    """
    saved = table(spark, data_dir, "model_runs")
    history = history_dir or scratch_path(spark, "model-runs")
    saved.write.mode("ignore").parquet(history)
    _, fit = fit_quantiles(spark, table(spark, data_dir, "listings"), TAUS_SWEEP)
    fitted_at = datetime.now(timezone.utc)
    run_ids = dict(zip(map(float, TAUS_SWEEP), new_run_ids(fitted_at, len(TAUS_SWEEP)), strict=True))
    names = ("tau", "term", "beta", "beta_pilot", "variance", "std_error", "p_value", "p_value_pilot")
    runs = [dict(zip(names, r, strict=True), run_id=run_ids[r[0]], fitted_at=fitted_at, n_rows=int(fit["n"]))
            for r in fit["rows"]]
    spark.createDataFrame([tuple(r[c] for c in saved.columns) for r in runs], saved.schema).coalesce(1).write.mode("append").parquet(history)
    loaded = spark.read.schema(saved.schema).parquet(history)
    return coefficient_changes(latest_runs(saved.where(F.col("tau").isin(*run_ids))),
                               loaded.where(F.col("run_id").isin(*run_ids.values())))
