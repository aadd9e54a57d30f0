"""Quantile fits of log price on the listing design.

The main job (:func:`fit_quantiles`) is the pilot-and-one-step estimator:

1. learn column statistics and the level dictionary on the model rows (two
   aggregate passes, results sized by columns and levels);
2. project the rows to the design (intercept, z-scores, indicators);
3. take the ``round(sqrt(N) ln N)`` rows with the smallest keyed hash as the
   pilot and fit it exactly in one task per quantile level;
4. one fused pass over all rows gives the Gram matrix, the score and the
   kernel sum at the pilot fit for every level; the driver solves the p x p
   update; a second pass gives the density at the update for the covariance.

Only p-sized results reach the driver. The error density at the quantile is
taken to be the same for every row (one density for all rows), as the
covariance formula assumes.
"""

from __future__ import annotations

import logging
import math
from datetime import datetime, timezone

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantfit.functions.hashing import key_uniform
from quantfit.operators import encode as enc
from quantfit.operators import fit as qf
from quantfit.operators import profile as prof
from quantfit.operators import sums as S
from quantfit.operators.design import DesignSpec, design, learn_spec, residuals
from quantfit.operators.model_rows import model_rows
from quantfit.operators.sampling import pilot_size, positions, smallest_by
from quantfit.operators.solver import SingularDesignError
from quantfit.plans.tables import spread, table
from quantfit.schema import CATEGORICAL_PREDICTORS, NUMERIC_PREDICTORS, TAUS_SWEEP
from quantfit.session import scratch_path
from quantfit.sources import stores

log = logging.getLogger(__name__)

TAUS3 = (0.1, 0.5, 0.9)
GIVEN_H = 0.3
PILOT_SEED = 42

COEF_SCHEMA = T.StructType([
    T.StructField("tau", T.DoubleType()), T.StructField("term", T.StringType()),
    T.StructField("beta", T.DoubleType()), T.StructField("beta_pilot", T.DoubleType()),
    T.StructField("variance", T.DoubleType()), T.StructField("std_error", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()), T.StructField("p_value_pilot", T.DoubleType()),
])


def given_start(terms) -> np.ndarray:
    """The fixed start used by the update jobs: 10 for intercept, 0.3 year, -0.2 mileage."""
    start = {"intercept": 10.0, "year": 0.3, "mileage": -0.2}
    return np.array([start.get(t, 0.0) for t in terms])


def _listings(spark, data_dir):
    return table(spark, data_dir, "listings")


def prepared_design(spark: SparkSession, listings: DataFrame, saved_stats: DataFrame | None = None,
                    saved_levels: DataFrame | None = None, categorical=CATEGORICAL_PREDICTORS):
    """Model rows, learned (or saved) spec, and the persisted design ``(listing_id, u, y, x)``."""
    rows = spread(model_rows(listings))
    stats = prof.stats_by_name(saved_stats) if saved_stats is not None else None
    encoding = (enc.encoding_from_dictionary(saved_levels, categorical)
                if saved_levels is not None else None)
    if encoding is not None:
        encoding = enc.with_present_baselines(encoding, rows)
    spec, stats_df, dictionary = learn_spec(rows, categorical=categorical, stats=stats, encoding=encoding)
    d = design(rows, spec, keep=("listing_id",))
    d = d.withColumn("u", key_uniform(PILOT_SEED, "listing_id")).persist()
    return rows, spec, stats_df, dictionary, d


def _given_design(spark, data_dir):
    _, spec, _, _, d = prepared_design(spark, _listings(spark, data_dir))
    return spec, d


def fitted_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted value and residual of every model row at the fixed start."""
    rows = model_rows(_listings(spark, data_dir))
    spec, _, _ = learn_spec(rows)
    beta = given_start(spec.terms)
    return residuals(design(rows, spec), beta)


def _sums(spark, data_dir, taus, gram=True, h=GIVEN_H):
    spec, d = _given_design(spark, data_dir)
    beta = given_start(spec.terms)
    try:
        rows = S.sufficient_sums(d.select("y", "x"), spec.p, taus, {t: beta for t in taus}, h, gram=gram).collect()
    finally:
        d.unpersist()
    return spec, beta, rows


def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower triangle of sum x_i x_j over all model rows of the listing design."""
    spec, d = _given_design(spark, data_dir)
    terms = spec.terms
    try:
        sums = S.sufficient_sums(d.select("y", "x"), spec.p, [], {}, None).filter(F.col("quantity") == "gram")
        rows = [(int(r["i"]), int(r["j"]), terms[r["i"]], terms[r["j"]], float(r["value"])) for r in sums.collect()]
    finally:
        d.unpersist()
    return spark.createDataFrame(rows, "i int, j int, term_i string, term_j string, value double")


def score_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantile scores at the fixed start for tau 0.1, 0.5 and 0.9."""
    spec, _, rows = _sums(spark, data_dir, TAUS3, gram=False)
    out = [(r["tau"], spec.terms[r["i"]], r["value"]) for r in rows if r["quantity"] == "score"]
    return spark.createDataFrame(out, "tau double, term string, score double")


def kernel_density_at_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian-kernel density of the residuals at zero, h = 0.3, at the fixed start."""
    spec, _, rows = _sums(spark, data_dir, [0.5], gram=False)
    u = S.unpack(rows, spec.p, [0.5])
    n = u["n"]
    return spark.createDataFrame([(int(n), GIVEN_H, u["kernel_sum"][0.5] / (n * GIVEN_H))],
                                 "n bigint, h double, density double")


def _given_update(spark, data_dir, taus=TAUS3):
    spec, d = _given_design(spark, data_dir)
    beta = given_start(spec.terms)
    try:
        res = qf.one_step(d.select("y", "x"), spec.p, taus, {t: beta for t in taus},
                          {t: GIVEN_H for t in taus}, names=spec.terms)
    finally:
        d.unpersist()
    return spec, res


def one_step_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Newton-type update of the fixed start for tau 0.1, 0.5 and 0.9."""
    spec, res = _given_update(spark, data_dir)
    out = [(t, term, float(res[t]["beta0"][k]), float(res[t]["beta1"][k]))
           for t in TAUS3 for k, term in enumerate(spec.terms)]
    return spark.createDataFrame(out, "tau double, term string, beta0 double, beta1 double")


def coef_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """tau (1 - tau) G^-1 / f1^2 of the one-step coefficients, lower triangle."""
    spec, res = _given_update(spark, data_dir)
    out = []
    for t in TAUS3:
        cov = res[t]["cov"]
        for i in range(spec.p):
            for j in range(i + 1):
                out.append((t, i, j, spec.terms[i], spec.terms[j], float(cov[i, j])))
    return spark.createDataFrame(out, "tau double, i int, j int, term_i string, term_j string, value double")


def coef_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, start, variance, standard error, t and p-value per tau and term."""
    spec, res = _given_update(spark, data_dir)
    out = []
    for t in TAUS3:
        r = res[t]
        var = np.diag(r["cov"])
        pv = qf.p_values(r["beta1"], var, r["n"] - spec.p)
        for k, term in enumerate(spec.terms):
            se = math.sqrt(var[k])
            out.append((t, term, float(r["beta1"][k]), float(r["beta0"][k]), float(var[k]), se,
                        float(r["beta1"][k]) / se, pv[k]))
    return spark.createDataFrame(out, "tau double, term string, beta double, beta_start double, variance double, "
                                      "std_error double, t_value double, p_value double")


def multi_step_update(spark: SparkSession, data_dir: str, steps: int = 3, tau: float = 0.5) -> DataFrame:
    """Three updates from the fixed start at the median, with the mean check loss after each."""
    spec, d = _given_design(spark, data_dir)
    design_xy = d.select("y", "x")
    beta = given_start(spec.terms)
    out = []
    try:
        first = S.unpack(S.sufficient_sums(design_xy, spec.p, [tau], {tau: beta}, GIVEN_H).collect(), spec.p, [tau])
        G, n = first["gram"], first["n"]
        current = first
        for step in range(steps + 1):
            out += [(step, term, float(beta[k]), current["loss"][tau] / n) for k, term in enumerate(spec.terms)]
            if step == steps:
                break
            f = current["kernel_sum"][tau] / (n * GIVEN_H)
            beta = beta + np.linalg.solve(G, current["score"][tau]) / f
            current = S.unpack(S.sufficient_sums(design_xy, spec.p, [tau], {tau: beta}, GIVEN_H, gram=False)
                               .collect(), spec.p, [tau])
    finally:
        d.unpersist()
    return spark.createDataFrame(out, "step int, term string, beta double, mean_loss double")


def global_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quantile regression over all model rows for tau 0.1, 0.5 and 0.9."""
    spec, d = _given_design(spark, data_dir)
    try:
        rows = qf.global_fit(d.select("y", "x"), spec.p, TAUS3, names=spec.terms).collect()
    finally:
        d.unpersist()
    out = [(r["tau"], term, float(r["beta"][k]), float(r["loss_mean"]))
           for r in rows for k, term in enumerate(spec.terms)]
    return spark.createDataFrame(out, "tau double, term string, beta double, loss double")


# ---------------------------------------------------------------- pilot + one step

def fit_design(spark: SparkSession, d: DataFrame, spec: DesignSpec, taus, names=None, widen: bool = False) -> dict:
    """Pilot-and-one-step fit of a persisted design ``(listing_id, u, y, x)``; p-sized result.

    With ``widen``, a pilot whose design is singular is drawn twice as large until
    it is not, or holds every row.
    """
    taus = [float(t) for t in taus]
    terms = names or spec.terms
    times, rows = 1, d.count() if widen else 0
    while True:
        pilot = smallest_by(d, "u", lambda n, times=times: pilot_size(n) * times, tie=("listing_id",)).select("y", "x")
        fits = {r["tau"]: r for r in qf.pilot_fits(pilot, spec.p, taus, terms)}
        singular = [fits[t]["error"] for t in taus if t in fits and fits[t]["beta"] is None]
        if not singular or not fits[taus[0]]["n"] < rows:
            break
        times *= 2
    if singular:
        raise SingularDesignError(singular[0].partition(": ")[2].split(", "))
    for t in taus:
        if fits[t]["pilot_var"] is None:
            raise ValueError(fits[t]["error"] or "pilot fit failed")
    n_pilot = int(fits[taus[0]]["n"])
    beta0 = {t: np.asarray(fits[t]["beta"]) for t in taus}
    h = {t: float(fits[t]["hs_h"]) for t in taus}
    step = qf.one_step(d.select("y", "x"), spec.p, taus, beta0, h, names=terms)
    table_rows = []
    for t in taus:
        s = step[t]
        var = np.diag(s["cov"])
        pv = qf.p_values(s["beta1"], var, s["n"] - spec.p)
        pvar = np.asarray(fits[t]["pilot_var"])
        ppv = qf.p_values(beta0[t], pvar, n_pilot - spec.p)
        for k, term in enumerate(terms):
            table_rows.append((t, term, float(s["beta1"][k]), float(beta0[t][k]), float(var[k]),
                               math.sqrt(var[k]), pv[k], ppv[k]))
    n = step[taus[0]]["n"]
    log.info("quantile fit: N=%d p=%d pilot=%d bandwidth=%s", n, spec.p, n_pilot, h)
    return {"rows": table_rows, "step": step, "pilot": fits, "h": h, "n": n, "p": spec.p,
            "n_pilot": n_pilot, "terms": terms}


def model_tables(spark: SparkSession, fit: dict, stats_df, dictionary) -> dict:
    """The saved form of a fit: coefficients (with term positions, the pilot result, and
    the run's id and time), covariance, column statistics and the level dictionary."""
    terms = fit["terms"]
    fitted_at = datetime.now(timezone.utc)
    run_id = int(fitted_at.timestamp() * 1e6)
    coef_rows, cov_rows = [], []
    by_tau = {}
    for r in fit["rows"]:
        by_tau.setdefault(r[0], []).append(r)
    for t, rows in by_tau.items():
        pr = fit["pilot"][t]
        for k, r in enumerate(rows):
            coef_rows.append(r + (k, int(fit["n"]), int(fit["p"]), int(pr["n"]), float(fit["h"][t]), float(pr["loss"]),
                                   run_id, fitted_at))
        cov = fit["step"][t]["cov"]
        for i in range(len(terms)):
            for j in range(i + 1):
                cov_rows.append((t, i, j, terms[i], terms[j], float(cov[i, j])))
    coef_schema = T.StructType(COEF_SCHEMA.fields + [
        T.StructField("position", T.IntegerType()), T.StructField("n_rows", T.LongType()),
        T.StructField("p", T.IntegerType()), T.StructField("n_pilot", T.LongType()),
        T.StructField("bandwidth", T.DoubleType()), T.StructField("pilot_loss", T.DoubleType()),
        T.StructField("run_id", T.LongType()), T.StructField("fitted_at", T.TimestampType())])
    return {
        "coefficients": spark.createDataFrame(coef_rows, coef_schema),
        "covariance": spark.createDataFrame(cov_rows, "tau double, i int, j int, term_i string, term_j string, value double"),
        "stats": stats_df,
        "levels": dictionary,
    }


def fit_quantiles(spark: SparkSession, listings: DataFrame, taus, out_dir: str | None = None,
                  saved_stats=None, saved_levels=None, widen: bool = False) -> tuple[DataFrame, dict]:
    """Fit, save the model keyed by tau, and return the coefficient table.

    With ``widen`` or saved levels, a pilot that lacks a level is widened.
    """
    _, spec, stats_df, dictionary, d = prepared_design(spark, listings, saved_stats, saved_levels)
    try:
        fit = fit_design(spark, d, spec, taus, widen=widen or saved_levels is not None)
    finally:
        d.unpersist()
    out = out_dir or scratch_path(spark, "model")
    if stats_df is None:
        stats_df = saved_stats
    if dictionary is None:
        dictionary = saved_levels
    stores.save_model(model_tables(spark, fit, stats_df, dictionary), out)
    fit["path"] = out
    fit["spec"] = spec
    return stores.load_model(spark, out).select(*COEF_SCHEMA.names), fit


def fit_quantile_one_step(spark: SparkSession, data_dir: str, tau: float = 0.5) -> DataFrame:
    """Pilot plus one full-data update of one conditional quantile of log price; model saved."""
    return fit_quantiles(spark, _listings(spark, data_dir), [tau])[0]


def fit_quantile_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five quantile levels in one job: one pilot draw, one Gram matrix, shared passes."""
    return fit_quantiles(spark, _listings(spark, data_dir), TAUS_SWEEP)[0]


def refit_with_saved_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """The median fit with saved column statistics and a saved level dictionary."""
    return fit_quantiles(spark, _listings(spark, data_dir), [0.5],
                         saved_stats=table(spark, data_dir, "saved_stats"),
                         saved_levels=table(spark, data_dir, "saved_levels"))[0]


# ---------------------------------------------------------------- using a sweep

def _sweep(spark, data_dir):
    listings = _listings(spark, data_dir)
    _, spec, stats_df, dictionary, d = prepared_design(spark, listings)
    try:
        fit = fit_design(spark, d, spec, TAUS_SWEEP)
    except Exception:
        d.unpersist()
        raise
    betas = {t: fit["step"][t]["beta1"] for t in TAUS_SWEEP}
    return spec, d, betas


def _fitted(beta) -> F.Column:
    return sum((F.col("x")[k] * F.lit(float(b)) for k, b in enumerate(beta)), F.lit(0.0))


def predict_price_quantiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fitted log price and price of every model row at each level of the sweep; written as a table."""
    spec, d, betas = _sweep(spark, data_dir)
    try:
        per_tau = F.array(*[F.struct(F.lit(t).alias("tau"), _fitted(b).alias("fitted_log_price"))
                            for t, b in betas.items()])
        pred = d.select("listing_id", F.inline(per_tau)).withColumn("fitted_price", F.exp("fitted_log_price"))
        out = out_dir or scratch_path(spark, "predictions")
        pred.write.mode("errorifexists").parquet(out)
    finally:
        d.unpersist()
    return spark.read.parquet(out)


def quantile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows at or below each fitted quantile, per make and overall (make null)."""
    listings = _listings(spark, data_dir)
    rows = model_rows(listings)
    spec, d, betas = _sweep(spark, data_dir)
    try:
        d2 = design(rows, spec, keep=("make_name",))
        per_tau = F.array(*[F.struct(F.lit(t).alias("tau"), (F.col("y") <= _fitted(b)).alias("hit"))
                            for t, b in betas.items()])
        hits = d2.select("make_name", F.inline(per_tau))
        cov = hits.rollup("tau", "make_name").agg(
            F.count(F.lit(1)).alias("n"), F.avg(F.col("hit").cast("double")).alias("coverage"),
            F.grouping_id().alias("_gid"))
        out = cov.filter(F.col("_gid") <= 1).select(
            "tau", "make_name", F.col("n").cast("long").alias("n"), "coverage")
        return out
    finally:
        d.unpersist()


def coverage_by_segment(spark: SparkSession, data_dir: str, z: float = 2.0) -> DataFrame:
    """Share of rows at or below each fitted quantile per make and body type, with a misfit flag.

    A segment is flagged when its coverage lies more than ``z`` binomial
    standard errors, sqrt(tau (1 - tau) / n), away from tau: the model's
    additive level effects do not carry that segment at that level. The counts
    are one grouped aggregate, partially combined in every task.
    """
    rows = model_rows(_listings(spark, data_dir))
    spec, d, betas = _sweep(spark, data_dir)
    try:
        d2 = design(rows, spec, keep=("make_name", "body_type"))
        per_tau = F.array(*[F.struct(F.lit(t).alias("tau"), (F.col("y") <= _fitted(b)).alias("hit"))
                            for t, b in betas.items()])
        cov = d2.select("make_name", "body_type", F.inline(per_tau)).groupBy("tau", "make_name", "body_type").agg(
            F.count(F.lit(1)).alias("n"), F.avg(F.col("hit").cast("double")).alias("coverage"))
        gap = F.col("coverage") - F.col("tau")
        se = F.sqrt(F.col("tau") * (1 - F.col("tau")) / F.col("n"))
        return cov.select("tau", "make_name", "body_type", F.col("n").cast("long").alias("n"), "coverage",
                          gap.alias("gap"), (F.abs(gap) > F.lit(z) * se).alias("misfit"))
    finally:
        d.unpersist()


def quantile_crossing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and adjacent level pairs whose fitted quantiles cross."""
    spec, d, betas = _sweep(spark, data_dir)
    try:
        taus = sorted(betas)
        fitted = [_fitted(betas[t]) for t in taus]
        d2 = d.select(*[f.alias(f"q{k}") for k, f in enumerate(fitted)])
        crosses = [(F.col(f"q{k + 1}") < F.col(f"q{k}")).cast("long") for k in range(len(taus) - 1)]
        total = sum(crosses[1:], crosses[0])
        out = d2.select(total.alias("c")).agg(
            F.count(F.lit(1)).alias("n_rows"), F.sum((F.col("c") > 0).cast("long")).alias("rows_crossing"),
            F.sum("c").alias("pairs_crossing"))
        return out.select(F.col("n_rows").cast("long"), F.col("rows_crossing").cast("long"),
                          F.col("pairs_crossing").cast("long"))
    finally:
        d.unpersist()


# ---------------------------------------------------------------- per make, estimator comparison

def top_groups(rows: DataFrame, column: str, k: int) -> list:
    """The k values of ``column`` with the most rows, ties by value (a grouped count, k rows collected)."""
    counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return [r[column] for r in counts.orderBy(F.desc("n"), F.asc(column)).limit(k).collect()]


def fit_by_make(spark: SparkSession, data_dir: str, makes: int = 5, tau: float = 0.5) -> DataFrame:
    """Median fit of log price per make for the five largest makes, make_name left out of the design.

    Each make's fit is the full distributed job on that make's rows, so the make
    holding a tenth of the listings runs in parallel like the table itself.
    """
    from concurrent.futures import ThreadPoolExecutor

    listings = _listings(spark, data_dir)
    rows = model_rows(listings)
    categorical = tuple(c for c in CATEGORICAL_PREDICTORS if c != "make_name")

    def fit_make(make):
        group = listings.filter(F.col("make_name") == F.lit(make))
        _, spec, _, _, d = prepared_design(spark, group, categorical=categorical)
        try:
            fit = fit_design(spark, d, spec, [tau], widen=True)
        except SingularDesignError as e:
            log.warning("fit_by_make: skipping make %r with a singular design: %s", make, e)
            return []
        finally:
            d.unpersist()
        return [(make, r[1], r[2], r[5]) for r in fit["rows"]]

    chosen = top_groups(rows, "make_name", makes)
    # The makes' jobs are independent, so they are submitted together.
    with ThreadPoolExecutor(max_workers=max(1, len(chosen))) as pool:
        out = [row for part in pool.map(fit_make, chosen) for row in part]
    return spark.createDataFrame(out, "make_name string, term string, beta double, std_error double")


def mean_losses(design_df: DataFrame, p: int, tau: float, betas: dict) -> dict:
    """Mean check loss over all rows for several coefficient vectors, in one pass."""
    aggs = []
    names = list(betas)
    for m, name in enumerate(names):
        r = F.col("y") - sum((F.col("x")[k] * F.lit(float(b)) for k, b in enumerate(betas[name])), F.lit(0.0))
        aggs.append(F.avg(r * (F.lit(tau) - (r < 0).cast("double"))).alias(f"l{m}"))
    row = design_df.agg(*aggs).first()
    return {name: float(row[f"l{m}"]) for m, name in enumerate(names)}


def compare_estimators_listings(spark: SparkSession, data_dir: str, tau: float = 0.5,
                                block_rows: int = 10000) -> DataFrame:
    """Global, one-shot, pilot and one-step median fits, in listing-id order and in row-sum order.

    Every block counts in the one-shot mean; a term that a block cannot tell from
    earlier ones is 0 there.
    """
    _, spec, _, _, d = prepared_design(spark, _listings(spark, data_dir))
    p, terms = spec.p, spec.terms
    try:
        fit = fit_design(spark, d, spec, [tau])
        glob = qf.global_fit(d.select("y", "x"), p, [tau], names=terms).first()
        n_numeric = len(spec.numeric)
        row_sum = sum((F.col("x")[k] for k in range(1, 1 + n_numeric)), F.lit(0.0))
        keyed = d.select("listing_id", "y", "x", row_sum.alias("row_sum"))
        stored = positions(keyed, ["listing_id"], name="pos").withColumn("order_kind", F.lit("stored"))
        ordered = positions(keyed, ["row_sum", "listing_id"], name="pos").withColumn("order_kind", F.lit("sorted"))
        blocks = stored.unionByName(ordered).withColumn(
            "block", F.floor((F.col("pos") - 1) / F.lit(float(block_rows))).cast("long"))
        shard_fits = qf.exact_fits(blocks.select("order_kind", "block", "y", "x"), p, [tau],
                                   by=["order_kind", "block"], names=terms, any_rank=True)
        means = shard_fits.select("order_kind", F.posexplode("beta").alias("k", "b")).groupBy("order_kind", "k") \
            .agg(F.avg("b").alias("b")).collect()
        one_shot = {}
        for r in means:
            one_shot.setdefault(r["order_kind"], np.zeros(p))[r["k"]] = r["b"]
        betas = {"global": np.asarray(glob["beta"]), "pilot": np.asarray(fit["step"][tau]["beta0"]),
                 "one_step": np.asarray(fit["step"][tau]["beta1"])}
        for kind, b in one_shot.items():
            betas[f"one_shot:{kind}"] = b
        losses = mean_losses(d.select("y", "x"), p, tau, betas)
    finally:
        d.unpersist()
    out = []
    for kind in ("stored", "sorted"):
        for method in ("global", "one_shot", "pilot", "one_step"):
            key = f"one_shot:{kind}" if method == "one_shot" else method
            out += [(kind, method, term, float(betas[key][k]), losses[key]) for k, term in enumerate(terms)]
    return spark.createDataFrame(out, "order_kind string, method string, term string, beta double, mean_loss double")


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price quantiles of today's model rows from the latest saved run at each level.

    The design uses the saved statistics and level dictionary; a saved term that
    the design lacks contributes nothing, and a design term the run lacks gets
    coefficient 0. ``unused_terms`` and ``absent_terms`` count them for each run,
    and their names are logged, so a run that fits the dictionary badly shows.
    """
    rows = model_rows(_listings(spark, data_dir))
    stats = prof.stats_by_name(table(spark, data_dir, "saved_stats"))
    encoding = enc.encoding_from_dictionary(table(spark, data_dir, "saved_levels"), CATEGORICAL_PREDICTORS)
    spec = DesignSpec(numeric=tuple(NUMERIC_PREDICTORS), stats=stats, encoding=encoding)
    runs = table(spark, data_dir, "model_runs").select("run_id", "tau", "fitted_at", "term", "beta").distinct()
    latest = runs.groupBy("tau").agg(F.max_by("run_id", F.struct("fitted_at", "run_id")).alias("run_id"))
    coef = runs.join(latest, ["tau", "run_id"]).collect()
    by_run: dict = {}
    for r in coef:
        by_run.setdefault((r["run_id"], r["tau"]), {})[r["term"]] = r["beta"]
    index = {t: k for k, t in enumerate(spec.terms)}
    d = design(rows, spec)
    structs = []
    for (run_id, tau), terms in sorted(by_run.items(), key=lambda kv: kv[0][1]):
        unused, absent = sorted(terms.keys() - index.keys()), [t for t in index if t not in terms]
        if unused or absent:
            log.warning("run %s at %s: saved terms without a column %s, columns without a coefficient %s",
                        run_id, tau, unused, absent)
        fitted = sum((F.col("x")[index[t]] * F.lit(float(b)) for t, b in terms.items() if t in index), F.lit(0.0))
        structs.append(F.struct(F.lit(run_id).cast("long").alias("run_id"), F.lit(float(tau)).alias("tau"),
                                fitted.alias("fitted_log_price"), F.lit(len(unused)).alias("unused_terms"),
                                F.lit(len(absent)).alias("absent_terms")))
    return d.select("listing_id", F.inline(F.array(*structs))).withColumn("fitted_price", F.exp("fitted_log_price"))
