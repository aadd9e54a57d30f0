"""Quantile fits on Spark: exact fits per group, the one-step update and the exact global fit.

* :func:`exact_fits` solves one exact problem per group and level inside
  ``applyInPandas``; groups are pilots, shards or reduced problems, each of a
  bounded size, so no task ever holds a whole large table.
* :func:`one_step` corrects given coefficients with one Newton-type step,
  ``beta1 = beta0 + G^-1 S(beta0) / f(beta0)``, from the fused full-data sums.
* :func:`global_fit` finds the exact minimiser over all rows by the
  preprocessing of Portnoy and Koenker: rows far above or below a pilot line
  are folded into two summed pseudo-rows, the remaining band is solved
  exactly, and a full pass checks that every folded row kept its side; rows
  that did not are moved into the band and the band is solved again. A band
  too large for one task is itself a quantile problem (band rows plus the two
  summed rows), so it is solved by the same method one level down.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantfit.functions.stats import t_two_sided_p
from quantfit.operators import sums as S
from quantfit.operators.design import dot
from quantfit.operators.quantiles import interpolated_quantiles
from quantfit.session import checkpoint_root, written
from quantfit.operators.solver import (
    SingularDesignError, check_loss, dependent_columns, inverse, solve_any_rank, solve_quantile,
)

_ND = NormalDist()


# ---------------------------------------------------------------- bandwidths (small inputs)

def silverman_h(resid: np.ndarray) -> tuple[float, float, float]:
    """(sd, iqr, h) with h = 0.9 min(sd, iqr / 1.34) n^(-1/5); sd has divisor n - 1."""
    n = len(resid)
    sd = float(np.std(resid, ddof=1)) if n > 1 else float("nan")
    q1, q3 = np.quantile(resid, [0.25, 0.75])
    iqr = float(q3 - q1)
    return sd, iqr, 0.9 * min(sd, iqr / 1.34) * n ** (-0.2)


def hall_sheather_b(n: int, tau: float, alpha: float = 0.05) -> float:
    z = _ND.inv_cdf(tau)
    num = 1.5 * _ND.pdf(z) ** 2
    den = 2.0 * z * z + 1.0
    return n ** (-1.0 / 3.0) * _ND.inv_cdf(1.0 - alpha / 2.0) ** (2.0 / 3.0) * (num / den) ** (1.0 / 3.0)


def hall_sheather_h(n: int, tau: float, y_sd_pop: float, iqr: float) -> tuple[float, float]:
    """(b, h): h = min(sd_y, iqr / 1.34) (Phi^-1(tau + b) - Phi^-1(tau - b))."""
    b = hall_sheather_b(n, tau)
    if not (0.0 < tau - b and tau + b < 1.0):
        raise ValueError(f"Hall-Sheather bandwidth undefined: tau +- b leaves (0, 1) (tau={tau}, b={b:.6g}, n={n})")
    return b, min(y_sd_pop, iqr / 1.34) * (_ND.inv_cdf(tau + b) - _ND.inv_cdf(tau - b))


def snap(r: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.where(np.abs(r) < S.SNAP * (1.0 + np.abs(y)), 0.0, r)


def pilot_covariance(X, y, r, tau, h):
    """Sandwich covariance G^-1 (X'DX) G^-1 of a pilot fit, Epanechnikov density at 0."""
    n = len(y)
    r = snap(r, y)
    u = r / h
    f = float(np.sum(np.where(np.abs(u) <= 1.0, 0.75 * (1.0 - u * u), 0.0)) / (n * h))
    if not f > 0:
        raise ValueError("pilot residual density at zero is 0; the bandwidth is too small")
    d = np.where(r > 0, (tau / f) ** 2, ((1.0 - tau) / f) ** 2)
    Ginv = np.linalg.inv(X.T @ X)
    return Ginv @ ((X * d[:, None]).T @ X) @ Ginv, f


# ---------------------------------------------------------------- exact fits per group

def exact_fit_schema(df: DataFrame, by) -> T.StructType:
    return T.StructType(
        [df.schema[c] for c in by]
        + [
            T.StructField("tau", T.DoubleType()),
            T.StructField("n", T.LongType()),
            T.StructField("beta", T.ArrayType(T.DoubleType())),
            T.StructField("loss", T.DoubleType()),
            T.StructField("below", T.LongType()),
            T.StructField("at_or_below", T.LongType()),
            T.StructField("resid_sd", T.DoubleType()),
            T.StructField("resid_iqr", T.DoubleType()),
            T.StructField("y_sd_pop", T.DoubleType()),
            T.StructField("silverman_h", T.DoubleType()),
            T.StructField("hs_b", T.DoubleType()),
            T.StructField("hs_h", T.DoubleType()),
            T.StructField("pilot_var", T.ArrayType(T.DoubleType())),
            T.StructField("error", T.StringType()),
        ]
    )


def exact_fits(df: DataFrame, p: int, taus, by=(), names=None, inference: bool = False,
               any_rank: bool = False) -> DataFrame:
    """Exact minimiser per group and level: one ``applyInPandas`` task per (by..., tau).

    ``df`` holds ``(by..., y, x)``; rows of a group must fit in one task. With
    ``inference`` each result also carries the Hall-Sheather bandwidth and the
    pilot sandwich variances. A singular group gets ``beta = null`` and an
    ``error`` naming the terms, so one bad shard does not fail a whole job. With
    ``any_rank`` it is solved all the same, dependent terms at 0, and ``error``
    still names them.
    """
    by = list(by)
    schema = exact_fit_schema(df, by)
    names = list(names) if names is not None else None
    tau_arr = F.array(*[F.lit(float(t)) for t in taus])
    exploded = df.select(*by, "y", "x").withColumn("tau", F.explode(tau_arr))

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        key = {c: pdf[c].iloc[0] for c in by}
        tau = float(pdf["tau"].iloc[0])
        X = np.vstack(pdf["x"].to_numpy()).astype(float, copy=False) if len(pdf) else np.zeros((0, p))
        y = pdf["y"].to_numpy(dtype=float)
        row = dict(key, tau=tau, n=len(y), beta=None, loss=None, below=None, at_or_below=None,
                   resid_sd=None, resid_iqr=None, y_sd_pop=None, silverman_h=None, hs_b=None,
                   hs_h=None, pilot_var=None, error=None)
        try:
            beta, r = solve_quantile(X, y, tau, names)
        except SingularDesignError as e:
            row["error"] = str(e)
            if not any_rank:
                return pd.DataFrame([row], columns=schema.names)
            beta, r = solve_any_rank(X, y, tau)
        rs = snap(r, y)
        sd, iqr, h_silver = silverman_h(r) if len(r) > 1 else (float("nan"),) * 3
        row.update(beta=list(map(float, beta)), loss=float(check_loss(r, tau).sum()),
                   below=int((rs < 0).sum()), at_or_below=int((rs <= 0).sum()),
                   resid_sd=sd, resid_iqr=iqr, y_sd_pop=float(np.std(y)), silverman_h=h_silver)
        if inference:
            try:
                b, h = hall_sheather_h(len(y), tau, float(np.std(y)), iqr)
                cov, _ = pilot_covariance(X, y, r, tau, h)
                row.update(hs_b=b, hs_h=h, pilot_var=list(map(float, np.diag(cov))))
            except (ValueError, np.linalg.LinAlgError) as e:
                row["error"] = str(e)
        return pd.DataFrame([row], columns=schema.names)

    return exploded.groupBy(*by, "tau").applyInPandas(solve, schema)


def require_fitted(fits_rows, what: str = "fit"):
    bad = [r for r in fits_rows if r["beta"] is None]
    if bad:
        raise SingularDesignError([bad[0]["error"] or what])


# ---------------------------------------------------------------- one-step update (driver side, p-sized)

def update_from_sums(sums: dict, beta0: np.ndarray, tau: float, h: float, names=None,
                     update_intercept: bool = True):
    """beta1 = beta0 + G^-1 S(beta0) / f(beta0) from unpacked sums of one group.

    With ``update_intercept=False`` the first term (the intercept) keeps its
    start value and only the other terms are updated, from the Gram matrix and
    score without the intercept row; that is valid for centred predictors.
    """
    G = sums["gram"]
    score = sums["score"][tau]
    keep = slice(0, None) if update_intercept else slice(1, None)
    Gk = G[keep, keep]
    sub_names = None if names is None else list(names)[keep]
    if dependent_columns(Gk, sub_names):
        raise SingularDesignError(dependent_columns(Gk, sub_names))
    n = sums["n"]
    f0 = sums["kernel_sum"][tau] / (n * h)
    if not f0 > 0:
        raise ValueError("kernel density at zero is 0; the bandwidth or start is unusable")
    beta1 = np.array(beta0, dtype=float)
    beta1[keep] = beta1[keep] + np.linalg.solve(Gk, score[keep]) / f0
    return beta1, f0


def covariance(G: np.ndarray, f1: float, tau: float, n: float, scale: str = "estimate") -> np.ndarray:
    """tau (1 - tau) G^-1 / f1^2; ``scale='root_n'`` multiplies by N (the sqrt(N)-scaled form)."""
    if not f1 > 0:
        raise ValueError("kernel density at the updated fit is 0")
    cov = tau * (1.0 - tau) * inverse(G) / (f1 * f1)
    return cov * n if scale == "root_n" else cov


def one_step(design: DataFrame, p: int, taus, beta0: dict, h: dict, names=None, scale: str = "estimate",
             ties: str = "above", update_intercept: bool = True):
    """One update for every tau from two fused passes.

    Pass 1 (Gram, scores, kernel sums at beta0) gives beta1; pass 2 (kernel sums
    at beta1) gives the density for the covariance. Returns a dict per tau with
    beta0, beta1, f0, f1, cov, n, and the check loss at beta1. ``ties="below"``
    counts a zero residual as below the line in the score (r <= 0).
    """
    taus = [float(t) for t in taus]
    first = S.unpack(S.sufficient_sums(design, p, taus, beta0, h, ties=ties).collect(), p, taus)
    beta1, f0 = {}, {}
    for t in taus:
        beta1[t], f0[t] = update_from_sums(first, np.asarray(beta0[t], float), t, h[t], names, update_intercept)
    second = S.unpack(S.sufficient_sums(design, p, taus, beta1, h, gram=False, ties=ties).collect(), p, taus)
    n = first["n"]
    out = {}
    for t in taus:
        f1 = second["kernel_sum"][t] / (n * h[t])
        out[t] = dict(beta0=np.asarray(beta0[t], float), beta1=beta1[t], f0=f0[t], f1=f1,
                      cov=covariance(first["gram"], f1, t, n, scale), n=n, G=first["gram"],
                      score=first["score"][t], loss_mean=second["loss"][t] / n,
                      loss0_mean=first["loss"][t] / n,
                      below=second["below"][t], at_or_below=second["at_or_below"][t])
    return out


def p_values(beta: np.ndarray, var: np.ndarray, df_resid: float) -> list:
    out = []
    for b, v in zip(beta, var):
        se = math.sqrt(float(v)) if v is not None and v >= 0 else float("nan")
        pv = t_two_sided_p(float(b) / se, float(df_resid)) if se > 0 else None
        out.append(float(pv) if pv is not None else None)
    return out


# ---------------------------------------------------------------- exact global fit

DIRECT_ROWS = 200_000
#: Values of x that one task solves at most. Solving takes several times their memory, and every
#: Python worker of an executor may come to solve a group of that size.
DIRECT_VALUES = 1_500_000

_BAND_GRID = (0.0001, 0.00015, 0.0002, 0.0003, 0.0005, 0.0007, 0.001, 0.0015, 0.002, 0.003, 0.005, 0.007, 0.01, 0.015,
              0.02, 0.03, 0.05, 0.07, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5)
#: Shares of the rows nearest the line whose check loss is smoothed, step by step.
_SMOOTHED = (0.1, 0.03, 0.01)


def _dot(p: int, beta: str = "beta"):
    expr = F.col("x")[0] * F.col(beta)[0]
    for k in range(1, p):
        expr = expr + F.col("x")[k] * F.col(beta)[k]
    return expr


def _array_sums(df: DataFrame, keys, p: int) -> DataFrame:
    """Element-wise sums of x per key, partially aggregated before the shuffle."""
    if p <= S.NATIVE_SUM_LIMIT * 4:
        sums = df.groupBy(*keys).agg(*[F.sum(F.col("x")[k]).alias(f"_s{k}") for k in range(p)])
        return sums.select(*keys, F.array(*[F.col(f"_s{k}") for k in range(p)]).alias("x"))
    exploded = df.select(*keys, F.posexplode("x").alias("pos", "v"))
    per = exploded.groupBy(*keys, "pos").agg(F.sum("v").alias("v"))
    arr = per.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("pos", "v"))).alias("s"))
    return arr.select(*keys, F.transform("s", lambda e: e["v"]).alias("x"))


def attach(rows: DataFrame, values: DataFrame, keys) -> DataFrame:
    """Add the columns of ``values`` to the rows of each group.

    A single group has one row of values, sized by the terms; it is read once and
    added as constants, without a join that would gather the group.
    """
    found = values.take(2)
    if len(found) != 1:
        return rows.join(values, list(keys))
    own = rows if list(keys) == ["_g"] else rows.where(reduce(and_, [F.col(k) == F.lit(found[0][k]) for k in keys]))
    return own.withColumns({f.name: F.lit(found[0][f.name]).cast(f.dataType) for f in values.drop(*keys).schema})


def _newton_steps(rows: DataFrame, p: int, taus, keys) -> DataFrame:
    """(keys..., tau, loss, step): check loss of each line and the Newton step of its smoothed loss.

    ``rows`` hold ``(keys..., x)`` and, for each level, the residual ``_r`` and the distance ``_h``
    within which the loss is smoothed. Tasks sum up their rows; only the sums are gathered.
    """
    keys = list(keys)
    groups = [rows.schema[k] for k in keys] + [T.StructField("tau", T.DoubleType()), T.StructField("loss", T.DoubleType())]
    vector = T.ArrayType(T.DoubleType())
    summed = T.StructType([*groups, T.StructField("score", vector), T.StructField("curve", vector)])

    def fold(batches):
        sums, types = {}, []
        for batch in batches:
            if not batch.num_rows:
                continue
            types = [batch.schema.field(k).type for k in keys]
            X = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, p)
            places: dict = {}
            for i, key in enumerate(zip(*(batch.column(k).to_pylist() for k in keys))):
                places.setdefault(key, []).append(i)
            for key, at in places.items():
                own = X if len(places) == 1 else X[at]
                for m, t in enumerate(taus):
                    r, h = (batch.column(f"{c}{m}").to_numpy(zero_copy_only=False)[at] for c in ("_r", "_h"))
                    near = own[np.abs(r) < h]
                    parts = (float((r * (t - (r < 0))).sum()), own.T @ (t - np.clip((h - r) / (2 * h), 0, 1)),
                             near.T @ near / (2 * h[0]))
                    old = sums.get((key, t))
                    sums[key, t] = parts if old is None else tuple(a + b for a, b in zip(old, parts))
        if sums:
            columns = [pa.array([key[i] for key, _ in sums], kind) for i, kind in enumerate(types)]
            columns += [pa.array([t for _, t in sums]), pa.array([loss for loss, _, _ in sums.values()]),
                        pa.array([score.tolist() for _, score, _ in sums.values()], pa.list_(pa.float64())),
                        pa.array([curve.ravel().tolist() for _, _, curve in sums.values()], pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, names=summed.names)

    def solve(parts: pd.DataFrame) -> pd.DataFrame:
        score, curve = np.sum(parts["score"].tolist(), axis=0), np.sum(parts["curve"].tolist(), axis=0).reshape(p, p)
        scale = np.sqrt(np.diag(curve))
        scale[scale == 0] = 1.0
        step = np.linalg.lstsq(curve / np.outer(scale, scale), score / scale, rcond=1e-10)[0] / scale
        row = {k: parts[k].iloc[0] for k in (*keys, "tau")} | {"loss": parts["loss"].sum(), "step": step.tolist()}
        return pd.DataFrame([row])

    return rows.mapInArrow(fold, summed).groupBy(*keys, "tau").applyInPandas(solve, T.StructType([*groups, T.StructField("step", vector)]))


def sharpened(base: DataFrame, line: DataFrame, p: int, taus, keys) -> DataFrame:
    """Lines ``(keys..., tau, beta)`` brought near the exact fit of all rows by Newton steps on a smoothed check loss.

    The smoothing narrows from step to step; of all lines on the way the one of least loss is returned.
    The nearer a line, the fewer rows can lie on the other side of the exact fit.
    """
    def placed(line: DataFrame) -> DataFrame:
        rows = attach(base, _by_level(line, keys, taus, "beta", "_b"), keys)
        return rows.select(*keys, "x", *[(F.col("y") - _dot(p, f"_b{m}")).alias(f"_r{m}") for m in range(len(taus))])

    widths = placed(line).groupBy(*keys).agg(*[
        F.percentile_approx(F.abs(f"_r{m}"), list(_SMOOTHED), 2000).alias(f"_w{m}") for m in range(len(taus))]).checkpoint(eager=True)
    tried = []
    for k in range(len(_SMOOTHED) + 1):
        h = widths.select(*keys, *[F.greatest(F.col(f"_w{m}")[min(k, len(_SMOOTHED) - 1)], F.lit(S.SNAP)).alias(f"_h{m}")
                                   for m in range(len(taus))])
        steps = _newton_steps(attach(placed(line), h, keys), p, taus, keys).checkpoint(eager=True)
        tried.append(line.join(steps, [*keys, "tau"]))
        line = tried[-1].select(*keys, "tau", F.zip_with("beta", "step", lambda b, s: b + s).alias("beta"))
    return _union_all(tried).groupBy(*keys, "tau").agg(F.min_by("beta", "loss").alias("beta")).checkpoint(eager=True)


def global_fit(design: DataFrame, p: int, taus, by=(), names=None, max_rounds: int = 12,
               band_budget: int = 5_000_000, start: dict | DataFrame | None = None,
               direct_rows: int | None = None, max_depth: int = 4, _depth: int = 0) -> DataFrame:
    """Exact quantile regression over all rows, per group and level.

    Returns ``(by..., tau, n, beta, loss_sum, loss_mean, below, at_or_below, rounds)``.
    ``direct_rows`` sets the largest group solved in one task without a band.
    ``start`` ({tau: beta} for ungrouped fits, or a DataFrame of
    ``(by..., tau, beta)``) replaces the internal pilot as the line the band is
    centred on; a good start (such as a one-step fit) saves the pilot pass.
    Only rows inside each group's band (about ``3 (n p)^(2/3)`` of them) are
    gathered into a task; every other row contributes through two summed rows.
    Where that is more than half of what one task solves (``DIRECT_VALUES``), the start is first
    brought nearer the exact fit by passes over all rows, and the band holds that half.
    A band that still grows beyond ``band_budget`` rows or ``DIRECT_VALUES`` is solved by this same
    function on the band rows (started from the current line), down to ``max_depth`` levels.
    """
    spark = design.sparkSession
    by = list(by)
    keys = by if by else ["_g"]
    base = design.select(*by, "y", "x")
    if not by:
        base = base.withColumn("_g", F.lit(0))
    taus = [float(t) for t in taus]
    counts = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_g"))
    # Groups small enough for one task (at most ``direct_rows`` rows, and at most
    # ``DIRECT_VALUES`` values) are solved directly; only larger groups are banded.
    room = DIRECT_VALUES // p
    cut = min(DIRECT_ROWS if direct_rows is None else direct_rows, room)
    band_budget = min(band_budget, room)
    if counts.filter(F.col("n_g") > cut).limit(1).count() == 0:
        direct = exact_fits(base, p, taus, keys, names).persist()
        try:
            failed = direct.filter(F.col("beta").isNull()).select("error").limit(1).collect()
            if failed:
                raise SingularDesignError([failed[0]["error"]])
            checkpoint_root(spark)
            return direct.select(*by, "tau", "n", "beta", F.col("loss").alias("loss_sum"),
                                 (F.col("loss") / F.col("n")).alias("loss_mean"),
                                 "below", "at_or_below", F.lit(0).alias("rounds")).checkpoint(eager=True)
        finally:
            direct.unpersist()
    # Pilot: a hashed subsample of about 2 sqrt(n) ln n rows per group; equal rows are drawn one by one.
    u = (F.pmod(F.xxhash64("y", "x", F.monotonically_increasing_id()), F.lit(1 << 30)) / F.lit(float(1 << 30)))
    m = F.least(F.greatest(F.lit(20.0 * p), F.sqrt("n_g") * F.log(F.col("n_g") + 1.0) * 2.0), F.lit(float(room)))
    pilot_rows = attach(base.withColumn("_u", u), counts, keys).filter(F.col("_u") < m / F.col("n_g")).select(*keys, "y", "x")
    zeros = F.array(*[F.lit(0.0) for _ in range(p)])
    if isinstance(start, DataFrame):
        pilot = start.select(*keys, "tau", "beta")
    elif start is not None and not by:
        pilot = spark.createDataFrame([(0, float(t), [float(b) for b in start[t]]) for t in taus],
                                      "_g int, tau double, beta array<double>")
    else:
        checkpoint_root(spark)
        pilot = exact_fits(pilot_rows, p, taus, keys, names, any_rank=True).select(
            *keys, "tau", F.coalesce("beta", zeros).alias("beta")).checkpoint(eager=True)
    usual = F.lit(3.0) * F.pow(F.col("n_g") * F.lit(float(p)), 2.0 / 3.0)
    if _depth == 0 and not counts.filter(F.least(usual, "n_g") > room / 2).isEmpty():
        checkpoint_root(spark)
        pilot = sharpened(base, pilot, p, taus, keys)
    # From here on every row is held once, with one residual, band side and check
    # per level, so the cached table does not grow with the number of levels.
    n_t = len(taus)
    tau_arr = F.array(*[F.lit(t) for t in taus])
    starts = _by_level(pilot, keys, taus, "beta", "_b")
    with_r = attach(base, starts, keys).select(
        *keys, "y", "x", *[(F.col("y") - _dot(p, f"_b{m}")).alias(f"_r{m}") for m in range(n_t)])
    want = F.least(F.col("n_g").cast("double"), usual, F.lit(room / 2))
    everything = want >= F.col("n_g")
    edges = []
    if _depth == 0:
        fracs = {m: sorted({round(min(1.0, max(0.0, t + s * d)), 6) for d in _BAND_GRID for s in (-1, 1)})
                 for m, t in enumerate(taus)}
        qs = with_r.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n_g"),
            *[F.percentile_approx(f"_r{m}", fracs[m], 20000).alias(f"_q{m}") for m in range(n_t)])
        # Band edges per group and level, chosen in Spark: the narrowest grid width whose
        # two-sided band holds about 3 (n p)^(2/3) rows; small groups keep every row.
        for m, t in enumerate(taus):
            lo_t = F.lit(None).cast("double")
            hi_t = F.lit(None).cast("double")
            for d in reversed(_BAND_GRID):
                lo_f = round(max(0.0, t - d), 6)
                hi_f = round(min(1.0, t + d), 6)
                fits = F.lit(2.0 * d) * F.col("n_g") >= want
                lo_v = F.col(f"_q{m}")[fracs[m].index(lo_f)] if lo_f > 0 else F.lit(None).cast("double")
                hi_v = F.col(f"_q{m}")[fracs[m].index(hi_f)] if hi_f < 1 else F.lit(None).cast("double")
                lo_t = F.when(fits, lo_v).otherwise(lo_t)
                hi_t = F.when(fits, hi_v).otherwise(hi_t)
            edges += [F.when(everything, F.lit(None)).otherwise(lo_t).cast("double").alias(f"_lo{m}"),
                      F.when(everything, F.lit(None)).otherwise(hi_t).cast("double").alias(f"_hi{m}")]
    else:
        # A band one level down: its two summed rows stand for many rows, so the
        # solution is not at rank tau of the rows held here. The band is instead
        # the rows nearest the inherited line, |r| <= h, with h the smallest grid
        # quantile of |r| that holds about 3 (n p)^(2/3) rows.
        shares = sorted({min(1.0, 2.0 * d) for d in _BAND_GRID})
        qs = with_r.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n_g"),
            *[F.percentile_approx(F.abs(f"_r{m}"), shares, 20000).alias(f"_q{m}") for m in range(n_t)])
        for m in range(n_t):
            h = F.lit(None).cast("double")
            for k in reversed(range(len(shares))):
                h = F.when(F.lit(shares[k]) * F.col("n_g") >= want, F.col(f"_q{m}")[k]).otherwise(h)
            edges += [F.when(everything, F.lit(None)).otherwise(-h).cast("double").alias(f"_lo{m}"),
                      F.when(everything, F.lit(None)).otherwise(h).cast("double").alias(f"_hi{m}")]
    # Sketch merges need not repeat exactly, so the (small) band edges are fixed
    # in the checkpoint folder before any row is assigned a side.
    checkpoint_root(spark)
    bands = qs.select(*keys, *edges).checkpoint(eager=True)
    sides = F.array(*[
        F.when(F.col(f"_lo{m}").isNotNull() & (F.col(f"_r{m}") < F.col(f"_lo{m}")), F.lit(-1))
        .when(F.col(f"_hi{m}").isNotNull() & (F.col(f"_r{m}") > F.col(f"_hi{m}")), F.lit(1)).otherwise(F.lit(0))
        for m in range(n_t)])
    data = attach(with_r, bands, keys).select(*keys, "y", "x", sides.alias("sides")).persist()
    # Building the cache and sizing the widest band (per group and level) is one pass.
    widest = (data.select(*keys, F.posexplode("sides").alias("_m", "side")).filter(F.col("side") == 0)
              .groupBy(*keys, "_m").count().agg(F.max("count")).first()[0]) or 0
    held = [data]
    line = pilot
    try:
        for round_no in range(1, max_rounds + 1):
            per_level = data.select(*keys, "y", "x", F.posexplode("sides").alias("_m", "side")) \
                .withColumn("tau", F.get(tau_arr, F.col("_m")))
            band = per_level.filter(F.col("side") == 0).select(*keys, "tau", "y", "x")
            globs = _array_sums(per_level.filter(F.col("side") != 0), keys + ["tau", "side"], p)
            big = F.lit(1e12) * (F.lit(1.0) + F.aggregate("x", F.lit(0.0), lambda a, v: a + F.abs(v)))
            glob_rows = globs.select(*keys, "tau", (F.col("side") * big).alias("y"), "x")
            reduced = band.unionByName(glob_rows)
            if widest <= band_budget:
                solved = _solve_with_tau(reduced, p, keys, names).persist()
            elif _depth + 1 < max_depth:
                # Written out first, so the level below plans from a short lineage.
                reduced = reduced.checkpoint(eager=True)
                solved = _union_all([
                    global_fit(reduced.filter(F.col("tau") == F.lit(t)).drop("tau"), p, [t], by=keys, names=names,
                               max_rounds=max_rounds, band_budget=band_budget,
                               start=line.filter(F.col("tau") == F.lit(t)), direct_rows=direct_rows,
                               max_depth=max_depth, _depth=_depth + 1).select(*keys, "tau", "beta")
                    for t in taus]).persist()
            else:
                raise RuntimeError(f"global fit band of {widest} rows exceeds {band_budget} at depth {_depth}")
            held.append(solved)
            line = solved
            tol = F.lit(S.SNAP) * (F.lit(1.0) + F.abs("y"))
            check = attach(data, _by_level(solved, keys, taus, "beta", "_b"), keys).select(
                *keys, "y", "x", "sides", *[(F.col("y") - _dot(p, f"_b{m}")).alias(f"_r{m}") for m in range(n_t)])
            wrong = {m: ((F.get("sides", m) == -1) & (F.col(f"_r{m}") > tol))
                     | ((F.get("sides", m) == 1) & (F.col(f"_r{m}") < -tol)) for m in range(n_t)}
            aggs = [F.count(F.lit(1)).alias("n")]
            for m, t in enumerate(taus):
                r = F.col(f"_r{m}")
                rs = F.when(F.abs(r) < tol, F.lit(0.0)).otherwise(r)
                aggs += [F.sum(r * (F.lit(t) - (r < 0).cast("double"))).alias(f"loss_sum{m}"),
                         F.sum((rs < 0).cast("long")).alias(f"below{m}"),
                         F.sum((rs <= 0).cast("long")).alias(f"at_or_below{m}"),
                         F.sum(wrong[m].cast("long")).alias(f"wrong{m}"),
                         F.sum((F.get("sides", m) == 0).cast("long")).alias(f"band_n{m}")]
            per_key = check.groupBy(*keys).agg(*aggs)
            levels = F.array(*[F.struct(F.lit(t).alias("tau"), *[F.col(f"{c}{m}").alias(c) for c in (
                "loss_sum", "below", "at_or_below", "wrong", "band_n")]) for m, t in enumerate(taus)])
            stats = (per_key.select(*keys, "n", F.inline(levels)).join(solved, keys + ["tau"])
                     .withColumn("rounds", F.lit(round_no)))
            # Small (one row per group and level): cached, then written out to cut the
            # round's lineage so the result survives the release of the round's tables.
            stats = stats.persist()
            held.append(stats)
            stats = stats.checkpoint(eager=True)
            # Every wrongly folded row joins its band, so the next band sizes are exact.
            n_wrong, widest = stats.agg(F.sum("wrong"), F.max(F.col("band_n") + F.col("wrong"))).first()
            if not n_wrong:
                return stats.select(*by, "tau", "n", "beta", "loss_sum",
                                    (F.col("loss_sum") / F.col("n")).alias("loss_mean"),
                                    "below", "at_or_below", "rounds")
            moved_sides = F.array(*[F.when(wrong[m], F.lit(0)).otherwise(F.get("sides", m)) for m in range(n_t)])
            moved = check.select(*keys, "y", "x", moved_sides.alias("sides")).persist()
            moved.count()
            held.append(moved)
            data = moved
        raise RuntimeError("global fit did not settle within the round limit")
    finally:
        for d in held:
            d.unpersist()


def pilot_fits(pilot: DataFrame, p: int, taus, names=None, direct_rows: int = DIRECT_ROWS) -> list[dict]:
    """Exact fits of a pilot ``(y, x)`` with bandwidths and pilot variances, one per level, whatever its size.

    Pilots of up to ``direct_rows`` rows and ``DIRECT_VALUES`` values are solved in one task per
    level. Larger ones are solved in bands, and everything else about them comes from full-pilot
    sums. A singular design gives ``beta`` null and an ``error`` that names the terms.
    """
    pilot = pilot.select("y", "x").persist()
    try:
        n = pilot.count()
        if n <= min(direct_rows, DIRECT_VALUES // p):
            return [r.asDict() for r in exact_fits(pilot, p, taus, names=names, inference=True).collect()]
        G = S.unpack(S.sufficient_sums(pilot, p, [], {}, None, path="arrow").collect(), p, [])["gram"]
        dependent = dependent_columns(G, names)
        if dependent:
            return [{"tau": float(t), "n": n, "beta": None, "error": str(SingularDesignError(dependent))} for t in taus]
        spread = pilot.agg(F.stddev_pop("y")).first()[0]
        return [_pilot_inference(pilot, r.asDict(), G, spread) for r in
                global_fit(pilot, p, taus, names=names, direct_rows=direct_rows).collect()]
    finally:
        pilot.unpersist()


def _pilot_inference(pilot: DataFrame, fit: dict, G: np.ndarray, y_sd: float) -> dict:
    """Bandwidth and sandwich variances of a pilot fit, as ``pilot_covariance`` has them, from sums over its rows."""
    tau, n = fit["tau"], fit["n"]
    r = F.col("y") - dot(F.col("x"), fit["beta"])
    rows = pilot.select("x", F.when(F.abs(r) < S.SNAP * (1 + F.abs("y")), 0.0).otherwise(r).alias("r"))
    out = {"tau": tau, "n": n, "beta": fit["beta"], "loss": fit["loss_sum"], "hs_h": None, "pilot_var": None, "error": None}
    low, high = interpolated_quantiles(rows, "r", (0.25, 0.75), n)
    try:
        _, h = hall_sheather_h(n, tau, y_sd, high - low)
    except ValueError as e:
        return out | {"error": str(e)}
    u = F.col("r") / h
    density = rows.agg(F.sum(F.when(F.abs(u) <= 1, 0.75 * (1 - u * u)).otherwise(0.0))).first()[0] / (n * h)
    if not density > 0:
        return out | {"error": "pilot residual density at zero is 0; the bandwidth is too small"}
    side = F.when(F.col("r") > 0, tau / density).otherwise((1 - tau) / density)
    weighted = rows.select(F.lit(0.0).alias("y"), F.transform("x", lambda v: v * side).alias("x"))
    meat = S.unpack(S.sufficient_sums(weighted, len(G), [], {}, None, path="arrow").collect(), len(G), [])["gram"]
    outer = inverse(G)
    return out | {"hs_h": h, "pilot_var": np.diag(outer @ meat @ outer).tolist()}


def _union_all(frames) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _by_level(fits: DataFrame, keys, taus, value: str, prefix: str) -> DataFrame:
    """One row per group with ``value`` of each level in its own column (prefix + level index)."""
    return fits.groupBy(*keys).agg(*[
        F.first(F.when(F.col("tau") == F.lit(t), F.col(value)), ignorenulls=True).alias(f"{prefix}{m}")
        for m, t in enumerate(taus)])


def _solve_with_tau(rows: DataFrame, p: int, keys, names) -> DataFrame:
    """Exact fit per (keys..., tau) where tau is already a column of ``rows``."""
    schema = T.StructType([rows.schema[k] for k in keys] + [
        T.StructField("tau", T.DoubleType()), T.StructField("beta", T.ArrayType(T.DoubleType()))])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        tau = float(pdf["tau"].iloc[0])
        X = np.vstack(pdf["x"].to_numpy()).astype(float, copy=False)
        y = pdf["y"].to_numpy(dtype=float)
        beta, _ = solve_quantile(X, y, tau, names)
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(tau=tau, beta=list(map(float, beta)))
        return pd.DataFrame([row], columns=schema.names)

    return rows.groupBy(*keys, "tau").applyInPandas(solve, schema)


def grouped_one_step(design: DataFrame, p: int, taus, coef: DataFrame, by) -> DataFrame:
    """One update per group: ``coef`` holds (by..., tau, beta, h); returns (by..., tau, beta1, f0).

    The sums are one grouped pass over the rows (coefficients joined by group);
    each group's p x p solve then runs in an executor task, so the number of
    groups never loads the driver.
    """
    by = list(by)
    taus = [float(t) for t in taus]
    sums = S.grouped_sufficient_sums(design, p, taus, coef, by)
    schema = T.StructType([design.schema[c] for c in by] + [
        T.StructField("tau", T.DoubleType()), T.StructField("beta1", T.ArrayType(T.DoubleType())),
        T.StructField("f0", T.DoubleType()), T.StructField("error", T.StringType())])

    def update(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame([], columns=schema.names)
        key = {c: left[c].iloc[0] for c in by}
        u = S.unpack(left.to_dict("records"), p, taus)
        out = []
        for rec in right.to_dict("records"):
            t = float(rec["tau"])
            row = dict(key, tau=t, beta1=None, f0=None, error=None)
            try:
                b1, f0 = update_from_sums(u, np.asarray(rec["beta"], float), t, float(rec["h"]))
                row.update(beta1=list(map(float, b1)), f0=float(f0))
            except (SingularDesignError, ValueError, np.linalg.LinAlgError) as e:
                row["error"] = str(e)
            out.append(row)
        return pd.DataFrame(out, columns=schema.names)

    return sums.groupBy(*by).cogroup(coef.groupBy(*by)).applyInPandas(update, schema)


def fit_groups(df: DataFrame, p: int, taus, by, names=None, task_rows: int = 200_000,
               any_rank: bool = False) -> DataFrame:
    """Exact fit per group whatever the group sizes: (by..., tau, n, beta, loss).

    Groups of at most ``task_rows`` rows are solved in one task each; larger
    groups (a hot shard or replicate) go through :func:`global_fit`, whose band
    keeps every task bounded. With ``any_rank`` singular groups get a fit whose dependent terms are 0.
    Without it their ``beta`` is null, and a singular group above ``task_rows`` raises an error.
    """
    by = list(by)
    task_rows = min(task_rows, DIRECT_VALUES // p)
    sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    big_keys = sizes.filter(F.col("_n") > task_rows).select(*by)
    if big_keys.limit(1).count() == 0:
        return exact_fits(df, p, taus, by, names, any_rank=any_rank).select(*by, "tau", "n", "beta", "loss")
    small = df.join(sizes.filter(F.col("_n") <= task_rows).select(*by), by)
    large = df.join(F.broadcast(big_keys), by).persist()
    small_fits = exact_fits(small, p, taus, by, names, any_rank=any_rank).select(*by, "tau", "n", "beta", "loss")
    try:
        large_fits = [fit.select(*by, "tau", "n", "beta", F.col("loss_sum").alias("loss")) for fit in (
            _fit_any_rank(large, p, taus, by, task_rows) if any_rank else
            [global_fit(large, p, taus, by=by, names=names, direct_rows=task_rows)])]
    finally:
        large.unpersist()
    return _union_all([small_fits, *large_fits])


def dependent_terms(df: DataFrame, p: int, by) -> DataFrame:
    """(by..., dependent): places of each group's terms that follow from earlier ones, by its summed Gram matrix."""
    by = list(by)
    sums = S.sufficient_sums(df, p, [], {}, None, by=by, path="arrow")
    schema = T.StructType([df.schema[c] for c in by] + [T.StructField("dependent", T.ArrayType(T.IntegerType()))])

    def judge(sums_of_group: pd.DataFrame) -> pd.DataFrame:
        gram = S.unpack(sums_of_group.to_dict("records"), p, [])["gram"]
        return pd.DataFrame([{c: sums_of_group[c].iloc[0] for c in by} | {"dependent": dependent_columns(gram)}], columns=schema.names)

    return sums.where("quantity = 'gram'").groupBy(*by).applyInPandas(judge, schema)


def _fit_any_rank(large: DataFrame, p: int, taus, by, task_rows: int) -> list[DataFrame]:
    """Banded fits of groups of any rank; groups with the same dependent terms are fitted together without them."""
    found = written(dependent_terms(large, p, by), "dependent-terms")
    fits = []
    for [dependent] in found.select("dependent").distinct().collect():
        free = [k for k in range(p) if k not in dependent]
        own = large.join(found.where(F.col("dependent") == F.lit(dependent).cast("array<int>")).select(*by), by)
        fit = global_fit(own.select(*by, "y", F.array(*[F.col("x")[k] for k in free]).alias("x")), len(free), taus, by=by, direct_rows=task_rows)
        places = [F.col("beta")[free.index(k)] if k in free else F.lit(0.0) for k in range(p)]
        fits.append(fit.withColumn("beta", F.array(*places)))
    return fits
