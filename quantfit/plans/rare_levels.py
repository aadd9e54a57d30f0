"""Price fits that keep rare makes, colours and body types apart."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfit.functions.hashing import key_uniform
from quantfit.operators import encode as enc
from quantfit.operators import fit as qf
from quantfit.operators.design import design, dot, learn_spec
from quantfit.operators.model_rows import model_rows
from quantfit.operators.quantiles import interpolated_quantiles
from quantfit.operators.solver import SingularDesignError
from quantfit.plans.listing_fits import PILOT_SEED, model_tables
from quantfit.plans.tables import spread, table
from quantfit.session import scratch_path
from quantfit.sources import stores


def rarest_level(encoding: enc.Encoding, counts: dict[tuple[str, str], int]) -> Column:
    """How many rows share a row's rarest level, once lumped."""
    shares = []
    for c in encoding.columns:
        own = [F.lit(v) for level in encoding.order[c] for v in (level, counts[c, level])]
        shares.append(F.create_map(*own)[enc.lumped(F.col(c), encoding.kept[c])])
    return F.least(*shares)


def fit_rare_levels(listings: DataFrame, tau: float, out_dir: str, keep_top: float = 0.9, least_rows: int = 50) -> DataFrame:
    """Pilot-and-one-step fit with levels kept up to a cumulative share of ``keep_top``; the model is saved.

    A plain pilot misses rare levels. This one takes about ``least_rows`` rows of each, and weighs
    every row by the inverse of its chance, so its size grows with the number of levels but hardly
    with that of the rows. Returns ``term, n_pilot, beta_pilot, beta, std_error``.
    """
    spark = listings.sparkSession
    rows = spread(model_rows(listings))
    spec, stats, dictionary = learn_spec(rows, keep_top=keep_top)
    counts = {(r["column_name"], r["level"]): r["n"] for r in dictionary.where("position is not null").collect()}
    n = sum(count for (c, _), count in counts.items() if c == spec.encoding.columns[0])
    chance = F.least(F.lit(1.0), F.greatest(F.lit(round(math.sqrt(n) * math.log(n)) / n), least_rows / rarest_level(spec.encoding, counts)))
    d = design(rows.withColumns({"u": key_uniform(PILOT_SEED, "listing_id"), "chance": chance}), spec, keep=("u", "chance")).persist()
    try:
        pilot = d.where("u < chance")
        weighted = pilot.select((F.col("y") / F.col("chance")).alias("y"), F.transform("x", lambda v: v / F.col("chance")).alias("x"))
        [start] = qf.exact_fits(weighted, spec.p, [tau], names=spec.terms).collect()
        if start["beta"] is None:
            raise SingularDesignError(start["error"].partition(": ")[2].split(", "))
        levels = dict(pilot.select(F.posexplode("x").alias("at", "v")).groupBy("at").agg(F.sum("v")).collect())
        pilot_rows = [int(levels[i]) if i > len(spec.numeric) else start["n"] for i in range(spec.p)]
        left = d.select((F.col("y") - dot(F.col("x"), start["beta"])).alias("residual"))
        low, high = interpolated_quantiles(left, "residual", (0.25, 0.75), n)
        _, h = qf.hall_sheather_h(start["n"], tau, d.agg(F.stddev_pop("y")).first()[0], high - low)
        step = qf.one_step(d.select("y", "x"), spec.p, [tau], {tau: start["beta"]}, {tau: h}, names=spec.terms)
    finally:
        d.unpersist()
    variance = np.diag(step[tau]["cov"])
    errors, p_values = np.sqrt(variance).tolist(), qf.p_values(step[tau]["beta1"], variance, n - spec.p)
    table_rows = [(tau, term, float(b), float(b0), float(v), e, p, None) for term, b, b0, v, e, p in
                  zip(spec.terms, step[tau]["beta1"], start["beta"], variance, errors, p_values, strict=True)]
    fit = {"rows": table_rows, "step": step, "pilot": {tau: start}, "h": {tau: h}, "n": n, "p": spec.p, "terms": spec.terms}
    stores.save_model(model_tables(spark, fit, stats, dictionary), out_dir)
    return spark.createDataFrame([(r[1], k, r[3], r[2], r[5]) for r, k in zip(table_rows, pilot_rows, strict=True)],
                                 "term string, n_pilot bigint, beta_pilot double, beta double, std_error double")


def fit_with_rare_levels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The median price fit with rare levels kept apart, from a pilot in which every level is present."""
    return fit_rare_levels(table(spark, data_dir, "listings"), 0.5, out_dir or scratch_path(spark, "rare-levels"))
