"""Bringing saved statistics, dictionaries and fits up to date with new batches."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfit.operators import encode as enc
from quantfit.operators import fit as qf
from quantfit.operators import sums as S
from quantfit.operators.design import design
from quantfit.operators.model_rows import MODEL_COLUMNS, model_rows
from quantfit.operators.profile import column_stats, merge_stats
from quantfit.plans.exports import clean_lines, log_rejects
from quantfit.plans.listing_fits import fit_quantiles
from quantfit.plans.listing_tables import merge_listings
from quantfit.plans.pricing import load_fit
from quantfit.plans.reports import coef_pivot
from quantfit.plans.tables import spread, table
from quantfit.schema import CATEGORICAL_PREDICTORS, NUMERIC_PREDICTORS, RESPONSE, TAUS_SWEEP
from quantfit.session import scratch_path, written
from quantfit.sources import exports as ex
from quantfit.sources import stores

log = logging.getLogger(__name__)


def merge_metadata(rows: DataFrame, saved_stats: DataFrame, saved_levels: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Saved statistics and level dictionary with new model ``rows`` added, written to ``out_dir`` and read back.

    Only the saved tables stand for the old rows. They are not changed, so their
    readers go on until they are pointed to the new folder.
    """
    spark = rows.sparkSession
    stats = merge_stats(saved_stats, column_stats(rows, [RESPONSE, *NUMERIC_PREDICTORS]))
    stores.save_stats(stats, f"{out_dir}/stats")
    counts = enc.merge_level_counts(saved_levels, enc.level_counts(rows, CATEGORICAL_PREDICTORS))
    decided = enc.top_levels(written(counts, "merged-level-counts"))
    stores.save_levels(enc.level_dictionary(decided), f"{out_dir}/levels")
    return stores.load_stats(spark, f"{out_dir}/stats"), stores.load_levels(spark, f"{out_dir}/levels")


def refresh_saved_metadata(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Saved column statistics and level dictionary with today's listings added, one below the other.

    Rows of statistics have no level, rows of levels no statistics.
    """
    stats, levels = merge_metadata(model_rows(table(spark, data_dir, "listings")), table(spark, data_dir, "saved_stats"),
                                   table(spark, data_dir, "saved_levels"), out_dir or scratch_path(spark, "metadata"))
    both = levels.unionByName(stats, allowMissingColumns=True)
    return both.select("column_name", "level", "n", "kept", "position", "mean", "stddev", "min", "max")


def save_sums(spark: SparkSession, sums: dict, tau: float, path: str) -> None:
    """Add to a saved model the full-data sums, at its pilot coefficients, that further rows can be added to."""
    gram, score = sums["gram"], sums["score"][tau]
    rows = [("n", None, None, float(sums["n"])), ("kernel_sum", None, None, float(sums["kernel_sum"][tau]))]
    rows += [("score", i, None, float(v)) for i, v in enumerate(score)]
    rows += [("gram", i, j, float(gram[i, j])) for i in range(len(score)) for j in range(i + 1)]
    df = spark.createDataFrame([(tau, *r) for r in rows], "tau double, quantity string, i int, j int, value double")
    stores.save_model({"sums": df}, path)


def fit_for_updates(listings: DataFrame, tau: float, out_dir: str) -> None:
    """The pilot-and-one-step fit of ``listings``, saved with its sums."""
    _, fit = fit_quantiles(listings.sparkSession, listings, [tau], out_dir)
    step = fit["step"][tau]
    save_sums(listings.sparkSession, {"n": step["n"], "gram": step["G"], "score": {tau: step["score"]},
                                      "kernel_sum": {tau: step["f0"] * step["n"] * fit["h"][tau]}}, tau, out_dir)


def update_fit(spark: SparkSession, model_dir: str, listings: DataFrame, out_dir: str) -> DataFrame:
    """The fit saved in ``model_dir`` with new ``listings`` added, saved to ``out_dir``.

    Neither the rows nor the pilot it was learned on are read. Returns ``term, beta_before,
    beta_after, std_error, n_before, n_after``. ``out_dir`` can be updated in turn, and
    several batches give the same fit as one pass over all rows from the same pilot.
    """
    spec, betas = load_fit(spark, model_dir)
    [tau] = betas
    saved = stores.load_model(spark, model_dir)
    coefficients = saved.orderBy("position").collect()
    pilot, h = np.array([r["beta_pilot"] for r in coefficients]), coefficients[0]["bandwidth"]
    old = S.unpack(stores.load_model(spark, model_dir, "sums").collect(), spec.p, [tau])
    rows = design(model_rows(listings), spec)
    new = S.unpack(S.sufficient_sums(rows.select("y", "x"), spec.p, [tau], {tau: pilot}, h).collect(), spec.p, [tau])
    both = {"n": old["n"] + new["n"], "gram": old["gram"] + new["gram"]}
    both |= {name: {tau: old[name][tau] + new[name].get(tau, 0.0)} for name in ("score", "kernel_sum")}
    beta, density = qf.update_from_sums(both, pilot, tau, h, spec.terms)
    variance = np.diag(qf.covariance(both["gram"], density, tau, both["n"]))
    errors = np.sqrt(variance).tolist()
    log.info("price fit updated: %d rows before, %d new", old["n"], new["n"])

    found = spark.createDataFrame(
        [(term, float(was), float(now), error, int(old["n"]), int(both["n"]))
         for term, was, now, error in zip(spec.terms, betas[tau], beta, errors, strict=True)],
        "term string, beta_before double, beta_after double, std_error double, n_before bigint, n_after bigint")
    p_values = qf.p_values(beta, variance, both["n"] - spec.p)
    fresh = spark.createDataFrame([(r["term"], float(b), float(v), e, p) for r, b, v, e, p in
                                   zip(coefficients, beta, variance, errors, p_values, strict=True)],
                                  "term string, beta double, variance double, std_error double, p_value double")
    updated = saved.drop("beta", "variance", "std_error", "p_value").join(fresh, "term").withColumn("n_rows", F.lit(int(both["n"])))
    stores.save_model({"coefficients": updated, "stats": stores.load_model(spark, model_dir, "stats"),
                       "levels": stores.load_model(spark, model_dir, "levels")}, out_dir)
    save_sums(spark, both, tau, out_dir)
    return found


def update_fit_with_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The saved median price fit brought up to date with the export lines alone."""
    base = out_dir or scratch_path(spark, "price-fit")
    fit_for_updates(table(spark, data_dir, "listings"), 0.5, f"{base}/before")
    batch = written(clean_lines(spread(table(spark, data_dir, "export_lines")))[0].select("listing_id", *MODEL_COLUMNS), "export-batch")
    return update_fit(spark, f"{base}/before", batch, f"{base}/after")


def refresh_prices_from_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """From raw export lines to new coefficient tables of all five price quantiles, side by side.

    Under ``out_dir`` are the rejected lines, the merged listing table and the saved models.
    The stored listings are only read.
    """
    out = out_dir or scratch_path(spark, "price-refresh")
    lines = spread(table(spark, data_dir, "export_lines"))
    _, rejects = log_rejects(ex.classify_lines(lines), f"{out}/rejects")
    listings = table(spark, data_dir, "listings")
    merge_listings(listings, lines).write.mode("errorifexists").parquet(f"{out}/listings")
    merged = spark.read.schema(listings.schema).parquet(f"{out}/listings")
    _, fit = fit_quantiles(spark, merged, TAUS_SWEEP, f"{out}/models", widen=True)
    log.info("prices refreshed: %d lines, rejects %s, %d model rows", lines.count(), rejects, fit["n"])
    runs = stores.load_model(spark, f"{out}/models")
    tables = [coef_pivot(runs, value) for value in ("beta", "std_error", "p_value")]
    return tables[0].unionByName(tables[1]).unionByName(tables[2]).withColumn("n_rows", F.lit(int(fit["n"])).cast("long"))
