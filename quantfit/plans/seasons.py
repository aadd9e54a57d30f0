"""How asking prices change with the month."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfit.operators import fit as qf
from quantfit.operators.design import design, learn_spec
from quantfit.operators.model_rows import MODEL_COLUMNS, complete_cases, with_log_response
from quantfit.operators.quantiles import counted_quantiles
from quantfit.plans.tables import spread, table


def price_index(listings: DataFrame, taus, month: str = "listed_date") -> DataFrame:
    """Prices of comparable cars by month, the first month being 100: ``tau, listed_date, n, asking_price, price_index, loss``.

    ``asking_price`` is the plain quantile of the month's prices, ``loss`` the mean check loss of the fit.
    """
    rows = spread(with_log_response(complete_cases(listings, (*MODEL_COLUMNS, month)))).persist()
    try:
        spec, _, _ = learn_spec(rows)
        first, *later = sorted(r[0] for r in rows.select(month).distinct().collect())
        names = spec.terms + [f"{month}_{m}" for m in later]
        d = design(rows, spec, keep=(month,)).select(
            F.lit(0).alias("all"), "y", F.concat("x", F.array(*[(F.col(month) == m).cast("double") for m in later]).cast("array<double>")).alias("x"))
        fits = qf.fit_groups(d, len(names), taus, by=["all"], names=names, any_rank=True).collect()
        prices = counted_quantiles(rows, "price", taus, by=[month]).collect()
    finally:
        rows.unpersist()
    effects = {(r["tau"], m): b for r in fits for m, b in zip((first, *later), (0.0, *r["beta"][spec.p:]), strict=True)}
    losses = {r["tau"]: r["loss"] / r["n"] for r in fits}
    return listings.sparkSession.createDataFrame(
        [(r["tau"], r[month], r["n"], r["q"], 100 * math.exp(effects[r["tau"], r[month]]), losses[r["tau"]]) for r in prices],
        f"tau double, {month} double, n bigint, asking_price double, price_index double, loss double")


def seasonal_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """How asking prices of comparable cars differ by month, for cheap, middling and expensive cars."""
    return price_index(table(spark, data_dir, "listings"), (0.25, 0.5, 0.75))
