"""What single dealers ask for comparable cars."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfit.operators.design import design, learn_spec
from quantfit.operators.effects import fit_with_effects
from quantfit.operators.model_rows import MODEL_COLUMNS, complete_cases, with_log_response
from quantfit.plans.tables import spread, table
from quantfit.schema import CATEGORICAL_PREDICTORS, NUMERIC_PREDICTORS, OTHER_LEVEL

#: Predictors that say something about the dealer, which the dealer's own effect holds already.
ABOUT_DEALERS = ("seller_rating", "franchise_dealer")


def dealer_effects(listings: DataFrame, tau: float) -> DataFrame:
    """Coefficients of log price with one for every dealer: ``term, beta, n, loss``.

    ``n`` counts the rows at the term's level, ``loss`` is the mean check loss of the whole fit.
    Listings without a dealer share an effect.
    """
    rows = spread(with_log_response(complete_cases(listings, MODEL_COLUMNS, carry=("sp_id",))))
    spec, _, dictionary = learn_spec(rows, numeric=[c for c in NUMERIC_PREDICTORS if c not in ABOUT_DEALERS],
                                     categorical=[c for c in CATEGORICAL_PREDICTORS if c not in ABOUT_DEALERS])
    spec = replace(spec, intercept=False)  # the dealers' effects take its place, so baselines stay left out
    dealer = F.coalesce(F.col("sp_id").cast("string"), F.lit(OTHER_LEVEL)).alias("sp_id")
    fit = fit_with_effects(design(rows, spec, keep=(dealer,)), spec.p, tau, ["sp_id"])
    held = {f"{r['column_name']}_{r['level']}": r["n"] for r in dictionary.where("position is not null").collect()}
    terms = rows.sparkSession.createDataFrame(
        [(term, float(b), held.get(term, fit.n)) for term, b in zip(spec.terms, fit.beta, strict=True)], "term string, beta double, n bigint")
    dealers = fit.effects["sp_id"].select(F.concat(F.lit("sp_id_"), "level").alias("term"), F.col("effect").alias("beta"), "n")
    return terms.union(dealers).withColumn("loss", F.lit(fit.loss))


def fit_with_dealer_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The median price fit with every dealer as a predictor, to show which ones ask more for comparable cars."""
    return dealer_effects(table(spark, data_dir, "listings"), 0.5)
