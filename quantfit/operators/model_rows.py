"""Model rows of the listing fit: complete cases with a defined log price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantfit.schema import CATEGORICAL_PREDICTORS, NUMERIC_PREDICTORS, RESPONSE

MODEL_COLUMNS = (RESPONSE, *NUMERIC_PREDICTORS, *CATEGORICAL_PREDICTORS)


def complete_cases(df: DataFrame, columns, carry=("listing_id",)) -> DataFrame:
    """Project onto ``carry`` plus ``columns`` and keep rows with no null and no NaN.

    The filter is a plain predicate on the scan's columns, so it is pushed to
    the Parquet reader as ``IsNotNull`` filters and only these columns are read.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cond = None
    for c in columns:
        ok = F.col(c).isNotNull()
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            ok = ok & ~F.isnan(F.col(c))
        cond = ok if cond is None else cond & ok
    return df.select(*carry, *columns).filter(cond)


def complete_model_rows(listings: DataFrame) -> DataFrame:
    return complete_cases(listings, MODEL_COLUMNS)


def with_log_response(df: DataFrame, response: str = RESPONSE, name: str = "y") -> DataFrame:
    """Drop rows whose response has no log (<= 0), then add ``y = ln(response)``."""
    return df.filter(F.col(response) > 0).withColumn(name, F.log(F.col(response)))


def model_rows(listings: DataFrame) -> DataFrame:
    """The rows every listing fit uses: complete model columns and price > 0, with y."""
    return with_log_response(complete_model_rows(listings))
