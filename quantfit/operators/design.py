"""The fitting design: intercept, standardized numerics and lumped-category indicators."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantfit.operators import encode as enc
from quantfit.operators.profile import column_stats, stats_by_name
from quantfit.schema import CATEGORICAL_PREDICTORS, NUMERIC_PREDICTORS, RESPONSE


@dataclass(frozen=True)
class DesignSpec:
    """Everything needed to turn model rows into (y, x): fixed once learned."""

    numeric: tuple[str, ...]
    stats: dict = field(hash=False)
    encoding: enc.Encoding = field(hash=False)
    intercept: bool = True

    @property
    def terms(self) -> list[str]:
        head = ["intercept"] if self.intercept else []
        return head + list(self.numeric) + self.encoding.names()

    @property
    def p(self) -> int:
        return len(self.terms)


def learn_spec(rows: DataFrame, numeric=NUMERIC_PREDICTORS, categorical=CATEGORICAL_PREDICTORS,
               keep_top=None, intercept: bool = True, stats: dict | None = None,
               encoding: enc.Encoding | None = None):
    """Learn statistics and levels on the model rows (unless given); returns (spec, stats_df, dictionary_df)."""
    stats_df = column_stats(rows, [RESPONSE, *numeric]) if stats is None else None
    learned_stats = stats if stats is not None else stats_by_name(stats_df)
    dictionary = None
    if encoding is None:
        dictionary, encoding = enc.learn_encoding(rows, categorical, keep_top, drop_baseline=intercept)
    spec = DesignSpec(numeric=tuple(numeric), stats=learned_stats, encoding=encoding, intercept=intercept)
    return spec, stats_df, dictionary


def term_names(df: DataFrame, column: str = "x") -> list[str]:
    """The ordered term (or indicator) names published on a design column."""
    return list(df.schema[column].metadata.get("terms", []))


def term_columns(spec: DesignSpec):
    cols = [F.lit(1.0)] if spec.intercept else []
    for c in spec.numeric:
        s = spec.stats[c]
        cols.append((F.col(c) - F.lit(float(s["mean"]))) / F.lit(float(s["stddev"])))
    return cols + enc.indicator_columns(spec.encoding)


def design(rows: DataFrame, spec: DesignSpec, keep=("listing_id",), y: str = "y") -> DataFrame:
    """(keep..., y, x array<double>) with x in ``spec.terms`` order: one projection, no shuffle."""
    missing = [c for c in spec.numeric if c not in spec.stats]
    if missing:
        raise ValueError(f"no statistics for numeric predictors: {', '.join(missing)}")
    flat = [c for c in spec.numeric if not spec.stats[c].get("stddev") or not spec.stats[c]["stddev"] > 0]
    if flat:
        raise ValueError(f"predictors with zero spread: {', '.join(flat)}")
    # The ordered term names travel with the column as metadata.
    x = F.array(*term_columns(spec)).alias("x", metadata={"terms": spec.terms})
    return rows.select(*keep, F.col(y).alias("y"), x)


def expand_array(df: DataFrame, column: str, names=None, size: int | None = None, keep=()) -> DataFrame:
    """Turn an array (or ML vector) column into one named column per element.

    ``names`` default to ``<column>_<i>``; a vector column is converted with
    ``vector_to_array`` first, so both dense and sparse vectors work.
    """
    from pyspark.ml.linalg import VectorUDT

    col = F.col(column)
    if isinstance(df.schema[column].dataType, VectorUDT):
        from pyspark.ml.functions import vector_to_array

        col = vector_to_array(col)
    if names is None:
        if size is None:
            raise ValueError("give the element names or the array size")
        names = [f"{column}_{i}" for i in range(size)]
    return df.select(*keep, *[F.get(col, i).alias(str(n)) for i, n in enumerate(names)])


def dot(values: Column, beta) -> Column:
    """Inner product with fixed numbers, kept in one literal so that Spark can reuse its compiled code."""
    return F.aggregate(F.zip_with(values, F.lit([float(b) for b in beta]), lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)


def residuals(d: DataFrame, beta, keep=("listing_id",)) -> DataFrame:
    """Fitted value ``x'beta`` and residual ``y - x'beta`` for every design row."""
    fitted = sum((F.col("x")[k] * F.lit(float(b)) for k, b in enumerate(beta) if b != 0.0), F.lit(0.0))
    return d.select(*keep, "y", fitted.alias("fitted"), (F.col("y") - fitted).alias("residual"))
