"""Jobs that keep the listing table up to date and hand its encodings to other tools."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantfit.operators import encode as enc
from quantfit.operators.clean import clean_listing_fields
from quantfit.operators.design import design, expand_array
from quantfit.operators.model_rows import MODEL_COLUMNS, complete_cases, with_log_response
from quantfit.operators.sampling import positions
from quantfit.plans.listings import listing_spec
from quantfit.plans.tables import spread, table
from quantfit.schema import KEPT_FIELDS, OTHER_LEVEL, RESPONSE
from quantfit.session import scratch_path, settings
from quantfit.sources import exports as ex

#: Columns with so many levels that a dense indicator array would be mostly zeros.
LONG_COLUMNS = ("make_name", "exterior_color", "model_name", "trim_name", "city", "sp_id")


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which model columns are unusable together, and how many listings each combination keeps out of the fit.

    Unusable means null or NaN, and for the price also zero or less, as it has no log.
    """
    listings = table(spark, data_dir, "listings")

    def unusable(name: str):
        value = F.col(name)
        bad = value.isNull()
        if isinstance(listings.schema[name].dataType, T.DoubleType):
            bad = bad | F.isnan(value)
        return bad | (value <= 0) if name == RESPONSE else bad

    missing = F.concat_ws(",", *[F.when(unusable(c), F.lit(c)) for c in MODEL_COLUMNS])
    n_missing = F.when(F.col("missing") == "", 0).otherwise(F.size(F.split("missing", ",")))
    return listings.groupBy(missing.alias("missing")).agg(F.count("*").alias("n")).select(
        "missing", n_missing.alias("n_missing"), "n", (F.col("n") / max(1, listings.count())).alias("share"))


def merge_listings(listings: DataFrame, lines: DataFrame) -> DataFrame:
    """``listings`` with the records of new export ``lines``; the newest record of a listing replaces the stored rows.

    Records without a listing id replace nothing and are added. Rows equal in
    every column appear once. The cleaned records are written once, as several
    steps read them.
    """
    carry = ("received_at", "line_id")
    fields = ex.named_fields(ex.records(ex.classify_lines(lines)), KEPT_FIELDS, carry=carry)
    path = scratch_path(lines.sparkSession, "cleaned-records")
    clean_listing_fields(fields, carry=carry).write.parquet(path)
    records = lines.sparkSession.read.parquet(path)
    newest = (records.where("listing_id is not null").groupBy("listing_id")
              .agg(F.max_by(F.struct(*listings.columns), F.struct(*carry)).alias("row")).select("row.*"))
    unnamed = records.where("listing_id is null").select(*listings.columns)
    stored = listings.join(newest.select("listing_id"), "listing_id", "left_anti").select(*listings.columns)
    return stored.unionByName(newest).unionByName(unnamed).distinct()


def merge_exports_into_listings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The listing table refreshed with the export lines, written to a folder of its own.

    The stored table is only read, so its readers go on until they are pointed to the new one.
    """
    merged = merge_listings(table(spark, data_dir, "listings"), spread(table(spark, data_dir, "export_lines")))
    out = out_dir or scratch_path(spark, "merged-listings")
    merged.write.mode("errorifexists").parquet(out)
    return spark.read.schema(merged.schema).parquet(out)


def sparse_places(rows: DataFrame, columns, out_dir: str) -> tuple[DataFrame, int]:
    """The place of every level among the indicators of all ``columns``, written to ``out_dir``; and the number of places.

    Levels are ordered by frequency within their column and the last one, the
    baseline, has a null place. Only one count per column reaches the driver.
    """
    counts = enc.level_counts(rows, columns).withColumn("rarity", -F.col("n"))
    ranked = positions(counts, ["rarity", "level"], by=["column_name"])
    levels = dict(ranked.groupBy("column_name").count().collect())
    *starts, size = accumulate((max(0, levels.get(c, 0) - 1) for c in columns), initial=0)
    bounds = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(start).alias("start"), F.lit(levels.get(c, 0)).alias("k"))
                       for c, start in zip(columns, starts, strict=True)])
    own = F.filter(bounds, lambda b: b["column_name"] == F.col("column_name"))[0]
    place = F.when(F.col("pos") < own["k"], own["start"] + F.col("pos") - 1).cast("int")
    named = ranked.select("column_name", "level", "n", place.alias("place"), F.concat_ws("_", "column_name", "level").alias("name"))
    named.write.mode("errorifexists").parquet(out_dir)
    return rows.sparkSession.read.schema(named.schema).parquet(out_dir), size


def encode_long_columns_sparse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Model rows with the places of their levels in the columns of very many levels, each level keeping its own.

    The table of places, with a name ``column_level`` for each, is written to
    ``out_dir`` and joined to the rows, so the number of levels has no limit.
    """
    extra = [c for c in LONG_COLUMNS if c not in MODEL_COLUMNS]
    rows = with_log_response(complete_cases(table(spark, data_dir, "listings"), MODEL_COLUMNS, carry=("listing_id", *extra)))
    rows = rows.select("listing_id", *[F.coalesce(F.col(c).cast("string"), F.lit(OTHER_LEVEL)).alias(c) for c in LONG_COLUMNS])
    places, size = sparse_places(rows, LONG_COLUMNS, out_dir or scratch_path(spark, "indicator-places"))
    for c in LONG_COLUMNS:
        own = places.where(F.col("column_name") == c).select(F.col("level").alias(c), F.col("place").alias(f"{c}_place"))
        rows = rows.join(own, c).drop(c)
    return rows.select("listing_id", F.lit(size).alias("size"),
                       F.array_compact(F.array(*[F.col(f"{c}_place") for c in LONG_COLUMNS])).alias("indices"))


def publish_design_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the fitting design with one column per term, and summarize the columns as read back.

    Terms name their columns exactly; some differ only in case, so the table is
    written and read with case-sensitive names.
    """
    rows, spec = listing_spec(spark, data_dir)
    out = out_dir or scratch_path(spark, "design-table")
    with settings(spark, {"spark.sql.caseSensitive": "true"}):
        wide = expand_array(design(rows, spec), "x", names=spec.terms, keep=("listing_id", "y"))
        wide.write.mode("errorifexists").parquet(out)
        stored = spark.read.schema(wide.schema).parquet(out)
        values = [F.col("`" + term.replace("`", "``") + "`") for term in spec.terms]
        found = stored.agg(*[F.struct(F.count(v), F.min(v), F.max(v), F.sum(v * v)).alias(f"t{i}")
                             for i, v in enumerate(values)]).first()
    return spark.createDataFrame([(i, term, *found[i]) for i, term in enumerate(spec.terms)],
                                 "position int, term string, n bigint, least double, greatest double, sum_squares double")
