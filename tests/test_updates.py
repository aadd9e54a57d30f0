"""Merging saved summaries and fits with new rows, against one pass over all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quantfit.operators import encode as enc
from quantfit.operators import fit as qf
from quantfit.operators.model_rows import model_rows
from quantfit.operators.profile import column_stats, merge_stats
from quantfit.plans import exports, updates
from quantfit.plans.tables import table
from quantfit.schema import CATEGORICAL_PREDICTORS, NUMERIC_PREDICTORS
from quantfit.sources import exports as ex


@pytest.fixture(scope="module")
def listings(spark, sf001):
    df = table(spark, sf001, "listings").withColumn("part", F.pmod(F.xxhash64("listing_id"), F.lit(4))).persist()
    yield df
    df.unpersist()


def test_saved_metadata_plus_a_batch_equals_one_pass(spark, listings, tmp_path):
    columns = ["price", *NUMERIC_PREDICTORS]
    old, new, every = (model_rows(rows) for rows in (listings.where("part < 2"), listings.where("part >= 2"), listings))
    saved = enc.level_dictionary(enc.top_levels(enc.level_counts(old, CATEGORICAL_PREDICTORS)))
    stats, levels = updates.merge_metadata(new, column_stats(old, columns), saved, str(tmp_path / "merged"))
    want = {r["column_name"]: r for r in column_stats(every, columns).collect()}
    got = {r["column_name"]: r for r in stats.collect()}
    assert got.keys() == want.keys()
    for name, row in want.items():
        assert tuple(got[name]) == (name, *map(pytest.approx, row[1:]))
    whole = enc.level_dictionary(enc.top_levels(enc.level_counts(every, CATEGORICAL_PREDICTORS)))
    assert sorted(map(str, levels.collect())) == sorted(map(str, whole.select(*levels.columns).collect()))


def test_statistics_of_single_and_missing_columns(spark):
    schema = "column_name string, n long, mean double, stddev double, min double, max double"
    one = spark.createDataFrame([("a", 1, 5.0, None, 5.0, 5.0), ("b", 1, 2.0, None, 2.0, 2.0)], schema)
    two = spark.createDataFrame([("a", 2, 8.0, 2**0.5, 7.0, 9.0)], schema)
    got = {r[0]: tuple(r[1:]) for r in merge_stats(one, two, two.limit(0)).collect()}
    assert got == {"a": (3, 7.0, pytest.approx(2.0), 5.0, 9.0), "b": (1, 2.0, None, 2.0, 2.0)}


def test_rejects_are_numbered_within_their_archive(spark, sf001, tmp_path):
    lines = ex.classify_lines(table(spark, sf001, "export_lines").withColumn("archive", F.concat(F.lit("a"), F.col("line_id") % 2)))
    logged, counts = exports.log_rejects(lines, str(tmp_path / "rejects"))
    seen = {}
    for r in logged.orderBy("archive", "line_no", "line_id").collect():
        seen[r["archive"]] = seen.get(r["archive"], 0) + 1
        assert r["rejects_so_far"] == seen[r["archive"]]
    want = {r["reason"]: r["count"] for r in ex.rejects(lines).groupBy("reason").count().collect()}
    assert {k: v for k, v in counts.items() if v} == want and sum(seen.values()) == sum(want.values()) > 0


def test_refreshed_prices_fit_the_merged_table(spark, sf001, tmp_path):
    got = updates.refresh_prices_from_exports(spark, sf001, str(tmp_path / "out")).toPandas()
    merged = spark.read.parquet(str(tmp_path / "out" / "listings"))
    assert set(got["n_rows"]) == {model_rows(merged).count()}
    assert not got.drop(columns=["term", "stat"]).isna().any(axis=None) and not got.duplicated(["term", "stat"]).any()
    assert set(got["stat"]) == {"beta", "std_error", "p_value"}
    assert spark.read.parquet(str(tmp_path / "out" / "rejects")).count() == exports.reject_malformed_lines(spark, sf001).count()
