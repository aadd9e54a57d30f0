"""Physical plans: filters and column pruning reach the scan; no row-at-a-time Python."""

from quantfit.plans import exports, listings, simulation


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_design_is_one_pushed_down_projection(spark, sf001):
    plan = _plan(listings.design_matrix(spark, sf001))
    assert "PushedFilters: [IsNotNull(price)" in plan
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan
    assert "sp_name" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_level_counts_aggregate_partially(spark, sf001):
    plan = _plan(listings.level_counts(spark, sf001))
    assert plan.count("HashAggregate") >= 2 or "partial_count" in plan
    assert "BatchEvalPython" not in plan


def test_export_rules_stay_in_the_jvm(spark, sf001):
    for job in (exports.keep_listing_fields, exports.strip_units, exports.lead_color_word):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_ranks_avoid_a_single_partition_sort_of_rows(spark, sf001):
    from pyspark.sql import functions as F

    from quantfit.operators.sampling import numbered_partitions

    draws = spark.read.parquet(f"{sf001}/regression_draws.parquet").withColumn("s", F.col("x1") + F.col("x2"))
    plan = _plan(numbered_partitions(draws, ["s", "obs_id"], ["rep"], 8))
    assert "rangepartitioning" in plan.lower()
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in _plan(simulation.rank_by_row_sum(spark, sf001))


def test_export_level_shares_prune_and_count_partially(spark, sf001):
    plan = _plan(exports.level_counts_exports(spark, sf001))
    scans = [s for s in plan.split("FileScan parquet")[1:]]
    assert len(scans) == 2
    for scan in scans:
        assert "IsNotNull(price)" in scan.split("PushedFilters:")[1].split("]")[0]
        read = scan.split("ReadSchema:")[1].split("\n")[0]
        assert "sp_name" not in read and "vin" not in read
    assert plan.count("partial_count") == 2
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
