"""Reports over saved fits and over the driver transfer timings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfit.operators import fit as qf
from quantfit.operators.profile import linear_trend
from quantfit.plans.tables import table
from quantfit.schema import TAUS_SWEEP


def _tau_label(t: float) -> str:
    return "tau_" + f"{t:g}".replace(".", "_")


def latest_runs(model_runs: DataFrame) -> DataFrame:
    """One coefficient table per level: the most recent run at each tau (ties: the larger run_id), copies read once."""
    runs = model_runs.dropDuplicates(["run_id", "term"])
    latest = runs.groupBy("tau").agg(F.max(F.struct("fitted_at", "run_id"))["run_id"].alias("run_id"))
    return runs.join(latest, ["tau", "run_id"])


def coef_pivot(runs: DataFrame, value: str, taus=TAUS_SWEEP) -> DataFrame:
    """Term-by-tau table of one statistic; one column per level."""
    wide = runs.groupBy("term").pivot("tau", [float(t) for t in taus]).agg(F.first(value))
    return wide.select("term", F.lit(value).alias("stat"),
                       *[F.col(f"`{float(t)}`").alias(_tau_label(t)) for t in taus])


def summarize_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients and p-values of the latest saved fit at each level, side by side per term."""
    runs = latest_runs(table(spark, data_dir, "model_runs"))
    return coef_pivot(runs, "beta").unionByName(coef_pivot(runs, "p_value"))


def transfer_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster: the least-squares line of collect time against sample size, and the time for a million rows.

    Timed-out runs (null seconds) are left out and repeated runs are read once. A
    cluster with fewer than two sample sizes has no line.
    """
    runs = table(spark, data_dir, "transfer_timings").dropDuplicates(["run_id"])
    line = linear_trend(runs, "seconds", "sample_size", by=["cluster"], at=[1_000_000])
    return line.select("cluster", F.col("n").alias("n_runs"), "slope", "intercept", F.col("predicted_0").alias("seconds_at_1m"))


def transfer_median_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster: the line through the median of collect time, which cold starts do not pull up.

    Clusters with fewer than two sample sizes are left out, as no line fits them alone.
    """
    runs = table(spark, data_dir, "transfer_timings").dropDuplicates(["run_id"]).filter(
        F.col("seconds").isNotNull() & ~F.isnan("seconds") & F.col("cluster").isNotNull() & F.col("sample_size").isNotNull())
    several = runs.groupBy("cluster").agg(F.min("sample_size").alias("a"), F.max("sample_size").alias("b")).filter("a < b")
    design = runs.join(several, "cluster", "left_semi").select(
        "cluster", F.col("seconds").cast("double").alias("y"), F.array(F.lit(1.0), F.col("sample_size") / F.lit(1e6)).alias("x"))
    beta = qf.fit_groups(design, 2, [0.5], by=["cluster"], names=["intercept", "millions"])
    return beta.select("cluster", F.col("n").alias("n_runs"), (F.col("beta")[1] / F.lit(1e6)).alias("slope"),
                       F.col("beta")[0].alias("intercept"), (F.col("beta")[0] + F.col("beta")[1]).alias("seconds_at_1m"))


SUMMARIZE_MODEL_RUNS_SQL = """
with runs as (select distinct run_id, tau, fitted_at, term, beta, p_value from model_runs),
latest as (select tau, arg_max(run_id, (fitted_at, run_id)) as run_id from (select distinct run_id, tau, fitted_at from runs)
           group by tau),
r as (select runs.* from runs join latest using (tau, run_id)),
s as (select term, 'beta' as stat, tau, beta as v from r union all
      select term, 'p_value', tau, p_value from r)
select term, stat,
       max(v) filter (where tau = 0.1) as tau_0_1, max(v) filter (where tau = 0.25) as tau_0_25,
       max(v) filter (where tau = 0.5) as tau_0_5, max(v) filter (where tau = 0.75) as tau_0_75,
       max(v) filter (where tau = 0.9) as tau_0_9
from s group by term, stat
"""
