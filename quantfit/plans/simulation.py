"""Estimator studies on the known-truth table: y = x1 + ... + x6 + Cauchy noise, per replicate.

Each replicate (``rep``) is a group of rows. Orders, blocks and pilots are
computed per group without a global window; exact fits run one task per
(rep, shard, tau) or per (rep, tau) pilot; the global fits use the banded
exact method per rep, so even a very large replicate is split across tasks.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfit.functions.hashing import key_uniform
from quantfit.operators import fit as qf
from quantfit.operators import sums as S
from quantfit.operators.sampling import pilot_size, positions, smallest_by
from quantfit.plans.tables import spread, table
from quantfit.session import scratch_path

X_COLS = ("x1", "x2", "x3", "x4", "x5", "x6")
TERMS = ("intercept", *X_COLS)
TAUS3 = (0.1, 0.5, 0.9)
SEED = 42
BLOCKS = 10


def _draws(spark, data_dir) -> DataFrame:
    return table(spark, data_dir, "regression_draws")


def row_sum() -> F.Column:
    return sum((F.col(c) for c in X_COLS[1:]), F.col(X_COLS[0]))


def design_rows(draws: DataFrame) -> DataFrame:
    return draws.select("obs_id", "rep", "y", F.array(F.lit(1.0), *[F.col(c) for c in X_COLS]).alias("x"))


def ranked(draws: DataFrame) -> DataFrame:
    """Rows with row_sum, rep_rank (within rep) and global_rank, ties by obs_id."""
    df = draws.withColumn("row_sum", row_sum())
    df = positions(df, ["row_sum", "obs_id"], by=["rep"], name="rep_rank")
    return positions(df, ["row_sum", "obs_id"], name="global_rank")


def rank_by_row_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of every row by the sum of its predictors, within its rep and overall."""
    return ranked(_draws(spark, data_dir)).select("obs_id", "rep", "row_sum", "rep_rank", "global_rank")


def blocks(draws: DataFrame, n_blocks: int = BLOCKS) -> DataFrame:
    """(obs_id, rep, order_kind, shard): consecutive blocks in stored and row-sum order."""
    base = draws.select("obs_id", "rep", row_sum().alias("row_sum"))
    stored = positions(base, ["obs_id"], by=["rep"], name="pos").withColumn("order_kind", F.lit("stored"))
    ordered = positions(base, ["row_sum", "obs_id"], by=["rep"], name="pos").withColumn("order_kind", F.lit("sorted"))
    both = stored.unionByName(ordered)
    sizes = draws.groupBy("rep").agg(F.count(F.lit(1)).alias("_n"))
    size = F.ceil(F.col("_n") / F.lit(float(n_blocks)))
    return both.join(sizes, "rep").select(
        "obs_id", "rep", "order_kind", F.floor((F.col("pos") - 1) / size).cast("int").alias("shard"))


def block_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten consecutive blocks per rep, in stored (obs_id) and row-sum order."""
    return blocks(_draws(spark, data_dir))


def pilot_rows(draws: DataFrame) -> DataFrame:
    """Per rep, the round(sqrt(N) ln N) rows with the smallest keyed hash of obs_id."""
    keyed = draws.withColumn("u", key_uniform(SEED, "obs_id"))
    return smallest_by(keyed, "u", pilot_size, tie=("obs_id",), by=["rep"])


def pilot_fixed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed-size, reproducible pilot of every rep."""
    return pilot_rows(_draws(spark, data_dir)).select("rep", "obs_id", "u")


def _true_residuals(pilot: DataFrame) -> DataFrame:
    return pilot.withColumn("r", F.col("y") - row_sum())


def _spread_stats(pilot: DataFrame) -> DataFrame:
    return _true_residuals(pilot).groupBy("rep").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("r").alias("sd"), F.stddev_pop("y").alias("s"),
        (F.percentile("r", 0.75) - F.percentile("r", 0.25)).alias("iqr"))


def silverman_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """h = 0.9 min(sd, iqr / 1.34) n^(-1/5) of the pilot residuals about the true line, per rep."""
    st = _spread_stats(pilot_rows(_draws(spark, data_dir)))
    h = F.lit(0.9) * F.least("sd", F.col("iqr") / 1.34) * F.pow(F.col("n").cast("double"), -0.2)
    return st.select("rep", F.col("n").cast("long"), "sd", "iqr", h.alias("h"))


def _hs_columns(n: pd.Series, tau: pd.Series, s: pd.Series, iqr: pd.Series) -> pd.DataFrame:
    bs, hs = [], []
    for n_i, t, s_i, q in zip(n, tau, s, iqr):
        b, h = qf.hall_sheather_h(int(n_i), float(t), float(s_i), float(q))
        bs.append(b)
        hs.append(h)
    return pd.DataFrame({"b": bs, "h": hs})


def hall_sheather_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hall-Sheather bandwidth per rep and tau from the pilot (fails if tau +- b leaves (0, 1))."""
    from pyspark.sql.functions import pandas_udf

    st = _spread_stats(pilot_rows(_draws(spark, data_dir)))
    per_tau = st.withColumn("tau", F.explode(F.array(*[F.lit(t) for t in TAUS3])))
    hs = pandas_udf(_hs_columns, "b double, h double")
    out = per_tau.withColumn("bh", hs("n", "tau", "s", "iqr"))
    return out.select("rep", "tau", F.col("n").cast("long"), F.col("bh.b").alias("b"), F.col("bh.h").alias("h"))


def _explode_terms(fits: DataFrame, keys, value: str = "beta") -> DataFrame:
    names = F.array(*[F.lit(t) for t in TERMS])
    return fits.select(*keys, F.posexplode(value).alias("_k", "beta"), *[c for c in fits.columns if c == "loss"]) \
        .withColumn("term", F.get(names, F.col("_k"))).drop("_k")


def pilot_fits(draws: DataFrame) -> DataFrame:
    pilot = design_rows(pilot_rows(draws))
    return qf.exact_fits(pilot.select("rep", "y", "x"), len(TERMS), TAUS3, by=["rep"], names=TERMS,
                         inference=True)


def pilot_fit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exact fit of each rep's pilot; bandwidths and residual spread are kept in a side table."""
    fits = pilot_fits(_draws(spark, data_dir)).persist()
    try:
        out = out_dir or scratch_path(spark, "pilot_fit")
        fits.select("rep", "tau", "n", "resid_sd", "resid_iqr", "silverman_h", "hs_b", "hs_h", "error") \
            .write.mode("errorifexists").parquet(f"{out}/bandwidths")
        _explode_terms(fits.select("rep", "tau", "beta", "loss"), ["rep", "tau"]) \
            .select("rep", "tau", "term", "beta", "loss").write.mode("errorifexists").parquet(f"{out}/coefficients")
    finally:
        fits.unpersist()
    return spark.read.parquet(f"{out}/coefficients")


def shard_fits(draws: DataFrame) -> DataFrame:
    rows = design_rows(draws).join(blocks(draws), ["obs_id", "rep"])
    return qf.fit_groups(rows.select("rep", "order_kind", "shard", "y", "x"), len(TERMS), TAUS3,
                         by=["rep", "order_kind", "shard"], names=TERMS, any_rank=True)


def _average_shards(per_shard: DataFrame) -> DataFrame:
    exploded = per_shard.select("rep", "order_kind", "tau", F.posexplode("beta").alias("k", "b"))
    names = F.array(*[F.lit(t) for t in TERMS])
    return exploded.groupBy("rep", "order_kind", "tau", "k").agg(F.avg("b").alias("beta")).select(
        "rep", "order_kind", "tau", F.get(names, F.col("k")).alias("term"), "beta", "k")


def one_shot_fit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unweighted mean of exact shard fits, per rep and order; per-shard fits kept in a side table.

    Every shard counts; a term that a shard cannot tell from earlier ones is 0 there.
    """
    per_shard = shard_fits(_draws(spark, data_dir))
    out = out_dir or scratch_path(spark, "one_shot_fit")
    per_shard.select("rep", "order_kind", "shard", "tau", "n", "beta", "loss") \
        .write.mode("errorifexists").parquet(f"{out}/shards")
    _average_shards(spark.read.parquet(f"{out}/shards")).drop("k") \
        .write.mode("errorifexists").parquet(f"{out}/averages")
    return spark.read.parquet(f"{out}/averages")


def gram_matrix_by_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gram matrix of (1, x1..x6) per rep and stored-order block."""
    draws = _draws(spark, data_dir)
    stored = blocks(draws).filter(F.col("order_kind") == "stored").drop("order_kind")
    rows = design_rows(draws).join(stored, ["obs_id", "rep"]).select("rep", "shard", "y", "x")
    sums = S.sufficient_sums(rows, len(TERMS), [], {}, None, by=["rep", "shard"], path="native")
    return sums.filter(F.col("quantity") == "gram").select("rep", "shard", "i", "j", "value")


def comparison(spark: SparkSession, draws: DataFrame) -> DataFrame:
    """(rep, order_kind, tau, method, term, beta, loss) for global, one-shot, pilot and one-step fits."""
    p = len(TERMS)
    rows = spread(design_rows(draws).select("rep", "y", "x")).persist()
    try:
        pil = pilot_fits(draws).select("rep", "tau", "beta", F.col("silverman_h").alias("h")).persist()
        step = qf.grouped_one_step(rows, p, TAUS3, pil, ["rep"]).select("rep", "tau", F.col("beta1").alias("beta"))
        glob = qf.global_fit(rows, p, TAUS3, by=["rep"], names=TERMS).select("rep", "tau", "beta")
        shots = _average_shards(shard_fits(draws)).groupBy("rep", "order_kind", "tau").agg(
            F.sort_array(F.collect_list(F.struct("k", "beta"))).alias("s")).select(
            "rep", "order_kind", "tau", F.transform("s", lambda e: e["beta"]).alias("beta"))
        free = (glob.withColumn("method", F.lit("global"))
                .unionByName(pil.select("rep", "tau", "beta").withColumn("method", F.lit("pilot")))
                .unionByName(step.withColumn("method", F.lit("one_step"))))
        every = free.withColumn("order_kind", F.lit(None).cast("string")).unionByName(
            shots.withColumn("method", F.lit("one_shot")))
        # Each rep's fits travel as one array, so its rows are scored once without being repeated.
        packed = every.groupBy("rep").agg(
            F.sort_array(F.collect_list(F.struct("method", "order_kind", "tau", "beta"))).alias("fits")).persist()
        fits = packed.checkpoint(eager=True)
        packed.unpersist()

        def mean_loss(i: int):
            fit = F.get("fits", F.lit(i))
            r = F.col("y") - sum((F.col("x")[k] * fit["beta"][k] for k in range(1, p)), F.col("x")[0] * fit["beta"][0])
            return F.avg(r * (fit["tau"] - (r < 0).cast("double")))

        most = fits.agg(F.max(F.size("fits"))).first()[0] or 1
        losses = rows.join(fits, "rep").groupBy("rep").agg(F.array(*[mean_loss(i) for i in range(most)]).alias("losses"))
        scored = fits.join(losses, "rep").select("rep", F.posexplode("fits").alias("i", "fit"), "losses").select(
            "rep", "fit.*", F.get("losses", F.col("i")).alias("loss"))
        kinds = F.when(F.col("order_kind").isNull(), F.array(F.lit("stored"), F.lit("sorted"))).otherwise(F.array("order_kind"))
        names = F.array(*[F.lit(t) for t in TERMS])
        out = scored.withColumn("order_kind", F.explode(kinds)).select(
            "rep", "order_kind", "tau", "method", F.posexplode("beta").alias("k", "beta"), "loss")
        result = out.select("rep", "order_kind", "tau", "method", F.get(names, F.col("k")).alias("term"),
                            "beta", "loss").persist()
        final = result.checkpoint(eager=True)
        result.unpersist()
        result = final
        pil.unpersist()
    finally:
        rows.unpersist()
    return result


def compare_estimators_sim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global, one-shot, pilot and one-step estimates of every rep, in stored and row-sum order."""
    from quantfit.session import checkpoint_root

    checkpoint_root(spark)
    return comparison(spark, _draws(spark, data_dir))


def relative_mse_table(compared: DataFrame):
    """(per-slope mse table, summary): mse against true slopes 1, relative to the global fit."""
    slopes = compared.filter(F.col("term") != "intercept")
    mse = slopes.groupBy("order_kind", "tau", "method", "term").agg(
        F.avg((F.col("beta") - 1.0) * (F.col("beta") - 1.0)).alias("mse"),
        F.countDistinct("rep").alias("n_reps"))
    base = mse.filter(F.col("method") == "global").select("order_kind", "tau", "term", F.col("mse").alias("g"))
    rel = mse.join(base, ["order_kind", "tau", "term"]).groupBy("order_kind", "tau", "method").agg(
        F.max("n_reps").cast("long").alias("n_reps"), F.avg(F.col("mse") / F.col("g")).alias("rel_mse"))
    return mse, rel


def relative_mse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean squared slope error relative to the global fit, per order, tau and method."""
    compared = compare_estimators_sim(spark, data_dir)
    mse, rel = relative_mse_table(compared)
    out = out_dir or scratch_path(spark, "relative_mse")
    mse.write.mode("errorifexists").parquet(f"{out}/per_slope")
    rel.write.mode("errorifexists").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


# ---------------------------------------------------------------- reference SQL (DuckDB)

RANK_BY_ROW_SUM_SQL = """
with s as (select obs_id, rep, x1 + x2 + x3 + x4 + x5 + x6 as row_sum from regression_draws)
select obs_id, rep, row_sum,
       row_number() over (partition by rep order by row_sum, obs_id)::bigint as rep_rank,
       row_number() over (order by row_sum, obs_id)::bigint as global_rank
from s
"""

BLOCK_SHARDS_SQL = """
with s as (select obs_id, rep, x1 + x2 + x3 + x4 + x5 + x6 as row_sum,
                  count(*) over (partition by rep) as n from regression_draws),
p as (select obs_id, rep, ceil(n / 10.0) as size,
             row_number() over (partition by rep order by obs_id) as t_stored,
             row_number() over (partition by rep order by row_sum, obs_id) as t_sorted from s)
select obs_id, rep, 'stored' as order_kind, cast(floor((t_stored - 1) / size) as integer) as shard from p
union all
select obs_id, rep, 'sorted', cast(floor((t_sorted - 1) / size) as integer) from p
"""

PILOT_FIXED_SAMPLE_SQL = """
with h as (select rep, obs_id,
                  ('0x' || substr(md5(concat_ws('|', '42', obs_id::varchar)), 1, 8))::bigint / 4294967296.0 as u,
                  count(*) over (partition by rep) as n
           from regression_draws),
r as (select *, row_number() over (partition by rep order by u, obs_id) as k from h)
select rep, obs_id, u from r where k <= least(round(sqrt(n) * ln(n)), n)
"""

SILVERMAN_BANDWIDTH_SQL = """
with h as (select rep, obs_id, y - (x1 + x2 + x3 + x4 + x5 + x6) as r,
                  ('0x' || substr(md5(concat_ws('|', '42', obs_id::varchar)), 1, 8))::bigint / 4294967296.0 as u,
                  count(*) over (partition by rep) as n
           from regression_draws),
p as (select * from (select *, row_number() over (partition by rep order by u, obs_id) as k from h)
      where k <= least(round(sqrt(n) * ln(n)), n)),
s as (select rep, count(*)::bigint as n, stddev_samp(r) as sd,
             quantile_cont(r, 0.75) - quantile_cont(r, 0.25) as iqr from p group by rep)
select rep, n, sd, iqr, 0.9 * least(sd, iqr / 1.34) * pow(n, -0.2) as h from s
"""

GRAM_MATRIX_BY_SHARD_SQL = """
with s as (select obs_id, rep, count(*) over (partition by rep) as n,
                  row_number() over (partition by rep order by obs_id) as t from regression_draws),
b as (select obs_id, rep, cast(floor((t - 1) / ceil(n / 10.0)) as integer) as shard from s),
d as (select b.rep, b.shard, [1.0, x1, x2, x3, x4, x5, x6] as x from regression_draws r join b using (obs_id, rep)),
pairs as (select a.range as i, c.range as j from range(0, 7) a, range(0, 7) c where a.range >= c.range)
select rep, shard, i::integer as i, j::integer as j, sum(x[i + 1] * x[j + 1]) as value
from d, pairs group by rep, shard, i, j
"""
