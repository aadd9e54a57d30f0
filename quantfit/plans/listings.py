"""Jobs over the clean listings: model rows, profiles, level dictionaries and encodings.

Learning steps (statistics, level counts) are single aggregate passes whose
results are sized by columns and levels; applying them is a projection of the
rows with the learned values as literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfit.functions.hashing import key_uniform
from quantfit.operators import encode as enc
from quantfit.operators import profile as prof
from quantfit.operators.design import design, learn_spec
from quantfit.operators.model_rows import MODEL_COLUMNS, complete_model_rows as _complete, model_rows
from quantfit.operators.sampling import systematic_shards as _systematic
from quantfit.plans.tables import table
from quantfit.schema import CATEGORICAL_PREDICTORS, NUMERIC_PREDICTORS, RESPONSE
from quantfit.session import scratch_path
from quantfit.sources import stores

PROFILE_COLUMNS = (RESPONSE, *NUMERIC_PREDICTORS)


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_rows(table(spark, data_dir, "listings"))


def complete_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings projected on the model columns, rows with every value present."""
    return _complete(table(spark, data_dir, "listings")).select("listing_id", *MODEL_COLUMNS)


def log_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete model rows with a positive price and y = ln(price)."""
    return _rows(spark, data_dir).select("listing_id", "price", "y")


def level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every level of the 13 categorical predictors on the model rows."""
    return enc.level_counts(_rows(spark, data_dir), CATEGORICAL_PREDICTORS)


def level_cumulative_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels ranked by frequency with running count and share per column."""
    ranked = enc.cumulative_share(enc.level_counts(_rows(spark, data_dir), CATEGORICAL_PREDICTORS))
    return ranked.select("column_name", "level", "n", "rank", F.col("running_n").cast("long").alias("running_n"),
                         "cum_share")


def top_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which levels keep their own indicator: cumulative share within keep_top, or a tenth of rows."""
    decided = enc.top_levels(enc.level_counts(_rows(spark, data_dir), CATEGORICAL_PREDICTORS),
                             columns=CATEGORICAL_PREDICTORS)
    return decided.select("column_name", "level", "n", "kept")


def _encoding(rows: DataFrame):
    return enc.learn_encoding(rows, CATEGORICAL_PREDICTORS)


def lump_rare_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical values with lumped and unseen levels replaced by 000_OTHERS."""
    rows = _rows(spark, data_dir)
    dictionary = enc.learn_dictionary(rows, CATEGORICAL_PREDICTORS)
    return enc.lump_by_dictionary(rows.select("listing_id", *CATEGORICAL_PREDICTORS), dictionary, CATEGORICAL_PREDICTORS)


def level_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoding order of each column's levels after lumping; the last one is the baseline."""
    decided = enc.top_levels(enc.level_counts(_rows(spark, data_dir), CATEGORICAL_PREDICTORS),
                             columns=CATEGORICAL_PREDICTORS)
    return enc.level_index(decided).select("column_name", "level", F.col("n").cast("long").alias("n"),
                                           "position", "baseline")


def level_dictionary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Learn the level dictionary, save it, and return it as loaded back from the saved table."""
    decided = enc.top_levels(enc.level_counts(_rows(spark, data_dir), CATEGORICAL_PREDICTORS),
                             columns=CATEGORICAL_PREDICTORS)
    path = stores.save_levels(enc.level_dictionary(decided), out_dir or scratch_path(spark, "levels"))
    return stores.load_levels(spark, path)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One array of 0/1 indicators per model row, each column's baseline dropped."""
    rows = _rows(spark, data_dir)
    _, encoding = _encoding(rows)
    return enc.one_hot(rows, encoding, keep=("listing_id",))


def one_hot_names(spark: SparkSession, data_dir: str) -> list[str]:
    """Indicator names (column_level) of one_hot_encode, in array order."""
    _, encoding = _encoding(_rows(spark, data_dir))
    return encoding.names()


def encode_with_saved_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators of the model rows under the saved dictionary, not a freshly learned one."""
    encoding = enc.encoding_from_dictionary(table(spark, data_dir, "saved_levels"), CATEGORICAL_PREDICTORS)
    return enc.one_hot(_rows(spark, data_dir), encoding, keep=("listing_id",))


def level_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, gone and shifted levels between today's model rows and the saved dictionary."""
    now = enc.level_counts(_rows(spark, data_dir), CATEGORICAL_PREDICTORS)
    return enc.level_drift(now, table(spark, data_dir, "saved_levels"))


def column_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count, mean, sample sd, min and max of price and the numeric predictors; saved and reloaded."""
    stats = prof.column_stats(_rows(spark, data_dir), PROFILE_COLUMNS)
    path = stores.save_stats(stats, out_dir or scratch_path(spark, "stats"))
    return stores.load_stats(spark, path)


def stats_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift of today's means (in saved sds) and ratio of sds against the saved statistics."""
    now = prof.column_stats(_rows(spark, data_dir), PROFILE_COLUMNS).alias("a")
    saved = table(spark, data_dir, "saved_stats").alias("b")
    joined = now.join(saved, F.col("a.column_name") == F.col("b.column_name"), "full_outer")
    return joined.select(
        F.coalesce("a.column_name", "b.column_name").alias("column_name"),
        F.col("a.n").cast("long").alias("n_now"),
        F.col("b.n").cast("long").alias("n_saved"),
        ((F.col("a.mean") - F.col("b.mean")) / F.col("b.stddev")).alias("mean_shift"),
        (F.col("a.stddev") / F.col("b.stddev")).alias("sd_ratio"),
    )


def standardize_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 numeric predictors as z-scores over the model rows."""
    rows = _rows(spark, data_dir)
    stats = prof.stats_by_name(prof.column_stats(rows, NUMERIC_PREDICTORS))
    return prof.standardize(rows.select("listing_id", *NUMERIC_PREDICTORS), NUMERIC_PREDICTORS, stats)


def standardize_with_saved_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric predictors standardized by statistics saved by an earlier run."""
    stats = prof.stats_by_name(table(spark, data_dir, "saved_stats"))
    rows = _rows(spark, data_dir).select("listing_id", *NUMERIC_PREDICTORS)
    return prof.standardize(rows, NUMERIC_PREDICTORS, stats)


def listing_spec(spark: SparkSession, data_dir: str):
    """Model rows and the design spec (statistics and levels) learned on them."""
    rows = _rows(spark, data_dir)
    spec, _, _ = learn_spec(rows)
    return rows, spec


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """(listing_id, y, x): intercept, standardized numerics, lumped indicators."""
    rows, spec = listing_spec(spark, data_dir)
    return design(rows, spec)


def design_terms(spark: SparkSession, data_dir: str) -> list[str]:
    """The ordered term names of design_matrix."""
    return listing_spec(spark, data_dir)[1].terms


def price_shape_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skewness and non-excess kurtosis of price and of log price."""
    return prof.shape_moments(_rows(spark, data_dir), {"price": "price", "log_price": "y"})


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-row prices in 500 equal-width, right-closed bins."""
    return prof.histogram(_rows(spark, data_dir), "price", bins=500)


def log_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-row log prices in Sturges' number of equal-width bins."""
    return prof.histogram(_rows(spark, data_dir), "y")


def price_distribution_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Shape moments on both scales; the two histogram tables are written beside them."""
    rows = _rows(spark, data_dir).select("price", "y").persist()
    try:
        out = out_dir or scratch_path(spark, "price_report")
        prof.histogram(rows, "price", bins=500).write.mode("errorifexists").parquet(f"{out}/price_histogram")
        prof.histogram(rows, "y").write.mode("errorifexists").parquet(f"{out}/log_price_histogram")
        moments = prof.shape_moments(rows, {"price": "price", "log_price": "y"})
        moments.write.mode("errorifexists").parquet(f"{out}/moments")
    finally:
        rows.unpersist()
    return spark.read.parquet(f"{out}/moments")


def systematic_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard sizes when model rows are numbered and dealt out modulo K = ceil(N / 10000)."""
    sharded, _ = _systematic(_rows(spark, data_dir))
    return sharded.groupBy("shard").agg(F.count(F.lit(1)).alias("n_rows"))


def pilot_bernoulli_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reproducible 1% pilot: model rows whose keyed hash u is below 0.01."""
    rows = _rows(spark, data_dir).select("listing_id", key_uniform(42, "listing_id").alias("u"))
    return rows.filter(F.col("u") < 0.01)


def approx_distinct_vins_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and approximately distinct vins per make (HyperLogLog++, 1% relative sd)."""
    listings = table(spark, data_dir, "listings")
    return listings.groupBy("make_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("vin", rsd=0.01).alias("distinct_vins"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB, over tables as views)

def model_rows_cte(source: str = "listings") -> str:
    """``complete`` and ``model`` CTEs over ``source``, a table name or a parenthesised query."""
    return """
with complete as (
  select listing_id, price, back_legroom, city_fuel_economy, daysonmarket, engine_displacement, front_legroom,
         fuel_tank_volume, height, highway_fuel_economy, horsepower, length, mileage, seller_rating, wheelbase,
         width, year, body_type, engine_cylinders, exterior_color, franchise_dealer, fuel_type, has_accidents,
         interior_color, isCab, make_name, maximum_seating, owner_count, transmission_display, wheel_system
  from {source}
  where price is not null and not isnan(price)
    and back_legroom is not null and not isnan(back_legroom)
    and city_fuel_economy is not null and not isnan(city_fuel_economy)
    and daysonmarket is not null and not isnan(daysonmarket)
    and engine_displacement is not null and not isnan(engine_displacement)
    and front_legroom is not null and not isnan(front_legroom)
    and fuel_tank_volume is not null and not isnan(fuel_tank_volume)
    and height is not null and not isnan(height)
    and highway_fuel_economy is not null and not isnan(highway_fuel_economy)
    and horsepower is not null and not isnan(horsepower)
    and length is not null and not isnan(length)
    and mileage is not null and not isnan(mileage)
    and seller_rating is not null and not isnan(seller_rating)
    and wheelbase is not null and not isnan(wheelbase)
    and width is not null and not isnan(width)
    and year is not null and not isnan(year)
    and body_type is not null and engine_cylinders is not null and exterior_color is not null
    and franchise_dealer is not null and fuel_type is not null and has_accidents is not null
    and interior_color is not null and isCab is not null and make_name is not null
    and maximum_seating is not null and not isnan(maximum_seating)
    and owner_count is not null and not isnan(owner_count)
    and transmission_display is not null and wheel_system is not null
),
model as (select *, ln(price) as y from complete where price > 0)
""".format(source=source)


_MODEL_ROWS_CTE = model_rows_cte()

COMPLETE_MODEL_ROWS_SQL = _MODEL_ROWS_CTE + "select * from complete"

LOG_PRICE_SQL = _MODEL_ROWS_CTE + "select listing_id, price, y from model"


def levels_cte(source: str = "listings") -> str:
    """Model-row CTEs over ``source`` plus ``levels (column_name, level, n)``."""
    return model_rows_cte(source) + """,
levels as (
  select column_name, level, count(*)::bigint as n from (
    select 'body_type' as column_name, body_type as level from model union all
    select 'engine_cylinders', engine_cylinders from model union all
    select 'exterior_color', exterior_color from model union all
    select 'franchise_dealer', franchise_dealer from model union all
    select 'fuel_type', fuel_type from model union all
    select 'has_accidents', has_accidents from model union all
    select 'interior_color', interior_color from model union all
    select 'isCab', isCab from model union all
    select 'make_name', make_name from model union all
    select 'maximum_seating', cast(maximum_seating as varchar) from model union all
    select 'owner_count', cast(owner_count as varchar) from model union all
    select 'transmission_display', transmission_display from model union all
    select 'wheel_system', wheel_system from model
  ) group by all
)
"""


_LEVELS_CTE = levels_cte()

LEVEL_COUNTS_SQL = _LEVELS_CTE + "select column_name, level, n from levels"

LEVEL_CUMULATIVE_SHARE_SQL = _LEVELS_CTE + """
select column_name, level, n,
       cast(row_number() over w as integer) as rank,
       cast(sum(n) over (w rows between unbounded preceding and current row) as bigint) as running_n,
       sum(n) over (w rows between unbounded preceding and current row) / sum(n) over (partition by column_name)
         as cum_share
from levels
window w as (partition by column_name order by n desc, level asc)
"""

_PROFILE_COLS = ("price", *NUMERIC_PREDICTORS)

COLUMN_PROFILE_SQL = _MODEL_ROWS_CTE + " union all ".join(
    f"select '{c}' as column_name, count({c})::bigint as n, avg({c}) as mean, stddev_samp({c}) as stddev, "
    f"min({c})::double as min, max({c})::double as max from model"
    for c in _PROFILE_COLS
)

PRICE_SHAPE_MOMENTS_SQL = _MODEL_ROWS_CTE + """,
m as (select 'price' as scale, price as v from model union all select 'log_price', y from model),
c as (select scale, v - avg(v) over (partition by scale) as d from m)
select scale, count(*)::bigint as n,
       avg(d * d * d) / pow(avg(d * d), 1.5) as skewness,
       avg(d * d * d * d) / pow(avg(d * d), 2) as kurtosis
from c group by scale
"""

PRICE_HISTOGRAM_SQL = _MODEL_ROWS_CTE + """,
r as (select min(price) as lo, max(price) as hi, (max(price) - min(price)) / 500 as w from model),
b as (select least(greatest(cast(ceil((price - lo) / w) as integer), 1), 500) as bin from model, r),
g as (select range::integer as bin from range(1, 501))
select g.bin, lo + (g.bin - 1) * w as lower, lo + g.bin * w as upper, count(b.bin)::bigint as n
from g cross join r left join b on b.bin = g.bin
group by g.bin, lo, w order by g.bin
"""

SYSTEMATIC_SHARDS_SQL = _MODEL_ROWS_CTE + """,
c as (select count(*) as n, cast(ceil(count(*) / 10000.0) as bigint) as k from model)
select range::bigint as shard, cast(ceil((n - range) / k) as bigint) as n_rows
from c, range(0, (select k from c))
"""

PILOT_BERNOULLI_SAMPLE_SQL = _MODEL_ROWS_CTE + """,
h as (select listing_id, ('0x' || substr(md5(concat_ws('|', '42', listing_id)), 1, 8))::bigint / 4294967296.0 as u
      from model)
select listing_id, u from h where u < 0.01
"""

STATS_DRIFT_SQL = _MODEL_ROWS_CTE + """,
now as (""" + " union all ".join(
    f"select '{c}' as column_name, count({c})::bigint as n, avg({c}) as mean, stddev_samp({c}) as stddev from model"
    for c in _PROFILE_COLS) + """)
select coalesce(a.column_name, b.column_name) as column_name, a.n as n_now, b.n as n_saved,
       (a.mean - b.mean) / b.stddev as mean_shift, a.stddev / b.stddev as sd_ratio
from now a full outer join saved_stats b on a.column_name = b.column_name
"""

_DECIDED_CTE = _LEVELS_CTE + """,
ranked as (
  select column_name, level, n,
         cast(row_number() over w as integer) as rank,
         n / sum(n) over (partition by column_name) as share,
         sum(n) over (w rows between unbounded preceding and current row) / sum(n) over (partition by column_name)
           as cum_share,
         case when column_name = 'exterior_color' then 0.3::double else 0.5::double end as keep_top
  from levels
  window w as (partition by column_name order by n desc, level asc)
),
decided as (select *, (cum_share <= keep_top or share >= 0.1) and level is not null as kept from ranked)
"""

TOP_LEVELS_SQL = _DECIDED_CTE + "select column_name, level, n, kept from decided"

LEVEL_INDEX_SQL = _DECIDED_CTE + """,
lumped as (
  select column_name, level, n from decided where kept
  union all
  select column_name, '000_OTHERS', sum(n)::bigint from decided where not kept group by column_name having sum(n) > 0
)
select column_name, level, n,
       cast(row_number() over (partition by column_name order by n desc, level asc) - 1 as integer) as position,
       row_number() over (partition by column_name order by n desc, level asc)
         = count(*) over (partition by column_name) as baseline
from lumped
"""

LUMP_RARE_LEVELS_SQL = _DECIDED_CTE + """,
k as (select column_name, level from decided where kept)
select listing_id,
  coalesce((select level from k where column_name = 'body_type' and level = m.body_type), '000_OTHERS') as body_type,
  coalesce((select level from k where column_name = 'engine_cylinders' and level = m.engine_cylinders), '000_OTHERS')
    as engine_cylinders,
  coalesce((select level from k where column_name = 'exterior_color' and level = m.exterior_color), '000_OTHERS')
    as exterior_color,
  coalesce((select level from k where column_name = 'franchise_dealer' and level = m.franchise_dealer), '000_OTHERS')
    as franchise_dealer,
  coalesce((select level from k where column_name = 'fuel_type' and level = m.fuel_type), '000_OTHERS') as fuel_type,
  coalesce((select level from k where column_name = 'has_accidents' and level = m.has_accidents), '000_OTHERS')
    as has_accidents,
  coalesce((select level from k where column_name = 'interior_color' and level = m.interior_color), '000_OTHERS')
    as interior_color,
  coalesce((select level from k where column_name = 'isCab' and level = m.isCab), '000_OTHERS') as isCab,
  coalesce((select level from k where column_name = 'make_name' and level = m.make_name), '000_OTHERS') as make_name,
  coalesce((select level from k where column_name = 'maximum_seating'
            and level = cast(m.maximum_seating as varchar)), '000_OTHERS') as maximum_seating,
  coalesce((select level from k where column_name = 'owner_count'
            and level = cast(m.owner_count as varchar)), '000_OTHERS') as owner_count,
  coalesce((select level from k where column_name = 'transmission_display'
            and level = m.transmission_display), '000_OTHERS') as transmission_display,
  coalesce((select level from k where column_name = 'wheel_system' and level = m.wheel_system), '000_OTHERS')
    as wheel_system
from model m
"""

_Z_STATS = ", ".join(f"avg({c}) as m_{c}, stddev_samp({c}) as s_{c}" for c in NUMERIC_PREDICTORS)

STANDARDIZE_PREDICTORS_SQL = _MODEL_ROWS_CTE + f", st as (select {_Z_STATS} from model)\nselect listing_id, " + \
    ", ".join(f"({c} - m_{c}) / s_{c} as {c}" for c in NUMERIC_PREDICTORS) + " from model, st"

STANDARDIZE_WITH_SAVED_STATS_SQL = _MODEL_ROWS_CTE + ", st as (select " + ", ".join(
    f"max(mean) filter (where column_name = '{c}') as m_{c}, max(stddev) filter (where column_name = '{c}') as s_{c}"
    for c in NUMERIC_PREDICTORS) + " from saved_stats)\nselect listing_id, " + \
    ", ".join(f"({c} - m_{c}) / s_{c} as {c}" for c in NUMERIC_PREDICTORS) + " from model, st"

FITTED_RESIDUALS_SQL = _MODEL_ROWS_CTE + """,
st as (select avg(year) as my, stddev_samp(year) as sy, avg(mileage) as mm, stddev_samp(mileage) as sm from model),
f as (select listing_id, y, 10.0 + 0.3 * ((year - my) / sy) + (-0.2) * ((mileage - mm) / sm) as fitted from model, st)
select listing_id, y, fitted, y - fitted as residual from f
"""

LOG_PRICE_HISTOGRAM_SQL = _MODEL_ROWS_CTE + """,
r as (select min(y) as lo, max(y) as hi, cast(ceil(log2(count(*)) + 1) as integer) as k from model),
rw as (select lo, k, (hi - lo) / k as w from r),
b as (select least(greatest(cast(ceil((y - lo) / w) as integer), 1), k) as bin from model, rw),
g as (select range::integer as bin from range(1, (select k from rw) + 1))
select g.bin, lo + (g.bin - 1) * w as lower, lo + g.bin * w as upper, count(b.bin)::bigint as n
from g cross join rw left join b on b.bin = g.bin
group by g.bin, lo, w
"""

LEVEL_DRIFT_SQL = _LEVELS_CTE + """,
saved as (select column_name, level, sum(n)::bigint as n_saved from (select distinct column_name, level, n, kept, position
          from saved_levels where level is null or level <> '000_OTHERS') group by all),
j as (select coalesce(a.column_name, b.column_name) as column_name,
             case when a.column_name is not null then a.level else b.level end as level,
             a.n as n_now, b.n_saved
      from levels a full outer join saved b on a.column_name = b.column_name and a.level is not distinct from b.level)
select column_name, level, coalesce(n_now, 0)::bigint as n_now, coalesce(n_saved, 0)::bigint as n_saved,
       coalesce(n_now, 0) / sum(coalesce(n_now, 0)) over (partition by column_name) as share_now,
       coalesce(n_saved, 0) / sum(coalesce(n_saved, 0)) over (partition by column_name) as share_saved,
       case when n_saved is null then 'new' when n_now is null then 'gone' else 'both' end as status
from j
"""
