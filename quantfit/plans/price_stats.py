"""Price quantiles by segment, dealer and make, and the CSV round trip of the listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfit.operators.model_rows import model_rows
from quantfit.operators.quantiles import approx_quantiles, exact_quantiles
from quantfit.plans.listings import _MODEL_ROWS_CTE
from quantfit.plans.tables import table
from quantfit.schema import LISTINGS_SCHEMA
from quantfit.session import scratch_path
from quantfit.sources.csv import read_typed_csv, write_csv

PERCENTILES = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price percentiles per make in one pass (rank error within 1e-4 n)."""
    rows = model_rows(table(spark, data_dir, "listings"))
    out = approx_quantiles(rows, "price", ["make_name"], PERCENTILES)
    return out.select("make_name", "p", F.col("n").cast("long"), F.col("q").alias("price_q"))


def price_quantiles_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 10%, 50% and 90% prices per make and body type (the intercept-only fit)."""
    rows = model_rows(table(spark, data_dir, "listings"))
    out = exact_quantiles(rows, "price", ["make_name", "body_type"], (0.1, 0.5, 0.9))
    return out.select("make_name", "body_type", "tau", F.col("n").cast("long"), F.col("q").alias("price_q"))


def dealer_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th percentile asking price per dealer over rows with a positive price."""
    listings = table(spark, data_dir, "listings")
    priced = listings.select("sp_id", "price").filter(
        F.col("price").isNotNull() & ~F.isnan("price") & (F.col("price") > 0))
    out = exact_quantiles(priced, "price", ["sp_id"], (0.5, 0.9), long=False)
    return out.select("sp_id", F.col("n").cast("long"), F.col("q0").alias("median_price"),
                      F.col("q1").alias("p90_price"))


def listings_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the listings as a headed CSV folder and read them back by the declared schema."""
    path = write_csv(table(spark, data_dir, "listings"), out_dir or scratch_path(spark, "listings_csv"))
    return read_typed_csv(spark, path, LISTINGS_SCHEMA)


# ---------------------------------------------------------------- reference SQL (DuckDB)

DEALER_PRICE_QUANTILES_SQL = """
with priced as (select sp_id, price from listings where price is not null and not isnan(price) and price > 0),
ranked as (select sp_id, price, row_number() over (partition by sp_id order by price) as rn,
                  count(*) over (partition by sp_id) as n from priced)
select sp_id, any_value(n)::bigint as n,
       min(price) filter (where rn >= ceil(0.5 * n)) as median_price,
       min(price) filter (where rn >= ceil(0.9 * n)) as p90_price
from ranked group by sp_id
"""

PRICE_QUANTILES_BY_SEGMENT_SQL = _MODEL_ROWS_CTE + """,
ranked as (select make_name, body_type, price,
                  row_number() over (partition by make_name, body_type order by price) as rn,
                  count(*) over (partition by make_name, body_type) as n from model),
taus as (select unnest([0.1, 0.5, 0.9]) as tau)
select make_name, body_type, tau::double as tau, any_value(n)::bigint as n,
       min(price) filter (where rn >= ceil(tau * n)) as price_q
from ranked, taus group by make_name, body_type, tau
"""

# Empty strings may come back as nulls; the listing table holds none, so the
# round trip returns the table itself.
LISTINGS_CSV_ROUNDTRIP_SQL = """
select * from listings
"""
