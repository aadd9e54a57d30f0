"""Jobs with an exact SQL statement of their result, checked against DuckDB."""

import math
import os

import duckdb
import pytest

from quantfit.plans import exports, listing_fits, listings, price_stats, reports, simulation

CASES = {
    "complete_model_rows": (listings.complete_model_rows, listings.COMPLETE_MODEL_ROWS_SQL),
    "log_price": (listings.log_price, listings.LOG_PRICE_SQL),
    "level_counts": (listings.level_counts, listings.LEVEL_COUNTS_SQL),
    "level_cumulative_share": (listings.level_cumulative_share, listings.LEVEL_CUMULATIVE_SHARE_SQL),
    "column_profile": (listings.column_profile, listings.COLUMN_PROFILE_SQL),
    "price_shape_moments": (listings.price_shape_moments, listings.PRICE_SHAPE_MOMENTS_SQL),
    "price_histogram": (listings.price_histogram, listings.PRICE_HISTOGRAM_SQL),
    "systematic_shards": (listings.systematic_shards, listings.SYSTEMATIC_SHARDS_SQL),
    "pilot_bernoulli_sample": (listings.pilot_bernoulli_sample, listings.PILOT_BERNOULLI_SAMPLE_SQL),
    "stats_drift": (listings.stats_drift, listings.STATS_DRIFT_SQL),
    "dealer_price_quantiles": (price_stats.dealer_price_quantiles, price_stats.DEALER_PRICE_QUANTILES_SQL),
    "rank_by_row_sum": (simulation.rank_by_row_sum, simulation.RANK_BY_ROW_SUM_SQL),
    "block_shards": (simulation.block_shards, simulation.BLOCK_SHARDS_SQL),
    "pilot_fixed_sample": (simulation.pilot_fixed_sample, simulation.PILOT_FIXED_SAMPLE_SQL),
    "silverman_bandwidth": (simulation.silverman_bandwidth, simulation.SILVERMAN_BANDWIDTH_SQL),
    "top_levels": (listings.top_levels, listings.TOP_LEVELS_SQL),
    "level_index": (listings.level_index, listings.LEVEL_INDEX_SQL),
    "lump_rare_levels": (listings.lump_rare_levels, listings.LUMP_RARE_LEVELS_SQL),
    "standardize_predictors": (listings.standardize_predictors, listings.STANDARDIZE_PREDICTORS_SQL),
    "standardize_with_saved_stats": (listings.standardize_with_saved_stats, listings.STANDARDIZE_WITH_SAVED_STATS_SQL),
    "fitted_residuals": (listing_fits.fitted_residuals, listings.FITTED_RESIDUALS_SQL),
    "log_price_histogram": (listings.log_price_histogram, listings.LOG_PRICE_HISTOGRAM_SQL),
    "level_drift": (listings.level_drift, listings.LEVEL_DRIFT_SQL),
    "price_quantiles_by_segment": (price_stats.price_quantiles_by_segment, price_stats.PRICE_QUANTILES_BY_SEGMENT_SQL),
    "summarize_model_runs": (reports.summarize_model_runs, reports.SUMMARIZE_MODEL_RUNS_SQL),
    "split_export_fields": (exports.split_export_fields, exports.SPLIT_EXPORT_FIELDS_SQL),
    "reject_malformed_lines": (exports.reject_malformed_lines, exports.REJECT_MALFORMED_LINES_SQL),
    "archive_line_audit": (exports.archive_line_audit, exports.ARCHIVE_LINE_AUDIT_SQL),
    "keep_listing_fields": (exports.keep_listing_fields, exports.KEEP_LISTING_FIELDS_SQL),
    "lower_case_fields": (exports.lower_case_fields, exports.LOWER_CASE_FIELDS_SQL),
    "strip_units": (exports.strip_units, exports.STRIP_UNITS_SQL),
    "engine_first_token": (exports.engine_first_token, exports.ENGINE_FIRST_TOKEN_SQL),
    "lead_color_word": (exports.lead_color_word, exports.LEAD_COLOR_WORD_SQL),
    "fill_unknown_levels": (exports.fill_unknown_levels, exports.FILL_UNKNOWN_LEVELS_SQL),
    "recode_wheel_system": (exports.recode_wheel_system, exports.RECODE_WHEEL_SYSTEM_SQL),
    "listing_month": (exports.listing_month, exports.LISTING_MONTH_SQL),
    "blank_quoted_phrases": (exports.blank_quoted_phrases, exports.BLANK_QUOTED_PHRASES_SQL),
    "listings_csv_roundtrip": (price_stats.listings_csv_roundtrip, price_stats.LISTINGS_CSV_ROUNDTRIP_SQL),
    "gram_matrix_by_shard": (simulation.gram_matrix_by_shard, simulation.GRAM_MATRIX_BY_SHARD_SQL),
    "clean_exports": (exports.clean_exports, exports.CLEAN_EXPORTS_SQL),
    "level_counts_exports": (exports.level_counts_exports, exports.LEVEL_COUNTS_EXPORTS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    return v


def _norm_row(r):
    return tuple(tuple(v) if isinstance(v, list) else _norm(v) for v in r)


def _rows(records):
    return sorted((_norm_row(r) for r in records), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            con.execute(f"create view {f[:-8]} as select * from read_parquet('{path}/{f}')")
    return path, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    path, con = folder
    job, sql = CASES[name]
    assert _rows(job(spark, path).collect()) == _rows(con.execute(sql).fetchall())
