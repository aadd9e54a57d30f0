"""Jobs over the raw export lines: splitting, rejecting, field rules and cleaning.

Every job here is one scan of ``export_lines`` and one projection (plus small
grouped counts for the audit); no job shuffles the lines themselves.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quantfit.functions import text as tx
from quantfit.operators.clean import (
    COLOR_FIELDS, FIRST_TOKEN_FIELDS, MEASURE_FIELDS, SQUASH_FIELDS, clean_listing_fields, wheel_system_rule,
)
from quantfit.operators import encode as enc
from quantfit.operators.model_rows import model_rows
from quantfit.operators.sampling import positions
from quantfit.plans.listings import levels_cte
from quantfit.plans.tables import spread, table
from quantfit.schema import CATEGORICAL_PREDICTORS, KEPT_FIELDS, LISTING_COLUMNS, RAW_FIELDS
from quantfit.session import scratch_path, written
from quantfit.sources import exports as ex

log = logging.getLogger(__name__)

#: Export lines to a task, about, where their fields are kept for several passes.
CACHED_LINES = 10_000


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(table(spark, data_dir, "export_lines"))


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.classify_lines(_lines(spark, data_dir))


def _records(spark, data_dir, fields) -> DataFrame:
    return ex.named_fields(ex.records(_classified(spark, data_dir)), fields)


def split_export_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line split into its comma-separated fields, quotes kept."""
    return ex.with_fields(_lines(spark, data_dir)).select(
        "line_id", "archive", "line_no", "n_fields", "fields")


def log_rejects(classified: DataFrame, out_dir: str) -> tuple[DataFrame, dict[str, int]]:
    """Write each rejected line to ``out_dir`` with ``rejects_so_far``, its archive's running count; and count by reason.

    The lines are read once: Spark observes the counts while it writes the rejects,
    and only those are then numbered.
    """
    seen = Observation("rejects")
    counts = [F.count_if(F.col("reason") == reason).alias(reason) for reason in ex.REASONS]
    rejected = written(ex.rejects(classified).observe(seen, *counts), "rejects")
    positions(rejected, ["line_no", "line_id"], by=["archive"], name="rejects_so_far").write.mode("errorifexists").parquet(out_dir)
    return classified.sparkSession.read.parquet(out_dir), dict(seen.get)


def reject_malformed_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Non-header lines that are not records, with the first reason that applies.

    They are also logged under ``out_dir`` with a running count for each archive.
    """
    out = out_dir or scratch_path(spark, "reject-log")
    rejected, counts = log_rejects(_classified(spark, data_dir), out)
    log.info("%d rejected lines, %s; listed in %s", sum(counts.values()), counts, out)
    return rejected.select("line_id", "archive", "line_no", "reason", "n_fields")


def lost_values(lines: DataFrame) -> DataFrame:
    """Per listing column: blank, kept and lost raw values of the records, and the text that is lost most often.

    A value is lost when its field holds text but its clean value is null.
    """
    fields = ex.named_fields(ex.records(ex.classify_lines(lines)), KEPT_FIELDS)
    clean = clean_listing_fields(fields.withColumn("raw", F.struct(*KEPT_FIELDS)), carry=("raw",))
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("raw")[c].alias("text"), F.col(c).isNull().alias("gone"))
                      for c in KEPT_FIELDS])
    state = F.when(tx.strip_white(F.coalesce("text", F.lit(""))) == "", "blank").when(F.col("gone"), "lost").otherwise("kept")
    texts = clean.select(F.inline(pairs)).withColumn("state", state).groupBy(
        "column_name", "state", F.when(F.col("state") == "lost", F.col("text")).alias("text")).agg(F.count("*").alias("n"))
    lost = F.col("state") == "lost"
    commonest = F.min(F.when(lost, F.struct((-F.col("n")).alias("less"), "text")))

    def total(name: str):
        return F.coalesce(F.sum(F.when(F.col("state") == name, F.col("n"))), F.lit(0)).alias(f"n_{name}")

    counted = texts.groupBy("column_name").agg(total("blank"), total("kept"), total("lost"), F.count_if(lost).alias("n_lost_texts"),
                                               commonest.alias("most"))
    return counted.select("column_name", "n_blank", "n_kept", "n_lost", "n_lost_texts", F.col("most.text").alias("commonest"),
                          F.coalesce(-F.col("most.less"), F.lit(0)).alias("n_commonest"))


def lost_in_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """What cleaning throws away: per column, how many raw values with text come out as null, and which text most often."""
    return lost_values(_lines(spark, data_dir))


def archive_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive: lines, records, rejects by reason, repeated records, arrival span."""
    return ex.archive_audit(_classified(spark, data_dir))


def keep_listing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 48 kept raw fields of every record, text unchanged."""
    return _records(spark, data_dir, KEPT_FIELDS)


def strip_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight measure fields as numbers: '35.1 in' gives 35.1, '--' gives null."""
    raw = _records(spark, data_dir, MEASURE_FIELDS)
    return raw.select("line_id", *[tx.to_double(tx.strip_unit(F.col(c))).alias(c) for c in MEASURE_FIELDS])


def engine_first_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engine fields cut to their first word, case kept."""
    raw = _records(spark, data_dir, FIRST_TOKEN_FIELDS)
    return raw.select("line_id", *[tx.first_token(F.col(c)).alias(c) for c in FIRST_TOKEN_FIELDS])


def lead_color_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour fields cut to their leading word, quotes removed."""
    raw = _records(spark, data_dir, COLOR_FIELDS)
    return raw.select("line_id", *[tx.lead_word(F.col(c)).alias(c) for c in COLOR_FIELDS])


def fill_unknown_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical fields with spaces squashed and empties marked 'unknown'."""
    raw = _records(spark, data_dir, (*SQUASH_FIELDS, "owner_count"))
    return raw.select("line_id", *[tx.fill_unknown(F.col(c)).alias(c) for c in SQUASH_FIELDS],
                      tx.fill_unknown(F.col("owner_count"), squash=False).alias("owner_count"))


def recode_wheel_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean drive-train code next to the raw field."""
    raw = _records(spark, data_dir, ("wheel_system",))
    return raw.select("line_id", F.col("wheel_system").alias("raw"),
                      wheel_system_rule(F.col("wheel_system")).alias("wheel_system"))


def listing_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing date's month as text and as a number."""
    raw = _records(spark, data_dir, ("listed_date",))
    month = tx.month_part(F.col("listed_date"))
    return raw.select("line_id", month.alias("month_text"), tx.to_double(month).alias("listed_date"))


def blank_quoted_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quoted descriptions, option lists and power/torque phrases deleted."""
    raw = _records(spark, data_dir, ("description", "major_options", "power", "torque"))
    return raw.select(
        "line_id",
        tx.blank_pattern(F.col("description"), tx.QUOTED_TEXT).alias("description"),
        tx.blank_pattern(F.col("major_options"), tx.QUOTED_OPTION_LIST).alias("major_options"),
        tx.blank_pattern(F.col("power"), tx.QUOTED_POWER).alias("power"),
        tx.blank_pattern(F.col("torque"), tx.QUOTED_TORQUE).alias("torque"),
    )


def lower_case_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 48 kept fields of every record, lower-cased by Unicode rules."""
    raw = _records(spark, data_dir, KEPT_FIELDS)
    return raw.select("line_id", *[F.lower(F.col(c)).alias(c) for c in KEPT_FIELDS])


def clean_lines(lines: DataFrame):
    """(clean rows, rejects) of a DataFrame of export lines."""
    classified = ex.classify_lines(lines)
    rec = ex.named_fields(ex.records(classified), KEPT_FIELDS)
    return clean_listing_fields(rec), ex.rejects(classified)


def write_clean_exports(lines: DataFrame, out_dir: str) -> dict:
    """Write the clean table and the rejects under ``out_dir``; returns paths and counts.

    Lines are split once; what the later passes read of them is kept, in parts of about ``CACHED_LINES``.
    """
    classified = ex.outcomes(ex.classify_lines(spread(lines, CACHED_LINES))).persist()
    try:
        rec = ex.named_fields(ex.records(classified), KEPT_FIELDS)
        clean_path, reject_path = f"{out_dir}/listings", f"{out_dir}/rejects"
        clean_listing_fields(rec).write.mode("errorifexists").parquet(clean_path)
        ex.rejects(classified).write.mode("errorifexists").parquet(reject_path)
        counts = dict(classified.filter(~F.col("is_header")).groupBy(
            F.when(F.col("reason").isNull(), "records").otherwise(F.col("reason")).alias("k")).count().collect())
    finally:
        classified.unpersist()
    n_rejects = sum(v for k, v in counts.items() if k != "records")
    log.info("clean_exports: %d records, %d rejects %s", counts.get("records", 0), n_rejects, counts)
    return {"listings": clean_path, "rejects": reject_path, "records": counts.get("records", 0),
            "rejects_n": n_rejects, "reasons": counts}


def clean_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean all export lines into the 48-column listing table; rejects are written beside it."""
    out = out_dir or scratch_path(spark, "clean_exports")
    result = write_clean_exports(table(spark, data_dir, "export_lines"), out)
    return spark.read.parquet(result["listings"])


def level_counts_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Levels of the categorical predictors on cleaned export rows beside the listing table.

    Both sides are the model rows (complete model columns, positive price) of
    their table, so a level whose share moved shows that a new export batch
    differs from the rows the saved fits were learned on. The clean table is
    written once and read back, so the complete-case filter runs on stored
    columns instead of being pushed into (and repeating) the cleaning rules.
    """
    cleaned = write_clean_exports(table(spark, data_dir, "export_lines"), out_dir or scratch_path(spark, "clean_exports"))
    exported = enc.level_counts(model_rows(spark.read.parquet(cleaned["listings"])), CATEGORICAL_PREDICTORS)
    listed = enc.level_counts(model_rows(table(spark, data_dir, "listings")), CATEGORICAL_PREDICTORS)
    return enc.level_share_shift(exported, listed, "exports", "listings")


# ---------------------------------------------------------------- reference SQL (DuckDB, export_lines as a view)

_POS = {name: i + 1 for i, name in enumerate(RAW_FIELDS)}
_SPLIT = "regexp_extract_all({s} || ',', '((?:[^,\"]|\"[^\"]*\")*),', 1)"

_LINES_CTE = f"""
with l as (
  select line_id, archive, line_no, received_at, regexp_replace(line, '^\\s+|\\s+$', '', 'g') as text
  from export_lines
),
q as (select *, length(text) - length(replace(text, '"', '')) as quotes from l),
f as (
  select *, case when quotes % 2 = 1
    then list_concat([substr({_SPLIT.format(s="'\"' || text")}[1], 2)], {_SPLIT.format(s="'\"' || text")}[2:])
    else {_SPLIT.format(s="text")} end as fields
  from q
),
c as (
  select *, cast(len(fields) as integer) as n_fields,
         case when line_no = 1 then null when text = '' then 'blank' when quotes % 2 = 1 then 'odd_quotes'
              when len(fields) <> 66 then 'field_count' end as reason
  from f
),
rec as (select * from c where line_no <> 1 and reason is null)
"""


def _field(name: str) -> str:
    return f"fields[{_POS[name]}]"


def _num(expr: str) -> str:
    return (f"case when regexp_full_match({expr}, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*') "
            f"then try_cast(trim({expr}) as double) end")


def _first(expr: str) -> str:
    return f"regexp_extract({expr}, '\\S+', 0)"


SPLIT_EXPORT_FIELDS_SQL = _LINES_CTE + "select line_id, archive, line_no, n_fields, fields from c"

REJECT_MALFORMED_LINES_SQL = _LINES_CTE + """
select line_id, archive, line_no, reason, n_fields from c where line_no <> 1 and reason is not null
"""

ARCHIVE_LINE_AUDIT_SQL = _LINES_CTE + """
select archive, count(*)::bigint as lines,
       count(*) filter (where line_no <> 1 and reason is null)::bigint as records,
       count(*) filter (where reason = 'blank')::bigint as blank,
       count(*) filter (where reason = 'odd_quotes')::bigint as odd_quotes,
       count(*) filter (where reason = 'field_count')::bigint as field_count,
       (count(*) filter (where line_no <> 1 and reason is null)
        - count(distinct case when line_no <> 1 and reason is null then text end))::bigint as repeated_records,
       min(received_at) as first_received_at, max(received_at) as last_received_at
from c group by archive
"""

KEEP_LISTING_FIELDS_SQL = _LINES_CTE + "select line_id, " + ", ".join(
    f"{_field(n)} as {n}" for n in KEPT_FIELDS) + " from rec"

LOWER_CASE_FIELDS_SQL = _LINES_CTE + "select line_id, " + ", ".join(
    f"lower({_field(n)}) as {n}" for n in KEPT_FIELDS) + " from rec"

STRIP_UNITS_SQL = _LINES_CTE + "select line_id, " + ", ".join(
    f"{_num('replace(' + _first(_field(n)) + ', ' + repr('--') + ', ' + repr('') + ')')} as {n}"
    for n in MEASURE_FIELDS) + " from rec"

ENGINE_FIRST_TOKEN_SQL = _LINES_CTE + "select line_id, " + ", ".join(
    f"nullif({_first(_field(n))}, '') as {n}" for n in FIRST_TOKEN_FIELDS) + " from rec"

LEAD_COLOR_WORD_SQL = _LINES_CTE + "select line_id, " + ", ".join(
    f"replace(regexp_extract({_field(n)}, '^[^, ;]*', 0), '\"', '') as {n}" for n in COLOR_FIELDS) + " from rec"

FILL_UNKNOWN_LEVELS_SQL = _LINES_CTE + "select line_id, " + ", ".join(
    f"coalesce(nullif(replace({_field(n)}, ' ', ''), ''), 'unknown') as {n}" for n in SQUASH_FIELDS) + \
    f", coalesce(nullif({_field('owner_count')}, ''), 'unknown') as owner_count from rec"

RECODE_WHEEL_SYSTEM_SQL = _LINES_CTE + f"""
select line_id, {_field('wheel_system')} as raw,
       lower(coalesce(nullif(replace(replace({_field('wheel_system')}, '4WD', 'AWD'), ' ', ''), ''), 'unknown'))
         as wheel_system
from rec
"""

LISTING_MONTH_SQL = _LINES_CTE + f"""
, m as (select line_id, case when contains({_field('listed_date')}, '-')
                        then split_part({_field('listed_date')}, '-', 2) end as month_text from rec)
select line_id, month_text, {_num('month_text')} as listed_date from m
"""

BLANK_QUOTED_PHRASES_SQL = _LINES_CTE + f"""
select line_id,
       regexp_replace({_field('description')}, '"[^"]*"', '', 'g') as description,
       regexp_replace({_field('major_options')}, '"\\[''.*\\]"', '', 'g') as major_options,
       regexp_replace({_field('power')}, '"\\d+ hp @.*?RPM"', '', 'g') as power,
       regexp_replace({_field('torque')}, '"\\d+ lb-ft @.*?RPM"', '', 'g') as torque
from rec
"""


def _rule_sql(name: str, raw: str) -> str:
    if name in MEASURE_FIELDS:
        return f"replace({_first(raw)}, '--', '')"
    if name in FIRST_TOKEN_FIELDS:
        return f"nullif({_first(raw)}, '')"
    if name in COLOR_FIELDS:
        return f"replace(regexp_extract({raw}, '^[^, ;]*', 0), '\"', '')"
    if name in SQUASH_FIELDS:
        return f"coalesce(nullif(replace({raw}, ' ', ''), ''), 'unknown')"
    if name == "owner_count":
        return f"coalesce(nullif({raw}, ''), 'unknown')"
    if name == "wheel_system":
        return f"lower(coalesce(nullif(replace(replace({raw}, '4WD', 'AWD'), ' ', ''), ''), 'unknown'))"
    if name == "listed_date":
        return f"case when contains({raw}, '-') then split_part({raw}, '-', 2) end"
    if name == "major_options":
        return f"regexp_replace({raw}, '\"\\[''.*\\]\"', '', 'g')"
    if name == "power":
        return f"regexp_replace({raw}, '\"\\d+ hp @.*?RPM\"', '', 'g')"
    if name == "torque":
        return f"regexp_replace({raw}, '\"\\d+ lb-ft @.*?RPM\"', '', 'g')"
    return raw


def _unquote_sql(v: str) -> str:
    return (f"case when length({v}) >= 2 and starts_with({v}, '\"') and ends_with({v}, '\"') "
            f"then replace(substr({v}, 2, length({v}) - 2), '\"\"', '\"') else {v} end")


def _clean_sql(name: str, kind: str) -> str:
    lowered = f"lower({_rule_sql(name, _field(name))})"
    if kind == "double":
        return f"{_num(lowered)} as {name}"
    return f"nullif({_unquote_sql(lowered)}, '') as {name}"


CLEAN_EXPORTS_SQL = _LINES_CTE + "select " + ", ".join(
    _clean_sql(name, kind) for name, kind in LISTING_COLUMNS) + " from rec"

LEVEL_COUNTS_EXPORTS_SQL = f"""
with e as ({levels_cte("(" + CLEAN_EXPORTS_SQL + ") as exported")} select * from levels),
l as ({levels_cte()} select * from levels),
b as (
  select coalesce(e.column_name, l.column_name) as column_name,
         case when e.column_name is not null then e.level else l.level end as level,
         coalesce(e.n, 0)::bigint as n_exports, coalesce(l.n, 0)::bigint as n_listings
  from e full join l on e.column_name = l.column_name and e.level is not distinct from l.level
)
select column_name, level, n_exports, n_listings,
       n_exports / sum(n_exports) over (partition by column_name) as share_exports,
       n_listings / sum(n_listings) over (partition by column_name) as share_listings,
       n_exports / sum(n_exports) over (partition by column_name)
         - n_listings / sum(n_listings) over (partition by column_name) as share_diff
from b
"""

# Reading the archives back must give the lines exactly as exported.
EXPORT_ARCHIVE_LINES_SQL = "select archive, line_no, line from export_lines"
