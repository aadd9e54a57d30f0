"""Raw dealer exports: splitting lines into fields and setting malformed lines aside.

A line is split on the commas that have an even number of double quotes after
them. For a line with an even quote count that is the usual "comma outside
quotes" rule; for an odd count the parity flips, which we get by putting one
quote in front, splitting as usual and taking that quote off the first field.
The split is one possessive regular expression, so fields of tens of thousands
of characters split without deep backtracking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantfit.functions.text import quote_count, strip_white
from quantfit.schema import RAW_FIELDS

# One field followed by its comma; quoted spans may hold commas.
_FIELD_THEN_COMMA = r'((?:[^,"]++|"[^"]*+")*+),'

RECORD_WIDTH = len(RAW_FIELDS)
#: Why a line is no record; the first that applies counts.
REASONS = ("blank", "odd_quotes", "field_count")


def split_fields(line: Column) -> Column:
    """Array of the comma-separated fields of an (already stripped) line, quotes kept."""
    odd = (quote_count(line) % 2) == 1
    padded = F.when(odd, F.concat(F.lit('"'), line)).otherwise(line)
    parts = F.regexp_extract_all(F.concat(padded, F.lit(",")), F.lit(_FIELD_THEN_COMMA), 1)
    first = F.get(parts, 0)
    fixed_first = F.when(odd, F.substring(first, 2, 1 << 30)).otherwise(first)
    return F.when(
        odd, F.concat(F.array(fixed_first), F.slice(parts, 2, F.size(parts)))
    ).otherwise(parts)


def with_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``text`` (stripped line), ``fields`` and ``n_fields`` to export lines."""
    text = strip_white(F.col(line_col))
    return (
        lines.withColumn("text", text)
        .withColumn("fields", split_fields(F.col("text")))
        .withColumn("n_fields", F.size("fields").cast("int"))
    )


def line_reason(text: Column, n_fields: Column, width: int = RECORD_WIDTH) -> Column:
    """Why a non-header line is not a record, or null when it is one."""
    return (
        F.when(text == "", F.lit("blank"))
        .when((quote_count(text) % 2) == 1, F.lit("odd_quotes"))
        .when(n_fields != width, F.lit("field_count"))
    )


def classify_lines(lines: DataFrame, width: int = RECORD_WIDTH) -> DataFrame:
    """Export lines with fields, a header flag and the reject ``reason`` (null for records)."""
    df = with_fields(lines)
    return df.withColumn("is_header", F.col("line_no") == 1).withColumn(
        "reason", F.when(~F.col("is_header"), line_reason(F.col("text"), F.col("n_fields"), width))
    )


def outcomes(classified: DataFrame) -> DataFrame:
    """What ``records`` and ``rejects`` need of each line, without its text: small enough to keep for several passes."""
    is_record = ~F.col("is_header") & F.col("reason").isNull()
    return classified.select("line_id", "archive", "line_no", "n_fields", "is_header", "reason",
                             F.when(is_record, F.col("fields")).alias("fields"))


def records(classified: DataFrame) -> DataFrame:
    """Non-header lines that split into a full record."""
    return classified.filter(~F.col("is_header") & F.col("reason").isNull())


def rejects(classified: DataFrame) -> DataFrame:
    """Non-header lines that are not records, with their reason and field count."""
    return classified.filter(~F.col("is_header") & F.col("reason").isNotNull()).select(
        "line_id", "archive", "line_no", "reason", "n_fields"
    )


def named_fields(record_rows: DataFrame, keep: tuple[str, ...] | list[str], names=RAW_FIELDS,
                 carry=("line_id",)) -> DataFrame:
    """Select raw fields by header name, in the order of ``keep``, after ``carry``; text is left unchanged."""
    pos = {name: i for i, name in enumerate(names)}
    return record_rows.select(
        *carry, *[F.get(F.col("fields"), pos[name]).alias(name) for name in keep]
    )


def archive_audit(classified: DataFrame) -> DataFrame:
    """Per archive: line, record and reject counts, repeated records and arrival span.

    One grouped pass for the counts and one for distinct record texts; both
    aggregate partially before the shuffle, so a very large archive is split
    across tasks instead of landing whole in one.
    """
    rec = ~F.col("is_header") & F.col("reason").isNull()
    counts = classified.groupBy("archive").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(rec.cast("long")).alias("records"),
        F.sum((F.col("reason") == "blank").cast("long")).alias("blank"),
        F.sum((F.col("reason") == "odd_quotes").cast("long")).alias("odd_quotes"),
        F.sum((F.col("reason") == "field_count").cast("long")).alias("field_count"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    distinct_texts = (
        classified.filter(rec).select("archive", F.sha2("text", 256).alias("digest")).distinct().groupBy("archive")
        .agg(F.count(F.lit(1)).alias("distinct_records"))
    )
    return (
        counts.join(distinct_texts, "archive", "left")
        .select(
            "archive",
            "lines",
            F.coalesce("records", F.lit(0)).cast("long").alias("records"),
            F.coalesce("blank", F.lit(0)).cast("long").alias("blank"),
            F.coalesce("odd_quotes", F.lit(0)).cast("long").alias("odd_quotes"),
            F.coalesce("field_count", F.lit(0)).cast("long").alias("field_count"),
            (F.coalesce("records", F.lit(0)) - F.coalesce("distinct_records", F.lit(0)))
            .cast("long").alias("repeated_records"),
            "first_received_at",
            "last_received_at",
        )
    )
