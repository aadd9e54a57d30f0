"""Clean export lines continuously as files of lines arrive.

The stream reads a folder of Parquet files of export lines; each micro-batch
is cleaned exactly as the batch job cleans (a line never depends on other
lines, so late or old lines need no watermark and nothing is dropped). Each
batch writes its clean rows and its rejects under ``batch=<id>`` with
overwrite, so a batch replayed after a restart replaces its own output: the
checkpoint plus idempotent batch folders give exactly-once results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quantfit.operators.clean import clean_listing_fields
from quantfit.plans.exports import CACHED_LINES
from quantfit.plans.tables import spread
from quantfit.schema import EXPORT_LINES_SCHEMA, KEPT_FIELDS
from quantfit.sources import exports as ex


def start_clean_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                       files_per_batch: int = 1, available_now: bool = True, glob: str | None = None):
    """Start the cleaning stream; returns the ``StreamingQuery``."""
    reader = (spark.readStream.schema(EXPORT_LINES_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true"))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    lines = reader.parquet(source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = ex.outcomes(ex.classify_lines(spread(batch, CACHED_LINES))).persist()
        try:
            rec = ex.named_fields(ex.records(classified), KEPT_FIELDS)
            clean_listing_fields(rec).write.mode("overwrite").parquet(f"{out_dir}/listings/batch={batch_id}")
            ex.rejects(classified).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        finally:
            classified.unpersist()

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_clean_output(spark: SparkSession, out_dir: str, table: str = "listings") -> DataFrame:
    """The stream's output table (``listings`` or ``quarantine``) without the batch column."""
    return spark.read.parquet(f"{out_dir}/{table}").drop("batch")
