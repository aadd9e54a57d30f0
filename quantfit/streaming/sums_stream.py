"""Running sufficient sums of the quantile update over a stream of listings.

Each arriving row is encoded on its own with saved statistics and a saved
level dictionary (nothing is learned from the stream), folded into partial
sums per micro-batch with NumPy, and added into Spark's streaming aggregate
state. The state (about p^2 / 2 + 3p keys) is checkpointed, so a restart
resumes without losing or double-counting rows; the complete result is
rewritten after every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfit.operators import sums as S
from quantfit.operators.design import DesignSpec, design
from quantfit.operators.model_rows import model_rows
from quantfit.schema import LISTINGS_SCHEMA


def running_sums(rows: DataFrame, p: int, taus, beta, h) -> DataFrame:
    """n, gram, score per tau and one kernel sum (tau null), as an aggregate over a stream or table."""
    taus = [float(t) for t in taus]
    sums = S.sufficient_sums(rows.select("y", "x"), p, taus, {t: beta for t in taus}, h, path="arrow")
    first = taus[0]
    keep = (F.col("quantity").isin("n", "gram", "score")
            | ((F.col("quantity") == "kernel_sum") & (F.col("tau") == F.lit(first))))
    return sums.filter(keep).select(
        "quantity", F.when(F.col("quantity") == "score", F.col("tau")).alias("tau"), "i", "j", "value")


def start_sums_stream(spark: SparkSession, source: str, spec: DesignSpec, taus, beta, h: float,
                      out_dir: str, checkpoint: str, files_per_batch: int = 1, glob: str | None = None):
    reader = (spark.readStream.schema(LISTINGS_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true"))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    listings = reader.parquet(source)
    rows = design(model_rows(listings), spec, keep=())
    agg = running_sums(rows, spec.p, taus, beta, h)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    return (agg.writeStream.outputMode("complete").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
