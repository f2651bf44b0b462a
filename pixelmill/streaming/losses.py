"""Streaming loss report: the per-step rollup kept current while loss lines arrive.

Each micro-batch appends its lines to ``lines/`` (partitioned by run and block of 1,024 steps)
and then recomputes only the blocks it touched, overwriting those partitions of ``report/``
(dynamic partition overwrite). Lines re-logged after a restart replace earlier ones through the
same cleaning as the batch report, and appending a batch twice changes nothing, because exact
repeats count once. A step's row is replaced, never duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelmill.operators.metrics import clean_loss_lines, rollup_losses
from pixelmill.streaming import read_stream, run_available

BLOCK = 1024


def _block(accumulation_steps: int):
    step = F.floor(F.col("micro_step") / F.lit(int(accumulation_steps))) + F.lit(1)
    return F.floor(step / F.lit(BLOCK)).cast("bigint")


def loss_stream(spark: SparkSession, src: str, out: str, checkpoint: str, schema, accumulation_steps: int = 4,
                max_files: int = 1):
    """Keep ``out/report`` equal to the batch report over all lines that have arrived."""
    lines_path = f"{out}/lines"
    report_path = f"{out}/report"
    stream = read_stream(spark, src, schema, max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch.withColumn("block", _block(accumulation_steps))
        lines.write.mode("append").partitionBy("run_id", "block").parquet(lines_path)
        touched = lines.select("run_id", "block").distinct()
        every = spark.read.parquet(lines_path)
        relevant = every.join(F.broadcast(touched), ["run_id", "block"], "left_semi")
        report = rollup_losses(clean_loss_lines(relevant.drop("block")), accumulation_steps)
        report = report.withColumn("block", F.floor(F.col("step") / F.lit(BLOCK)).cast("bigint"))
        report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("run_id", "block").parquet(report_path)

    q = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_available(q)
