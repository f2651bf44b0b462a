"""Losses: weighted per-sample mean squared error and per-step loss rollups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelmill.functions import tensors as T


def sample_mse(pred_col: str, target_col: str):
    """Mean over elements of ``(prediction - target)^2`` for one sample."""
    sq = F.zip_with(T.values(pred_col), T.values(target_col), lambda p, t: (p - t) * (p - t))
    return T.total(sq) / F.size(sq).cast("double")


def score_predictions(df: DataFrame, by: Sequence[str], pred_col: str = "prediction", target_col: str = "target",
                      weight_col: str | None = None, out: str = "loss") -> DataFrame:
    """Per group: the mean of per-sample errors (times an optional weight) and the row count.

    Divides by the row count, not by the weight sum. The mean is a two-phase (partial, then
    final) hash aggregate, so a large group never lands whole in one task.
    """
    err = sample_mse(pred_col, target_col)
    if weight_col:
        err = err * F.col(weight_col).cast("double")
    per = df.withColumn("_pm_err", err)
    return per.groupBy(*by).agg(F.avg("_pm_err").alias(out), F.count(F.lit(1)).alias("rows"))


def clean_loss_lines(lines: DataFrame, key: Sequence[str] = ("run_id", "rank", "micro_step"),
                     time_col: str = "logged_at", value_cols: Sequence[str] = ("loss_diffusion", "loss_distillation")
                     ) -> DataFrame:
    """One line per ``key``: the one logged last (re-logged lines after a restart replace earlier
    ones; exact repeats collapse). A grouped ``max`` over ``(logged_at, values...)`` with map-side
    partial aggregation.
    """
    packed = F.struct(F.col(time_col).alias("t"), *[F.col(c).alias(c) for c in value_cols])
    latest = lines.groupBy(*key).agg(F.max(packed).alias("_pm_last"))
    return latest.select(*key, F.col(f"_pm_last.t").alias(time_col), *[F.col(f"_pm_last.{c}").alias(c) for c in value_cols])


def rollup_losses(clean: DataFrame, accumulation_steps: int, run_col: str = "run_id") -> DataFrame:
    """Per ``(run, step)``: average each loss over the ranks present at each micro-step, sum over the
    step's micro-steps and divide by ``accumulation_steps``. Only complete steps (every micro-step
    present) are kept; ``lines`` counts the cleaned lines used. ``loss_total`` is the sum of both
    parts, null when the distillation part is null.
    """
    acc = int(accumulation_steps)
    per_micro = clean.groupBy(run_col, "micro_step").agg(
        F.avg("loss_diffusion").alias("d"), F.avg("loss_distillation").alias("k"), F.count(F.lit(1)).alias("n")
    )
    stepped = per_micro.withColumn("step", (F.floor(F.col("micro_step") / F.lit(acc)) + F.lit(1)).cast("bigint"))
    per_step = stepped.groupBy(run_col, "step").agg(
        (F.sum("d") / F.lit(float(acc))).alias("loss_diffusion"),
        (F.sum("k") / F.lit(float(acc))).alias("loss_distillation"),
        F.sum("n").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("_pm_micro"),
    )
    full = per_step.filter(F.col("_pm_micro") == acc)
    return full.select(
        run_col, "step", "loss_diffusion", "loss_distillation",
        (F.col("loss_diffusion") + F.col("loss_distillation")).alias("loss_total"), "lines",
    )
