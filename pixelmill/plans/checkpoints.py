"""Choosing the model to keep: saved checkpoints scored on the same examples."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pixelmill.operators import inference, metrics


def compare_checkpoints(examples: DataFrame, checkpoints: Mapping[int, str], load: Callable[[str], Callable]) -> DataFrame:
    """``(step, rows, loss, rank)``: mean weighted error of each checkpoint, rank 1 for the lowest.

    ``examples`` holds ``noisy, t, target, weight`` and is read once for each checkpoint, so it should be a
    stored table. ``checkpoints`` maps training steps to model files, and ``load(path)`` gives a model that
    takes noisy latents and timesteps; a task holds one at a time. Losses are rounded to 12 decimals, below
    which they depend on the order of summation; equal ones rank by step. Without examples the loss is null.
    """
    scored = []
    for step, path in sorted(checkpoints.items()):
        predicted = inference.predict_noise(examples, partial(load, path), emb_col=None, keep=["target", "weight"])
        scored.append(metrics.score_predictions(predicted, [], weight_col="weight").select(
            F.lit(step).cast("int").alias("step"), "rows", F.round("loss", 12).alias("loss")))
    order = Window.orderBy(F.col("loss").asc_nulls_last(), "step")  # one row per checkpoint
    return reduce(DataFrame.union, scored).withColumn("rank", F.row_number().over(order))
