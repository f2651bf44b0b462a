"""Fixed training examples from latents: fine-tuning inputs and step-distillation targets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelmill.functions import tensors as T
from pixelmill.operators import batching, examples, schedule as sched

QUARANTINE_REASON = "non_finite_latent"


def split_finite(latents: DataFrame, latent_col: str = "latent") -> tuple[DataFrame, DataFrame]:
    """Latents whose values are all finite, and the others with a reason."""
    ok = T.all_finite(F.col(latent_col)["values"])
    flagged = latents.withColumn("_pm_ok", F.coalesce(ok, F.lit(False)))
    good = flagged.filter("_pm_ok").drop("_pm_ok")
    bad = flagged.filter(~F.col("_pm_ok")).drop("_pm_ok").withColumn("reason", F.lit(QUARANTINE_REASON))
    return good, bad


def fine_tune_examples(latents: DataFrame, schedule: DataFrame, seed, prediction_type: str = "v_prediction",
                       snr_gamma: float | None = 5.0, num_timesteps: int = 1000, noise_offset: float = 0.0,
                       epoch: int = 0, keep: Sequence[str] = ("sample_id",)) -> tuple[DataFrame, DataFrame]:
    """``(examples, quarantine)``: per finite latent a timestep, noise, noisy input, target and
    min-SNR weight, after the columns ``keep``; latents with NaN or infinite values go to the quarantine.
    """
    good, bad = split_finite(latents)
    noised = examples.draw_noise(good, seed, num_timesteps, noise_offset, epoch)
    made = examples.noise_latents(noised, schedule, prediction_type)
    out = made.withColumn("weight", sched.snr_weight("snr", snr_gamma, prediction_type).cast("double"))
    return out.select(*keep, "t", "noise", "noisy", "target", "weight"), bad


def distillation_examples(latents: DataFrame, schedule: DataFrame, grid: DataFrame, teacher, seed,
                          batch_size: int = 32, guide_prob: float = 0.2, rescale: float = 0.7, epoch: int = 0) -> DataFrame:
    """Step-distillation examples: batches of latents by id order, a student/teacher timestep pair and noise
    per row, and the two-step teacher target.

    Rows of guided batches have a ``scale`` and an unconditional twin, whose own timesteps and noise are in the
    ``uncond_`` columns. Their target comes from both teacher predictions, combined with the scale; the twin
    has no target of its own.
    """
    good, _ = split_finite(latents)
    pos = batching.number_within(good, [], "sample_id", out="_pm_pos")
    batched = pos.withColumn("batch", F.floor(F.col("_pm_pos") / F.lit(int(batch_size))).cast("bigint")).drop("_pm_pos")
    rows = batched.withColumn("scale", batching.draw_guidance(seed, guide_prob, "batch", epoch))
    plain = examples.distillation_targets(_drawn(rows.filter("scale is null"), "cond", grid, seed, epoch), schedule, teacher)
    twins = _drawn(rows.filter("scale is not null"), "uncond", grid, seed, epoch)
    twins = twins.withColumnsRenamed({c: f"uncond_{c}" for c in DRAWN})
    guided = examples.guided_distillation_targets(_drawn(twins, "cond", grid, seed, epoch), schedule, teacher, rescale=rescale)
    return plain.unionByName(guided, allowMissingColumns=True)


DRAWN = ("i", "t_student", "t_teacher_1", "t_teacher_2", "noise")


def _drawn(df: DataFrame, role: str, grid: DataFrame, seed, epoch: int) -> DataFrame:
    """Add the columns ``DRAWN``, which depend on the row and its role."""
    keyed = df.withColumn("_pm_key", F.concat_ws("|", F.col("sample_id").cast("string"), F.lit(role)))
    paired = sched.pair_timesteps(keyed, grid, seed, epoch, id_col="_pm_key")
    return examples.draw_noise(paired, seed, epoch=epoch, id_col="_pm_key", t_col="_pm_t").drop("_pm_key", "_pm_t")
