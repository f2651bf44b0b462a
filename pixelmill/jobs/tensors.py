"""Noise-schedule, training-example and loss jobs over latents, the schedule and the loss log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixelmill.operators import examples, metrics, schedule
from pixelmill.plans import examples as plans
from pixelmill.session import scratch_path, table

SEED = 42
GAMMA = 5.0
ACC = 4

ATTACH_NOISE_SCHEDULE_SQL = """
SELECT t, sqrt(alpha_bar) AS a, sqrt(1 - alpha_bar) AS s, alpha_bar / (1 - alpha_bar) AS snr
FROM noise_schedule
"""

MIN_SNR_WEIGHTS_SQL = f"""
SELECT t, snr, least(snr, {GAMMA}) / snr AS weight_epsilon, least(snr + 1, {GAMMA}) / (snr + 1) AS weight_v
FROM (SELECT t, alpha_bar / (1 - alpha_bar) AS snr FROM noise_schedule)
"""

PAIR_DISTILL_TIMESTEPS_SQL = f"""
WITH g AS (SELECT DISTINCT role, idx, t FROM timestep_grid),
     n AS (SELECT count(*) // 2 AS half FROM g WHERE role = 'teacher'),
     l AS (SELECT sample_id,
                  (('0x' || substr(md5('{SEED}|0|pair|' || sample_id), 1, 12))::BIGINT % (SELECT half FROM n))::INT AS i
           FROM latents)
SELECT l.sample_id, l.i, s.t AS t_student, a.t AS t_teacher_1, b.t AS t_teacher_2
FROM l LEFT JOIN g s ON s.role = 'student' AND s.idx = l.i
       LEFT JOIN g a ON a.role = 'teacher' AND a.idx = 2 * l.i
       LEFT JOIN g b ON b.role = 'teacher' AND b.idx = 2 * l.i + 1
"""

LOSS_REPORT_SQL = f"""
WITH c AS (
  SELECT run_id, rank, micro_step,
         max({{'t': logged_at, 'd': loss_diffusion, 'k': loss_distillation}}) AS m
  FROM loss_log GROUP BY run_id, rank, micro_step),
 pm AS (SELECT run_id, micro_step, avg(m.d) AS d, avg(m.k) AS k, count(*) AS n FROM c GROUP BY run_id, micro_step),
 ps AS (SELECT run_id, micro_step // {ACC} + 1 AS step, sum(d) / {ACC}.0 AS loss_diffusion,
               sum(k) / {ACC}.0 AS loss_distillation, sum(n)::BIGINT AS lines, count(*) AS nm
        FROM pm GROUP BY run_id, micro_step // {ACC} + 1)
SELECT run_id, step, loss_diffusion, loss_distillation, loss_diffusion + loss_distillation AS loss_total, lines
FROM ps WHERE nm = {ACC}
"""


def attach_noise_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal scale, noise scale and SNR per schedule timestep."""
    return schedule.schedule_coefficients(table(spark, data_dir, "noise_schedule"))


def min_snr_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-SNR loss weights (gamma 5) per timestep for both prediction types."""
    return schedule.min_snr_weights(table(spark, data_dir, "noise_schedule"), GAMMA)


def pair_distill_timesteps(spark: SparkSession, data_dir: str) -> DataFrame:
    """A student step per latent with its timestep and the two matching teacher timesteps."""
    lat = table(spark, data_dir, "latents").select("sample_id")
    out = schedule.pair_timesteps(lat, table(spark, data_dir, "timestep_grid"), SEED)
    return out.select("sample_id", "i", "t_student", "t_teacher_1", "t_teacher_2")


def draw_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """A uniform timestep and standard normal noise of the latent's shape per latent."""
    lat = table(spark, data_dir, "latents").select("sample_id", "latent")
    return examples.draw_noise(lat, SEED).select("sample_id", "t", "noise")


def fine_tune_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed v-prediction examples with min-SNR weights; writes the examples and the quarantine."""
    lat = table(spark, data_dir, "latents").select("sample_id", "bucket", "latent")
    good, bad = plans.fine_tune_examples(lat, table(spark, data_dir, "noise_schedule"), SEED, "v_prediction", GAMMA)
    out = scratch_path(spark, "fine-tune-examples")
    good.write.parquet(f"{out}/examples")
    bad.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/examples")


def loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run and optimiser step: rank-averaged, step-summed losses over 4 micro-steps."""
    clean = metrics.clean_loss_lines(table(spark, data_dir, "loss_log"))
    return metrics.rollup_losses(clean, ACC)
