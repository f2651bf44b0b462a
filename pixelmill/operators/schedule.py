"""Noise-schedule lookups: signal and noise scales, SNR, min-SNR weights and timestep pairs.

The schedule (``t``, ``alpha_bar``) and the timestep grids are input tables. Coefficients are
computed on the small schedule table before it is joined; the join is broadcast only after the
table's size has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelmill.functions.rng import randint

MAX_BROADCAST_ROWS = 1_000_000


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows; else leave the join to the planner."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def schedule_coefficients(schedule: DataFrame) -> DataFrame:
    """``t, a = sqrt(alpha_bar), s = sqrt(1 - alpha_bar), snr = alpha_bar / (1 - alpha_bar)``.

    ``alpha_bar`` must lie in ``[0, 1)``; 1 would make the noise scale zero and is an error.
    """
    ab = F.col("alpha_bar").cast("double")
    checked = F.when((ab >= 0) & (ab < 1), ab).otherwise(
        F.raise_error(F.concat(F.lit("alpha_bar must be in [0, 1) at t="), F.col("t").cast("string")))
    )
    base = schedule.select(F.col("t").cast("int").alias("t"), checked.alias("_ab"))
    return base.select(
        "t",
        F.sqrt("_ab").alias("a"),
        F.sqrt(F.lit(1.0) - F.col("_ab")).alias("s"),
        (F.col("_ab") / (F.lit(1.0) - F.col("_ab"))).alias("snr"),
    )


def attach_schedule(df: DataFrame, schedule: DataFrame, t_col: str = "t", prefix: str = "") -> DataFrame:
    """Add ``<prefix>a``, ``<prefix>s`` and ``<prefix>snr`` for timestep column ``t_col``.

    A timestep missing from the schedule fails the job.
    """
    coef = schedule_coefficients(schedule)
    coef = coef.select(
        F.col("t").alias("_pm_t"),
        F.col("a").alias(f"{prefix}a"),
        F.col("s").alias(f"{prefix}s"),
        F.col("snr").alias(f"{prefix}snr"),
    )
    joined = df.join(checked_broadcast(coef), F.col(t_col) == F.col("_pm_t"), "left")
    msg = F.concat(F.lit("timestep not in schedule: "), F.coalesce(F.col(t_col).cast("string"), F.lit("null")))
    # the check wraps the output scales: a filter would let the optimiser turn the outer join inner
    for c in (f"{prefix}a", f"{prefix}s", f"{prefix}snr"):
        joined = joined.withColumn(c, F.when(F.col("_pm_t").isNull(), F.raise_error(msg)).otherwise(F.col(c)))
    return joined.drop("_pm_t")


def min_snr_weights(schedule: DataFrame, gamma: float | None = 5.0, force: bool = False) -> DataFrame:
    """Per timestep: ``snr``, ``weight_epsilon = min(snr, g)/snr``, ``weight_v = min(snr+1, g)/(snr+1)``.

    Without ``gamma`` both weights are 1. A zero SNR is an error unless ``force``, when its weight
    is the limiting value 1.
    """
    coef = schedule_coefficients(schedule)
    snr = F.col("snr")
    if gamma is None:
        w_eps = F.lit(1.0)
        w_v = F.lit(1.0)
    else:
        g = F.lit(float(gamma))
        zero = F.lit(1.0) if force else F.raise_error(F.lit("zero SNR in schedule; pass force=True"))
        w_eps = F.when(snr == 0, zero).otherwise(F.least(snr, g) / snr)
        w_v = F.least(snr + F.lit(1.0), g) / (snr + F.lit(1.0))
    return coef.select("t", "snr", w_eps.cast("double").alias("weight_epsilon"), w_v.cast("double").alias("weight_v"))


def snr_weight(snr_col: str, gamma: float | None, prediction_type: str) -> F.Column:
    """The min-SNR loss weight for one prediction type (``v_prediction`` adds 1 to the SNR)."""
    if gamma is None:
        return F.lit(1.0)
    r = F.col(snr_col) + (F.lit(1.0) if prediction_type == "v_prediction" else F.lit(0.0))
    return F.least(r, F.lit(float(gamma))) / r


def grid_table(grid: DataFrame, role: str) -> DataFrame:
    """One role's rows of a timestep grid ``(role, idx, t)``; repeated rows count once."""
    return grid.filter(F.col("role") == role).select("idx", "t").dropDuplicates(["idx"])


def pair_timesteps(df: DataFrame, grid: DataFrame, seed, epoch: int = 0, id_col: str = "sample_id",
                   salt: str = "pair") -> DataFrame:
    """Draw ``i`` uniform over ``0 .. N div 2 - 1`` (N teacher steps) and attach
    ``t_student = student[i]``, ``t_teacher_1 = teacher[2i]`` and ``t_teacher_2 = teacher[2i+1]``.
    """
    teacher = grid_table(grid, "teacher")
    student = grid_table(grid, "student")
    n_teacher = teacher.count()
    if n_teacher < 2:
        raise ValueError("the teacher grid needs at least two steps")
    half = n_teacher // 2
    out = df.withColumn("i", randint(seed, epoch, salt, half, id_col).cast("int"))
    st = checked_broadcast(student.select(F.col("idx").alias("_i_s"), F.col("t").alias("t_student")))
    t1 = checked_broadcast(teacher.select(F.col("idx").alias("_i_1"), F.col("t").alias("t_teacher_1")))
    t2 = checked_broadcast(teacher.select(F.col("idx").alias("_i_2"), F.col("t").alias("t_teacher_2")))
    out = out.join(st, F.col("i") == F.col("_i_s"), "left")
    out = out.join(t1, F.col("i") * 2 == F.col("_i_1"), "left")
    out = out.join(t2, F.col("i") * 2 + 1 == F.col("_i_2"), "left")
    return out.drop("_i_s", "_i_1", "_i_2")
