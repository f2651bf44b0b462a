"""Full denoising loops, to see how far a faster sampler's results are from those of a slower one."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelmill.functions import tensors as T
from pixelmill.operators import inference
from pixelmill.operators.schedule import attach_schedule, grid_table

#: A sampler's steps travel with the code of its tasks, so their number is checked.
MOST_STEPS = 10_000


def sampler(grid: DataFrame, role: str, schedule: DataFrame, make_model: Callable) -> inference.Sampler:
    """A model with all timesteps of one role of the grid, in order.

    A timestep that the schedule lacks is an error, as is a role without steps.
    """
    steps = attach_schedule(grid_table(grid, role), schedule).orderBy("idx").select("t", "a", "s").limit(MOST_STEPS + 1).collect()
    if not 0 < len(steps) <= MOST_STEPS:
        raise ValueError(f"the {role} grid must have 1 to {MOST_STEPS} steps")
    return inference.Sampler(make_model, [tuple(r) for r in steps])


def compare_samplers(starts: DataFrame, samplers: Mapping[str, inference.Sampler], start_col: str = "latent",
                     keep: Sequence[str] = ("sample_id", "bucket")) -> DataFrame:
    """The ``keep`` columns, the result of each of two samplers under its name, and their ``distance``.

    Both start from the noise in ``start_col``. Rows where it is null or holds a value that is null or not finite
    are left out. The distance is the mean squared difference of the elements, before results are rounded to float.
    """
    if len(samplers) != 2:
        raise ValueError("two samplers are compared")
    usable = starts.where(T.all_finite(F.col(start_col)["values"]))
    return inference.sample(usable, samplers, start_col, keep)
