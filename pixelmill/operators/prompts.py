"""Prompt candidates: validate, merge, pack as JSON, pick one and drop it at a rate.

Prompt columns are strings or lists of strings, flattened in the given order. Random choices are
pure functions of ``(seed, epoch, sample_id)`` (see :mod:`pixelmill.functions.rng`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from pixelmill.functions.checks import require
from pixelmill.functions.rng import hash48, uniform

DEFAULT_PROMPT_COLUMNS = ("improved_prompt", "prompt")


def _kinds(df: DataFrame, prompt_columns: Sequence[str]) -> list[tuple[str, str]]:
    if not prompt_columns:
        raise ValueError("prompt_columns must name at least one column")
    kinds = []
    fields = {f.name: f.dataType for f in df.schema.fields}
    for c in prompt_columns:
        if c not in fields:
            raise ValueError(f"prompt column {c!r} not found; available: {sorted(fields)}")
        t = fields[c]
        if isinstance(t, StringType):
            kinds.append((c, "string"))
        elif isinstance(t, ArrayType) and isinstance(t.elementType, StringType):
            kinds.append((c, "list"))
        else:
            raise ValueError(f"prompt column {c!r} must be a string or a list of strings, not {t}")
    return kinds


def candidate_count(df: DataFrame, prompt_columns: Sequence[str] = DEFAULT_PROMPT_COLUMNS) -> Column:
    """Number of candidates: list lengths (0 for null) plus one per non-null string."""
    total = F.lit(0)
    for c, kind in _kinds(df, prompt_columns):
        if kind == "string":
            total = total + F.when(F.col(c).isNotNull(), 1).otherwise(0)
        else:
            total = total + F.coalesce(F.size(F.col(c)), F.lit(0))
    return total.cast("int")


def invalid_reason(df: DataFrame, prompt_columns: Sequence[str] = DEFAULT_PROMPT_COLUMNS) -> Column:
    """The first reason a row cannot give a prompt, or null.

    In order: ``null_prompt`` (a string column is null), ``null_prompt_list`` (a list column is
    null), ``null_candidate`` (a list holds a null), ``no_candidates``.
    """
    kinds = _kinds(df, prompt_columns)
    strings = [c for c, k in kinds if k == "string"]
    lists = [c for c, k in kinds if k == "list"]
    expr = None

    def chain(cond, reason):
        nonlocal expr
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))

    for c in strings:
        chain(F.col(c).isNull(), "null_prompt")
    for c in lists:
        chain(F.col(c).isNull(), "null_prompt_list")
    for c in lists:
        chain(F.exists(F.col(c), lambda x: x.isNull()), "null_candidate")
    chain(candidate_count(df, prompt_columns) == 0, "no_candidates")
    return expr.otherwise(F.lit(None).cast("string"))


def validate_samples(df: DataFrame, prompt_columns: Sequence[str] = DEFAULT_PROMPT_COLUMNS,
                     on_error: str = "raise", reason_col: str = "reason") -> DataFrame:
    """Check prompt columns per row.

    ``on_error="flag"`` adds ``reason_col`` (null when valid) and ``n_candidates``;
    ``"raise"`` fails the job on the first invalid row; ``"drop"`` keeps only valid rows.
    """
    reason = invalid_reason(df, prompt_columns)
    if on_error == "flag":
        return df.withColumn(reason_col, reason).withColumn("n_candidates", candidate_count(df, prompt_columns))
    if on_error == "drop":
        return df.filter(reason.isNull())
    if on_error == "raise":
        return require(df, reason.isNull(), F.concat(F.lit("invalid prompts: "), reason))
    raise ValueError(f"on_error must be raise, flag or drop, not {on_error!r}")


def merge_prompts(df: DataFrame, prompt_columns: Sequence[str] = DEFAULT_PROMPT_COLUMNS,
                  out: str = "candidates") -> DataFrame:
    """Flatten the prompt columns, in order, into one list; duplicates and empties are kept."""
    parts = []
    for c, kind in _kinds(df, prompt_columns):
        parts.append(F.array(F.col(c)) if kind == "string" else F.col(c))
    return df.withColumn(out, F.concat(*parts) if len(parts) > 1 else parts[0])


def project_columns(df: DataFrame, prompt_columns: Sequence[str] = DEFAULT_PROMPT_COLUMNS) -> DataFrame:
    """Drop the source prompt columns once a candidate list or prompt has been made."""
    return df.drop(*prompt_columns)


def pack_prompts(df: DataFrame, col: str = "candidates", out: str = "prompts") -> DataFrame:
    """Encode the candidate list as JSON array text (compact, non-ASCII left as is)."""
    return df.withColumn(out, F.to_json(F.col(col)))


def unpack_prompts(df: DataFrame, col: str = "prompts", out: str = "candidates") -> DataFrame:
    """Parse JSON array text back into a list of strings."""
    return df.withColumn(out, F.from_json(F.col(col), "array<string>"))


def pick_prompt(df: DataFrame, seed, epoch: int = 0, col: str = "candidates", out: str = "prompt",
                id_col: str = "sample_id") -> DataFrame:
    """One candidate, uniform over list positions (so repeated candidates are likelier)."""
    h = hash48(seed, epoch, "pick", id_col)
    n = F.size(F.col(col)).cast("bigint")
    return df.withColumn(out, F.element_at(F.col(col), (F.pmod(h, n) + F.lit(1)).cast("int")))


def drop_prompts(df: DataFrame, proportion: float, seed, epoch: int = 0, col: str = "prompt",
                 id_col: str = "sample_id", flag: str | None = "dropped") -> DataFrame:
    """Replace ``col`` with ``""`` at rate ``proportion``; every row is kept."""
    dropped = uniform(seed, epoch, "drop", id_col) < F.lit(float(proportion))
    out = df.withColumn("_pm_drop", dropped)
    out = out.withColumn(col, F.when(F.col("_pm_drop"), F.lit("")).otherwise(F.col(col)))
    if flag:
        return out.withColumnRenamed("_pm_drop", flag)
    return out.drop("_pm_drop")
