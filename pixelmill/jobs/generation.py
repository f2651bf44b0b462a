"""Generation-request jobs over the prompt list (``prompt_sheet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixelmill.plans.requests import guidance_grid, number_prompts
from pixelmill.session import table

GENERATION_REQUEST_GRID_SQL = """
WITH p AS (SELECT id, caption, row_number() OVER (ORDER BY id) - 1 AS prompt_idx FROM prompt_sheet)
SELECT s.scale::INT AS scale, prompt_idx, caption, 42 + prompt_idx % 64 AS seed, 512 AS height,
       512 AS width, 0.7::DOUBLE AS rescale,
       lpad(s.scale::VARCHAR, 3, '0') || '/' || lpad(prompt_idx::VARCHAR, 6, '0') || '.jpg' AS path
FROM p, (SELECT unnest(range(2, 15)) AS scale) s
"""


def generation_request_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prompt at guidance scales 2..14 with its seed, size, rescale and output path."""
    prompts = number_prompts(table(spark, data_dir, "prompt_sheet").select("id", "caption"))
    return guidance_grid(prompts)
