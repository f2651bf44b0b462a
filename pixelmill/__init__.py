"""pixelmill: Spark jobs that prepare and score image-caption data for text-to-image training.

The package is a set of plain functions from DataFrame to DataFrame:

- ``sources``: read bucket folders, dataset splits, shard sets, caption documents and manifests.
- ``operators``: bucket parsing, prompt selection, tokenising, pixel work, seeded orders, batch
  plans, noise schedules, training examples and metrics.
- ``sinks``: chunked Parquet, checksummed shards, manifests and image files.
- ``plans``: end-to-end jobs built from the operators.
- ``streaming``: the same jobs over files that keep arriving.
- ``jobs``: one function per named job, taking ``(spark, data_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
