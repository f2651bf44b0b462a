"""Caption documents: one JSON object holding an ``annotations`` array."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ANNOTATION_FIELDS = "id: BIGINT, image_id: BIGINT, caption: STRING"


def scan_annotations(spark: SparkSession, path: str, fields: str = ANNOTATION_FIELDS,
                     partitions: int | None = None) -> DataFrame:
    """One row per element of the document's ``annotations`` array; other keys are ignored.

    A multi-line JSON document is parsed by one task (the format is one object); its rows are
    spread over ``partitions`` tasks (default: the cluster's parallelism) right after.
    """
    schema = f"annotations ARRAY<STRUCT<{fields}>>"
    doc = spark.read.schema(schema).option("multiLine", "true").option("mode", "FAILFAST").json(path)
    rows = doc.select(F.inline("annotations"))
    n = partitions or spark.sparkContext.defaultParallelism
    return rows.repartition(n)
