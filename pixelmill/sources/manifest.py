"""Tab-separated manifest reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from pixelmill.operators.ordering import quantile_range, running_position

# A quoted empty field "" is read as this marker and turned back into the empty string, so that
# it stays apart from an unquoted empty field, which is null.
_EMPTY_MARK = "\u0000"

TSV_READ = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": _EMPTY_MARK,
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def read_tsv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read tab-separated files with a header; columns are bound by header name."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    df = (
        spark.read.options(**TSV_READ)
        .option("enforceSchema", "false")
        .schema(schema)
        .csv(path)
    )
    for f in schema.fields:
        if isinstance(f.dataType, StringType):
            df = df.withColumn(f.name, F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)))
    return df


def scan_manifest(spark: SparkSession, path: str, schema: StructType | str = "id BIGINT, caption STRING",
                  order_by: str = "id", out: str = "prompt_idx") -> DataFrame:
    """Read a prompt manifest and number its records 0.. in ``order_by`` order as ``out``.

    Empty and ``NA`` captions stay text. A multi-line TSV file is read by one task, so the rows
    are spread out before numbering.
    """
    df = read_tsv(spark, path, schema)
    parts = spark.sparkContext.defaultParallelism
    df = df.repartition(parts)
    return running_position(df, [], quantile_range(df, order_by), [order_by], out=out)
