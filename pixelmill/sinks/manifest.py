"""Tab-separated manifest writer (one file, header line, sorted by id)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pixelmill.sinks.files import single_part_to

# Writer options: tabs separate fields; a field holding a tab, quote, CR or LF is quoted, inner
# quotes are doubled; leading and trailing spaces are kept; null is an empty field and the empty
# string is written as "".
TSV_WRITE = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "encoding": "UTF-8",
}


def write_manifest(df: DataFrame, path: str, sort_by: Sequence[str] = ("id",),
                   file_name: str = "manifest.tsv") -> str:
    """Write ``df`` as one tab-separated file ``<path>/<file_name>``, sorted by ``sort_by``.

    The sort is distributed; only the final write of the (already ordered) rows is one task,
    because the format is a single file.
    """
    out = df.orderBy(*sort_by).coalesce(1)
    out.write.mode("errorifexists").options(**TSV_WRITE).csv(path)
    return single_part_to(df.sparkSession, path, ".csv", file_name)
