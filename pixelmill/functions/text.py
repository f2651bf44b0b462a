"""Native string expressions for captions and prompts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points Python's str.strip() removes: U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680,
# U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000. Spark's trim() removes spaces only.
STRIP_CLASS = (
    r"[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
STRIP_PATTERN = f"^{STRIP_CLASS}+|{STRIP_CLASS}+\\z"


def strip_unicode(c: Column) -> Column:
    """Remove Unicode white space from both ends, like Python's ``str.strip()``."""
    return F.regexp_replace(c, STRIP_PATTERN, "")


def clean_caption(c: Column) -> Column:
    """Delete every LF without adding a space, then strip white space at both ends.

    Null stays null; CR and tabs inside the text stay.
    """
    return strip_unicode(F.translate(c, "\n", ""))
