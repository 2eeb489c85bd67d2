"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.strip() white-space set: Unicode white space plus the
# information separators U+001C..U+001F.
_UNICODE_SPACE = r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def trim_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other white space stay."""
    return F.trim(col)


def blank_to_null(col: Column) -> Column:
    """Trim U+0020 from both ends and turn the empty result into NULL."""
    return F.nullif(F.trim(col), F.lit(""))


def strip_unicode_space(col: Column) -> Column:
    """Remove every Unicode white-space character from both ends."""
    return F.regexp_replace(col, rf"\A{_UNICODE_SPACE}+|{_UNICODE_SPACE}+\z", "")


def is_blank(col: Column) -> Column:
    """True for text that is empty or only Unicode white space."""
    return F.regexp_like(col, F.lit(rf"\A{_UNICODE_SPACE}*\z"))
