"""Reading fields of delivered JSON records through Spark's VARIANT type.

VARIANT keeps the difference between an absent key (SQL NULL) and an explicit
JSON null, and keeps JSON decimals exact, which typed ``from_json`` would lose.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,10)"
#: Text of a whole number that fits BIGINT, as nearly every number is written.
PLAIN_NUMBER = r"\A(?:0|-?[1-9][0-9]{0,17})\z"


def parsed_body(body: Column) -> Column:
    """Parse JSON text to VARIANT; unreadable text gives NULL."""
    return F.try_parse_json(body)


def is_object(v: Column) -> Column:
    """True when the parsed record is a JSON object."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, path: str, type_: str = "variant") -> Column:
    """Value at ``path`` cast to ``type_``; NULL when absent, null or not castable."""
    return F.try_variant_get(v, path, type_)


def field_absent(v: Column, path: str) -> Column:
    """True when the key at ``path`` is not present at all."""
    return F.variant_get(v, path, "variant").isNull()


def field_is_json_null(v: Column, path: str) -> Column:
    """True when the key is present and holds JSON null."""
    return F.coalesce(F.is_variant_null(F.variant_get(v, path, "variant")), F.lit(False))


def _is_boolean(v: Column, path: str) -> Column:
    """JSON true and false would read as the numbers 1 and 0."""
    return F.coalesce(F.schema_of_variant(F.variant_get(v, path, "variant")) == "BOOLEAN", F.lit(False))


def integral_field(v: Column, path: str, type_: str = "bigint") -> Column:
    """Integral value of a number or numeric string; NULL when not integral.

    A fractional value would be truncated by a plain cast, so the exact
    decimal reading must equal the integer reading. Plain whole numbers need
    neither: their text is read at once.
    """
    text = F.try_variant_get(v, path, "string")
    as_int = F.try_variant_get(v, path, type_)
    exact = F.try_variant_get(v, path, _EXACT)
    return (F.when(text.rlike(PLAIN_NUMBER), text.try_cast(type_))
            .when((exact == as_int.cast(_EXACT)) & ~_is_boolean(v, path), as_int))


def price_field(v: Column, path: str) -> Column:
    """Number or numeric string rounded once, half away from zero, to cents.

    Other values, and those that do not fit DECIMAL(10,2), give NULL;
    validation reports them before any load.
    """
    return F.when(~_is_boolean(v, path), F.try_variant_get(v, path, "decimal(10,2)"))
