"""Column expressions shared by the operators (all built-in, JVM-side)."""

from tillroll.functions.text import blank_to_null, strip_unicode_space, trim_spaces
from tillroll.functions.json import (field, field_absent, field_is_json_null,
                                     integral_field, parsed_body, is_object,
                                     price_field)
from tillroll.functions.dates import cut_date, month_start

__all__ = [
    "blank_to_null", "strip_unicode_space", "trim_spaces", "field", "field_absent",
    "field_is_json_null", "integral_field", "parsed_body", "is_object", "price_field",
    "cut_date", "month_start",
]
