"""Column expressions shared by the operators: text, key, number and JSON rules."""

from vinlake.functions.casts import int_text, is_int_text, is_number_text, number_text
from vinlake.functions.json import parse_strict_json
from vinlake.functions.text import strip_unicode, vin_key

__all__ = [
    "int_text",
    "is_int_text",
    "is_number_text",
    "number_text",
    "parse_strict_json",
    "strip_unicode",
    "vin_key",
]
