"""Scalar column expressions (null tokens, stripping, numbers, header names)."""

from letralake.functions.text import (
    ACCENTED,
    CODE_RE,
    NOT_INFORMED,
    NULL_TOKENS,
    NUMBER_COMMA_RE,
    NUMBER_RE,
    PLAIN,
    cast_year,
    header_names,
    is_number,
    is_valid_code,
    last_segment,
    normalize_name,
    normalize_name_py,
    null_tokens_to_null,
    parent_folder,
    parse_decimal,
    round_half_even,
    strip,
)

__all__ = [
    "ACCENTED", "CODE_RE", "NOT_INFORMED", "NULL_TOKENS", "NUMBER_COMMA_RE",
    "NUMBER_RE", "PLAIN", "cast_year", "header_names", "is_number",
    "is_valid_code", "last_segment", "normalize_name", "normalize_name_py",
    "null_tokens_to_null", "parent_folder", "parse_decimal", "round_half_even",
    "strip",
]
