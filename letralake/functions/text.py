"""Column expressions shared by every job.

All of them are built from ``pyspark.sql.functions`` so they stay inside the
JVM and whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that CSV readers of the landing files treat as a missing value.
# A field equal (case-sensitively) to one of these becomes null.
NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN",
    "-1.#QNAN",
)

# Label written into missing text fields of indicator files.
NOT_INFORMED = "NAO_INFORMADO"

# Accented letters folded in header names, and the plain letter of each.
# Only these are folded; any other non [a-z0-9_] character becomes "_".
ACCENTED = "àáâãäèéêëìíîïòóôõöùúûüç"
PLAIN = "aaaaaeeeeiiiiooooouuuuc"

# Characters that count as white space when a field is stripped: those that
# Python's str.strip() removes.
_WS = ("\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
       "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")

# A decimal number: optional sign, digits, optional fraction, optional
# exponent, no blanks. The second form also accepts a decimal comma.
NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
NUMBER_COMMA_RE = r"^[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)([eE][+-]?[0-9]+)?\z"

# A municipality code: exactly seven ASCII digits, no check digit.
CODE_RE = r"^[0-9]{7}\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Expressions over a named column are built from SQL text: one call into the
# JVM per expression instead of one per literal, which keeps plan building
# fast for the wide per-column cleaning steps.

def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_str(text: str) -> str:
    return "r'" + text + "'"


_TOKENS_SQL = ", ".join("'" + t.replace("'", "\\'") + "'" for t in NULL_TOKENS)


_WS_SQL = "'" + "".join(f"\\u{ord(c):04x}" for c in _WS) + "'"


def _strip_sql(x: str) -> str:
    return f"btrim({x}, {_WS_SQL})"


def _parse_sql(x: str, decimal_comma: bool) -> str:
    pattern = _sql_str(NUMBER_COMMA_RE if decimal_comma else NUMBER_RE)
    text = f"replace({x}, ',', '.')" if decimal_comma else x
    value = f"try_cast({text} AS DOUBLE)"
    # Text of this form is never NaN, but may be too large for a double.
    return f"CASE WHEN {x} RLIKE {pattern} AND abs({value}) < double('infinity') THEN {value} END"


def null_tokens_to_null(c: str | Column) -> Column:
    """Null when the text equals one of :data:`NULL_TOKENS`, else unchanged."""
    if isinstance(c, str):
        return F.expr(f"CASE WHEN {_q(c)} IN ({_TOKENS_SQL}) THEN NULL ELSE {_q(c)} END")
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    if isinstance(c, str):
        return F.expr(_strip_sql(_q(c)))
    return F.btrim(c, F.lit(_WS))


def is_number(c: str | Column, decimal_comma: bool = False) -> Column:
    """True when the text is a decimal number (``NUMBER_RE``); null stays null."""
    return col_of(c).rlike(NUMBER_COMMA_RE if decimal_comma else NUMBER_RE)


def parse_decimal(c: str | Column, decimal_comma: bool = False) -> Column:
    """Parse a decimal number; anything else, NaN or infinity gives null."""
    if isinstance(c, str):
        return F.expr(_parse_sql(_q(c), decimal_comma))
    text = F.replace(c, F.lit(","), F.lit(".")) if decimal_comma else c
    value = text.try_cast("double")
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(is_number(c, decimal_comma) & finite, value)


def cast_year(c: str | Column) -> Column:
    """Year text to int: a decimal number, blanks allowed around it,
    truncated toward zero; null if not a number or out of int range."""
    if isinstance(c, str):
        return F.expr(f"try_cast(({_parse_sql(_strip_sql(_q(c)), False)}) AS INT)")
    return parse_decimal(strip(c)).try_cast("int")


def is_valid_code(c: str | Column) -> Column:
    """True for exactly seven digits; false (not null) for null."""
    return F.coalesce(col_of(c).rlike(CODE_RE), F.lit(False))


def normalize_name(c: str | Column) -> Column:
    """Normalise a header name: strip, lower-case, space to ``_``, fold the
    listed accents, then every other character outside [a-z0-9_] to ``_``."""
    s = F.lower(strip(c))
    s = F.replace(s, F.lit(" "), F.lit("_"))
    s = F.translate(s, ACCENTED, PLAIN)
    return F.regexp_replace(s, r"[^a-z0-9_]", "_")


def normalize_name_py(name: str) -> str:
    """Python twin of :func:`normalize_name`, for naming DataFrame columns."""
    s = name.strip().lower().replace(" ", "_")
    s = s.translate(str.maketrans(ACCENTED, PLAIN))
    return "".join(ch if ("a" <= ch <= "z" or "0" <= ch <= "9" or ch == "_") else "_" for ch in s)


def header_names(header_line: str | Column, sep: str = ";") -> Column:
    """Array of normalised names of a raw header line, in position order."""
    return F.transform(F.split(col_of(header_line), sep, -1), normalize_name)


def round_half_even(c: str | Column, places: int = 2) -> Column:
    """Round by scaling: ``rint(x * 10^p) / 10^p`` (halves to even on the
    scaled double), so 80.125 gives 80.12 and 1.015 gives 1.01."""
    scale = float(10 ** places)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def last_segment(path: str | Column) -> Column:
    return F.substring_index(col_of(path), "/", -1)


def parent_folder(path: str | Column) -> Column:
    """Name of the folder directly containing the file (second-to-last segment)."""
    parts = F.split(col_of(path), "/")
    return F.when(F.size(parts) >= 2, F.element_at(parts, -2))
