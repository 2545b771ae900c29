"""Strict parsing of individual CSV lines.

Spark's CSV reader accepts input that a bulk load must reject (an unclosed quote, ``+7``, ``NaN``), and it
cannot report why a line is malformed. These expressions split a line and cast its fields strictly.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# A quoted field with inner quotes escaped by doubling, or an unquoted field that does not start with a quote.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'

# The only accepted format for each type.
_INTEGER_PATTERN = r"-?[0-9]+"
_TYPE_PATTERNS = {
    "bigint": _INTEGER_PATTERN,
    "int": _INTEGER_PATTERN,
    "double": r"-?[0-9]+(\.[0-9]+)?",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}

# Branch and status codes, the ERP's only ``int`` columns, are stored as one unsigned byte.
MAX_CODE = 255


def split_fields(line: str) -> Column:
    """Split a line into fields, preserving their quotes; null if the quoting is malformed."""
    return expr(
        rf"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
                  WHEN {line} RLIKE r'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z'
                  THEN regexp_extract_all(concat({line}, ','), r'({_FIELD_PATTERN}),') END"""
    )


def unquote_field(field: str) -> Column:
    """Strip a field's enclosing quotes and unescape inner ones; null if the result is empty."""
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return expr(f"""nullif(if(startswith({field}, '"'), {unquoted}, {field}), '')""")


def parse_field(text: str, data_type: str) -> Column:
    """Cast an unquoted field to ``data_type``; null if the field is missing or invalid for that type."""
    if data_type == "string":
        return expr(text)
    value = f"try_cast({text} AS {data_type})"
    is_valid = rf"{text} RLIKE r'\A{_TYPE_PATTERNS[data_type]}\z'"
    if data_type == "int":
        is_valid += f" AND {value} BETWEEN 0 AND {MAX_CODE}"
    return expr(f"if({is_valid}, {value}, NULL)")
