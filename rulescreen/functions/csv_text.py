"""Parse CSV text into records and fields, following the rules of Python's ``csv`` module and spreadsheets.

Spark's CSV reader applies one column order to all files and cannot distinguish missing fields from empty ones.
A field that starts with a quote extends to the next unescaped quote, including commas and line breaks; a doubled quote
inside it is an escaped quote. Quotes elsewhere are literal characters. Text without quotes takes a fast path.
"""

# Possessive quantifiers prevent backtracking, so matching is linear and long fields cannot overflow the stack.
_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"


def records(text: str) -> str:
    """Split file contents into records without line terminators, skipping empty lines and any byte order mark."""
    without_bom = rf"trim(LEADING '﻿' FROM {text})"
    lines = rf"array_remove(split(replace({without_bom}, '\r', '\n'), '\n'), '')"
    return f"""if(contains({text}, '"'), regexp_extract_all({without_bom}, r'{_RECORD}', 0), {lines})"""


def split_raw_fields(record: str) -> str:
    """Split a record into raw fields, preserving quotes."""
    regex_fields = f"regexp_extract_all(concat(',', {record}), r',({_FIELD})', 1)"
    return f"""if(contains({record}, '"'), {regex_fields}, split({record}, ','))"""


def unquote_field(field: str) -> str:
    """Unquote a field from ``split_raw_fields``. Fields with only enclosing quotes bypass the regex."""
    quoted, suffix = (
        f"""regexp_extract({field}, r'(?s)"({_QUOTED_TEXT})"?(.*)', {group})"""
        for group in (1, 2)
    )
    return f"""CASE WHEN NOT startswith({field}, '"') THEN {field}
        WHEN locate('"', {field}, 2) = length({field}) THEN substr({field}, 2, length({field}) - 2)
        ELSE concat(replace({quoted}, '""', '"'), {suffix}) END"""


def fields(record: str) -> str:
    """Parse a record into an array of unquoted field values."""
    values = f"transform({split_raw_fields(record)}, raw -> {unquote_field('raw')})"
    return f"""if(contains({record}, '"'), {values}, split({record}, ','))"""
