"""Expressions for cleaning and matching manually entered text."""

from rulescreen.functions.numeric import finite_or

_ASCII_WHITE_SPACE = r"' \t\n\r\u000B\u000C'"
_DECIMAL_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def strip(text: str) -> str:
    """Trim leading and trailing ASCII whitespace."""
    return f"btrim({text}, {_ASCII_WHITE_SPACE})"


def matches_fully(text: str, pattern: str) -> str:
    """Check that the regex matches the entire string, including any trailing newline."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def parse_double(text: str) -> str:
    """Parse a finite decimal number as a double, or return null if invalid."""
    return f"if({matches_fully(text, _DECIMAL_NUMBER)}, {finite_or(f'try_cast({text} AS double)')}, NULL)"


def encode_partition_value(value: str) -> str:
    """Percent-encode a partition value that is not portable across file systems. Plain values stay readable."""
    return f"if({matches_fully(value, '[!-~&&[^%+]]*')}, {value}, url_encode({value}))"


def decode_partition_value(value: str) -> str:
    """Invert ``encode_partition_value``. Null becomes ``''`` because Spark reads empty partition values as null."""
    return f"coalesce(try_url_decode({value}), {value}, '')"
