"""Encode and parse branch ids: seven hyphen-separated fields, e.g. ``rsi-5-AAA-<-25-1-BBB``.

The typed fields are the source of truth and the id is derived from them. A branch whose ticker contains a hyphen
can be generated and evaluated from its fields, but its id cannot be parsed back.
"""

from rulescreen.functions.text import matches_fully

_TEXT_PATTERN = "[^-]+"
_INTEGER_PATTERN = "[0-9]{1,9}"

# Name, data type and regex pattern of each field, in id order.
_FIELDS = (
    ("indicator", "string", _TEXT_PATTERN),
    ("period", "int", _INTEGER_PATTERN),
    ("indicator_ticker", "string", _TEXT_PATTERN),
    ("direction", "string", _TEXT_PATTERN),
    ("threshold", "double", r"[0-9]+(\.[0-9]+)?"),
    ("days", "int", "(?!0+-)" + _INTEGER_PATTERN),
    ("trading_ticker", "string", _TEXT_PATTERN),
)
BRANCH_FIELDS = tuple(name for name, _, _ in _FIELDS)


def encode_branch_id(direction: str = "direction", threshold: str = "threshold") -> str:
    """Build the branch id from a row's field columns. Integer thresholds are formatted without decimals."""
    field_exprs = {
        "indicator": "lower(indicator)",
        "direction": direction,
        "threshold": f"if({threshold} = floor({threshold}), string(floor({threshold})), string({threshold}))",
    }
    return f"concat_ws('-', {', '.join(field_exprs.get(name, f'string({name})') for name in BRANCH_FIELDS)})"


def is_valid_branch_id(branch_id: str) -> str:
    """Check that the id has exactly seven non-empty fields, valid numeric values and ``days`` of at least 1."""
    return matches_fully(branch_id, "-".join(pattern for _, _, pattern in _FIELDS))


def split_branch_id(branch_id: str) -> str:
    """Split the id into an array of strings, or return null if it is malformed."""
    return f"if({is_valid_branch_id(branch_id)}, split({branch_id}, '-'), NULL)"


def cast_branch_fields(parts: str) -> dict[str, str]:
    """Cast the output of ``split_branch_id`` to the seven typed fields."""
    return {
        name: f"try_cast(get({parts}, {index}) AS {data_type})"
        for index, (name, data_type, _) in enumerate(_FIELDS)
    }
