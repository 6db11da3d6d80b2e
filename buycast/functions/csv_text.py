"""Strict CSV parsing in SQL, with no trimming or inference. Malformed values become null."""

# Possessive quantifiers keep the regex engine from recursing on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_INTEGER_PATTERN = r"^-?[0-9]+(\.0)?\z"
_TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def split_fields(line: str) -> str:
    """Return SQL that splits a line into fields, keeping quotes; null if quoting is malformed."""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN concat({line}, ',') RLIKE r'^(?:(?:{_FIELD_PATTERN}),)++\\z'
        THEN regexp_extract_all(concat({line}, ','), r'({_FIELD_PATTERN}),', 1) END"""


def unquote(field: str) -> str:
    content_expr = f"substring({field}, 2, length({field}) - 2)"
    return f"""if(startswith({field}, '"'), replace({content_expr}, r'""', '"'), {field})"""


def cast_field(field: str, dtype: str) -> str:
    """Return SQL that casts an unquoted field to ``dtype``; null if it is empty or malformed.

    Integers may end in ``.0``, as written by tools that store ids as floats.
    """
    if dtype == "string":
        return f"nullif({field}, '')"
    if dtype == "timestamp_ntz":
        return f"if({field} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({field} AS timestamp_ntz), NULL)"
    integer_part = f"substring_index({field}, '.', 1)"
    return f"if({field} RLIKE r'{_INTEGER_PATTERN}', try_cast({integer_part} AS {dtype}), NULL)"
