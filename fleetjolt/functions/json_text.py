"""Strict parsing and serialization of JSON in string columns."""

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_UP_TO_NEXT_NUMBER = rf'\G((?:{_STRING}|[^"\d-]++)*+)({_NUMBER})'
_UP_TO_NEXT_STRING_VALUE = rf'\G((?:{_STRING}\s*+:|[^"]++)*+){_STRING}'


def is_json(text: str) -> str:
    """Check whether the entire string is one well-formed JSON document; never null.

    ``from_json`` stops reading after the first value and would accept ``{"a":1} junk``. To detect trailing content,
    the input is parsed as the first element of an array, followed by its MD5 hash. The second element equals that
    hash only if there is no trailing content, since the input cannot contain its own hash.
    """
    elements = f"""from_json(concat('[', {text}, ',"', md5({text}), '"]'), 'array<string>', {_STRICT_JSON_OPTIONS})"""
    return f"(get({elements}, 1) = md5({text})) IS TRUE"


def parse_json(text: str, schema: str) -> str:
    """Parse a string that passes ``is_json`` as ``schema``; null on a type mismatch."""
    return f"get(from_json(concat('[', {text}, ']'), 'array<{schema}>', {_STRICT_JSON_OPTIONS}), 0)"


def parse_object(text: str, schema: str) -> str:
    """Parse a string as ``schema``; null unless the entire string is one well-formed JSON document."""
    return f"IF({is_json(text)}, {parse_json(text, schema)}, NULL)"


def blank_string_values(text: str) -> str:
    """Replace JSON string values with empty strings, so none can be mistaken for an object after decoding."""
    return f"""regexp_replace({text}, r'{_UP_TO_NEXT_STRING_VALUE}', '$1""')"""


def quote_numbers(text: str) -> str:
    """Quote JSON numbers so that parsing preserves their formatting: 1.50 stays 1.50."""
    return f"""regexp_replace({text}, r'{_UP_TO_NEXT_NUMBER}', '$1"$2"')"""


def to_json_with_nulls(value: str) -> str:
    """Serialize a value to compact JSON, including null fields."""
    return f"to_json({value}, map('ignoreNullFields', 'false'))"
