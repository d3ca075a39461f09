"""Strict, standards-compliant JSON parsing.

By default, Spark accepts single quotes and ``NaN``, ignores trailing content after the first value, and
coerces any value to a string. Any of these would let a malformed document pass validation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    schema_of_variant,
    when,
    xxhash64,
)

WHITESPACE = r"[ \t\r\n]*+"
NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"

_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse(text: Column, schema: str) -> Column:
    """Parse ``text`` using ``from_json`` with Spark's syntax extensions disabled."""
    return from_json(text, schema, _STRICT_OPTIONS)


def is_single_value(text: Column, opening_token: str) -> Column:
    """Check whether ``text`` is exactly one JSON value that starts with ``opening_token`` (``[`` or ``{``).

    The text is parsed as the first of two array elements. The second is a sentinel: the text's own hash,
    which it cannot contain. The parser reaches the sentinel only if the value has no trailing content.
    """
    sentinel = xxhash64(text).cast("string")
    elements = parse(
        concat(lit("["), text, lit(',"'), sentinel, lit('"]')), "array<string>"
    )
    return F.slice(elements, 2, 2).eqNullSafe(array(sentinel)) & text.rlike(
        rf"\A{WHITESPACE}\{opening_token}"
    )


def string_value(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))
