"""Strict parsing of a single CSV line or JSON object.

Spark's `from_csv` and `from_json` are permissive and recover what they can. Quarantining requires
malformed records to be detected instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    length,
    lit,
    map_contains_key,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)

# One RFC 4180 field: either quoted with inner quotes doubled, or unquoted with no quotes or commas.
CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
CSV_LINE_PATTERN = rf"\A{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN})*+\z"

# A JSON string token; the group captures everything after the opening quote.
JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?+)'
JSON_STRING_PREFIX = " "

_ENVELOPE_SCHEMA = "items array<map<string, string>>, unparsed string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "unparsed",
}


def csv_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields, or return null if its quoting is malformed."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({CSV_FIELD_PATTERN}),")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(CSV_LINE_PATTERN), transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def parse_json_envelope(text: Column) -> Column:
    """Parse the text for `extract_json_members`. Store the result in a column so that it is parsed only once.

    `from_json` ignores anything after the first value, and returns "true" for both the boolean and the
    string. To work around this, every string is prefixed with `JSON_STRING_PREFIX` and the text is wrapped
    in an array that ends with a sentinel. The sentinel's key has no prefix, so the input cannot spoof it.
    """
    prefixed = regexp_replace(text, JSON_STRING_PATTERN, f'"{JSON_STRING_PREFIX}$1')
    wrapped = concat(lit('{"items":['), prefixed, lit(',{"end":0}]}'))
    return from_json(wrapped, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)


def extract_json_members(envelope: Column) -> Column:
    """Return the members of a strictly valid JSON object as a map of strings, or null for any other input.

    Keys and string values start with `JSON_STRING_PREFIX`. Duplicate keys are preserved in their original order.
    """
    items = envelope["items"]
    is_valid = (
        envelope["unparsed"].isNull()
        & (size(items) == 2)
        & map_contains_key(get(items, 1), "end")
    )
    return when(is_valid, get(items, 0))
