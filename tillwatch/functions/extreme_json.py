"""Simplify valid JSON that exceeds the Spark parser's limits on nesting depth and key length."""

import hashlib
import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, octet_length, regexp_count, when

from tillwatch.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Safely below the parser's limits of 1000 nesting levels and 50,000 bytes per key.
MAX_NESTING_DEPTH = 900
MAX_KEY_LENGTH = 10_000

_TOKEN_PATTERN = re.compile(
    r'("(?:[^"\\]++|\\.)*+"?+)([ \t\n\r]*+:)?|[\[\]{}]|[^"\[\]{}]++', re.DOTALL
)


def enforce_parser_limits(text: Column) -> Column:
    """Apply `simplify_json` to values that may exceed the limits. Only those rare values are sent to Python."""

    @arrow_udf("string")
    def simplify_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [value and simplify_json(value) for value in texts.to_pylist()], pa.string()
        )

    n_bytes = octet_length(text)
    may_exceed_depth = (n_bytes > MAX_NESTING_DEPTH) & (
        regexp_count(text, lit(r"[\[{]")) > MAX_NESTING_DEPTH
    )
    may_exceed_limits = (n_bytes > MAX_KEY_LENGTH) | may_exceed_depth
    return when(
        may_exceed_limits, simplify_udf(when(may_exceed_limits, text))
    ).otherwise(text)


def simplify_json(text: str) -> str | None:
    """Replace nested containers with `[]` and oversized keys with a hash. Return None if either is invalid.

    Containers are validated innermost first, each after its children are collapsed, so there is no depth limit.
    """
    stack: list[list[str]] = [[]]
    try:
        for token in _TOKEN_PATTERN.finditer(text):
            if token[0] in ("[", "{"):
                stack.append([])
            stack[-1].append(f"{_hash_key(token[1])}:" if token[2] else token[0])
            if token[0] in ("]", "}") and len(stack) > 2:
                json.loads("".join(stack.pop()), parse_int=float, parse_constant=int)
                stack[-1].append("[]")
    except ValueError:
        return None
    return "".join(map("".join, stack)) if len(stack) <= 2 else None


def _hash_key(quoted_key: str) -> str:
    if (
        len(quoted_key) <= MAX_KEY_LENGTH
        or len(key := json.loads(quoted_key)) <= MAX_KEY_LENGTH
    ):
        return quoted_key
    return json.dumps(hashlib.sha256(key.encode(errors="surrogatepass")).hexdigest())
