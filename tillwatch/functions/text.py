"""Parse numbers from user-entered or exported text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from tillwatch.functions.numeric import finite_or_null

# An ASCII decimal with optional sign, decimal point, exponent and surrounding spaces. Spark's cast also accepts
# "NaN", "Infinity", hexadecimal and a trailing "d" or "f", so the text is validated before casting.
DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)

# A leading number with up to three decimal places, which is enough to round it to cents.
LEADING_NUMBER_PATTERN = r"\A-?(?:[0-9]++(?:\.[0-9]{1,3})?|\.[0-9]{1,3})"


def decimal_value(text: Column) -> Column:
    """Parse the text as a double, or return null if it is not a finite ASCII decimal."""
    return when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def strip_to_numeric(text: Column) -> Column:
    """Remove all characters except ASCII digits, minus signs and the first decimal point."""
    parts = split(regexp_replace(text, r"[^0-9.\-]+", ""), r"\.", 2)
    return array_join(transform(parts, lambda part: replace(part, lit("."))), ".")


def parse_rounded_leading_number(text: Column) -> Column:
    """Parse the leading number and round it to two decimal places, half away from zero.

    Rounding uses decimal arithmetic, so "1.005" gives 1.01 even though the nearest double is below the
    midpoint. A number that overflows the decimal type is left unrounded, as a double that large cannot resolve cents.
    """
    number = regexp_extract(text, LEADING_NUMBER_PATTERN, 0)
    rounded = F.round(number.try_cast("decimal(38, 3)"), 2).cast("double")
    return coalesce(rounded, finite_or_null(number.try_cast("double")))
