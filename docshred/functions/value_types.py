"""Infer the narrowest type for a set of strings without losing characters such as leading zeros."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bit_and, lit, when

from docshred.functions.dates import parse_strict_date

NO_VALUES = "none"

_TYPE_BITS = {"boolean": 1, "bigint": 2, "double": 4, "date": 8}
_INTEGER_PATTERN = r"-?(?:0|[1-9][0-9]{0,17})"


def compatible_type_mask(text: Column, lossless: bool) -> Column:
    """Return a bitmask of the types compatible with a trimmed string, or null for null input."""

    def type_bit(value_type: str) -> Column:
        round_trips = (
            text.try_cast(value_type).cast("string") == text if lossless else lit(True)
        )
        return when(round_trips, _TYPE_BITS[value_type]).otherwise(0)

    return (
        when(text.isin("true", "false"), _TYPE_BITS["boolean"])
        # Numbers and dates start with '-' or a digit, so most strings can skip the regex checks.
        .when(~text.between("-", ":"), 0)
        .when(
            text.rlike(rf"\A{_INTEGER_PATTERN}\z"),
            type_bit("bigint") + type_bit("double"),
        )
        .when(text.rlike(rf"\A{_INTEGER_PATTERN}\.[0-9]+\z"), type_bit("double"))
        .when(parse_strict_date(text).isNotNull(), _TYPE_BITS["date"])
        .when(text.isNotNull(), 0)
    )


def infer_common_type(text: Column, lossless: bool) -> Column:
    """Aggregate to the first of boolean, bigint, double, date and string that is compatible with all non-null values.

    With ``lossless``, a number must round-trip to the same string, which ``1.10`` does not.
    """
    common_mask = bit_and(compatible_type_mask(text, lossless))
    type_name = when(common_mask.isNull(), NO_VALUES)
    for value_type, bit in _TYPE_BITS.items():
        type_name = type_name.when(common_mask.bitwiseAND(bit) != 0, value_type)
    return type_name.otherwise("string")
