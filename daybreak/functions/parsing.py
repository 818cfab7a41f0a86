"""Strict parsers for numbers and timestamps. Malformed input returns null, whereas a cast would coerce it or fail."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybreak.functions.clock import MICROS_PER_SECOND, parse_time

NUMBER_PATTERN = r"\A[+-]?+(\d++\.?+\d*+|\.\d++)([eE][+-]?+\d++)?+\z"
INSTANT = (
    r"\A(?!0000)(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)


def parse_number(text: Column) -> Column:
    """Parse a decimal number with an optional exponent as a double."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_count(text: Column) -> Column:
    """Parse an integral value, such as 12 or 12.0, that fits in a long."""
    number = text.try_cast("double")
    # Doubles lose integer precision beyond 2^53, so cast larger values via decimal.
    via_decimal = text.try_cast("decimal(38, 0)").try_cast("long")
    long_value = F.when(F.abs(number) < 2**53, number.try_cast("long")).otherwise(
        via_decimal
    )
    return F.when(
        text.rlike(NUMBER_PATTERN)
        & (number == F.rint(number))
        & (F.abs(number) <= 2.0**63),
        long_value,
    )


def parse_instant(text: Column) -> Column:
    """Parse a valid timestamp with up to microsecond precision and an optional Z or offset suffix (default UTC)."""
    local_ts = F.concat(F.regexp_extract(text, INSTANT, 1), F.lit("Z")).try_cast(
        "timestamp"
    )
    sign = F.substring(text, -6, 1)
    abs_offset = parse_time(F.concat(F.substring(text, -5, 5), F.lit(":00")))
    offset = (
        F.when(sign == "+", abs_offset)
        .when(sign == "-", -abs_offset)
        .otherwise(0)
        .cast("long")
    )
    return F.timestamp_micros(F.unix_micros(local_ts) - offset * MICROS_PER_SECOND)
