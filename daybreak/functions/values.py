"""Market data cleaning and array helpers. Missing values are always represented as null, never NaN."""

import math
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_price(value: Column) -> Column:
    """Check whether a value is finite and positive. Spark orders NaN above infinity, so the upper bound excludes it."""
    return (value > 0) & (value < math.inf)


def clean_price(value: Column) -> Column:
    """Return the value if it is finite and positive, else null."""
    return F.when(is_valid_price(value), value)


def clean_quantity(value: Column) -> Column:
    """Return the value if it is finite and non-negative, else null."""
    return F.when((value >= 0) & (value < math.inf), value)


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a value to the given bounds."""
    return F.least(F.greatest(value, F.lit(lower_bound)), F.lit(upper_bound))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in `select`, `agg` or `struct`."""
    return [column.alias(name) for name, column in columns.items()]


def make_struct(**fields: object) -> Column:
    """Build a struct from named columns and literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it for every array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def explode_literals(values: Iterable[object], data_type: str) -> Column:
    """Explode a short list of literals, producing one copy of each input row per value."""
    return F.explode(F.array(*(F.lit(value).cast(data_type) for value in values)))


def lag_array(values: Column, fill_value: Column | None = None) -> Column:
    """Shift an array right by one element, filling the first position with `fill_value` (null by default)."""
    return F.slice(F.concat(F.array(F.lit(fill_value)), values), 1, F.size(values))
