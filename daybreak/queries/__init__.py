"""Predefined queries over a directory of the standard tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Each module has a `<module>_sql` counterpart with equivalent DuckDB SQL, which the tests use as a reference.
Queries that write tables use a working directory; use `daybreak.jobs` to write the same output to a custom location.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from daybreak.queries import market_data, model, performance, research, trading, tuning

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (market_data, model, performance, tuning, trading, research)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
