"""Intraday breakout research and trading on Apache Spark."""

import sys

from pyspark import cloudpickle

from daybreak.plans.backtest import Backtest, backtest_features, run_backtest
from daybreak.session import build_session
from daybreak.strategy import ParameterGrid, Strategy

__all__ = [
    "Backtest",
    "ParameterGrid",
    "Strategy",
    "backtest_features",
    "build_session",
    "run_backtest",
]

# Pickle the few Python functions that run in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
